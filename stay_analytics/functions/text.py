"""Text expressions: suburb normalisation, flag and number parsing.

Everything here builds JVM-side Column expressions, so it runs inside
whole-stage code generation on every executor with no Python worker.
"""

from __future__ import annotations

import functools
import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separate the entries and the two sides of each in the text form of the expansion map.
_NEXT, _TO = "\x1e", "\x1f"


def _strip_marks(text: str) -> str:
    return "".join(c for c in unicodedata.normalize("NFKD", text) if not unicodedata.combining(c))


@functools.lru_cache(maxsize=1)
def _fold_tables() -> tuple[str, str, tuple[tuple[str, str], ...]]:
    """Derive the folding tables from the Unicode database, for all characters.

    Returns the source and target strings for a one-to-one ``translate`` and
    the list of one-to-many replacements (ligatures such as U+FB01 'fi').
    Characters whose folded form is empty are mapped to the empty string.
    """
    src, dst, multi = [], [], []
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.is_normalized("NFKD", ch) or unicodedata.category(ch) in ("Cn", "Cs", "Co"):
            continue
        folded = _strip_marks(ch)
        if len(folded) == 1:
            src.append(ch)
            dst.append(folded)
        else:
            multi.append((ch, folded))
    return "".join(src), "".join(dst), tuple(multi)


def _any_of(points: list[int]) -> str:
    """A character class for ascending code points, written as ranges."""
    starts = [p for i, p in enumerate(points) if i == 0 or points[i - 1] != p - 1]
    ends = [p for i, p in enumerate(points) if i == len(points) - 1 or points[i + 1] != p + 1]
    return "[" + "".join(f"\\x{{{a:x}}}-\\x{{{b:x}}}" for a, b in zip(starts, ends, strict=True)) + "]"


@functools.lru_cache(maxsize=1)
def _combining_marks() -> str:
    return _any_of([p for p in range(0x80, sys.maxunicode + 1) if unicodedata.combining(chr(p))]) + "+"


def fold_accents(col: Column) -> Column:
    """Compatibility-decompose and drop combining marks, as NFKD + strip marks.

    One-to-one foldings run as a single ``translate``; one-to-many forms
    (ligatures, fractions, syllables) are looked up character by character,
    only in texts that hold one; free-standing combining marks are removed with
    a regular expression.
    """
    src, dst, multi = _fold_tables()
    out = F.translate(col, src, dst)
    forms = F.str_to_map(F.lit(_NEXT.join(ch + _TO + folded for ch, folded in multi)), F.lit(_NEXT), F.lit(_TO))
    expanded = F.array_join(F.transform(F.split(out, ""), lambda c: F.coalesce(F.element_at(forms, c), c)), "")
    needs_expansion = out.rlike(_any_of([ord(ch) for ch, _ in multi]))
    out = F.when(needs_expansion, expanded).otherwise(out)
    return F.regexp_replace(out, _combining_marks(), "")


def strip_outer_space(col: Column) -> Column:
    """Remove leading and trailing white space of any kind (tabs, newlines)."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def normalise_suburb(col: Column) -> Column:
    """Common suburb key: NFKD, combining marks removed, lower case, trimmed.

    Inner spaces, hyphens and punctuation are kept; null stays null. The
    function is idempotent: normalising a normalised name changes nothing.
    """
    return strip_outer_space(F.lower(fold_accents(col)))


def parse_superhost(col: Column) -> Column:
    """True only for the text 'true' in any case; other text false; null null."""
    return F.when(col.isNull(), F.lit(None).cast("boolean")).otherwise(F.lower(col) == F.lit("true"))


def parse_whole_number(col: Column) -> Column:
    """Parse text such as '2' or '2.0' to a BIGINT (whole part); else null.

    Goes through DECIMAL(38, 9) so that '2.0' and '2.7' parse (to 2) and long
    identifiers keep every digit; unparseable text ('studio', '4+', '')
    gives null rather than an error.
    """
    return col.try_cast("decimal(38,9)").cast("bigint")


def fits_whole_number(col: Column) -> Column:
    """Whether non-null text reads as a number with a whole value ('2.0' fits)."""
    dec = col.try_cast("decimal(38,9)")
    return dec.isNotNull() & (dec == F.floor(dec))


def fits_boolean_text(col: Column) -> Column:
    """Whether non-null text is exactly 'true' or 'false', ignoring case."""
    return F.lower(col).isin("true", "false")
