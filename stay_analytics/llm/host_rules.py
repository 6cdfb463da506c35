"""Quality rules judged by host: rules per document, failure rates per host, a verdict for all its documents.

1. Every text is measured once, inside its row.
2. Failures of each rule are counted per host.
3. A small host's rate says little, so it is drawn towards the rate of all
   hosts: rates are taken to follow a beta distribution, fitted to the hosts.
4. A host whose rate is too high for any rule is rejected with its documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 3

# Whether a measured document fails; conditions over the columns that `measures` gives.
RULES = {
    "too_short": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "word_length": "word_chars < 3 * n_words OR word_chars > 10 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
}


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once and use it several times, also inside functions over its elements."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _without(text: Column, chars: str) -> Column:
    return F.translate(text, chars, "")


def repeated_word_count(words: Column) -> Column:
    """Words inside windows of three words that occur at least twice, the first time included.

    Windows are compared as 64-bit hashes. Equal ones meet by sorting, and the
    words they cover are counted from their sorted places, so the work stays
    in proportion to the text, up to the sort.
    """
    starts = bind(words, lambda w: F.transform(
        F.slice(w, 1, F.greatest(F.size(w) - (WINDOW - 1), F.lit(0))),
        lambda _, i: F.struct(F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)]).alias("hash"), i.alias("at")),
    ))

    def places(ordered: Column) -> Column:
        same = lambda x, i: F.get(ordered, i)["hash"] == x["hash"]
        twice = F.filter(ordered, lambda x, i: F.coalesce(same(x, i + 1), F.lit(False)) | F.when(i > 0, same(x, i - 1)).otherwise(False))
        return F.sort_array(F.transform(twice, lambda x: x["at"]))

    covered = lambda at: F.aggregate(
        F.transform(at, lambda x, i: F.least(F.coalesce(F.get(at, i + 1) - x, F.lit(WINDOW)), F.lit(WINDOW))),
        F.lit(0).cast("long"), lambda total, x: total + x,
    )
    return bind(bind(F.sort_array(starts), places), covered)


def measures(text: Column) -> Column:
    """Struct of the counts that the rules use; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, "[\\x20\\x09-\\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    counted_words = bind(words, lambda w: F.struct(F.size(w).alias("n"), repeated_word_count(w).alias("repeated")))
    counted_lines = bind(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct")))
    return bind(F.struct(counted_words.alias("words"), counted_lines.alias("lines")), lambda m: F.struct(
        m["words"]["n"].cast("long").alias("n_words"),
        F.char_length(_without(text, BLANKS)).cast("long").alias("word_chars"),
        (F.char_length(text) - F.char_length(_without(text, SYMBOLS))).cast("long").alias("n_symbols"),
        (m["lines"]["n"] - m["lines"]["distinct"]).cast("long").alias("n_dup_lines"),
        m["words"]["repeated"].alias("n_repeat_words"),
        m["lines"]["n"].cast("long").alias("n_lines"),
    ))


def host_of(source: Column) -> Column:
    """Host name in a URL, without "www." and port, or the whole value if it is a bare name; null if there is none."""
    name = F.regexp_extract(F.lower(F.trim(source)), r"^(?:[a-z][a-z0-9+.\-]*:)?(?://)?(?:[^/@?#]*@)?(?:www\.)?([^/:?#]*)", 1)
    return F.when(name != "", name)


def host_rates(failures: DataFrame) -> DataFrame:
    """Failure rate of each rule at each host, drawn towards the rule's overall rate.

    ``failures`` has a row per host and rule with ``n`` documents, ``failed``
    of which fail. Adds ``rate``: the mean of the host's rate after its
    documents are seen, if rates follow a beta distribution whose mean and
    spread are estimated from all hosts by moments. The prior weighs as much as
    two documents at least, and as all documents together if hosts differ no
    more than chance would have it.
    """
    rules = failures.groupBy("rule").agg(
        F.count("*").alias("hosts"), F.sum("n").alias("total"), (F.sum("failed") / F.sum("n")).alias("mean"),
        F.sum(F.col("n").cast("double") * F.col("n")).alias("squares"), F.sum(F.col("failed") * (F.col("failed") / F.col("n"))).alias("seen"),
    )
    chance = F.col("mean") * (1 - F.col("mean"))
    # Weighted squared distance of the hosts' rates from the mean, beyond what drawing few documents explains.
    beyond = F.col("seen") - F.col("total") * F.col("mean") * F.col("mean") - chance * (F.col("hosts") - 1)
    alike = F.try_divide(beyond, chance * (F.col("total") - F.col("squares") / F.col("total") - (F.col("hosts") - 1)))
    alike = F.least(F.greatest(F.coalesce(alike, F.lit(0.0)), 1 / (F.col("total") + 1)), F.lit(1 / 3))
    prior = rules.select("rule", "mean", (1 / alike - 1).alias("weight"))
    # One row per rule.
    return failures.join(F.broadcast(prior), "rule").select(
        "host", "rule", "n", "failed", ((F.col("failed") + F.col("mean") * F.col("weight")) / (F.col("n") + F.col("weight"))).alias("rate")
    )


def judge_by_host(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    rules: dict[str, str] = RULES,
    base: tuple[str, ...] = ("too_short", "repeated_words"),
    most: float = 0.5,
) -> DataFrame:
    """Judge documents by their own text and by how many documents of their host fail.

    Words are separated by ASCII white space. Returns per document: the id,
    ``host``, ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words`` (see :func:`repeated_word_count`), ``n_lines`` (lines
    with a word), ``failed_rules``, ``base_failed`` (a rule of ``base``
    fails), ``host_rejected`` (some rule's rate at the host is above ``most``)
    and ``kept`` (neither).

    A null text is empty. A document without a source has no host, so only
    its own text counts. Repeated rows count each, and other columns of
    ``docs`` play no part.
    """
    failing = F.array_compact(F.array(*[F.when(F.expr(rule), F.lit(name)) for name, rule in rules.items()]))
    measured = stored(
        docs.select(F.col(id_col).alias("id"), host_of(F.col(source_col)).alias("host"), measures(F.col(text_col)).alias("m"))
        .select("id", "host", "m.*").withColumn("failed_rules", failing),
        "document-rules",
    )
    # Counts per host first, then a row per rule.
    fails = lambda name: F.sum(F.array_contains("failed_rules", name).cast("long"))
    per_host = measured.filter("host IS NOT NULL").groupBy("host").agg(
        F.count("*").alias("n"), F.array(*[F.struct(F.lit(name).alias("rule"), fails(name).alias("failed")) for name in rules]).alias("counts")
    ).select("host", "n", F.inline("counts"))
    rejected = host_rates(stored(per_host, "host-rules")).filter(F.col("rate") > most).select("host").distinct()
    own = F.arrays_overlap("failed_rules", F.array(*[F.lit(name) for name in base]))
    hosts = stored(rejected, "rejected-hosts").withColumn("host_rejected", F.lit(True))
    return (
        measured.join(hosts, "host", "left")
        .withColumn("base_failed", own).withColumn("host_rejected", F.coalesce("host_rejected", F.lit(False)))
        .select(F.col("id").alias(id_col), "host", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
                "failed_rules", "base_failed", "host_rejected", (~F.col("base_failed") & ~F.col("host_rejected")).alias("kept"))
    )
