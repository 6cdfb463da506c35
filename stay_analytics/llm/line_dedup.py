"""Removal of lines that many documents share."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored

BLANKS = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """The form in which lines are compared: outer blanks stripped, A-Z lower-cased."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), string.ascii_uppercase, string.ascii_lowercase)


def drop_shared_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = 20,
    min_docs: int = 3,
) -> DataFrame:
    """Drop lines found in at least ``min_docs`` documents, but for the largest id holding them.

    Lines are compared by :func:`line_key`; keys under ``min_chars`` code
    points always stay. Returns the input's columns with the remaining text,
    and ``n_lines`` (before dropping) and ``n_dropped``; input columns of
    these two names are replaced.

    A null or empty text is one empty line. Rows that repeat an id count as
    one document. Rows without an id stay as they are and don't count.

    Keys travel as 128-bit hashes. Distinct documents are counted in two
    steps, so a line that a third of the corpus holds reaches no single task.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    base = docs.select(
        F.col(id_col).alias("id"), F.xxhash64(text).alias("version"), text.alias("text"),
        F.struct(*[F.col(c) for c in docs.columns if c not in (text_col, "n_lines", "n_dropped")]).alias("rest"),
    )
    key = line_key(F.col("line"))
    lines = (
        base.filter("id IS NOT NULL")
        .select("id", "version", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
        .select("id", "version", "pos", key.alias("key"))
        .filter(F.char_length("key") >= min_chars)
        .select("id", "version", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
    )
    shared = stored(
        lines.groupBy("h1", "h2").agg(F.count_distinct("id").alias("n"), F.max("id").alias("keeper"))
        .filter(F.col("n") >= min_docs).select("h1", "h2", "keeper"),
        "shared-lines",
    )
    dropped = (
        lines.join(shared, ["h1", "h2"]).filter("id <> keeper")
        .groupBy("id", "version").agg(F.collect_set("pos").alias("dropped"))
    )
    # Positions are subtracted as sets, which stays linear in a document's lines.
    found = (
        base.join(dropped, ["id", "version"], "left")
        .withColumn("lines", F.split("text", "\n"))
        .withColumn("n_lines", F.size("lines").cast("long"))
        .withColumn("stay", F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped"))
    )
    kept = F.array_join(F.transform("stay", lambda p: F.get("lines", p)), "\n")
    return found.select(
        *[F.col("rest")[c].alias(c) if c != text_col else F.when(F.col("dropped").isNull(), F.col("text")).otherwise(kept).alias(c)
          for c in docs.columns if c not in ("n_lines", "n_dropped")],
        "n_lines",
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )
