"""Benchmark items inside documents, by MinHash containment search.

1. Each item becomes its set of five-word shingles. Items are partitioned by the
   size of their sets, and each keeps its smallest hashes as a sketch, as many
   as its partition needs: a document that holds the wanted part of the item
   misses too few shingles to miss the whole sketch.
2. Documents whose shingles meet a sketch are candidates, however long they are.
3. Candidates are confirmed by counting the item's shingles they contain.

Built-in functions do all of it, and no document leaves its partition but
candidates.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored

WORDS = 5
BLANKS = " \t\n\x0b\x0c\r"


def _words(text: Column) -> Column:
    """Words between ASCII white space, A-Z lower-cased."""
    lower = F.translate(F.btrim(text, F.lit(BLANKS)), string.ascii_uppercase, string.ascii_lowercase)
    return F.split(lower, r"[ \t-\r]+")


def _shingles(table: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row (id, shingle) per run of five words; shorter texts give none."""
    words = table.select(F.col(id_col).alias(id_col), _words(F.col(text_col)).alias("words")).filter(F.size("words") >= WORDS)
    count = F.size("words") - (WORDS - 1)
    runs = F.arrays_zip(*[F.slice("words", i + 1, count).alias(f"w{i}") for i in range(WORDS)])
    return words.select(id_col, F.inline(runs).alias(*[f"w{i}" for i in range(WORDS)])).select(
        id_col, F.xxhash64(*[f"w{i}" for i in range(WORDS)]).alias("shingle")
    )


def find_benchmark_items(
    docs: DataFrame,
    items: DataFrame,
    doc_id: str = "doc_id",
    item_id: str = "item_id",
    text_col: str = "text",
    threshold_pct: int = 75,
) -> DataFrame:
    """Documents that contain benchmark items, whole or in large part.

    Returns one row per document and item of which the document holds at least
    ``threshold_pct`` percent of the distinct shingles: both ids, ``n_shared``,
    ``n_item`` and ``containment``. Null texts, and texts of fewer than five
    words on either side, match nothing. Rows without an id are left out, and
    rows that repeat an id count as one text.
    """
    sets = (
        _shingles(items.select(F.col(item_id).alias("item"), text_col).filter("item IS NOT NULL"), "item", text_col)
        .groupBy("item").agg(F.array_sort(F.collect_set("shingle")).alias("shingles"))
        .withColumn("n_item", F.size("shingles").cast("long"))
    )
    # The largest set of the partition decides how many shingles may be missing.
    largest = F.pow(F.lit(2), F.ceil(F.log2("n_item")))
    missing = F.floor(largest * (100 - threshold_pct) / 100).cast("int")
    sets = stored(sets.withColumn("sketch", F.slice("shingles", 1, missing + 1)), "benchmark-sets")

    texts = docs.select(F.col(doc_id).alias("doc"), F.col(text_col).alias("text")).filter("doc IS NOT NULL")
    sketches = sets.select("item", F.explode("sketch").alias("shingle"))
    candidates = stored(
        _shingles(texts, "doc", "text").join(sketches, "shingle").select("doc", "item").distinct(), "benchmark-candidates"
    )
    suspects = texts.join(candidates.select("doc").distinct(), "doc", "left_semi")
    wanted = sets.select("item", "n_item", F.explode("shingles").alias("shingle"))
    return (
        _shingles(suspects, "doc", "text").join(wanted, "shingle").join(candidates, ["doc", "item"], "left_semi")
        .groupBy("doc", "item", "n_item").agg(F.count_distinct("shingle").alias("n_shared"))
        .filter(F.col("n_shared") * 100 >= F.col("n_item") * threshold_pct)
        .select(F.col("doc").alias(doc_id), F.col("item").alias(item_id), "n_shared", "n_item", (F.col("n_shared") / F.col("n_item")).alias("containment"))
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents that contain no benchmark item; those without an id stay."""
    found = find_benchmark_items(docs, items, doc_id, text_col=text_col, **options)
    return docs.join(stored(found.select(doc_id).distinct(), "contaminated"), doc_id, "left_anti")
