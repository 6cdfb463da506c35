"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, source_dir)`` and works on all documents that
the one before it kept. Its result is written as Parquet and read again, so a
stage starts from files whatever happens to the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stay_analytics.llm.decontamination import drop_contaminated
from stay_analytics.llm.line_dedup import drop_shared_lines
from stay_analytics.llm.minhash_dedup import near_duplicate_components
from stay_analytics.llm.packing import pack_pieces, token_pieces
from stay_analytics.llm.quality import classify_quality
from stay_analytics.llm.storage import stored


def drop_low_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that read unlike the trusted ones in their language, or like toxic ones."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    found = classify_quality(docs, labels.filter("quality = 1 AND toxic = 0"), toxic=labels.filter("toxic = 1"))
    rejected = found.filter("NOT accepted").select("doc_id")
    return docs.join(stored(rejected, "rejected"), "doc_id", "left_anti").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep a line that three or more documents share in one of them only."""
    return drop_shared_lines(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    copies = near_duplicate_components(docs).filter("NOT kept").select("doc_id")
    return docs.join(stored(copies, "near-copies"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into sequences of 4096 tokens."""
    return pack_pieces(token_pieces(docs))


STAGES = [
    ("drop_low_quality", drop_low_quality),
    ("drop_repeated_lines", drop_repeated_lines),
    ("keep_one_of_each", keep_one_of_each),
    ("drop_benchmark_leaks", drop_benchmark_leaks),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the table ``documents``; returns the packed pieces."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name)
    return docs
