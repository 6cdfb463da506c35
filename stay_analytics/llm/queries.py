"""Named corpus jobs: each applies one operator to its whole table under ``source_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .chat_format import format_chats, read_turns, unescape
from .decontamination import find_benchmark_items
from .host_rules import judge_by_host
from .html_text import extract_text
from .line_dedup import drop_shared_lines
from .minhash_dedup import near_duplicate_components
from .packing import pack_pieces, token_pieces
from .quality import classify_quality
from .substring_dedup import drop_repeated_substrings
from .token_counts import count_tokens
from .vector_clusters import cluster_vectors
from .vector_dedup import near_duplicate_vectors


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def shared_line_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines dropped per document because three or more documents hold them."""
    kept = drop_shared_lines(_table(spark, source_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate component of every document, and the one document of each that stays."""
    return near_duplicate_components(_table(spark, source_dir, "documents"))


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of unigram tokens of every document."""
    return count_tokens(_table(spark, source_dir, "documents")).select("doc_id", "n_tokens")


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place of every document's token pieces in training sequences, with a checksum of the ids."""
    pieces = token_pieces(_table(spark, source_dir, "documents"))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Perplexity of every document under a model of the trusted ones, and whether it is accepted."""
    labels = _table(spark, source_dir, "labels")
    return classify_quality(_table(spark, source_dir, "documents"), labels.filter("quality = 1 AND toxic = 0"), toxic=labels.filter("toxic = 1"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = extract_text(_table(spark, source_dir, "pages"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def chat_digests(chats: DataFrame) -> DataFrame:
    """Digests of every conversation, read back from its marked-up text and loss mask."""
    out = format_chats(chats)
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    return (
        out.select("conv_id", read_turns(F.col("formatted")).alias("turns"), F.array_join(learned, "").alias("learned"), "formatted")
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
            F.char_length("learned").cast("long").alias("loss_chars"),
            F.sha2("learned", 256).alias("loss_sha256"),
            F.char_length("formatted").cast("long").alias("formatted_chars"),
        )
    )


def near_duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and component of every vector, and the one vector of each component that stays."""
    return near_duplicate_vectors(_table(spark, source_dir, "embeddings"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return find_benchmark_items(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def repeated_substring_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes removed per document because a string of 200 bytes around them occurs elsewhere."""
    kept = drop_repeated_substrings(_table(spark, source_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def embedding_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster of every embedding after ten rounds of integer k-means, with the clusters' inertia."""
    return cluster_vectors(_table(spark, source_dir, "embeddings"))


def document_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether its text and its host pass the rules."""
    return judge_by_host(_table(spark, source_dir, "documents"))
