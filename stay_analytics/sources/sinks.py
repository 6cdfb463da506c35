"""Writers for silver, gold and answer files, and their read-back.

Partitioned gold is replaced slice by slice with dynamic partition
overwrite: only the (city, week_start) folders present in the written rows
are replaced, every other slice stays as it was.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there are files to read under ``path``."""
    try:
        return bool(spark.read.format("binaryFile").load(path).schema)
    except AnalysisException:
        return False


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    """Rows of all ``parts``, columns bound by name."""
    return reduce(DataFrame.unionByName, parts)


def gathered(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Bring the rows of a folder together, so that it gets few files; large folders are split."""
    return df.hint("rebalance", *[F.col(c) for c in partition_by])


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrite a Parquet table; rerunning yields identical contents."""
    if partition_by:
        gathered(df, partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)


def overwrite_slices(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace exactly the partitions present in ``df``; keep the others."""
    (
        gathered(df, partition_by).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned Parquet table back with its declared column types."""
    return spark.read.schema(schema).parquet(path).select(*[F.col(f.name) for f in schema.fields])


def write_json_per_market(df: DataFrame, path: str, market_col: str = "city") -> None:
    """One UTF-8 JSON-lines document per market, in folder ``market=<city>``.

    Spark's JSON writer emits UTF-8 and leaves accented text unescaped.
    """
    (
        df.withColumn("market", F.col(market_col))
        .write.mode("overwrite")
        .option("encoding", "UTF-8")
        .partitionBy("market")
        .json(path)
    )


def write_files_per_market(df: DataFrame, path: str, fmt: str, market_col: str = "city") -> None:
    """Export as CSV (with header, quoted as needed) or JSON lines per market."""
    writer = df.withColumn("market", F.col(market_col)).write.mode("overwrite").partitionBy("market")
    if fmt == "csv":
        writer.option("header", True).option("escape", '"').option("quoteAll", False).csv(path)
    elif fmt == "json":
        writer.option("encoding", "UTF-8").json(path)
    else:
        raise ValueError("fmt must be 'csv' or 'json'")


def write_in_order(df: DataFrame, path: str, order_col: str, market_col: str = "city") -> None:
    """CSV files per market that hold the rows in the order of ``order_col`` when read by name.

    Rows are dealt to files by ranges and sorted inside each, so no task
    needs a whole market.
    """
    rows = df.withColumn("market", F.col(market_col))
    (
        rows.repartitionByRange("market", order_col).sortWithinPartitions("market", order_col)
        .write.mode("overwrite").partitionBy("market").options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
    )


def read_files_per_market(spark: SparkSession, path: str, fmt: str, schema: T.StructType) -> DataFrame:
    """Read a per-market export back with a declared schema."""
    full = T.StructType(list(schema.fields) + [T.StructField("market", T.StringType())])
    if fmt == "csv":
        keep = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
        df = spark.read.schema(full).options(header=True, escape='"', multiLine=True, **keep).csv(path)
    else:
        df = spark.read.schema(full).json(path)
    return df.select(*[F.col(f.name) for f in schema.fields])
