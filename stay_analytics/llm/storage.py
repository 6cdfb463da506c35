"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stay_analytics.session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table that several later steps read, and read it back.

    The files lie under ``spark.checkpoint.dir``, which every executor
    reaches, so a lost executor costs no recomputation, and the planner knows
    the table's size when it chooses a join.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
