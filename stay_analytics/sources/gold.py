"""The weekly gold table as files, one folder per city and week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stay_analytics.operators.market import GOLD_SCHEMA
from stay_analytics.sources.sinks import overwrite_slices, read_partitioned

SLICE = ["city", "week_start"]


def write_gold(gold: DataFrame, path: str, slices: DataFrame | None = None) -> None:
    """Replace the slices that ``gold`` has rows of; all others keep their files.

    ``slices`` (city, week_start) names slices that are replaced even if
    ``gold`` has no row of them. Such a slice gets one row without values,
    which ``read_gold`` leaves out.
    """
    if slices is not None:
        emptied = slices.select(*SLICE).join(gold, SLICE, "left_anti")
        gold = gold.unionByName(emptied, allowMissingColumns=True)
    overwrite_slices(gold, path, SLICE)


def read_gold(spark: SparkSession, path: str) -> DataFrame:
    return read_partitioned(spark, path, GOLD_SCHEMA).where("n_listings IS NOT NULL")
