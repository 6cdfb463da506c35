"""Readers for the landing tables and the typed (bronze) loaders.

``read_table`` binds the declared schema by column name: each declared column
is selected and cast, extra columns are dropped, and a missing column is an
error. Because the result is a lazy projection over the Parquet scan, only
the columns a query uses are read and its filters reach the reader.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stay_analytics.functions.text import parse_superhost, parse_whole_number
from stay_analytics.sources.schemas import RAW_SCHEMAS


def bind_schema(df: DataFrame, name: str) -> DataFrame:
    """Apply a table's declared schema to ``df`` by column name."""
    schema = RAW_SCHEMAS[name]
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"table {name!r} lacks declared columns {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema."""
    return bind_schema(spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet"), name)


def load_listing_details(raw: DataFrame) -> DataFrame:
    """Typed details; ``listing_type`` lower-cased but not trimmed."""
    return raw.withColumn("listing_type", F.lower("listing_type"))


def load_host_snapshots(raw: DataFrame) -> DataFrame:
    """Typed host snapshots with the raw superhost text parsed to boolean."""
    return raw.withColumn("is_superhost", parse_superhost(F.col("is_superhost")))


def load_location_snapshots(raw: DataFrame) -> DataFrame:
    """Typed location snapshots; suburb text untouched."""
    return raw


def load_calendar_prices(raw: DataFrame) -> DataFrame:
    """Typed calendar prices; no range filter, no deduplication."""
    return raw


def load_property_ads(raw: DataFrame) -> DataFrame:
    """Typed adverts; bedroom text parsed to its whole part, else null."""
    return raw.withColumn("bedrooms", parse_whole_number(F.col("bedrooms")))


def of_cities(df: DataFrame, cities: Sequence[str] | None) -> DataFrame:
    """Rows of the chosen markets; all rows if none are chosen."""
    return df if cities is None else df.where(F.col("city").isin(list(cities)))


class Sources:
    """The landing tables of one data folder, read lazily by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def prices(self) -> DataFrame:
        return load_calendar_prices(self.raw("calendar_prices"))

    def details(self) -> DataFrame:
        return load_listing_details(self.raw("listing_details"))

    def hosts(self) -> DataFrame:
        return load_host_snapshots(self.raw("host_snapshots"))

    def locations(self) -> DataFrame:
        return load_location_snapshots(self.raw("location_snapshots"))

    def ads(self) -> DataFrame:
        return load_property_ads(self.raw("property_ads"))

    def reviews(self) -> DataFrame:
        return self.raw("review_snapshots")

    def managed(self) -> DataFrame:
        return self.raw("managed_listings")

    def aliases(self) -> DataFrame:
        return self.raw("suburb_aliases")

    def market_suburbs(self) -> DataFrame:
        return self.raw("market_suburbs")
