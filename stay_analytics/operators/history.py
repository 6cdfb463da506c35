"""Price history of listing-nights as validity intervals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

NIGHT = ["city", "airbnb_listing_id", "stay_date"]

INTERVAL_SCHEMA = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("airbnb_listing_id", T.LongType()),
    T.StructField("stay_date", T.DateType()),
    T.StructField("valid_from", T.TimestampType()),
    T.StructField("valid_to", T.TimestampType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("n_quotes", T.LongType()),
])


def price_quotes(prices: DataFrame) -> DataFrame:
    """The lowest price of each listing-night at each capture; captures without a price give none.

    Quotes of quotes are the same again, so parts of the rows can be reduced
    apart and together.
    """
    return prices.where(F.col("price").isNotNull()).groupBy(*NIGHT, "aquisition_date").agg(F.min("price").alias("price"))


def price_intervals(prices: DataFrame) -> DataFrame:
    """Successive quotes of equal price as one interval, open at the end for the last.

    The windows hold one listing-night: at most one quote per capture, however
    many rates a listing has.
    """
    night = Window.partitionBy(*NIGHT).orderBy("aquisition_date")
    quotes = (
        price_quotes(prices)
        .withColumn("_before", F.lag("price").over(night))
        .withColumn("_at", F.row_number().over(night))
        .withColumn("_all", F.count(F.lit(1)).over(Window.partitionBy(*NIGHT)))
    )
    changes = quotes.where(F.col("_before").isNull() | (F.col("_before") != F.col("price")))
    return changes.select(
        *NIGHT, F.col("aquisition_date").alias("valid_from"), F.lead("aquisition_date").over(night).alias("valid_to"), "price",
        (F.coalesce(F.lead("_at").over(night), F.col("_all") + 1) - F.col("_at")).cast("long").alias("n_quotes"),
    )


def prices_at(intervals: DataFrame, instant: dt.datetime) -> DataFrame:
    """The calendar as it stood at ``instant``: every listing-night's price then."""
    t = F.lit(instant)
    return intervals.where((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t))).select(*NIGHT, "price")
