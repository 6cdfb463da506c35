"""Selecting price rows: capture waves, trailing periods and outlier trims.

A wave is every price captured on one UTC calendar day. Fixed-day filters
are written as instant ranges on the stored timestamp so they are pushed to
the Parquet reader. Data-driven waves (the latest day per market or per
market-week) are found with a grouped ``max``; the result has one row per
market or market-week, a size bounded by the calendar rather than by the
data, so it is broadcast back onto the fact rows without a shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stay_analytics.config import DEFAULT_AS_OF, DEFAULT_WAVE_DAY
from stay_analytics.functions.dates import as_date, captured_between, utc_day, week_start

GRAINS = {"market": ["city"], "market_week": ["city", "week_start"]}


def with_capture_day(prices: DataFrame, name: str = "wave_date") -> DataFrame:
    return prices.withColumn(name, utc_day(F.col("aquisition_date")))


def reference_wave_prices(prices: DataFrame, day: str | dt.date = DEFAULT_WAVE_DAY) -> DataFrame:
    """Rows captured on UTC calendar day ``day``, at any time of that day."""
    d = as_date(day)
    return prices.where(captured_between(F.col("aquisition_date"), d, d)).withColumn(
        "wave_date", F.lit(d)
    )


def wave_prices_per_market(prices: DataFrame, days: DataFrame) -> DataFrame:
    """Rows captured on each market's own UTC day, given as rows of ``city`` and ``wave_date``."""
    return with_capture_day(prices).join(days.select("city", "wave_date"), ["city", "wave_date"])


def trailing_period_prices(prices: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF,
                           days: int = 28) -> DataFrame:
    """Rows whose UTC capture day d satisfies as_of - days < d <= as_of."""
    end = as_date(as_of)
    start = end - dt.timedelta(days=days - 1)
    return with_capture_day(prices.where(captured_between(F.col("aquisition_date"), start, end)))


def latest_wave_prices(prices: DataFrame, grain: str = "market") -> DataFrame:
    """Rows of the latest capture day per market (or per market-week)."""
    keys = GRAINS[grain]
    rows = with_capture_day(prices).withColumn("week_start", week_start(F.col("wave_date")))
    latest = rows.groupBy(*keys).agg(F.max("wave_date").alias("wave_date"))
    return rows.join(latest, [*keys, "wave_date"]).select(
        "airbnb_listing_id", "city", "week_start", "wave_date", "aquisition_date", "stay_date",
        "price", *[c for c in ("ingested_at", "source_file") if c in prices.columns],
    )


def price_bounds(prices: DataFrame, keys: list[str], low: float = 0.01, high: float = 0.99) -> DataFrame:
    """Interpolated low and high percentiles of non-null price per group."""
    return (
        prices.where(F.col("price").isNotNull())
        .groupBy(*keys)
        .agg(F.percentile("price", F.array(F.lit(low), F.lit(high))).alias("_b"))
        .select(*keys, F.col("_b")[0].alias("p01"), F.col("_b")[1].alias("p99"))
    )


def trim_price_outliers(prices: DataFrame, grain: str = "market") -> DataFrame:
    """Keep rows with p01 <= price <= p99 of their group; bounds kept per row.

    Exact percentiles aggregate a value -> count map per group, combined
    map-side, so memory follows the number of distinct prices of a market,
    not its row count. The bounds table has one row per group and is
    broadcast.
    """
    keys = GRAINS[grain]
    rows = prices.where(F.col("price").isNotNull())
    if grain == "market_week":
        rows = rows.withColumn("week_start", week_start(utc_day(F.col("aquisition_date"))))
    bounds = price_bounds(rows, keys)
    return (
        rows.join(bounds, keys)
        .where(F.col("price").between(F.col("p01"), F.col("p99")))
        .select("airbnb_listing_id", "city", "aquisition_date", "stay_date", "price", "p01", "p99")
    )
