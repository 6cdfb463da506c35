"""Gold metrics over one capture wave: nightly rate, demand and correlations.

Averages over price joins weigh every price row once (a listing priced on
90 nights counts 90 times); a listing whose prices are all null still counts
as priced; a null suburb, type or bedroom count forms its own group.
Rounded values are part of the result because later steps consume them.

Fact rows (the wave) join dimension tables that hold one row per listing
or owner. The planner sizes each join at run time (AQE): a dimension under
the broadcast threshold is broadcast, a larger one is sort-merge joined,
and a listing that holds a large share of the wave is split by AQE's skew
handling rather than landing in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stay_analytics.config import CORRELATION_MIN_ROWS, RELIABILITY_MIN
from stay_analytics.functions.numeric import mean_rounded, pearson, round_half_away


def wave_with_location(wave: DataFrame, location: DataFrame) -> DataFrame:
    """Wave rows inner-joined to each listing's latest suburb."""
    return wave.select("airbnb_listing_id", "city", "price", "stay_date").join(
        location.select("airbnb_listing_id", F.col("suburb_norm").alias("suburb")), "airbnb_listing_id"
    )


def wave_with_details(wave: DataFrame, details: DataFrame) -> DataFrame:
    """Wave rows inner-joined to the details rows as they are (no de-duplication)."""
    return wave.select("airbnb_listing_id", "city", "price", "stay_date").join(
        details.select(
            "airbnb_listing_id", "owner_id", "listing_type", "number_of_bedrooms",
            "number_of_reviews", "star_rating", "cleaning_fee",
        ),
        "airbnb_listing_id",
    )


def priced_listings(wave: DataFrame, details: DataFrame, location: DataFrame) -> DataFrame:
    """Wave rows joined to details rows and to the latest suburb."""
    return wave_with_details(wave, details).join(
        location.select("airbnb_listing_id", F.col("suburb_norm").alias("suburb")), "airbnb_listing_id"
    )


def revenue_by_suburb(wave: DataFrame, location: DataFrame, minimum: int = RELIABILITY_MIN) -> DataFrame:
    """Priced listings, mean and median nightly price per city and suburb."""
    return (
        wave_with_location(wave, location)
        .groupBy("city", "suburb")
        .agg(
            F.count_distinct("airbnb_listing_id").alias("n_listings_priced"),
            mean_rounded("price", 0).alias("adr_brl"),
            round_half_away(F.median("price"), 0).alias("median_adr_brl"),
        )
        .withColumn("reliable", F.col("n_listings_priced") >= minimum)
    )


def revenue_by_bedrooms_type(wave: DataFrame, details: DataFrame,
                             minimum: int = RELIABILITY_MIN) -> DataFrame:
    """Priced listings, mean price, reviews and rating per type and bedrooms."""
    return (
        wave_with_details(wave, details)
        .groupBy("city", "listing_type", "number_of_bedrooms")
        .agg(
            F.count_distinct("airbnb_listing_id").alias("n_listings_priced"),
            mean_rounded("price", 0).alias("adr_brl"),
            mean_rounded("number_of_reviews", 1).alias("avg_reviews"),
            mean_rounded("star_rating", 2).alias("avg_star_rating"),
        )
        .withColumn("reliable", F.col("n_listings_priced") >= minimum)
    )


def revenue_by_suburb_bedrooms(wave: DataFrame, details: DataFrame, location: DataFrame,
                               minimum: int = RELIABILITY_MIN) -> DataFrame:
    """Priced listings and mean price per suburb and bedrooms."""
    return (
        priced_listings(wave, details, location)
        .groupBy("city", "suburb", "number_of_bedrooms")
        .agg(
            F.count_distinct("airbnb_listing_id").alias("n_listings_priced"),
            mean_rounded("price", 0).alias("adr_brl"),
        )
        .withColumn("reliable", F.col("n_listings_priced") >= minimum)
    )


def demand_by_suburb(details: DataFrame, location: DataFrame, host: DataFrame) -> DataFrame:
    """All listings, priced or not: count, reviews, superhost share, rating."""
    rows = (
        details.select("airbnb_listing_id", "city", "owner_id", "number_of_reviews", "star_rating")
        .join(location.select("airbnb_listing_id", F.col("suburb_norm").alias("suburb")), "airbnb_listing_id")
        .join(host.select("owner_id", "is_superhost"), "owner_id", "left")
    )
    return rows.groupBy("city", "suburb").agg(
        F.count(F.lit(1)).alias("n_listings_total"),
        mean_rounded("number_of_reviews", 1).alias("avg_reviews"),
        mean_rounded(F.coalesce(F.col("is_superhost"), F.lit(False)).cast("int"), 2).alias(
            "pct_superhost"
        ),
        mean_rounded("star_rating", 2).alias("avg_star_rating"),
    )


def adr_correlations_by_suburb(wave: DataFrame, details: DataFrame, location: DataFrame,
                               min_rows: int = CORRELATION_MIN_ROWS) -> DataFrame:
    """Pearson correlation of price with rating and with reviews per suburb."""
    return (
        priced_listings(wave, details, location)
        .groupBy("city", "suburb")
        .agg(
            F.count(F.lit(1)).alias("n"),
            pearson(F.col("price"), F.col("star_rating")).alias("corr_price_star_rating"),
            pearson(F.col("price"), F.col("number_of_reviews").cast("double")).alias(
                "corr_price_number_of_reviews"
            ),
        )
        .where(F.col("n") >= min_rows)
    )


def global_adr(wave: DataFrame) -> DataFrame:
    """Unrounded mean wave price per city, before any join."""
    return wave.groupBy("city").agg(
        F.avg("price").alias("global_adr"), F.count(F.lit(1)).alias("n_rows")
    )


def nearest_rank_terciles(df: DataFrame, value: str, keys: list[str],
                          q_low: float = 0.33, q_high: float = 0.66,
                          names: tuple[str, str] = ("reviews_p33", "reviews_p66")) -> DataFrame:
    """Nearest-rank quantiles: v[floor((n - 1) q + 0.5)] of the sorted values.

    The input holds one row per cut (suburb or profile), so each window
    partition is one market's cuts: small, and bounded by the market's
    geography rather than by the fact rows.
    """
    vals = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_v"))
    w = Window.partitionBy(*keys).orderBy("_v")
    ranked = vals.withColumn("_i", F.row_number().over(w) - 1).withColumn(
        "_n", F.count(F.lit(1)).over(Window.partitionBy(*keys))
    )
    lo = F.floor((F.col("_n") - 1) * q_low + 0.5)
    hi = F.floor((F.col("_n") - 1) * q_high + 0.5)
    picked = ranked.groupBy(*keys).agg(
        F.max(F.when(F.col("_i") == lo, F.col("_v"))).alias(names[0]),
        F.max(F.when(F.col("_i") == hi, F.col("_v"))).alias(names[1]),
    )
    cities = df.select(*keys).distinct()
    return cities.join(picked, keys, "left")


def review_terciles(demand: DataFrame) -> DataFrame:
    """Per city, nearest-rank 0.33 and 0.66 quantiles of suburbs' avg_reviews."""
    return nearest_rank_terciles(demand, "avg_reviews", ["city"])


def adr_by_bedrooms(by_type: DataFrame) -> DataFrame:
    """Unweighted mean of the type-level rounded ADRs per bedroom count."""
    return by_type.groupBy("city", "number_of_bedrooms").agg(F.avg("adr_brl").alias("adr_brl"))


def best_revenue_suburb(by_suburb: DataFrame) -> DataFrame:
    """Per city, the reliable named suburb with the highest rounded ADR."""
    w = Window.partitionBy("city").orderBy(
        F.desc("adr_brl"), F.desc("n_listings_priced"), F.asc("suburb")
    )
    return (
        by_suburb.where(F.col("reliable") & F.col("suburb").isNotNull() & F.col("adr_brl").isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select("city", "suburb", "adr_brl", "n_listings_priced")
    )


def ordered_revenue_report(by_suburb: DataFrame) -> DataFrame:
    """Revenue by suburb with explicit report positions per city."""
    w = Window.partitionBy("city").orderBy(
        F.desc_nulls_last("adr_brl"), F.desc("n_listings_priced"), F.asc_nulls_last("suburb")
    )
    return by_suburb.withColumn("position", F.row_number().over(w).cast("int")).select(
        "city", "position", "suburb", "n_listings_priced", "adr_brl", "median_adr_brl", "reliable"
    )


@dataclass(frozen=True)
class Report:
    """How a report is ordered within its market, and its columns of count and value."""

    order: tuple[str, ...]
    n: str | None
    value: str


# A leading "-" stands for descending order; nulls come last either way.
REPORTS = {
    "revenue_by_suburb": Report(("-adr_brl", "-n_listings_priced", "suburb"), "n_listings_priced", "adr_brl"),
    "revenue_by_bedrooms_type": Report(("-adr_brl", "listing_type", "number_of_bedrooms"), "n_listings_priced", "adr_brl"),
    "revenue_by_suburb_bedrooms": Report(("suburb", "number_of_bedrooms"), "n_listings_priced", "adr_brl"),
    "demand_by_suburb": Report(("-n_listings_total", "suburb"), "n_listings_total", "avg_reviews"),
    "adr_correlations_by_suburb": Report(("-n", "suburb"), "n", "corr_price_star_rating"),
    "cost_by_suburb_bedrooms": Report(("suburb", "bedrooms"), "n_listings", "avg_price_per_m2_brl"),
    "condo_fee_by_suburb": Report(("suburb",), None, "avg_condo_fee_brl"),
}


def with_position(table: DataFrame, report: Report) -> DataFrame:
    """Number the rows of each market 1, 2, ... in the report's order."""
    keys = [F.desc_nulls_last(k[1:]) if k.startswith("-") else F.asc_nulls_last(k) for k in report.order]
    return table.withColumn("position", F.row_number().over(Window.partitionBy("city").orderBy(*keys)).cast("int"))


def report_lines(name: str, table: DataFrame) -> DataFrame:
    """A positioned report in the columns that all reports share."""
    has = lambda *names: next((F.col(c) for c in names if c in table.columns), F.lit(None))
    report = REPORTS[name]
    return table.select(
        F.lit(name).alias("report"), "city", "position", has("suburb").cast("string").alias("suburb"), has("listing_type").cast("string").alias("listing_type"),
        has("number_of_bedrooms", "bedrooms").cast("long").alias("bedrooms"), (F.col(report.n) if report.n else F.lit(None)).cast("long").alias("n"),
        F.col(report.value).cast("double").alias("value"),
    )
