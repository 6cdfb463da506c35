"""Build-cost metrics from property adverts: price per m2 and condo fees."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stay_analytics.config import COST_CELL_MIN, DEFAULT_ASSUMPTIONS, Assumptions
from stay_analytics.functions.numeric import mean_rounded
from stay_analytics.functions.text import normalise_suburb


def is_sale(col):
    """Business type exactly 'venda' ignoring case; 'Venda, Aluguel' fails.

    Written as a case-insensitive LIKE without wildcards.
    """
    return F.coalesce(col.ilike("venda"), F.lit(False))


def valid_sale_ads(ads: DataFrame) -> DataFrame:
    """Sale adverts usable for build cost: a sale, positive area and price."""
    return ads.where(
        is_sale(F.col("business_types")) & (F.col("usable_area") > 0) & (F.col("sale_price") > 0)
    ).select(
        "listing_id", "city", normalise_suburb(F.col("suburb")).alias("suburb_norm"), "bedrooms",
        "usable_area", "sale_price", "monthly_condo_fee",
        (F.col("sale_price") / F.col("usable_area")).alias("price_per_m2"),
    )


def cost_by_suburb_bedrooms(ads: DataFrame, minimum: int = COST_CELL_MIN) -> DataFrame:
    """Count, mean price, mean area and mean price per m2 for cells of 5+."""
    return (
        valid_sale_ads(ads)
        .groupBy("city", F.col("suburb_norm").alias("suburb"), "bedrooms")
        .agg(
            F.count(F.lit(1)).alias("n_listings"),
            mean_rounded("sale_price", 0).alias("avg_sale_price_brl"),
            mean_rounded("usable_area", 0).alias("avg_usable_area_m2"),
            mean_rounded("price_per_m2", 0).alias("avg_price_per_m2_brl"),
        )
        .where(F.col("n_listings") >= minimum)
    )


def condo_fee_by_suburb(ads: DataFrame) -> DataFrame:
    """Mean positive monthly condo fee of sale adverts per suburb."""
    return (
        ads.where(is_sale(F.col("business_types")) & (F.col("monthly_condo_fee") > 0))
        .groupBy("city", normalise_suburb(F.col("suburb")).alias("suburb"))
        .agg(mean_rounded("monthly_condo_fee", 0).alias("avg_condo_fee_brl"))
    )


def median_cost_per_m2(ads: DataFrame) -> DataFrame:
    """Median sale price per m2 of valid sale adverts per suburb."""
    return (
        valid_sale_ads(ads)
        .groupBy("city", F.col("suburb_norm").alias("suburb"))
        .agg(
            F.count(F.lit(1)).alias("n_listings"),
            F.median("price_per_m2").alias("median_price_per_m2_brl"),
        )
    )


def unit_cost(cost_cells: DataFrame, assumptions: Assumptions = DEFAULT_ASSUMPTIONS) -> DataFrame:
    """Build cost of one unit of each cost cell at the target area."""
    areas = F.create_map(*[x for b, a in assumptions.unit_area_m2 for x in (F.lit(b), F.lit(float(a)))])
    return (
        cost_cells.withColumn("target_area_m2", areas[F.col("bedrooms")])
        .where(F.col("target_area_m2").isNotNull())
        .select(
            "city", "suburb", "bedrooms", "target_area_m2",
            (F.col("avg_price_per_m2_brl") * F.col("target_area_m2") * F.lit(assumptions.build_cost_share)).alias(
                "unit_cost_brl"
            ),
        )
    )


def long_let_rent(ads: DataFrame) -> DataFrame:
    """Mean monthly long-let rent / 30 per city and suburb.

    Adverts whose business type mentions 'aluguel' (any case) with a positive
    rent. Kept as its own column: long-let rent is never mixed into ADR.
    """
    return (
        ads.where(F.lower(F.col("business_types")).contains("aluguel") & (F.col("rental_price") > 0))
        .groupBy("city", normalise_suburb(F.col("suburb")).alias("suburb"))
        .agg(F.avg(F.col("rental_price") / 30).alias("long_let_daily_brl"))
    )


def rental_yield_proxy(by_suburb: DataFrame, ads: DataFrame) -> DataFrame:
    """Short-stay ADR per suburb with long-let daily rent beside it."""
    return by_suburb.select("city", "suburb", "n_listings_priced", "adr_brl").join(
        long_let_rent(ads), ["city", "suburb"], "left"
    ).select("city", "suburb", "n_listings_priced", "adr_brl", "long_let_daily_brl")
