"""Supply of listings over time, and names that keep suburbs apart by mistake."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stay_analytics.functions.dates import month_start, utc_day
from stay_analytics.operators.clean import apply_aliases, unknown_suburbs, with_suburb_norm


def listing_supply_flow(prices: DataFrame, location_canon: DataFrame) -> DataFrame:
    """Listings per market, suburb and month that are new, continue, return or leave.

    A listing is active in a month with a price captured in it. It is compared
    with the market's previous month that has any active listing, so a gap in
    the captures drives nobody out. ``location_canon`` gives each listing's
    suburb; listings without one form a group of their own.
    """
    active = (
        prices.where(F.col("price").isNotNull())
        .select("city", "airbnb_listing_id", month_start(utc_day(F.col("aquisition_date"))).alias("month")).distinct()
    )
    # One row per market and month.
    calendar = Window.partitionBy("city").orderBy("month")
    months = active.select("city", "month").distinct().select("city", "month", F.lag("month").over(calendar).alias("_last"), F.lead("month").over(calendar).alias("_next"))
    own = Window.partitionBy("city", "airbnb_listing_id").orderBy("month")
    seen = active.withColumn("_before", F.lag("month").over(own)).withColumn("_after", F.lead("month").over(own)).join(months, ["city", "month"])
    is_new, stays = F.col("_before").isNull(), F.col("_before") == F.col("_last")
    one = lambda condition: F.when(condition, F.lit(1)).otherwise(F.lit(0))
    here = F.struct("month", F.lit(1).alias("n_active"), one(is_new).alias("n_new"), one(~is_new & stays).alias("n_continuing"),
                    one(~is_new & ~stays).alias("n_returned"), F.lit(0).alias("n_left"))
    gone = F.struct(F.col("_next").alias("month"), F.lit(0).alias("n_active"), F.lit(0).alias("n_new"), F.lit(0).alias("n_continuing"),
                    F.lit(0).alias("n_returned"), F.lit(1).alias("n_left"))
    leaves = F.col("_next").isNotNull() & (F.col("_after").isNull() | (F.col("_after") != F.col("_next")))
    steps = F.when(leaves, F.array(here, gone)).otherwise(F.array(here))
    suburbs = location_canon.select("airbnb_listing_id", "suburb_norm")
    counts = ["n_active", "n_new", "n_continuing", "n_returned", "n_left"]
    return (
        seen.join(suburbs, "airbnb_listing_id", "left").select("city", "suburb_norm", F.inline(steps))
        .groupBy("city", "suburb_norm", "month").agg(*[F.sum(c).cast("long").alias(c) for c in counts])
    )


def suburb_alias_suggestions(locations: DataFrame, ads: DataFrame, aliases: DataFrame, market_suburbs: DataFrame) -> DataFrame:
    """The most likely canonical suburb for every unknown suburb name of a market.

    A name one edit away is taken for a typo and goes first. Otherwise names
    that the same listings carried at other times count most, then similar
    spelling, then the alphabet. A name is compared with its own market's
    list only, which stays short however many rows there are.
    """
    unknown = (
        unknown_suburbs(locations, ads, aliases, market_suburbs)
        .groupBy("city", F.col("suburb_canon").alias("unknown_name")).agg(F.sum("n_rows").alias("n_rows"))
    )
    known = market_suburbs.select("city", F.col("suburb_norm").alias("suggested")).where("suggested IS NOT NULL").distinct()
    # Every name that a listing has carried in a market; texts are normalised once each.
    texts = locations.groupBy("city", "suburb").agg(F.count(F.lit(1)).alias("_n"))
    names = apply_aliases(with_suburb_norm(texts), aliases).select("city", "suburb", F.col("suburb_canon").alias("name")).where("name IS NOT NULL")
    carried = locations.select("city", "airbnb_listing_id", "suburb").distinct().join(names, ["city", "suburb"]).select("city", "airbnb_listing_id", "name").distinct()
    both = (
        carried.join(unknown.select("city", F.col("unknown_name").alias("name")), ["city", "name"]).withColumnRenamed("name", "unknown_name")
        .join(carried.join(known.withColumnRenamed("suggested", "name"), ["city", "name"]).withColumnRenamed("name", "suggested"), ["city", "airbnb_listing_id"])
        .groupBy("city", "unknown_name", "suggested").agg(F.count(F.lit(1)).alias("n_listings"))
    )
    choices = (
        unknown.join(known, "city", "left").join(both, ["city", "unknown_name", "suggested"], "left")
        .withColumn("distance", F.levenshtein("unknown_name", "suggested"))
        .withColumn("n_listings", F.when(F.col("suggested").isNotNull(), F.coalesce("n_listings", F.lit(0))))
    )
    first = F.struct(
        (F.col("distance") != 1).alias("far"), (-F.col("n_listings")).alias("less"), "distance", "suggested", "n_listings"
    )
    return choices.groupBy("city", "unknown_name").agg(F.max("n_rows").alias("n_rows"), F.min(first).alias("_best")).select(
        "city", "unknown_name", "n_rows", "_best.suggested", "_best.n_listings", "_best.distance"
    )
