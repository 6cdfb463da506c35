"""The nearest comparable listings of each managed listing, without comparing all with all.

Points lie on a sphere in space, so distances need no map projection. Space is
cut into cubes at several sizes, each twice the next smaller. Counts tell the
smallest cube around a subject that holds enough candidates; all nearest ones
then lie in the cubes of twice that size around it. Dense areas are searched
in small cubes, sparse ones in large.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stay_analytics.config import DEFAULT_AS_OF
from stay_analytics.functions.dates import as_date
from stay_analytics.operators.clean import bedroom_bucket
from stay_analytics.operators.waves import trailing_period_prices

EARTH_RADIUS_M = 6_371_000.0
# Edge of the smallest cube, and sizes up to one that holds half the globe on each side of its centre.
SMALLEST_CUBE_M, SIZES = 100.0, 18


def listing_prices(prices: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF, days: int = 28) -> DataFrame:
    """Each listing's interpolated median of its prices above 0 captured in the trailing period."""
    rows = trailing_period_prices(prices, as_of, days).where("price > 0")
    return rows.groupBy("airbnb_listing_id").agg(F.median("price").alias("price"))


def distance_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance between two points in degrees."""
    a = F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def _cube(size: Column, shift: tuple[int, int, int] = (0, 0, 0)) -> Column:
    """The cube of a row's point at a size, or one beside it."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    point = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    edge = F.lit(SMALLEST_CUBE_M) * F.pow(F.lit(2.0), size)
    return F.struct(*[(F.floor(x * EARTH_RADIUS_M / edge) + s).alias(axis) for x, s, axis in zip(point, shift, "xyz", strict=True)])


def nearest_comparables(subjects: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest candidates of each subject in its city and bedroom bucket.

    Both have ``airbnb_listing_id``, ``city``, ``bedrooms``, ``latitude`` and
    ``longitude``; a null in any of them matches nothing. Candidates also have
    ``price``. Returns subject, ``position``, ``comparable_id``,
    ``distance_m`` and ``comparable_price``; equal distances are ordered by id.
    """
    kind = ["city", "bedrooms"]
    located = lambda df: df.dropna(subset=["airbnb_listing_id", *kind, "latitude", "longitude"])
    # Of many listings at one point only the first can be among the nearest.
    same_point = Window.partitionBy(*kind, "latitude", "longitude").orderBy("airbnb_listing_id")
    candidates = located(candidates).withColumn("_at", F.row_number().over(same_point)).where(F.col("_at") <= k + 1).drop("_at")
    sizes = F.explode(F.sequence(F.lit(0), F.lit(SIZES - 1))).alias("size")
    in_cubes = candidates.select("*", sizes).withColumn("cube", _cube(F.col("size")))
    # One more than asked for, as the subject may be a candidate itself.
    full = in_cubes.groupBy(*kind, "size", "cube").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > k)
    smallest = (
        located(subjects).select("airbnb_listing_id", *kind, "latitude", "longitude", sizes).withColumn("cube", _cube(F.col("size")))
        .join(full, [*kind, "size", "cube"]).groupBy("airbnb_listing_id").agg(F.min("size").alias("_full"))
    )
    # A cube's diagonal is shorter than twice its edge.
    search = located(subjects).join(smallest, "airbnb_listing_id", "left").withColumn("size", F.least(F.coalesce(F.col("_full") + 1, F.lit(SIZES - 1)), F.lit(SIZES - 1)))
    around = F.array(*[_cube(F.col("size"), (x, y, z)) for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1)])
    other = in_cubes.select(*kind, "size", "cube", F.col("airbnb_listing_id").alias("comparable_id"), F.col("latitude").alias("_lat"),
                            F.col("longitude").alias("_lon"), F.col("price").alias("comparable_price"))
    pairs = (
        search.select("airbnb_listing_id", *kind, "latitude", "longitude", "size", F.explode(around).alias("cube"))
        .join(other, [*kind, "size", "cube"]).where(F.col("comparable_id") != F.col("airbnb_listing_id"))
        .withColumn("distance_m", distance_m(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lon")))
    )
    order = Window.partitionBy("airbnb_listing_id").orderBy("distance_m", "comparable_id")
    return (
        pairs.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
        .select("airbnb_listing_id", "position", *kind, "comparable_id", "distance_m", "comparable_price")
    )


def managed_listing_comparables(managed: DataFrame, prices: DataFrame, details: DataFrame, location: DataFrame,
                                as_of: str | dt.date = DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """The nearest priced listings like each listing under contract at ``as_of``, with both prices.

    ``details`` and ``location`` hold one row per listing. Managed listings
    without comparables are left out.
    """
    day = F.lit(as_date(as_of))
    under_contract = managed.where((F.col("contract_start") <= day) & (F.col("contract_end").isNull() | (F.col("contract_end") >= day)))
    rooms = details.select("airbnb_listing_id", bedroom_bucket(F.col("number_of_bedrooms")).alias("bedrooms"))
    listings = location.select("airbnb_listing_id", "city", "latitude", "longitude").join(rooms, "airbnb_listing_id")
    own = listing_prices(prices, as_of)
    subjects = listings.join(under_contract.select("airbnb_listing_id").distinct(), "airbnb_listing_id")
    found = nearest_comparables(subjects, listings.join(own, "airbnb_listing_id"), k)
    return found.join(own.withColumnRenamed("price", "own_price"), "airbnb_listing_id", "left").select(
        "airbnb_listing_id", "position", "city", "bedrooms", "comparable_id", "distance_m", "own_price", "comparable_price"
    )
