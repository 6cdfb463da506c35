"""What a nightly price depends on: attributes of the listing, and its amenities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A JSON list of texts from start to end. Possessive repeats keep the match linear.
_TEXT = r'"[^"\\\x00-\x1F]*+(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})[^"\\\x00-\x1F]*+)*+"'
TEXT_LIST = rf"\A[ \t\r\n]*+\[[ \t\r\n]*+(?:{_TEXT}[ \t\r\n]*+(?:,[ \t\r\n]*+{_TEXT}[ \t\r\n]*+)*+)?+\][ \t\r\n]*+\z"

CELL = ["city", "suburb_norm", "number_of_bedrooms"]


def _plain(text: Column) -> Column:
    """Lower-case without white space around it; null if nothing is left."""
    text = F.regexp_replace(F.lower(text), r"^\s+|\s+$", "")
    return F.when(text != "", text)


def adr_drivers(listings: DataFrame) -> DataFrame:
    """Share of the price's variance between the groups of each attribute, per market.

    ``listings`` has one row per priced listing: ``city``, ``price``,
    ``number_of_bedrooms``, ``listing_type``, ``suburb_norm`` and
    ``is_superhost``. Groups are reduced to size, mean and variance, which
    merge without loss, so prices much larger than their spread do no harm.
    The adjusted share allows for the number of groups.
    """
    rooms, kind = F.col("number_of_bedrooms").cast("string"), _plain(F.col("listing_type"))
    values = {
        "bedrooms": rooms, "listing_type": kind, "profile": F.when(rooms.isNotNull() & kind.isNotNull(), F.concat_ws(" ", rooms, kind)),
        "suburb": F.col("suburb_norm"), "superhost": F.col("is_superhost").cast("string"),
    }
    long = listings.select("city", "price", F.explode(F.array(*[F.struct(F.lit(n).alias("attribute"), v.alias("value")) for n, v in values.items()])).alias("a"))
    groups = (
        long.select("city", "price", "a.*").where(F.col("value").isNotNull()).groupBy("city", "attribute", "value")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("price").alias("mean"), F.var_pop("price").alias("spread"), F.min("price").alias("low"), F.max("price").alias("high"))
    )
    all_groups = Window.partitionBy("city", "attribute")
    apart = groups.withColumn("off", F.col("mean") - F.sum(F.col("n") * F.col("mean")).over(all_groups) / F.sum("n").over(all_groups))
    sums = apart.groupBy("city", "attribute").agg(
        F.sum("n").alias("n_listings"), F.count(F.lit(1)).alias("n_groups"), F.sum(F.col("n") * F.col("off") * F.col("off")).alias("between"),
        F.sum(F.col("n") * F.col("spread")).alias("within"), (F.min("low") < F.max("high")).alias("varied"),
    )
    share = F.when(F.col("varied"), F.col("between") / (F.col("between") + F.col("within")))
    left = F.col("n_listings") - F.col("n_groups")
    adjusted = F.when(left > 0, 1 - (1 - share) * (F.col("n_listings") - 1) / left)
    return sums.select("city", "attribute", "n_listings", "n_groups", F.round(share, 6).alias("explained_share"), F.round(adjusted, 6).alias("adjusted_share"))


def text_list(text: Column) -> Column:
    """The texts of a JSON list; null if the text is anything else, a list cut short included."""
    return F.when(text.rlike(TEXT_LIST), F.from_json(text, "array<string>"))


def amenity_premium(listings: DataFrame, minimum: int = 10) -> DataFrame:
    """How much more listings with an amenity charge than like listings without it.

    ``listings`` has one row per priced listing with ``city``,
    ``suburb_norm``, ``number_of_bedrooms``, ``price`` and ``amenities`` (JSON
    text). A price counts relative to the mean of its cell: the listings of
    the same suburb and bedrooms. Cells of one listing say nothing.
    """
    listed = listings.select(*CELL, "price", text_list(F.col("amenities")).alias("amenities")).where(F.col("amenities").isNotNull())
    cells = listed.groupBy(*CELL).agg(F.avg("price").alias("_mean"), F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    cells = cells.select(*[F.col(c).alias(f"_{c}") for c in CELL], "_mean")
    alike = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in CELL]
    indexed = listed.join(cells, alike).select("city", "amenities", (F.col("price") / F.col("_mean")).alias("_index"))
    names = F.array_distinct(F.array_compact(F.transform("amenities", _plain)))
    market = indexed.groupBy("city").agg(F.count(F.lit(1)).alias("_all"), F.sum("_index").alias("_total"))
    having = indexed.select("city", "_index", F.explode(names).alias("amenity")).groupBy("city", "amenity").agg(
        F.count(F.lit(1)).alias("n_with"), F.sum("_index").alias("_with")
    )
    without = F.col("_all") - F.col("n_with")
    out = having.join(market, "city").select(
        "city", "amenity", "n_with", without.alias("n_without"), (F.col("_with") / F.col("n_with")).alias("index_with"),
        F.when(without > 0, (F.col("_total") - F.col("_with")) / without).alias("index_without"),
    )
    return out.select(
        "*", F.round(100 * (F.col("index_with") / F.col("index_without") - 1), 4).alias("premium_pct"),
        (F.least("n_with", "n_without") >= minimum).alias("reliable"),
    )
