"""Silver-layer operators: latest snapshots, suburb keys, aliases, buckets.

All are DataFrame -> DataFrame. Snapshot de-duplication uses the
map-side-combined top-1 aggregate of ``functions.ordering``, so a listing
or owner with very many snapshots never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stay_analytics.functions.ordering import latest_per_key
from stay_analytics.functions.text import normalise_suburb, parse_superhost


def with_suburb_norm(df: DataFrame, source: str = "suburb", target: str = "suburb_norm") -> DataFrame:
    return df.withColumn(target, normalise_suburb(F.col(source)))


# Latest location snapshot: greatest capture time (null counts as greatest),
# then latest landing, then the smallest suburb.
LOCATION_ORDER = [
    ("aquisition_date", "desc_nulls_first"),
    ("ingested_at", "desc_nulls_last"),
    ("suburb", "asc_nulls_last"),
]


def latest_location(locations: DataFrame) -> DataFrame:
    """Each listing's most recent location snapshot, with ``suburb_norm``.

    Greatest ``aquisition_date`` wins, a null date counting as the greatest;
    ties go to the greatest ``ingested_at``, then the smallest suburb (nulls
    last). The whole row is taken; nothing is filled from older rows.
    """
    latest = latest_per_key(locations, ["airbnb_listing_id"], LOCATION_ORDER)
    return with_suburb_norm(latest).select(
        "airbnb_listing_id", "city", "suburb", "suburb_norm", "latitude", "longitude",
        "aquisition_date", "ingested_at",
    )


def latest_suburb(locations: DataFrame) -> DataFrame:
    """Each listing's city and suburb from its most recent location snapshot.

    The same winner as ``latest_location`` for these columns, but only the
    listing, city, suburb and ordering columns are carried through the
    aggregate, so the scan of the snapshots reads nothing else (coordinates
    are never needed by the metrics).
    """
    narrow = locations.select("airbnb_listing_id", "city", "suburb", "aquisition_date", "ingested_at")
    latest = latest_per_key(narrow, ["airbnb_listing_id"], LOCATION_ORDER)
    return with_suburb_norm(latest).select("airbnb_listing_id", "city", "suburb", "suburb_norm")


def latest_host_raw(hosts_raw: DataFrame) -> DataFrame:
    """Each owner's most recent snapshot, ``is_superhost`` still raw text."""
    return latest_per_key(
        hosts_raw,
        ["owner_id"],
        [
            ("host_snapshot_date", "desc_nulls_first"),
            ("ingested_at", "desc_nulls_last"),
            ("listings_count", "desc_nulls_last"),
            ("is_superhost", "asc_nulls_last"),
        ],
    )


def latest_host(hosts_raw: DataFrame) -> DataFrame:
    """Each owner's most recent host snapshot with the parsed superhost flag.

    Takes the raw table (flag as text) because the tie-break orders by the
    raw text before it is parsed.
    """
    return latest_host_raw(hosts_raw).withColumn("is_superhost", parse_superhost(F.col("is_superhost")))


# Columns of a details scrape kept by the silver table (free text such as
# the description and amenities is left out, so it is never shuffled).
DETAILS_COLUMNS = [
    "airbnb_listing_id", "city", "owner_id", "listing_type", "number_of_bedrooms",
    "number_of_reviews", "star_rating", "cleaning_fee", "scraped_at", "title",
]

# Latest scrape: greatest scrape time (null counts as greatest), then most
# reviews, then the smallest title.
DETAILS_ORDER = [
    ("scraped_at", "desc_nulls_first"),
    ("number_of_reviews", "desc_nulls_last"),
    ("title", "asc_nulls_last"),
]


def latest_details(details: DataFrame) -> DataFrame:
    """The latest details scrape per listing, without free-text columns."""
    return latest_per_key(details.select(*DETAILS_COLUMNS), ["airbnb_listing_id"], DETAILS_ORDER)


def latest_listing_details(details: DataFrame) -> DataFrame:
    """One details row per listing: the latest scrape, with its review delta.

    Latest is the greatest ``scraped_at``, then the greatest
    ``number_of_reviews`` (nulls last), then the smallest title. The delta is
    this row's reviews minus those of the earliest scrape (earliest
    ``scraped_at``, then fewest reviews).
    """
    earliest = latest_per_key(
        details.select("airbnb_listing_id", "scraped_at", "number_of_reviews"),
        ["airbnb_listing_id"],
        [("scraped_at", "asc_nulls_last"), ("number_of_reviews", "asc_nulls_last")],
    ).select("airbnb_listing_id", F.col("number_of_reviews").alias("_first_reviews"))
    return latest_details(details).join(earliest, "airbnb_listing_id").select(
        *DETAILS_COLUMNS[:-1],
        (F.col("number_of_reviews") - F.col("_first_reviews")).alias("number_of_reviews_delta"),
    )


def bedroom_bucket(col):
    """0, 1, 2 and 3 as themselves, 4 or more as 4; null stays null."""
    return F.when(col >= 4, F.lit(4)).otherwise(col).cast("int")


def listing_bedroom_buckets(details: DataFrame) -> DataFrame:
    return details.select(
        "airbnb_listing_id", "city", "number_of_bedrooms",
        bedroom_bucket(F.col("number_of_bedrooms")).alias("bedrooms"),
    )


def _suburb_texts(locations: DataFrame, ads: DataFrame) -> DataFrame:
    """Distinct raw suburb texts per source and city, with row counts.

    Counting first means the normalisation below runs once per distinct
    text, not once per row.
    """
    loc = locations.groupBy("city", "suburb").agg(F.count(F.lit(1)).alias("n_rows")).withColumn(
        "source", F.lit("location")
    )
    ad = ads.groupBy("city", "suburb").agg(F.count(F.lit(1)).alias("n_rows")).withColumn(
        "source", F.lit("ads")
    )
    return loc.unionByName(ad)


def conform_suburbs(locations: DataFrame, ads: DataFrame) -> DataFrame:
    """Common normalised suburb key for every raw suburb text of both sources."""
    return with_suburb_norm(_suburb_texts(locations, ads)).select(
        "source", "city", "suburb", "suburb_norm", "n_rows"
    )


def alias_map(aliases: DataFrame) -> DataFrame:
    """The alias table without copies, keyed by (city, alias)."""
    return aliases.select("city", "alias", "canonical").dropDuplicates(["city", "alias"])


def apply_aliases(df: DataFrame, aliases: DataFrame, norm_col: str = "suburb_norm",
                  target: str = "suburb_canon", flag: str | None = None) -> DataFrame:
    """Map ``norm_col`` through the per-city alias table into ``target``.

    A name with no alias keeps its normalised form (null stays null); aliases
    apply only within their own city.
    """
    amap = alias_map(aliases).withColumnRenamed("city", "_a_city")
    joined = df.join(
        amap,
        (F.col("city") == F.col("_a_city")) & (F.col(norm_col) == F.col("alias")),
        "left",
    )
    out = joined.withColumn(target, F.coalesce(F.col("canonical"), F.col(norm_col)))
    if flag:
        out = out.withColumn(flag, F.col("canonical").isNotNull())
    return out.drop("_a_city", "alias", "canonical")


def apply_suburb_aliases(locations: DataFrame, ads: DataFrame, aliases: DataFrame) -> DataFrame:
    conformed = conform_suburbs(locations, ads)
    return apply_aliases(conformed, aliases, flag="aliased").select(
        "source", "city", "suburb", "suburb_norm", "suburb_canon", "aliased"
    )


def unknown_suburbs(locations: DataFrame, ads: DataFrame, aliases: DataFrame,
                    market_suburbs: DataFrame) -> DataFrame:
    """Canonical names missing from their market's list, with row counts."""
    conformed = apply_aliases(conform_suburbs(locations, ads), aliases)
    known = market_suburbs.select("city", F.col("suburb_norm").alias("suburb_canon")).distinct()
    return (
        conformed.where(F.col("suburb_canon").isNotNull())
        .join(known, ["city", "suburb_canon"], "left_anti")
        .groupBy("source", "city", "suburb_canon")
        .agg(F.sum("n_rows").alias("n_rows"))
    )


def canonical_location(locations: DataFrame, aliases: DataFrame) -> DataFrame:
    """Latest city and alias-mapped suburb (``suburb_norm``) per listing."""
    latest = latest_suburb(locations)
    return apply_aliases(latest, aliases, target="_canon").drop("suburb_norm").withColumnRenamed(
        "_canon", "suburb_norm"
    )
