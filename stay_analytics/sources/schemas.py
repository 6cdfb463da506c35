"""Declared schemas of the raw landing tables.

Types are applied by column name, never by position. Raw text columns that
need parsing (``is_superhost``, ``bedrooms``) are declared as strings here;
the loaders parse them.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CALENDAR_PRICES = _schema(
    ("airbnb_listing_id", T.LongType()),
    ("city", T.StringType()),
    ("aquisition_date", T.TimestampType()),
    ("stay_date", T.DateType()),
    ("price", T.DoubleType()),
    ("ingested_at", T.TimestampType()),
    ("source_file", T.StringType()),
)

LISTING_DETAILS = _schema(
    ("airbnb_listing_id", T.LongType()),
    ("city", T.StringType()),
    ("owner_id", T.LongType()),
    ("listing_type", T.StringType()),
    ("number_of_bedrooms", T.LongType()),
    ("max_guests", T.IntegerType()),
    ("number_of_reviews", T.LongType()),
    ("star_rating", T.DoubleType()),
    ("cleaning_fee", T.DoubleType()),
    ("title", T.StringType()),
    ("description", T.StringType()),
    ("amenities", T.StringType()),
    ("scraped_at", T.TimestampType()),
)

HOST_SNAPSHOTS = _schema(
    ("owner_id", T.LongType()),
    ("is_superhost", T.StringType()),
    ("host_snapshot_date", T.TimestampType()),
    ("listings_count", T.IntegerType()),
    ("ingested_at", T.TimestampType()),
)

LOCATION_SNAPSHOTS = _schema(
    ("airbnb_listing_id", T.LongType()),
    ("city", T.StringType()),
    ("suburb", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("aquisition_date", T.TimestampType()),
    ("ingested_at", T.TimestampType()),
)

PROPERTY_ADS = _schema(
    ("listing_id", T.LongType()),
    ("city", T.StringType()),
    ("suburb", T.StringType()),
    ("business_types", T.StringType()),
    ("unit_types", T.StringType()),
    ("bedrooms", T.StringType()),
    ("usable_area", T.DoubleType()),
    ("sale_price", T.DoubleType()),
    ("monthly_condo_fee", T.DoubleType()),
    ("rental_price", T.DoubleType()),
    ("published_at", T.TimestampType()),
    ("description", T.StringType()),
)

REVIEW_SNAPSHOTS = _schema(
    ("airbnb_listing_id", T.LongType()),
    ("snapshot_date", T.DateType()),
    ("number_of_reviews", T.LongType()),
)

MANAGED_LISTINGS = _schema(
    ("airbnb_listing_id", T.LongType()),
    ("city", T.StringType()),
    ("contract_start", T.DateType()),
    ("contract_end", T.DateType()),
    ("management_fee_pct", T.DoubleType()),
)

SUBURB_ALIASES = _schema(
    ("city", T.StringType()),
    ("alias", T.StringType()),
    ("canonical", T.StringType()),
)

MARKET_SUBURBS = _schema(
    ("city", T.StringType()),
    ("suburb_norm", T.StringType()),
    ("display_name", T.StringType()),
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "calendar_prices": CALENDAR_PRICES,
    "listing_details": LISTING_DETAILS,
    "host_snapshots": HOST_SNAPSHOTS,
    "location_snapshots": LOCATION_SNAPSHOTS,
    "property_ads": PROPERTY_ADS,
    "review_snapshots": REVIEW_SNAPSHOTS,
    "managed_listings": MANAGED_LISTINGS,
    "suburb_aliases": SUBURB_ALIASES,
    "market_suburbs": MARKET_SUBURBS,
}

# The declared contract the schema check holds raw tables to: the typed view
# of each landing table, with its parsed text columns at their target types.
CONTRACT_TYPES: dict[str, list[tuple[str, str]]] = {
    name: [
        (f.name, f.dataType.simpleString())
        for f in RAW_SCHEMAS[name].fields
    ]
    for name in ("listing_details", "host_snapshots", "location_snapshots", "calendar_prices", "property_ads")
}
CONTRACT_TYPES["host_snapshots"] = [
    (n, "boolean" if n == "is_superhost" else t) for n, t in CONTRACT_TYPES["host_snapshots"]
]
CONTRACT_TYPES["property_ads"] = [
    (n, "bigint" if n == "bedrooms" else t) for n, t in CONTRACT_TYPES["property_ads"]
]
