"""Named data-quality jobs over a folder of landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stay_analytics.config import DEFAULT_AS_OF, DEFAULT_WAVE_DAY
from stay_analytics.operators import clean, quality, studies, waves
from stay_analytics.plans.markets import MarketInputs
from stay_analytics.plans.reports import WaveInputs
from stay_analytics.sources.tables import Sources

CHECKED_TABLES = ["listing_details", "host_snapshots", "location_snapshots", "calendar_prices", "property_ads"]


def schema_contract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw tables against their declared column types."""
    root = source_dir.rstrip("/")
    raw = {t: spark.read.parquet(f"{root}/{t}.parquet") for t in CHECKED_TABLES}
    return quality.schema_contract(raw)


def price_coverage(spark: SparkSession, source_dir: str, wave_day=DEFAULT_WAVE_DAY) -> DataFrame:
    """Share of known listings priced in the wave, with alerts."""
    src = Sources(spark, source_dir)
    return quality.price_coverage(src.details(), waves.reference_wave_prices(src.prices(), wave_day))


def fanout_audit(spark: SparkSession, source_dir: str, wave_day=DEFAULT_WAVE_DAY) -> DataFrame:
    """Duplicate join keys and the row inflation of three joins."""
    src = Sources(spark, source_dir)
    details = src.details()
    wave = waves.reference_wave_prices(src.prices(), wave_day)
    location = clean.latest_location(src.locations())
    aliases = src.aliases().select("city", F.col("alias").alias("suburb_norm"))
    return (
        quality.fanout("wave_details", wave.select("airbnb_listing_id"), details.select("airbnb_listing_id"),
                       ["airbnb_listing_id"])
        .unionByName(quality.fanout("details_hosts", details.select("owner_id"),
                                    src.raw("host_snapshots").select("owner_id"), ["owner_id"]))
        .unionByName(quality.fanout("location_aliases", location.select("city", "suburb_norm"), aliases,
                                    ["city", "suburb_norm"]))
    )


def gold_sanity(spark: SparkSession, source_dir: str, cities=None, gold_dir: str | None = None) -> DataFrame:
    """Violations in the weekly gold table per market; of the table in ``gold_dir``, if given."""
    m = MarketInputs(spark, source_dir, cities=cities, gold_dir=gold_dir)
    return quality.gold_sanity(m.gold_table(), m.src.market_suburbs())


def reconcile_adr(spark: SparkSession, source_dir: str, wave_day=DEFAULT_WAVE_DAY, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Wave-report ADR against the reviewed system price per suburb."""
    w = WaveInputs(spark, source_dir, wave_day)
    m = MarketInputs(spark, source_dir)
    return quality.reconcile_adr(w.by_suburb(), studies.system_price(m.prices(), m.location_canon(), as_of))


def freshness(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, cities=None, gold_dir: str | None = None) -> DataFrame:
    """Latest wave per market in the weekly gold (that in ``gold_dir``, if given) and whether it is fresh."""
    return quality.freshness(MarketInputs(spark, source_dir, cities=cities, gold_dir=gold_dir).gold_table(), as_of)
