"""The weekly product run: checked gold, then the serving table of each market's latest week.

Gold is replaced slice by slice for the markets that pass the sanity checks.
The serving table is built from stored gold alone and replaced as a whole:
the new one is written beside the old one, and readers go over to it once it
is complete.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stay_analytics.config import DEFAULT_AS_OF
from stay_analytics.operators import market, quality
from stay_analytics.plans.markets import MarketInputs
from stay_analytics.session import materialize, run_folder
from stay_analytics.sources import sinks
from stay_analytics.sources.gold import SLICE, read_gold, write_gold
from stay_analytics.sources.tables import of_cities
from stay_analytics.sources.versions import read_latest_version

SERVING_SCHEMA = T.StructType([
    *[f for f in market.GOLD_SCHEMA.fields if f.name != "updated_at"],
    T.StructField("occupancy_method", T.StringType()),
    T.StructField("adr_rank", T.IntegerType()),
    T.StructField("revpar_rank", T.IntegerType()),
    T.StructField("yoy_pct", T.DoubleType()),
    T.StructField("yoy_status", T.StringType()),
    T.StructField("age_days", T.IntegerType()),
    T.StructField("fresh", T.BooleanType()),
    T.StructField("updated_at", T.TimestampType()),
])


def serving_rows(gold: DataFrame, as_of: str | dt.date, run_time: dt.datetime) -> DataFrame:
    """Each market's latest week of gold with ranks, yearly change and age."""
    latest = gold.groupBy("city").agg(F.max("week_start").alias("week_start"))
    week = gold.join(latest, SLICE)
    rank = lambda measure, name: market.rank_cuts(week, measure).select(*market.GOLD_KEY, F.col("rank").alias(name))
    yearly = market.adr_growth_yoy(gold).join(latest, SLICE).select(*market.GOLD_KEY, "yoy_pct", F.col("status").alias("yoy_status"))
    return (
        week.join(rank("adr_median", "adr_rank"), market.GOLD_KEY)
        .join(rank("revpar_est", "revpar_rank"), market.GOLD_KEY)
        .join(yearly, market.GOLD_KEY)
        .join(quality.freshness(gold, as_of).select("city", "age_days", "fresh"), "city")
        .withColumn("occupancy_method", F.lit("reviews_30d"))
        .withColumn("updated_at", F.lit(run_time))
        .select(*[F.col(f.name).cast(f.dataType) for f in SERVING_SCHEMA])
    )


def publish_gold(gold: DataFrame, market_suburbs: DataFrame, path: str, findings_dir: str) -> DataFrame:
    """Replace the stored gold of every market in ``gold`` that passes the sanity checks.

    All findings are written to ``findings_dir``. A market that fails keeps
    its stored weeks. Returns the cities that passed.
    """
    spark = gold.sparkSession
    quality.gold_sanity(gold, market_suburbs).write.parquet(findings_dir)
    passed = spark.read.parquet(findings_dir).where("passed").select("city")
    good = gold.join(passed, "city", "left_semi")
    # Weeks that the stored table has and the new one lacks are emptied.
    stored = [read_gold(spark, path)] if sinks.exists(spark, path) else []
    slices = materialize(sinks.union_all([good, *stored]).join(passed, "city", "left_semi").select(*SLICE).distinct())
    write_gold(good, path, slices)
    return passed


def weekly_market_release(spark: SparkSession, source_dir: str, cities: Sequence[str] | None = None, as_of=DEFAULT_AS_OF,
                          run_time: dt.datetime | None = None, out_dir: str | None = None) -> DataFrame:
    """Release the weekly figures of all markets or of ``cities``; returns their serving rows read back.

    Under ``out_dir`` lie ``market_metrics`` (gold by city and week),
    ``serving`` (see ``read_serving``), and per run ``findings`` and
    ``exports`` (the serving rows of each market as CSV and JSON). A market
    whose new gold fails the sanity checks keeps its former gold and serving
    rows; its row in ``findings`` tells why. Markets not asked for stay as
    they are.
    """
    run_time = run_time or dt.datetime.now(dt.timezone.utc)
    out = out_dir.rstrip("/") if out_dir else run_folder(spark, "market-release")
    release = f"v={time.time_ns() // 1000}"
    inputs = MarketInputs(spark, source_dir, run_time, cities)
    gold_dir = f"{out}/market_metrics"
    passed = publish_gold(materialize(inputs.gold()), inputs.src.market_suburbs(), gold_dir, f"{out}/findings/{release}")

    released = serving_rows(read_gold(spark, gold_dir).join(F.broadcast(passed), "city", "left_semi"), as_of, run_time)
    former = read_serving(spark, out).join(passed, "city", "left_anti")
    released.unionByName(former).write.parquet(f"{out}/serving/{release}")
    serving = of_cities(read_serving(spark, out), cities)
    for fmt in ("csv", "json"):
        sinks.write_files_per_market(serving, f"{out}/exports/{release}/{fmt}", fmt)
    return serving


def read_serving(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest complete serving table, or none yet; a release under way doesn't disturb it."""
    return read_latest_version(spark, f"{out_dir.rstrip('/')}/serving", SERVING_SCHEMA)


def held_back(spark: SparkSession, out_dir: str) -> DataFrame:
    """Markets that some release left as they were, with its findings; ``v`` tells the releases apart."""
    return spark.read.parquet(f"{out_dir.rstrip('/')}/findings").where("NOT passed")
