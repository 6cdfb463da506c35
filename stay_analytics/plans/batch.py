"""End-to-end batch jobs that write files: silver, gold, answers, exports.

Each job writes under ``out_dir`` (by default a new folder under the
cluster's shared checkpoint folder) and returns what it wrote, read back.
Writes overwrite, so a rerun yields identical contents.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stay_analytics.config import DEFAULT_AS_OF, DEFAULT_ASSUMPTIONS, DEFAULT_WAVE_DAY, Assumptions
from stay_analytics.functions.dates import utc_day
from stay_analytics.operators import clean, market, metrics
from stay_analytics.plans import markets
from stay_analytics.plans.markets import MarketInputs
from stay_analytics.plans.reports import ModelInputs, WaveInputs
from stay_analytics.session import materialize, run_folder
from stay_analytics.sources import sinks
from stay_analytics.sources.csv_landing import stage_landing_csv
from stay_analytics.sources.gold import read_gold, write_gold
from stay_analytics.sources.tables import Sources, of_cities

SUMMARY_SCHEMA = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("level", T.StringType()),
    T.StructField("suburb_norm", T.StringType()),
    T.StructField("bedrooms", T.IntegerType()),
    T.StructField("n_listings", T.LongType()),
    T.StructField("adr_mean", T.DoubleType()),
    T.StructField("adr_median", T.DoubleType()),
    T.StructField("occupancy_est", T.DoubleType()),
    T.StructField("revpar_est", T.DoubleType()),
])

ROI_STRUCT = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("revenue_brl", T.DoubleType()),
    T.StructField("opex_brl", T.DoubleType()),
    T.StructField("noi_brl", T.DoubleType()),
    T.StructField("investment_brl", T.DoubleType()),
    T.StructField("roi_pct", T.DoubleType()),
])

# JSON object keys are text, so the bedroom map is read back with string keys
# and converted.
ANSWER_FILE_SCHEMA = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("best_revenue_suburb", T.StringType()),
    T.StructField("build_suburb", T.StringType()),
    T.StructField("build_suburb_equals_best_revenue_suburb", T.BooleanType()),
    T.StructField("base_occupancy_assumption", T.DoubleType()),
    T.StructField("bedroom_mix_scenarios_2027_roi_pct", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("chosen_mix", T.StringType()),
    T.StructField("adr_by_bedrooms_brl", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("roi_projection", T.ArrayType(ROI_STRUCT)),
    T.StructField("roi_by_candidate_suburb_2027_pct", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("market", T.StringType()),
])


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir.rstrip("/") if out_dir else run_folder(spark, name)


def silver_prices(prices: DataFrame) -> DataFrame:
    """Distinct price rows with their UTC capture day as ``wave_date``."""
    return prices.distinct().withColumn("wave_date", utc_day(F.col("aquisition_date")))


def write_silver(spark: SparkSession, src: Sources, out: str, cities: Sequence[str] | None = None) -> dict[str, str]:
    """Write the five silver tables; prices partitioned by city and capture day.

    With ``cities``, prices, details and adverts are those of these markets.
    """
    paths = {name: f"{out}/silver/{name}" for name in ("prices", "location", "host", "details", "ads")}
    sinks.write_table(silver_prices(of_cities(src.prices(), cities)), paths["prices"], ["city", "wave_date"])
    sinks.write_table(clean.latest_location(src.locations()), paths["location"])
    sinks.write_table(clean.latest_host(src.raw("host_snapshots")), paths["host"])
    sinks.write_table(of_cities(src.details(), cities), paths["details"])
    sinks.write_table(of_cities(src.ads(), cities), paths["ads"])
    return paths


SILVER_PRICE_COLUMNS = [
    "airbnb_listing_id", "city", "aquisition_date", "wave_date", "stay_date", "price", "ingested_at", "source_file",
]


def write_silver_tables(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Persist typed, cleaned silver tables; return the silver prices read back."""
    out = _out(spark, out_dir, "silver")
    paths = write_silver(spark, Sources(spark, source_dir), out)
    return spark.read.parquet(paths["prices"]).select(*SILVER_PRICE_COLUMNS)


def answers_from_files(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.schema(ANSWER_FILE_SCHEMA).json(path)
    return df.select(
        "city", "best_revenue_suburb", "build_suburb", "build_suburb_equals_best_revenue_suburb",
        "base_occupancy_assumption", "bedroom_mix_scenarios_2027_roi_pct", "chosen_mix",
        F.transform_keys("adr_by_bedrooms_brl", lambda k, v: k.cast("int")).alias("adr_by_bedrooms_brl"),
        "roi_projection", "roi_by_candidate_suburb_2027_pct",
    )


def investment_answers(spark: SparkSession, source_dir: str, wave_day=DEFAULT_WAVE_DAY,
                       out_dir: str | None = None) -> DataFrame:
    """Write the investment model's answer document of each market; return them read back."""
    out = _out(spark, out_dir, "answers")
    sinks.write_json_per_market(ModelInputs(spark, source_dir, wave_day).answers(), out)
    return answers_from_files(spark, out)


def batch_investment_run(spark: SparkSession, source_dir: str, wave_day=DEFAULT_WAVE_DAY,
                         assumptions: Assumptions = DEFAULT_ASSUMPTIONS, out_dir: str | None = None,
                         cities: Sequence[str] | None = None) -> DataFrame:
    """The whole batch job: raw tables to silver, gold and per-market answers, of all markets or of ``cities``.

    Writes silver tables, overwrites the gold tables revenue_by_suburb,
    revenue_by_bedrooms_type and cost_by_suburb_bedrooms, and writes one
    UTF-8 JSON answer document per market; returns the answers read back.
    Markets without a reliable suburb simply have no answer.
    """
    out = _out(spark, out_dir, "batch")
    src = Sources(spark, source_dir)
    write_silver(spark, src, out, cities)
    m = ModelInputs(spark, source_dir, wave_day, assumptions, cities)
    for name, df in (
        ("revenue_by_suburb", m.by_suburb()),
        ("revenue_by_bedrooms_type", m.by_type()),
        ("cost_by_suburb_bedrooms", m.cost_cells()),
    ):
        sinks.write_table(df, f"{out}/gold/{name}")
    sinks.write_json_per_market(m.answers(), f"{out}/answers")
    return answers_from_files(spark, f"{out}/answers")


RAW_TABLES = ["calendar_prices", "listing_details", "location_snapshots", "host_snapshots", "property_ads"]


def csv_investment_run(spark: SparkSession, landing_dir: str, wave_day=DEFAULT_WAVE_DAY, cities: Sequence[str] | None = None,
                       assumptions: Assumptions = DEFAULT_ASSUMPTIONS, out_dir: str | None = None) -> DataFrame:
    """The whole batch job from raw CSV files, one folder per table under ``landing_dir``.

    Every file is parsed and checked once, into a work folder. Only if all fit
    their tables does ``batch_investment_run`` write to ``out_dir``; otherwise
    a ``LandingError`` names each table and column at fault.
    """
    staged = run_folder(spark, "csv-landing")
    stage_landing_csv(spark, landing_dir, RAW_TABLES, staged)
    return batch_investment_run(spark, staged, wave_day, assumptions, out_dir, cities)


def overwrite_market_weeks(spark: SparkSession, source_dir: str, slices: DataFrame | None = None,
                           out_dir: str | None = None) -> DataFrame:
    """Replace slices (city, week_start) of the weekly gold table.

    ``slices`` holds the pairs to reprocess; the files of all others stay as
    they are. Without it the whole table is written, and then each market's
    latest week again: the result read back equals a single full write.
    """
    out = _out(spark, out_dir, "gold")
    path = f"{out}/market_metrics"
    inputs = MarketInputs(spark, source_dir)
    if slices is None:
        write_gold(inputs.gold(), path)
        slices = materialize(read_gold(spark, path).groupBy("city").agg(F.max("week_start").alias("week_start")))
    write_gold(materialize(inputs.gold(weeks=slices)), path, slices)
    return read_gold(spark, path)


def export_market_files(spark: SparkSession, source_dir: str, fmt: str = "csv", as_of=DEFAULT_AS_OF,
                        days: int = 28, out_dir: str | None = None) -> DataFrame:
    """Export each market's summary as CSV or JSON, one folder per market."""
    out = _out(spark, out_dir, "export")
    summary = markets.market_summary(spark, source_dir, as_of, days)
    sinks.write_files_per_market(summary, f"{out}/{fmt}", fmt)
    return sinks.read_files_per_market(spark, f"{out}/{fmt}", fmt, SUMMARY_SCHEMA)


def with_lineage(spark: SparkSession, source_dir: str, run_time: dt.datetime | None = None) -> DataFrame:
    """Weekly gold with the files, wave and method behind each estimate."""
    t = run_time or dt.datetime.now(dt.timezone.utc)
    gold = MarketInputs(spark, source_dir, t).gold(with_files=True)
    return gold.select(
        *market.GOLD_KEY, "adr_median", "source_wave_date", "source_files",
        F.lit("reviews_30d").alias("occupancy_method"), "updated_at",
    )


def write_report_book(spark: SparkSession, source_dir: str, wave_day=DEFAULT_WAVE_DAY, out_dir: str | None = None,
                      cities: Sequence[str] | None = None) -> DataFrame:
    """Write all market reports in their reporting order; returns their lines read back.

    ``<out_dir>/<report>/market=<city>`` holds CSV files with all columns and
    the position; read by name, they keep the order. A rerun overwrites them.
    """
    out = _out(spark, out_dir, "reports")
    w = WaveInputs(spark, source_dir, wave_day, cities)
    tables = {
        "revenue_by_suburb": w.by_suburb(), "revenue_by_bedrooms_type": w.by_type(), "revenue_by_suburb_bedrooms": w.by_suburb_bedrooms(),
        "demand_by_suburb": w.demand(), "adr_correlations_by_suburb": metrics.adr_correlations_by_suburb(w.wave(), w.details(), w.location()),
        "cost_by_suburb_bedrooms": w.cost_cells(), "condo_fee_by_suburb": w.condo_fees(),
    }
    lines = []
    for name, table in tables.items():
        report = metrics.with_position(table, metrics.REPORTS[name])
        sinks.write_in_order(report, f"{out}/{name}", "position")
        lines.append(metrics.report_lines(name, sinks.read_files_per_market(spark, f"{out}/{name}", "csv", report.schema)))
    return sinks.union_all(lines)
