"""The weekly gold on small tables: which day is the wave, what blocks a write, how slices are replaced."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from stay_analytics.operators import market
from stay_analytics.plans import batch
from stay_analytics.sources.gold import read_gold, write_gold

MONDAY = dt.date(2025, 1, 6)
PRICES = "airbnb_listing_id long, city string, aquisition_date timestamp, price double"


def _captured(day: int) -> dt.datetime:
    return dt.datetime(2025, 1, day, 12, tzinfo=dt.timezone.utc)


def _gold(spark, rows):
    """Gold rows from (city, suburb, week, median, listings); other values are fixed."""
    df = spark.createDataFrame(rows, "city string, suburb_norm string, week_start date, adr_median double, n_listings int")
    fixed = {f.name: F.lit(None) for f in market.GOLD_SCHEMA if f.name not in df.columns} | {"bedrooms": F.lit(1)}
    return df.withColumns(fixed).select(*[F.col(f.name).cast(f.dataType) for f in market.GOLD_SCHEMA])


def test_wave_is_the_latest_day_at_least_half_as_full_as_the_fullest(spark):
    rows = [(i, "half", _captured(6), 100.0) for i in range(4)] + [(i, "half", _captured(7), 200.0) for i in range(2)]
    rows += [(i, "less", _captured(6), 100.0) for i in range(5)] + [(i, "less", _captured(7), 200.0) for i in range(2)]
    # Rows without a price do not make a day full.
    rows += [(i, "less", _captured(7), None) for i in range(9)]
    got = market.weekly_wave_rows(spark.createDataFrame(rows, PRICES)).groupBy("city").agg(
        F.max("source_wave_date").alias("day"), F.count("*").alias("n"))
    assert {r.city: (r.day, r.n) for r in got.collect()} == {"half": (dt.date(2025, 1, 7), 2), "less": (MONDAY, 5)}


def test_slices_are_replaced_alone_and_emptied_ones_disappear(spark, tmp_path):
    path, later = str(tmp_path / "gold"), MONDAY + dt.timedelta(7)
    write_gold(_gold(spark, [("a", "x", MONDAY, 100.0, 3), ("a", "x", later, 110.0, 3), ("b", "y", MONDAY, 90.0, 2)]), path)
    other = {p: p.stat().st_mtime_ns for p in tmp_path.glob("gold/city=b/**/*.parquet")}
    named = spark.createDataFrame([("a", MONDAY), ("a", later)], "city string, week_start date")
    write_gold(_gold(spark, [("a", "x", later, 120.0, 4)]), path, named)
    got = {(r.city, r.week_start): float(r.adr_median) for r in read_gold(spark, path).collect()}
    assert got == {("a", later): 120.0, ("b", MONDAY): 90.0}
    assert other == {p: p.stat().st_mtime_ns for p in tmp_path.glob("gold/city=b/**/*.parquet")}


def test_answers_are_one_json_document_per_market(spark, sf001, tmp_path):
    out = tmp_path / "answers"
    rows = batch.investment_answers(spark, sf001, out_dir=str(out)).collect()
    written = {p.parent.name: [json.loads(x) for x in p.read_text("utf-8").splitlines()] for p in out.glob("market=*/*.json")}
    assert rows and {f"market={r.city}": [r.build_suburb] for r in rows} == {
        k: [d["build_suburb"] for d in docs] for k, docs in written.items()}
    assert all(r.roi_by_candidate_suburb_2027_pct[r.build_suburb] == max(r.roi_by_candidate_suburb_2027_pct.values()) for r in rows)
