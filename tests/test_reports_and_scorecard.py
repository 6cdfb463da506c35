"""Reports that keep their order in files, and markets side by side."""

from __future__ import annotations

import csv
import datetime as dt

from stay_analytics.operators import metrics
from stay_analytics.plans import batch, markets, reports
from stay_analytics.sources.sinks import read_files_per_market, write_in_order


def test_orders_with_ties_and_nulls(spark):
    rows = [("a", "y", 10, 5.0), ("a", "x", 10, 5.0), ("a", None, 10, 5.0), ("a", "z", 12, 5.0), ("a", "w", 99, None), ("b", "x", 1, 1.0)]
    table = spark.createDataFrame(rows, "city string, suburb string, n_listings_priced long, adr_brl double")
    got = {(r.city, r.position): r.suburb for r in metrics.with_position(table, metrics.REPORTS["revenue_by_suburb"]).collect()}
    assert got == {("a", 1): "z", ("a", 2): "x", ("a", 3): "y", ("a", 4): None, ("a", 5): "w", ("b", 1): "x"}


def test_files_in_name_order_hold_positions_in_order(spark, tmp_path):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.range(400).selectExpr("IF(id % 4 = 0, 'a', 'b') AS city", "CAST(id AS int) AS position", "' é, \"x\"' AS note").repartition(7)
        write_in_order(df, str(tmp_path), "position")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for city, n in (("a", 100), ("b", 300)):
        files = sorted((tmp_path / f"market={city}").glob("*.csv"))
        found = [int(r["position"]) for f in files for r in csv.DictReader(f.open(encoding="utf-8"), escapechar=None)]
        assert len(files) > 1 and found == sorted(found) and len(found) == n
    assert read_files_per_market(spark, str(tmp_path), "csv", df.schema).exceptAll(df).isEmpty()


def test_report_book_equals_its_queries(spark, sf001, tmp_path):
    lines = batch.write_report_book(spark, sf001, out_dir=str(tmp_path)).collect()
    ordered = {(r.city, r.position): (r.suburb, r.n_listings_priced, r.adr_brl) for r in reports.ordered_revenue_report(spark, sf001).collect()}
    assert {(r.city, r.position): (r.suburb, r.n, r.value) for r in lines if r.report == "revenue_by_suburb"} == ordered
    cells = sorted(((r.city, r.suburb is None, r.suburb, r.bedrooms is None, r.bedrooms, r.n_listings) for r in reports.cost_by_suburb_bedrooms(spark, sf001).collect()), key=str)
    assert sorted(((r.city, r.suburb is None, r.suburb, r.bedrooms is None, r.bedrooms, r.n) for r in lines if r.report == "cost_by_suburb_bedrooms"), key=str) == cells
    for name in metrics.REPORTS:
        for city in {r.city for r in lines}:
            positions = sorted(r.position for r in lines if (r.report, r.city) == (name, city))
            assert positions == list(range(1, len(positions) + 1))


def test_scorecard_rank_and_missing_parts(spark):
    table = lambda rows, schema: spark.createDataFrame(rows, schema)
    supply = table([("a", 600, True), ("b", 700, True), ("c", 10, False), ("d", 900, True), ("e", 800, True)], "city string, active_listings long, eligible boolean")
    summary = table([("a", 100.0, 0.5, 50.0)], "city string, adr_median double, occupancy_est double, revpar_est double")
    cost = table([("a", 9000.0)], "city string, median_cost_per_m2_brl double")
    waves = table([("a", dt.date(2025, 1, 20))], "city string, wave_date date")
    builds = table([("a", "x", "m", 12.0), ("b", "x", "m", 12.0), ("c", "x", "m", 50.0), ("e", "x", "m", 8.0)], "city string, suburb string, chosen_mix string, roi_2027_pct double")
    got = {r.city: r for r in markets.market.market_entry_scorecard(supply, summary, cost, waves, builds).collect()}
    assert {c: r.entry_rank for c, r in got.items()} == {"a": 1, "b": 1, "c": None, "d": None, "e": 3}
    assert got["d"].build_suburb is None and got["a"].median_cost_per_m2_brl == 9000.0


def test_scorecard_of_one_market_is_its_row(spark, sf001):
    rows = {r.city: r.asDict() | {"entry_rank": None} for r in markets.market_entry_scorecard(spark, sf001).collect()}
    best = {r.city: (r.suburb, r.roi_2027_pct) for r in reports.best_build_suburb(spark, sf001).collect()}
    # Markets whose latest wave is the default day have that day's answer.
    same_day = {c for c, r in rows.items() if r["wave_date"] == dt.date(2025, 1, 20)}
    assert same_day and all((rows[c]["build_suburb"], rows[c]["roi_2027_pct"]) == best.get(c, (None, None)) for c in same_day)
    city = max(c for c in rows if rows[c]["build_suburb"])
    assert [r.asDict() | {"entry_rank": None} for r in markets.market_entry_scorecard(spark, sf001, cities=[city]).collect()] == [rows[city]]
