"""The weekly release: ranks and yearly change by hand, held-back markets, readers during a run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stay_analytics.plans import release
from stay_analytics.sources.gold import read_gold
from tests.test_weekly_gold import MONDAY, _gold

RUN = dt.datetime(2025, 1, 21, 8, tzinfo=dt.timezone.utc)
BEFORE = MONDAY - dt.timedelta(364)


def test_serving_rows_by_hand(spark):
    rows = [
        ("a", "x", BEFORE, 80.0, 40), ("a", "x", MONDAY, 100.0, 40), ("a", "y", MONDAY, 100.0, 30), ("a", "z", MONDAY, 90.0, 31),
        ("a", "few", MONDAY, 500.0, 29), ("b", "x", BEFORE + dt.timedelta(7), 50.0, 50), ("b", "x", MONDAY, 60.0, 50),
    ]
    gold = _gold(spark, rows).withColumns({
        "low_sample": F.col("n_listings") < 30, "source_wave_date": F.date_add("week_start", 1), "revpar_est": (F.col("n_listings") * 1.0).cast("decimal(10,2)"),
    })
    got = {(r.city, r.suburb_norm): (r.adr_rank, r.revpar_rank, r.yoy_pct, r.yoy_status, r.age_days, r.fresh) for r in release.serving_rows(gold, "2025-01-14", RUN).collect()}
    assert got == {
        ("a", "x"): (1, 1, 25.0, "ok", 7, True), ("a", "y"): (1, 3, None, "no_prior_cut", 7, True), ("a", "z"): (3, 2, None, "no_prior_cut", 7, True),
        ("a", "few"): (None, None, None, "no_prior_cut", 7, True), ("b", "x"): (1, 1, None, "insufficient_data", 7, True),
    }


def test_failing_market_keeps_its_gold(spark, tmp_path):
    known = spark.createDataFrame([("a", "x")], "city string, suburb_norm string")
    path, later = f"{tmp_path}/gold", MONDAY + dt.timedelta(7)
    publish = lambda n, rows: {r.city for r in release.publish_gold(_gold(spark, rows), known, path, f"{tmp_path}/findings/v={n}").collect()}
    stored = lambda: {(r.city, r.week_start): float(r.adr_median) for r in read_gold(spark, path).collect()}
    assert publish(1, [("a", "x", MONDAY, 100.0, 3), ("b", "x", MONDAY, 100.0, 3), ("c", "x", MONDAY, 70.0, 3)]) == {"a", "b", "c"}
    # b has an impossible price now; a has lost its first week; c is not part of the run.
    assert publish(2, [("a", "x", later, 110.0, 3), ("b", "x", MONDAY, 9.0, 3), ("b", "x", later, 90.0, 3)]) == {"a"}
    assert stored() == {("a", later): 110.0, ("b", MONDAY): 100.0, ("c", MONDAY): 70.0}
    assert [(r.city, r.n_adr_out_of_range, r.v) for r in release.held_back(spark, str(tmp_path)).collect()] == [("b", 1, 2)]


def test_release_of_one_market_and_readers(spark, sf001, tmp_path):
    rows = lambda df: {tuple(r) for r in df.drop("updated_at").collect()}
    all_markets = release.weekly_market_release(spark, sf001, run_time=RUN, out_dir=str(tmp_path))
    first = rows(all_markets)
    assert len(first) > 5 and len({r[:3] for r in first}) == len(first)
    city = min(r[0] for r in first)
    reader = release.read_serving(spark, str(tmp_path))
    (tmp_path / "serving" / "v=99999999999999999").mkdir()  # a release under way, not complete
    later = RUN + dt.timedelta(1)
    one = release.weekly_market_release(spark, sf001, cities=[city], run_time=later, out_dir=str(tmp_path))
    assert rows(one) == {r for r in first if r[0] == city}
    now = release.read_serving(spark, str(tmp_path))
    assert rows(now) == rows(reader) == first
    assert {r.city for r in now.where(F.col("updated_at") == F.lit(later)).collect()} == {city}
    assert {r.updated_at for r in reader.select("updated_at").distinct().collect()} == {RUN.replace(tzinfo=None)}
    assert len(list(tmp_path.glob(f"exports/*/csv/market={city}/*.csv"))) >= 2
