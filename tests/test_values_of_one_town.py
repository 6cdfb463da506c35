"""Every job's values on one made-up town, worked out by hand.

Ten like houses in Centro ask 600 a night on 20 January, for the nights of the
21st and 22nd; house 2 has no price for the second. Flat 11 in Praia asks 100
for the 21st and 300 for 1 March. Listing 12 asks 1000, and nothing else is
known of it. A week earlier house 1 asked 500; that row landed twice.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from stay_analytics.plans import batch, checks, markets, reports
from stay_analytics.sources.schemas import RAW_SCHEMAS

near = pytest.approx
WAVE, BEFORE = dt.datetime(2025, 1, 20, 9), dt.datetime(2025, 1, 13, 9)
THIS_WEEK, LAST_WEEK = WAVE.date(), BEFORE.date()


def _price(listing, night, price, time=WAVE, file=None):
    return (listing, "a", time, night, price, time, file or f"f{listing % 2}.csv")


def _ad(i, business, rooms, area=None, sale=None, fee=None, rent=None):
    return (i, "a", "centro", business, "HOME", rooms, area, sale, fee, rent, WAVE, "text")


def _rows() -> dict[str, list[tuple]]:
    first, second = dt.date(2025, 1, 21), dt.date(2025, 1, 22)
    old = _price(1, first, 500.0, BEFORE, "old.csv")
    prices = [_price(i, n, None if (i, n) == (2, second) else 600.0) for i in range(1, 11) for n in (first, second)]
    location = [(i, "a", ["CENTRO", " Céntro"][i % 2], -27.0, -48.0, WAVE, WAVE) for i in range(1, 11)]
    return {
        "calendar_prices": prices + [_price(11, first, 100.0), _price(11, dt.date(2025, 3, 1), 300.0), _price(12, second, 1000.0), old, old],
        "listing_details": [(i, "a", i, "Casa", 2, 4, 20, 4.5, 50.0, "t", "d", "[]", WAVE) for i in range(1, 11)] + [(11, "a", 11, "Flat", 1, 2, 4, None, None, "t", "d", "[]", WAVE)],
        "host_snapshots": [(1, "True", WAVE, 1, WAVE), (2, "False", WAVE, 1, WAVE), (2, "False", BEFORE, 1, BEFORE), (99, " True ", WAVE, 1, WAVE)],
        "location_snapshots": location + [(11, "a", "Praia", -27.0, -48.0, WAVE, WAVE), (1, "a", None, -27.0, -48.0, BEFORE, BEFORE), location[1]],
        "property_ads": [_ad(i, "Venda", "2", 100.0, 1e6, 500.0) for i in range(5)] + [_ad(5, "Aluguel", "studio", rent=3000.0), _ad(6, "venda, ALUGUEL", None, rent=6000.0)],
        "review_snapshots": [(1, dt.date(2024, 12, 20), 8), (1, THIS_WEEK, 10), (2, dt.date(2024, 12, 20), 5), (2, THIS_WEEK, 5)],
        "managed_listings": [(1, "a", dt.date(2024, 1, 1), None, 0.2)],
        "suburb_aliases": [("a", "praia", "praia grande")],
        "market_suburbs": [("a", "centro", "Centro"), ("a", "praia grande", "Praia Grande")],
    }


@pytest.fixture(scope="module")
def town(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("town"))
    for name, rows in _rows().items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def found(df, keys: int) -> dict:
    """Rows by their first ``keys`` columns."""
    rows = [tuple(r) for r in df.collect()]
    assert len({r[:keys] for r in rows}) == len(rows)
    return {r[:keys] if keys > 1 else r[0]: r[keys:] for r in rows}


def test_locations_are_loaded_as_they_are(spark, town):
    by_text = lambda rows: sorted(map(tuple, rows), key=str)
    assert by_text(reports.load_location_snapshots(spark, town).collect()) == by_text(_rows()["location_snapshots"])


def test_rent_stands_beside_the_nightly_rate(spark, town):
    assert found(reports.rental_yield_proxy(spark, town), 2) == {("a", "centro"): (10, 600.0, 150.0), ("a", "praia"): (1, 200.0, None)}


def test_cuts(spark, town):
    centro, praia = (10, 600.0, 600.0, 20.0, near(0.1), 4.5, True), (1, 200.0, 200.0, 4.0, 0.0, None, False)
    assert found(markets.revenue_by_cut(spark, town), 4) == {
        ("a", "suburb", "centro", None): centro, ("a", "suburb_bedrooms", "centro", 2): centro,
        ("a", "suburb", "praia", None): praia, ("a", "suburb_bedrooms", "praia", 1): praia,
    }


def test_model_inputs(spark, town):
    assert found(reports.estimate_cost_per_m2(spark, town), 3) == {("a", "centro", 2): (10000.0, "cell"), ("a", "centro", 3): (10000.0, "market_mean")}
    assert found(reports.scenario_units(spark, town), 4) == {
        ("a", "centro", "100pct_2q", 2): (50, 600.0, 70.0, 10000.0, 500.0), ("a", "centro", "100pct_3q", 3): (50, 600.0, 95.0, 10000.0, 500.0),
        ("a", "centro", "mix_50_50", 2): (25, 600.0, 70.0, 10000.0, 500.0), ("a", "centro", "mix_50_50", 3): (25, 600.0, 95.0, 10000.0, 500.0),
    }


# 600 x 55% x 55% x 365 x 50 in the first year; fees of 300,000 and a quarter of revenue go.
BASE_2025 = (3312375.0, 1128094.0, 2184281.0, 22750000.0, 9.6)
# In doubles 600 x 1.1 is a little over 660, which tips the half in the net income.
BASE_2027 = (6624750.0, 1956188.0, 4668563.0, 22750000.0, 20.52)


def test_return_under_other_occupancies_and_per_unit(spark, town):
    cases = found(reports.roi_sensitivity(spark, town), 5)
    assert len(cases) == 3 * 3 * 3
    assert cases["a", "base", "centro", "100pct_2q", 2025] == (near(0.55), *BASE_2025)
    assert cases["a", "base", "centro", "100pct_2q", 2027] == (near(0.55), *BASE_2027)
    assert cases["a", "conservative", "centro", "100pct_2q", 2027] == (near(0.45), 5420250.0, near(1655062.5, abs=0.5), near(3765187.5, abs=0.5), 22750000.0, 16.55)
    assert cases["a", "optimistic", "centro", "100pct_2q", 2027][:2] == (near(0.65), 7829250.0)
    units = found(reports.roi_by_unit_type(spark, town), 4)
    assert len(units) == 6 and units["a", "centro", 2, 2025] == (600.0, 0.55, 10000.0, 500.0, 66248.0, 455000.0, 9.6, True)


def test_profiles(spark, town):
    assert found(reports.best_profile(spark, town), 3) == {
        ("a", "casa", 2): (600.0, 0.55, near(120450.0), True, 1), ("a", "flat", 1): (200.0, 0.4, near(29200.0), False, None),
    }


def test_batch_run_writes_silver_gold_and_answers(spark, town, tmp_path):
    answer = batch.batch_investment_run(spark, town, out_dir=str(tmp_path)).collect()
    assert len(answer) == 1
    r = answer[0]
    assert (r.city, r.best_revenue_suburb, r.build_suburb, r.build_suburb_equals_best_revenue_suburb) == ("a", "centro", "centro", True)
    assert (r.base_occupancy_assumption, r.chosen_mix, r.adr_by_bedrooms_brl) == (0.55, "100pct_2q", {2: 600.0, 3: 600.0})
    assert r.bedroom_mix_scenarios_2027_roi_pct == {"100pct_2q": 20.52, "100pct_3q": 15.12, "mix_50_50": 17.41}
    assert [tuple(y) for y in r.roi_projection][::2] == [(2025, *BASE_2025), (2027, *BASE_2027)]
    assert r.roi_by_candidate_suburb_2027_pct == {"centro": 20.52}
    read = lambda name: spark.read.parquet(f"{tmp_path}/{name}")
    assert found(read("gold/revenue_by_suburb"), 2) == {("a", "centro"): (10, 600.0, 600.0, True), ("a", "praia"): (1, 200.0, 200.0, False)}
    assert found(read("gold/cost_by_suburb_bedrooms"), 3) == {("a", "centro", 2): (5, 1e6, 100.0, 10000.0)}
    assert read("gold/revenue_by_bedrooms_type").count() == 2
    # The row that landed twice is stored once.
    assert {t: read(f"silver/{t}").count() for t in ("prices", "location", "host", "details", "ads")} == {"prices": 24, "location": 11, "host": 3, "details": 11, "ads": 7}
    assert sorted(p.name for p in (tmp_path / "silver" / "prices" / "city=a").iterdir()) == ["wave_date=2025-01-13", "wave_date=2025-01-20"]


def test_silver_prices(spark, town):
    rows = batch.write_silver_tables(spark, town).collect()
    assert sorted(((r.airbnb_listing_id, r.stay_date, r.price) for r in rows if r.wave_date == LAST_WEEK)) == [(1, dt.date(2025, 1, 21), 500.0)]
    assert len(rows) == 24


def test_weekly_gold_and_what_is_served_from_it(spark, town):
    # 100 and 1000 lie outside the wave's 1st to 99th percentile.
    run = dt.datetime(2025, 1, 21)
    assert found(markets.market_metrics(spark, town, run), 4) == {
        ("a", "centro", 2, THIS_WEEK): (10, *[Decimal(600)] * 3, Decimal("0.25"), Decimal(150), True, THIS_WEEK, run),
        ("a", "praia grande", 1, THIS_WEEK): (1, *[Decimal(300)] * 3, None, None, True, THIS_WEEK, run),
        ("a", "centro", 2, LAST_WEEK): (1, *[Decimal(500)] * 3, None, None, True, LAST_WEEK, run),
    }
    lineage = found(batch.with_lineage(spark, town, run), 4)
    assert lineage["a", "centro", 2, THIS_WEEK] == (Decimal(600), THIS_WEEK, ["f0.csv", "f1.csv"], "reviews_30d", run)
    assert lineage["a", "centro", 2, LAST_WEEK][2] == ["old.csv"] and lineage["a", "praia grande", 1, THIS_WEEK][2] == ["f1.csv"]
    assert found(markets.suburb_detail(spark, town), 3)["a", "centro", 2] == (
        THIS_WEEK, 10, Decimal(600), Decimal("0.25"), Decimal(150), True, [(LAST_WEEK, Decimal(500)), (THIS_WEEK, Decimal(600))],
    )
    assert found(checks.freshness(spark, town, "2025-01-28"), 1) == {"a": (THIS_WEEK, 8, False)}
    assert set(found(markets.rank_cuts(spark, town), 4).values()) == {(Decimal(600), True, None), (Decimal(300), True, None), (Decimal(500), True, None)}
    assert {r[-2:] for r in found(markets.adr_growth_yoy(spark, town), 4).values()} == {(None, "insufficient_data")}


CENTRO, PRAIA = (10, near(12400 / 21), 600.0, 0.25, 150.0), (1, 200.0, 200.0, None, None)


def test_summary_its_exports_and_the_comparison(spark, town):
    want = {
        ("a", "city", None, None): (11, near(12800 / 23), 600.0, 0.25, 150.0),
        ("a", "suburb", "centro", None): CENTRO, ("a", "suburb_bedrooms", "centro", 2): CENTRO,
        ("a", "suburb", "praia grande", None): PRAIA, ("a", "suburb_bedrooms", "praia grande", 1): PRAIA,
    }
    assert found(markets.market_summary(spark, town), 4) == want
    for fmt in ("csv", "json"):
        assert found(batch.export_market_files(spark, town, fmt), 4) == want
    assert found(markets.suburb_comparison(spark, town), 2) == {("a", "centro"): (*CENTRO, 10000.0, 150.0, None), ("a", "praia grande"): (*PRAIA, None, None, None)}


def test_calendar_lead_time_and_sketches(spark, town):
    # House 2 prices one night of two, and so does the flat.
    assert found(markets.calendar_occupancy(spark, town), 4) == {("a", "centro", 2, 10): (near(0.95), "calendar"), ("a", "praia grande", 1, 1): (0.5, "calendar")}
    assert found(markets.lead_time_price_change(spark, town), 2) == {("a", 0): (1, near(20.0), near(20.0))}
    assert found(markets.approx_market_percentiles(spark, town), 2) == {("a", LAST_WEEK): (2, 500.0, 500.0, 500.0), ("a", THIS_WEEK): (22, 600.0, 600.0, 600.0)}
    assert found(markets.approx_active_listings(spark, town), 2) == {("a", LAST_WEEK): (2, 1), ("a", THIS_WEEK): (23, 12)}


def test_checks(spark, town):
    contract = found(checks.schema_contract(spark, town), 2)
    assert contract["property_ads", "bedrooms"] == ("bigint", True, 1, 1) and contract["host_snapshots", "is_superhost"] == ("boolean", True, 0, 1)
    assert contract["calendar_prices", "price"] == ("double", True, 1, 0) and len(contract) == sum(len(RAW_SCHEMAS[t].fields) for t in checks.CHECKED_TABLES)
    assert found(checks.fanout_audit(spark, town), 1) == {"wave_details": (23, 0, 22, 22, 0), "details_hosts": (11, 1, 2, 3, 1), "location_aliases": (11, 0, 1, 1, 0)}
    assert found(checks.reconcile_adr(spark, town), 2) == {
        ("a", "centro"): (600.0, 595.0, near(500 / 600), "pass"), ("a", "praia"): (200.0, None, None, "missing"), ("a", "praia grande"): (None, 200.0, None, "missing"),
    }
