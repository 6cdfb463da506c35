"""Operators on small hand-built tables, including odd rows."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from stay_analytics.config import Assumptions
from stay_analytics.operators import costs, investment, market, metrics, waves

UTC = dt.timezone.utc
WAVE = dt.datetime(2025, 1, 20, 10, 0, tzinfo=UTC)
PRICE_SCHEMA = "airbnb_listing_id long, city string, aquisition_date timestamp, stay_date date, price double"


def _prices(spark, rows):
    return spark.createDataFrame(rows, PRICE_SCHEMA)


def _location(spark, rows):
    return spark.createDataFrame(rows, "airbnb_listing_id long, suburb_norm string")


def test_reference_wave_is_one_utc_day(spark):
    stamps = [dt.datetime(2025, 1, 19, 23, 59, 59, tzinfo=UTC), dt.datetime(2025, 1, 20, 0, 0, tzinfo=UTC),
              dt.datetime(2025, 1, 20, 23, 59, 59, tzinfo=UTC), dt.datetime(2025, 1, 21, 0, 0, tzinfo=UTC)]
    df = _prices(spark, [(i, "c", t, dt.date(2025, 2, 1), 100.0) for i, t in enumerate(stamps)])
    got = sorted(r.airbnb_listing_id for r in waves.reference_wave_prices(df, "2025-01-20").collect())
    assert got == [1, 2]


def test_revenue_by_suburb_weights_rows_and_counts_null_priced(spark):
    rows = [(1, "c", WAVE, dt.date(2025, 2, d), 100.0) for d in (1, 2, 3)] + [(2, "c", WAVE, dt.date(2025, 2, 1), 500.0)]
    rows += [(3, "c", WAVE, dt.date(2025, 2, 1), None)]
    loc = _location(spark, [(1, "centro"), (2, "centro"), (3, "centro")])
    r = metrics.revenue_by_suburb(_prices(spark, rows), loc).first()
    assert (r.n_listings_priced, r.adr_brl, r.median_adr_brl, r.reliable) == (3, 200.0, 100.0, False)


def test_revenue_rounds_half_away_from_zero(spark):
    rows = [(1, "c", WAVE, dt.date(2025, 2, 1), 2.0), (2, "c", WAVE, dt.date(2025, 2, 1), 3.0)]
    r = metrics.revenue_by_suburb(_prices(spark, rows), _location(spark, [(1, "a"), (2, "a")])).first()
    assert r.adr_brl == 3.0


def test_reliability_threshold(spark):
    rows = [(i, "c", WAVE, dt.date(2025, 2, 1), 100.0) for i in range(19)]
    loc = _location(spark, [(i, "nine" if i < 9 else "ten") for i in range(19)])
    got = {r.suburb: r.reliable for r in metrics.revenue_by_suburb(_prices(spark, rows), loc).collect()}
    assert got == {"nine": False, "ten": True}


def test_demand_counts_unknown_hosts_as_false(spark):
    details = spark.createDataFrame(
        [(1, "c", 10, 5, 4.0), (2, "c", 11, 5, 4.0), (3, "c", 12, 5, 4.0), (4, "c", 13, 5, 4.0)],
        "airbnb_listing_id long, city string, owner_id long, number_of_reviews long, star_rating double",
    )
    host = spark.createDataFrame([(10, True), (11, False), (12, None)], "owner_id long, is_superhost boolean")
    loc = _location(spark, [(i, "a") for i in range(1, 5)])
    assert metrics.demand_by_suburb(details, loc, host).first().pct_superhost == 0.25


def test_correlations_keep_constant_groups_and_drop_small(spark):
    rows = [(1, "c", WAVE, dt.date(2025, 2, d), 100.0) for d in range(1, 11)]
    rows += [(2, "c", WAVE, dt.date(2025, 2, d), 100.0 + d) for d in range(1, 10)]
    details = spark.createDataFrame(
        [(1, 1, "casa", 2, 10, 4.5, None), (2, 2, "casa", 2, 10, 4.5, None)],
        "airbnb_listing_id long, owner_id long, listing_type string, number_of_bedrooms long, "
        "number_of_reviews long, star_rating double, cleaning_fee double",
    )
    loc = _location(spark, [(1, "big"), (2, "small")])
    got = metrics.adr_correlations_by_suburb(_prices(spark, rows), details, loc).collect()
    assert len(got) == 1 and got[0].suburb == "big" and got[0].n == 10
    assert got[0].corr_price_star_rating is None


def test_cost_cells_average_ratios_and_drop_small_cells(spark):
    ads = spark.createDataFrame(
        [("Venda", "A", 2, 1.0, 100.0, 500.0)] * 4 + [("Venda", "A", 2, 5.0, 1000.0, 500.0)]
        + [("VENDA", "B", 2, 1.0, 100.0, 0.0)] * 4 + [("Venda, Aluguel", "A", 2, 1.0, 1.0, 1.0)]
        + [("Venda ", "A", 2, 1.0, 1.0, 1.0), (None, "A", 2, 1.0, 1.0, 1.0)],
        "business_types string, suburb string, bedrooms long, usable_area double, sale_price double, "
        "monthly_condo_fee double",
    ).withColumn("city", F.lit("c")).withColumn("listing_id", F.lit(1))
    cells = costs.cost_by_suburb_bedrooms(ads).collect()
    assert len(cells) == 1 and cells[0].suburb == "a" and cells[0].avg_price_per_m2_brl == 120.0
    fees = {r.suburb: r.avg_condo_fee_brl for r in costs.condo_fee_by_suburb(ads).collect()}
    assert fees == {"a": 500.0}


def test_nearest_rank_terciles(spark):
    df = spark.createDataFrame([("c", float(v)) for v in (10, 20, 30, 40, 50, 60)] + [("c", None)],
                               "city string, avg_reviews double")
    r = metrics.review_terciles(df).first()
    assert (r.reviews_p33, r.reviews_p66) == (30.0, 40.0)


def _by_suburb(spark, rows):
    return spark.createDataFrame(rows, "city string, suburb string, n_listings_priced long, adr_brl double, "
                                       "median_adr_brl double, reliable boolean")


def _inputs(spark, by_suburb, cells=None, beds=None, glob=None, demand=None, terc=None):
    empty = {
        "cells": "city string, suburb string, number_of_bedrooms long, n_listings_priced long, adr_brl double, "
                 "reliable boolean",
        "beds": "city string, number_of_bedrooms long, adr_brl double",
        "glob": "city string, global_adr double, n_rows long",
        "cost": "city string, suburb string, bedrooms long, n_listings long, avg_sale_price_brl double, "
                "avg_usable_area_m2 double, avg_price_per_m2_brl double",
        "fee": "city string, suburb string, avg_condo_fee_brl double",
        "demand": "city string, suburb string, avg_reviews double",
        "terc": "city string, reviews_p33 double, reviews_p66 double",
    }

    def e(name):
        return spark.createDataFrame([], empty[name])

    return investment.candidate_inputs(
        by_suburb, cells if cells is not None else e("cells"), beds if beds is not None else e("beds"),
        glob if glob is not None else e("glob"), e("cost"), e("fee"),
        demand if demand is not None else e("demand"), terc if terc is not None else e("terc"),
    )


def test_estimate_adr_fallbacks_test_row_existence(spark):
    by_suburb = _by_suburb(spark, [("c", "s", 20, 600.0, 600.0, True)])
    cells = spark.createDataFrame([("c", "s", 2, 5, 999.0, False)],
                                  "city string, suburb string, number_of_bedrooms long, n_listings_priced long, "
                                  "adr_brl double, reliable boolean")
    beds = spark.createDataFrame([("c", 2, 303.0)], "city string, number_of_bedrooms long, adr_brl double")
    glob = spark.createDataFrame([("c", 400.0, 10)], "city string, global_adr double, n_rows long")
    inputs = _inputs(spark, by_suburb, cells, beds, glob)
    got = {r.bedrooms: (r.adr, r.source) for r in investment.estimate_adr(inputs).collect()}
    assert got == {2: (454.0, "scaled_bedrooms"), 3: (600.0, "scaled_global")}
    fees = investment.estimate_condo_fee(inputs).collect()
    assert [(r.condo_fee, r.source) for r in fees] == [(None, "market_mean")]


def test_occupancy_bands(spark):
    by_suburb = _by_suburb(spark, [("c", s, n, 100.0, 100.0, n >= 10) for s, n in
                                   (("a", 50), ("b", 49), ("d", 10), ("e", 10), ("f", 9))])
    demand = spark.createDataFrame([("c", "a", 20.0), ("c", "b", 20.0), ("c", "d", 10.0), ("c", "e", 9.9)],
                                   "city string, suburb string, avg_reviews double")
    terc = spark.createDataFrame([("c", 10.0, 20.0)], "city string, reviews_p33 double, reviews_p66 double")
    inputs = _inputs(spark, by_suburb, demand=demand, terc=terc)
    got = {r.suburb: r.base_occupancy for r in investment.occupancy_band(inputs).collect()}
    assert got == {"a": 0.70, "b": 0.55, "d": 0.55, "e": 0.40}


def _units(spark, rows):
    return spark.createDataFrame(rows, "city string, suburb string, scenario string, bedrooms int, units int, "
                                       "adr double, area_m2 double, cost_per_m2 double, condo_fee double")


def test_golden_projection(spark):
    units = _units(spark, [
        ("c", "centro", "100pct_2q", 2, 50, 662.0, 70.0, 14444.0, 755.0),
        ("c", "centro", "100pct_3q", 3, 50, 737.0, 95.0, 18790.0, 755.0),
        ("c", "centro", "mix_50_50", 2, 25, 662.0, 70.0, 14444.0, 755.0),
        ("c", "centro", "mix_50_50", 3, 25, 737.0, 95.0, 18790.0, 755.0),
    ])
    bands = spark.createDataFrame([("c", "centro", 0.55)], "city string, suburb string, base_occupancy double")
    roi = investment.project_roi(investment.annual_cashflows(units, bands))
    got = {(r.scenario, r.year): r for r in roi.collect()}
    two = [tuple(getattr(got[("100pct_2q", y)], c) for c in
                 ("revenue_brl", "opex_brl", "noi_brl", "investment_brl", "roi_pct")) for y in (2025, 2026, 2027)]
    assert two == [
        (3654654.0, 1366663.0, 2287990.0, 32860100.0, 6.96),
        (6279360.0, 2022840.0, 4256520.0, 32860100.0, 12.95),
        (7309308.0, 2280327.0, 5028981.0, 32860100.0, 15.3),
    ]
    assert got[("100pct_3q", 2027)].roi_pct == 9.74
    assert got[("mix_50_50", 2027)].roi_pct == 11.75
    best = investment.best_mix_per_suburb(roi).first()
    assert (best.chosen_mix, best.roi_2027_pct) == ("100pct_2q", 15.3)


def test_best_mix_ties_go_to_declared_order(spark):
    roi = spark.createDataFrame(
        [("c", "s", "mix_50_50", 2027, 10.0), ("c", "s", "100pct_3q", 2027, 10.0), ("c", "s", "100pct_2q", 2027, None)],
        "city string, suburb string, scenario string, year int, roi_pct double",
    )
    assert investment.best_mix_per_suburb(roi, Assumptions()).first().chosen_mix == "100pct_3q"


def test_best_revenue_suburb_empty_without_reliable(spark):
    df = _by_suburb(spark, [("c", "a", 5, 500.0, 500.0, False), ("c", None, 50, 900.0, 900.0, True)])
    assert metrics.best_revenue_suburb(df).count() == 0


def test_review_occupancy_window_and_cap(spark):
    reviews = spark.createDataFrame(
        [(1, dt.date(2024, 12, 15), 10), (1, dt.date(2025, 1, 19), 12),
         (2, dt.date(2024, 12, 20), 0), (2, dt.date(2025, 1, 18), 5), (2, dt.date(2025, 1, 18), 5),
         (3, dt.date(2024, 12, 1), 3), (3, dt.date(2024, 12, 10), 4), (4, dt.date(2025, 1, 19), None)],
        "airbnb_listing_id long, snapshot_date date, number_of_reviews long",
    )
    got = {r.airbnb_listing_id: r.occupancy for r in
           market.listing_review_occupancy(reviews, F.array(F.lit(dt.date(2025, 1, 20)))).collect()}
    # Listing 3's last snapshot is older than the window: not active.
    assert got == {1: 0.5, 2: 1.0}


def test_growth_is_null_after_a_missing_month(spark):
    rows = [(1, "c", dt.datetime(2024, 1, 10, tzinfo=UTC), dt.date(2024, 2, 1), 100.0),
            (1, "c", dt.datetime(2024, 3, 10, tzinfo=UTC), dt.date(2024, 4, 1), 120.0),
            (1, "c", dt.datetime(2024, 4, 10, tzinfo=UTC), dt.date(2024, 5, 1), 150.0)]
    cuts = spark.createDataFrame([(1, "c", "a", 2)], "airbnb_listing_id long, city string, suburb_norm string, bedrooms int")
    got = {r.month: (r.prev_median_adr, r.mom_pct) for r in market.adr_growth_mom(_prices(spark, rows), cuts).collect()}
    assert got[dt.date(2024, 3, 1)] == (None, None)
    assert got[dt.date(2024, 4, 1)] == (120.0, 25.0)
