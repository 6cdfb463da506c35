"""Payback years against a brute-force time-stepping simulation.

The projections are small hand-built tables (made-up figures for the test),
including a dip after payback, zero and negative NOI, a missing NOI, a free
building and a payback that lands exactly on the last projected year.
"""

from __future__ import annotations

import pytest

from stay_analytics.operators import investment

# (suburb, investment, NOI per year 2025..2027)
CASES = [
    ("crosses_in_year_2", 100.0, [50.0, 60.0, 70.0]),
    ("never", 100.0, [10.0, -5.0, 0.0]),
    ("held_after_horizon", 200.0, [10.0, 20.0, 30.0]),
    ("exactly_at_end", 200.0, [50.0, 50.0, 100.0]),
    ("no_final_noi", 100.0, [10.0, 20.0, None]),
    ("free_building", 0.0, [5.0, 5.0, 5.0]),
    ("dip_after_payback", 100.0, [150.0, -100.0, 100.0]),
    ("negative_then_positive", 90.0, [-30.0, 40.0, 60.0]),
]


def simulate(invest: float, nois: list[float | None], steps_per_year: int = 1000, max_years: int = 200):
    """First time at which NOI earned at a constant rate within each year covers the investment."""
    if nois[-1] is None:
        return None, "no_estimate"
    if invest <= 0:
        return 0.0, "within_horizon"
    cum = 0.0
    for k in range(1, steps_per_year * max_years + 1):
        year = (k - 1) // steps_per_year
        rate = nois[year] if year < len(nois) else nois[-1]
        if year >= len(nois) and rate <= 0:
            break
        cum += (rate or 0.0) / steps_per_year
        if cum >= invest - 1e-6:
            basis = "within_horizon" if k <= steps_per_year * len(nois) else "final_year_noi_held"
            return k / steps_per_year, basis
    return None, "never"


@pytest.fixture(scope="module")
def paybacks(spark):
    rows = [
        ("m", suburb, "mix", 2025 + i, noi, invest)
        for suburb, invest, nois in CASES
        for i, noi in enumerate(nois)
    ]
    projection = spark.createDataFrame(
        rows, "city string, suburb string, scenario string, year int, noi_brl double, investment_brl double"
    )
    return {r["suburb"]: r for r in investment.payback_years(projection).collect()}


@pytest.mark.parametrize("suburb,invest,nois", CASES)
def test_payback_matches_simulation(paybacks, suburb, invest, nois):
    want_years, want_basis = simulate(invest, nois)
    got = paybacks[suburb]
    assert got["payback_basis"] == want_basis
    if want_years is None:
        assert got["payback_years"] is None
    else:
        assert got["payback_years"] == pytest.approx(want_years, abs=0.006)
    assert got["projected_years"] == len(nois)
