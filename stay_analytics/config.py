"""Model assumptions and default parameters, in one frozen place.

Every value is overridable by passing another ``Assumptions`` to the
operators that use it; nothing reads the clock.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Default reference wave: the last Monday capture of the data set.
DEFAULT_WAVE_DAY = dt.date(2025, 1, 20)
DEFAULT_AS_OF = dt.date(2025, 1, 20)

# A cut is reliable with at least this many distinct priced listings.
RELIABILITY_MIN = 10
# Sale-cost cells need at least this many adverts.
COST_CELL_MIN = 5
# Weekly market cells below this many listings are flagged low-sample.
LOW_SAMPLE_MIN = 30
# Correlations are reported for suburbs with at least this many joined rows.
CORRELATION_MIN_ROWS = 10


@dataclass(frozen=True)
class Assumptions:
    """Investment-model assumptions for a new short-stay building."""

    # Stabilised occupancy by demand band: high, middle, low.
    occupancy_high: float = 0.70
    occupancy_mid: float = 0.55
    occupancy_low: float = 0.40
    # Band thresholds on priced listings: high needs 50, middle needs 10.
    high_min_listings: int = 50
    mid_min_listings: int = 10
    # Occupancy ramp-up of a new building and nominal ADR growth, per year.
    occupancy_ramp: tuple[tuple[int, float], ...] = ((2025, 0.55), (2026, 0.90), (2027, 1.00))
    adr_growth: tuple[tuple[int, float], ...] = ((2025, 1.00), (2026, 1.05), (2027, 1.10))
    # Operating costs as shares of revenue.
    management_fee_pct: float = 0.20
    maintenance_pct: float = 0.05
    # Target unit area (m2) by bedroom count.
    unit_area_m2: tuple[tuple[int, float], ...] = ((2, 70.0), (3, 95.0))
    # Build cost as a share of the resale value per m2.
    build_cost_share: float = 0.65
    # Bedroom-mix scenarios in declared order: (name, ((bedrooms, units), ...)).
    mixes: tuple[tuple[str, tuple[tuple[int, int], ...]], ...] = (
        ("100pct_2q", ((2, 50),)),
        ("100pct_3q", ((3, 50),)),
        ("mix_50_50", ((2, 25), (3, 25))),
    )
    # Candidate bedroom counts for the ADR, cost and single-unit estimates.
    bedrooms: tuple[int, ...] = (2, 3)
    # Sensitivity cases: (name, occupancy shift).
    sensitivity: tuple[tuple[str, float], ...] = (
        ("conservative", -0.10),
        ("base", 0.0),
        ("optimistic", 0.10),
    )

    @property
    def years(self) -> tuple[int, ...]:
        return tuple(y for y, _ in self.occupancy_ramp)

    @property
    def final_year(self) -> int:
        return self.years[-1]


@dataclass(frozen=True)
class OccupancyRule:
    """Review-based occupancy: reviews in a window become booked nights."""

    window_days: int = 30
    bookings_per_review: float = 2.5
    nights_per_booking: int = 3
    method: str = "reviews_30d"


@dataclass(frozen=True)
class CoverageAlerts:
    """Price-coverage alert thresholds (share of known listings priced)."""

    critical_below: float = 0.05
    warning_below: float = 0.15


DEFAULT_ASSUMPTIONS = Assumptions()
DEFAULT_OCCUPANCY_RULE = OccupancyRule()
DEFAULT_ALERTS = CoverageAlerts()


@dataclass(frozen=True)
class SanityRules:
    """Checks the weekly gold table must pass before it is written."""

    adr_min: float = 50.0
    adr_max: float = 5000.0
