"""Named jobs over a folder of landing tables: loaders, silver and wave metrics.

Each job takes ``(spark, source_dir)`` plus keyword parameters and returns a
lazy DataFrame; nothing is collected. Jobs with a parameter ``cities`` can be
run for some markets and then give those markets' rows of a run for all. ``source_dir`` holds one Parquet
dataset per landing table (``calendar_prices.parquet`` and so on).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from stay_analytics.config import DEFAULT_ASSUMPTIONS, DEFAULT_WAVE_DAY, Assumptions
from stay_analytics.operators import clean, costs, investment, metrics, waves
from stay_analytics.session import materialize
from stay_analytics.sources.tables import Sources, of_cities


def _memo(method):
    """Build a shared intermediate once per inputs object.

    Reusing one DataFrame object keeps the plan a DAG instead of a tree of
    copies, so identical sub-plans are planned once and their shuffles are
    reused within a query.
    """
    name = method.__name__

    def wrapper(self):
        cache = self.__dict__.setdefault("_memo", {})
        if name not in cache:
            cache[name] = method(self)
        return cache[name]

    wrapper.__name__ = name
    wrapper.__doc__ = method.__doc__
    return wrapper


def _materialized(method):
    """Like ``_memo``, and cut the lineage of the (small) result.

    Used for the investment model's input table: one row per candidate
    suburb and bedroom count, read by every branch of the model. It is
    checkpointed to the cluster's shared checkpoint folder, so the fact rows
    are scanned once for the whole model and later plans stay small.
    """
    memo = _memo(method)

    def wrapper(self):
        cache = self.__dict__.setdefault("_materialized", {})
        name = memo.__name__
        if name not in cache:
            cache[name] = materialize(memo(self))
        return cache[name]

    wrapper.__name__ = memo.__name__
    wrapper.__doc__ = memo.__doc__
    return wrapper


def _cached(method):
    """Like ``_memo``, and keep the tiny derived result in the cache.

    For model tables computed from the materialized inputs: one row per
    suburb, scenario or year. Caching avoids recomputing them for every
    branch of the answer document; a lost block is recomputed from the
    (short) lineage.
    """
    memo = _memo(method)

    def wrapper(self):
        df = memo(self)
        if not df.is_cached:
            df.persist(StorageLevel.MEMORY_AND_DISK)
        return df

    wrapper.__name__ = memo.__name__
    wrapper.__doc__ = memo.__doc__
    return wrapper


class WaveInputs:
    """The silver inputs and gold tables of one capture wave, of all markets or of ``cities``.

    ``wave_day`` is a day, or a table of ``city`` and ``wave_date`` if every
    market has a wave of its own.

    Price rows and adverts of other markets are not read. Details and
    locations are, since a listing may have moved between markets.
    """

    def __init__(self, spark: SparkSession, source_dir: str, wave_day: str | dt.date | DataFrame = DEFAULT_WAVE_DAY, cities: Sequence[str] | None = None):
        self.src = Sources(spark, source_dir)
        self.wave_day = wave_day
        self.cities = cities

    @_memo
    def wave(self) -> DataFrame:
        prices = of_cities(self.src.prices(), self.cities)
        if isinstance(self.wave_day, DataFrame):
            return waves.wave_prices_per_market(prices, self.wave_day)
        return waves.reference_wave_prices(prices, self.wave_day)

    @_memo
    def ads(self) -> DataFrame:
        return of_cities(self.src.ads(), self.cities)

    @_memo
    def location(self) -> DataFrame:
        return clean.latest_suburb(self.src.locations())

    @_memo
    def details(self) -> DataFrame:
        return self.src.details()

    @_memo
    def host(self) -> DataFrame:
        return clean.latest_host(self.src.raw("host_snapshots"))

    @_memo
    def by_suburb(self) -> DataFrame:
        return metrics.revenue_by_suburb(self.wave(), self.location())

    @_memo
    def by_type(self) -> DataFrame:
        return metrics.revenue_by_bedrooms_type(self.wave(), self.details())

    @_memo
    def by_suburb_bedrooms(self) -> DataFrame:
        return metrics.revenue_by_suburb_bedrooms(self.wave(), self.details(), self.location())

    @_memo
    def demand(self) -> DataFrame:
        return metrics.demand_by_suburb(of_cities(self.details(), self.cities), self.location(), self.host())

    @_memo
    def global_adr(self) -> DataFrame:
        return metrics.global_adr(self.wave())

    @_memo
    def by_bedrooms(self) -> DataFrame:
        return metrics.adr_by_bedrooms(self.by_type())

    @_memo
    def terciles(self) -> DataFrame:
        return metrics.review_terciles(self.demand())

    @_memo
    def cost_cells(self) -> DataFrame:
        return costs.cost_by_suburb_bedrooms(self.ads())

    @_memo
    def condo_fees(self) -> DataFrame:
        return costs.condo_fee_by_suburb(self.ads())


class ModelInputs(WaveInputs):
    """Adds the investment model's tables, all derived from one input table."""

    def __init__(self, spark, source_dir, wave_day=DEFAULT_WAVE_DAY, assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
                 cities: Sequence[str] | None = None):
        super().__init__(spark, source_dir, wave_day, cities)
        self.a = assumptions

    @_materialized
    def inputs(self) -> DataFrame:
        return investment.candidate_inputs(
            self.by_suburb(), self.by_suburb_bedrooms(), self.by_bedrooms(), self.global_adr(),
            self.cost_cells(), self.condo_fees(), self.demand(), self.terciles(), self.a,
        )

    @_cached
    def units(self) -> DataFrame:
        return investment.scenario_units(self.inputs(), self.a)

    @_cached
    def projection(self) -> DataFrame:
        return investment.scenario_projection(self.units(), self.a)

    @_cached
    def best_mix(self) -> DataFrame:
        return investment.best_mix_per_suburb(self.projection(), self.a, keep=["suburb_adr", "occupancy"])

    @_memo
    def best_revenue(self) -> DataFrame:
        return investment.best_revenue_suburb(self.inputs())

    @_memo
    def best_build(self) -> DataFrame:
        return investment.best_build_suburb(self.best_mix(), self.best_revenue())

    @_memo
    def answers(self) -> DataFrame:
        return investment.investment_answers(self.inputs(), self.projection(), self.best_mix(), self.best_build(),
                                             self.best_revenue(), self.a)


# Loaders -------------------------------------------------------------------

def load_listing_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed listing details; listing_type lower-cased, not trimmed."""
    return Sources(spark, source_dir).details()


def load_host_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed host snapshots with the superhost flag parsed."""
    return Sources(spark, source_dir).hosts()


def load_location_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed location snapshots, suburb untouched."""
    return Sources(spark, source_dir).locations()


def load_calendar_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed calendar prices, every row kept."""
    return Sources(spark, source_dir).prices()


def load_property_ads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed property adverts with bedrooms parsed."""
    return Sources(spark, source_dir).ads()


# Silver --------------------------------------------------------------------

def conform_suburbs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalised suburb key per source, city and raw suburb text."""
    src = Sources(spark, source_dir)
    return clean.conform_suburbs(src.locations(), src.ads())


def apply_suburb_aliases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalised suburb names mapped through the per-market alias table."""
    src = Sources(spark, source_dir)
    return clean.apply_suburb_aliases(src.locations(), src.ads(), src.aliases())


def unknown_suburbs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Suburb names missing from their market's canonical list."""
    src = Sources(spark, source_dir)
    return clean.unknown_suburbs(src.locations(), src.ads(), src.aliases(), src.market_suburbs())


def latest_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest location snapshot per listing with its normalised suburb."""
    return clean.latest_location(Sources(spark, source_dir).locations())


def latest_host(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest host snapshot per owner with the parsed superhost flag."""
    return clean.latest_host(Sources(spark, source_dir).raw("host_snapshots"))


def latest_listing_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest details scrape per listing with its review delta."""
    return clean.latest_listing_details(Sources(spark, source_dir).details())


def listing_bedroom_buckets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bedroom bucket 0-3 or 4 (for 4+) per details row."""
    return clean.listing_bedroom_buckets(Sources(spark, source_dir).details())


# Waves ---------------------------------------------------------------------

def reference_wave_prices(spark: SparkSession, source_dir: str, day=DEFAULT_WAVE_DAY) -> DataFrame:
    """Price rows captured on one UTC calendar day."""
    return waves.reference_wave_prices(Sources(spark, source_dir).prices(), day).select(
        "airbnb_listing_id", "city", "aquisition_date", "wave_date", "stay_date", "price", "ingested_at",
        "source_file",
    )


def latest_wave_prices(spark: SparkSession, source_dir: str, grain: str = "market") -> DataFrame:
    """Price rows of the latest capture day per market or market-week."""
    return waves.latest_wave_prices(Sources(spark, source_dir).prices(), grain).select(
        "airbnb_listing_id", "city", "week_start", "wave_date", "aquisition_date", "stay_date", "price"
    )


def trailing_period_prices(spark: SparkSession, source_dir: str, as_of=DEFAULT_WAVE_DAY, days: int = 28) -> DataFrame:
    """Price rows captured in the trailing period ending at ``as_of``."""
    return waves.trailing_period_prices(Sources(spark, source_dir).prices(), as_of, days).select(
        "airbnb_listing_id", "city", "aquisition_date", "wave_date", "stay_date", "price"
    )


def trim_price_outliers(spark: SparkSession, source_dir: str, grain: str = "market") -> DataFrame:
    """Price rows within their market's 1st-99th percentile band."""
    return waves.trim_price_outliers(Sources(spark, source_dir).prices(), grain)


# Wave metrics --------------------------------------------------------------

def revenue_by_suburb(spark: SparkSession, source_dir: str, wave_day=DEFAULT_WAVE_DAY, cities=None) -> DataFrame:
    """Priced listings, mean and median price per market and suburb."""
    return WaveInputs(spark, source_dir, wave_day, cities=cities).by_suburb()


def revenue_by_bedrooms_type(spark: SparkSession, source_dir: str, wave_day=DEFAULT_WAVE_DAY, cities=None) -> DataFrame:
    """Priced listings, price, reviews and rating per type and bedrooms."""
    return WaveInputs(spark, source_dir, wave_day, cities=cities).by_type()


def revenue_by_suburb_bedrooms(spark: SparkSession, source_dir: str, wave_day=DEFAULT_WAVE_DAY, cities=None) -> DataFrame:
    """Priced listings and mean price per suburb and bedrooms."""
    return WaveInputs(spark, source_dir, wave_day, cities=cities).by_suburb_bedrooms()


def demand_by_suburb(spark: SparkSession, source_dir: str, cities=None) -> DataFrame:
    """All listings per suburb: count, reviews, superhost share, rating."""
    return WaveInputs(spark, source_dir, cities=cities).demand()


def adr_correlations_by_suburb(spark: SparkSession, source_dir: str, wave_day=DEFAULT_WAVE_DAY, cities=None) -> DataFrame:
    """Pearson correlation of wave price with rating and reviews per suburb."""
    w = WaveInputs(spark, source_dir, wave_day, cities=cities)
    return metrics.adr_correlations_by_suburb(w.wave(), w.details(), w.location())


def cost_by_suburb_bedrooms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sale-advert cost cells per suburb and bedrooms (5+ adverts)."""
    return costs.cost_by_suburb_bedrooms(Sources(spark, source_dir).ads())


def condo_fee_by_suburb(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean positive condo fee of sale adverts per suburb."""
    return costs.condo_fee_by_suburb(Sources(spark, source_dir).ads())


def valid_sale_ads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sale adverts usable for build cost."""
    return costs.valid_sale_ads(Sources(spark, source_dir).ads())


def median_cost_per_m2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median sale price per m2 per suburb."""
    return costs.median_cost_per_m2(Sources(spark, source_dir).ads())


def unit_cost(spark: SparkSession, source_dir: str, assumptions: Assumptions = DEFAULT_ASSUMPTIONS) -> DataFrame:
    """Build cost of one unit per cost cell at the target area."""
    return costs.unit_cost(costs.cost_by_suburb_bedrooms(Sources(spark, source_dir).ads()), assumptions)


def review_terciles(spark: SparkSession, source_dir: str, cities=None) -> DataFrame:
    """Nearest-rank review terciles per market."""
    return WaveInputs(spark, source_dir, cities=cities).terciles()


def adr_by_bedrooms(spark: SparkSession, source_dir: str, wave_day=DEFAULT_WAVE_DAY, cities=None) -> DataFrame:
    """Unweighted mean of type-level ADRs per bedroom count."""
    return WaveInputs(spark, source_dir, wave_day, cities=cities).by_bedrooms()


def global_adr(spark: SparkSession, source_dir: str, wave_day=DEFAULT_WAVE_DAY, cities=None) -> DataFrame:
    """Mean wave price per market before any join."""
    return WaveInputs(spark, source_dir, wave_day, cities=cities).global_adr()


def best_revenue_suburb(spark: SparkSession, source_dir: str, wave_day=DEFAULT_WAVE_DAY, cities=None) -> DataFrame:
    """Reliable suburb with the highest ADR per market."""
    return metrics.best_revenue_suburb(WaveInputs(spark, source_dir, wave_day, cities=cities).by_suburb())


def ordered_revenue_report(spark: SparkSession, source_dir: str, wave_day=DEFAULT_WAVE_DAY, cities=None) -> DataFrame:
    """Revenue by suburb with report positions."""
    return metrics.ordered_revenue_report(WaveInputs(spark, source_dir, wave_day, cities=cities).by_suburb())


def rental_yield_proxy(spark: SparkSession, source_dir: str, wave_day=DEFAULT_WAVE_DAY, cities=None) -> DataFrame:
    """Short-stay ADR per suburb with long-let daily rent beside it."""
    w = WaveInputs(spark, source_dir, wave_day, cities=cities)
    return costs.rental_yield_proxy(w.by_suburb(), w.ads())


# Investment model ----------------------------------------------------------

def estimate_adr(spark: SparkSession, source_dir: str, wave_day=DEFAULT_WAVE_DAY, cities=None) -> DataFrame:
    """Estimated ADR per candidate suburb and bedrooms."""
    return investment.estimate_adr(ModelInputs(spark, source_dir, wave_day, cities=cities).inputs())


def estimate_cost_per_m2(spark: SparkSession, source_dir: str, wave_day=DEFAULT_WAVE_DAY, cities=None) -> DataFrame:
    """Estimated sale value per m2 per candidate suburb and bedrooms."""
    return investment.estimate_cost_per_m2(ModelInputs(spark, source_dir, wave_day, cities=cities).inputs())


def estimate_condo_fee(spark: SparkSession, source_dir: str, wave_day=DEFAULT_WAVE_DAY, cities=None) -> DataFrame:
    """Estimated condo fee per candidate suburb."""
    return investment.estimate_condo_fee(ModelInputs(spark, source_dir, wave_day, cities=cities).inputs())


def occupancy_band(spark: SparkSession, source_dir: str, wave_day=DEFAULT_WAVE_DAY, cities=None) -> DataFrame:
    """Base occupancy band per candidate suburb."""
    return investment.occupancy_band(ModelInputs(spark, source_dir, wave_day, cities=cities).inputs())


def scenario_units(spark: SparkSession, source_dir: str, wave_day=DEFAULT_WAVE_DAY, cities=None) -> DataFrame:
    """Unit rows per candidate suburb, scenario and bedrooms."""
    return ModelInputs(spark, source_dir, wave_day, cities=cities).units().select(*investment.UNIT_COLUMNS)


def annual_cashflows(spark: SparkSession, source_dir: str, wave_day=DEFAULT_WAVE_DAY, cities=None) -> DataFrame:
    """Unrounded yearly cash flows per unit row."""
    return investment.annual_cashflows(ModelInputs(spark, source_dir, wave_day, cities=cities).units())


def project_roi(spark: SparkSession, source_dir: str, wave_day=DEFAULT_WAVE_DAY, cities=None) -> DataFrame:
    """Yearly projection per candidate suburb and scenario."""
    return investment.project_roi(ModelInputs(spark, source_dir, wave_day, cities=cities).projection())


def mix_payback_years(spark: SparkSession, source_dir: str, wave_day=DEFAULT_WAVE_DAY, cities=None) -> DataFrame:
    """Years until cumulative NOI repays the build cost, per candidate suburb and mix."""
    return investment.payback_years(ModelInputs(spark, source_dir, wave_day, cities=cities).projection())


def best_mix_per_suburb(spark: SparkSession, source_dir: str, wave_day=DEFAULT_WAVE_DAY, cities=None) -> DataFrame:
    """Best bedroom mix per candidate suburb."""
    return ModelInputs(spark, source_dir, wave_day, cities=cities).best_mix().select(
        "city", "suburb", "chosen_mix", "roi_2027_pct")


def best_build_suburb(spark: SparkSession, source_dir: str, wave_day=DEFAULT_WAVE_DAY, cities=None) -> DataFrame:
    """Best suburb to build in per market."""
    return ModelInputs(spark, source_dir, wave_day, cities=cities).best_build().select(
        "city", "suburb", "chosen_mix", "roi_2027_pct", "equals_best_revenue_suburb")


def roi_sensitivity(spark: SparkSession, source_dir: str, wave_day=DEFAULT_WAVE_DAY, cities=None) -> DataFrame:
    """Projections under conservative, base and optimistic occupancy."""
    m = ModelInputs(spark, source_dir, wave_day, cities=cities)
    return investment.roi_sensitivity(m.units(), m.a)


def roi_by_unit_type(spark: SparkSession, source_dir: str, wave_day=DEFAULT_WAVE_DAY, cities=None) -> DataFrame:
    """Single-unit projection per candidate suburb and bedrooms."""
    m = ModelInputs(spark, source_dir, wave_day, cities=cities)
    return investment.roi_by_unit_type(m.inputs(), m.a)


def best_profile(spark: SparkSession, source_dir: str, wave_day=DEFAULT_WAVE_DAY, cities=None) -> DataFrame:
    """Listing profiles ranked by estimated annual revenue."""
    m = ModelInputs(spark, source_dir, wave_day, cities=cities)
    return investment.best_profile(m.by_type(), m.a)
