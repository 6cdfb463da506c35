"""Named jobs for the multi-market weekly gold and the wave studies.

Each job takes ``(spark, source_dir)`` plus keyword parameters and returns a
lazy DataFrame. Jobs on the weekly gold compute and write it on each call,
unless ``gold_dir`` names a folder where it is stored. ``cities`` limits a job
to some markets; these get the same rows as in a run for all.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stay_analytics.config import DEFAULT_AS_OF, DEFAULT_WAVE_DAY
from stay_analytics.functions.dates import as_date
from stay_analytics.functions.ordering import latest_per_key
from stay_analytics.operators import clean, comparables, costs, drivers, market, studies, supply
from stay_analytics.plans.reports import ModelInputs, WaveInputs, _memo
from stay_analytics.session import materialize, run_folder
from stay_analytics.sources.gold import read_gold, write_gold
from stay_analytics.sources.tables import Sources, of_cities


class MarketInputs:
    """Silver inputs of the weekly gold: prices, listing cuts, occupancy.

    With ``cities``, only price rows of these markets are read. With
    ``gold_dir``, the gold table is the one stored there.
    """

    def __init__(self, spark: SparkSession, source_dir: str, updated_at: dt.datetime | None = None,
                 cities: Sequence[str] | None = None, gold_dir: str | None = None):
        self.spark = spark
        self.src = Sources(spark, source_dir)
        self.updated_at = updated_at
        self.cities = cities
        self.gold_dir = gold_dir

    @_memo
    def prices(self) -> DataFrame:
        return of_cities(self.src.prices(), self.cities)

    @_memo
    def location_canon(self) -> DataFrame:
        return clean.canonical_location(self.src.locations(), self.src.aliases())

    @_memo
    def cuts(self) -> DataFrame:
        """Listing -> (city, suburb_norm, bedrooms); reused by every weekly job."""
        details = clean.latest_details(self.src.details())
        return materialize(market.listing_cuts(details, self.location_canon()))

    @_memo
    def weekly_occupancy(self) -> DataFrame:
        occ = market.listing_review_occupancy(self.src.reviews())
        return market.review_occupancy_by_cut(occ, self.cuts())

    def gold(self, with_files: bool = False, weeks: DataFrame | None = None) -> DataFrame:
        """The weekly gold, of all market-weeks or of those in ``weeks`` (city, week_start)."""
        prices = self.prices() if weeks is None else market.prices_of_weeks(self.prices(), weeks)
        return market.market_metrics(prices, self.cuts(), self.weekly_occupancy(), self.updated_at, with_files)

    @_memo
    def gold_table(self) -> DataFrame:
        """The weekly gold, written by city and week and read back, or read if it is stored already."""
        if self.gold_dir is not None:
            return of_cities(read_gold(self.spark, self.gold_dir), self.cities)
        path = run_folder(self.spark, "market-metrics")
        write_gold(self.gold(), path)
        return read_gold(self.spark, path)


def review_occupancy(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Review-based occupancy per market, suburb and bedroom bucket."""
    m = MarketInputs(spark, source_dir)
    return market.review_occupancy(m.src.reviews(), m.cuts(), as_of)


def market_metrics(spark: SparkSession, source_dir: str, updated_at: dt.datetime | None = None, cities=None) -> DataFrame:
    """Weekly gold: listings, ADR quartiles, occupancy, RevPAR, low-sample flag.

    Writes the table by city and week into a new folder and returns it read back.
    """
    return MarketInputs(spark, source_dir, updated_at, cities).gold_table()


def rank_cuts(spark: SparkSession, source_dir: str, measure: str = "adr_median", cities=None, gold_dir: str | None = None) -> DataFrame:
    """Weekly cuts ranked by a measure within market and week."""
    return market.rank_cuts(MarketInputs(spark, source_dir, cities=cities, gold_dir=gold_dir).gold_table(), measure)


def adr_growth_yoy(spark: SparkSession, source_dir: str, cities=None, gold_dir: str | None = None) -> DataFrame:
    """Year-on-year change of weekly median ADR per cut."""
    return market.adr_growth_yoy(MarketInputs(spark, source_dir, cities=cities, gold_dir=gold_dir).gold_table())


def suburb_detail(spark: SparkSession, source_dir: str, cities=None, gold_dir: str | None = None) -> DataFrame:
    """Latest weekly metrics per cut with its 12-week median ADR series."""
    return market.suburb_detail(MarketInputs(spark, source_dir, cities=cities, gold_dir=gold_dir).gold_table())


def market_summary(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, days: int = 28) -> DataFrame:
    """Trailing-period overview at city, suburb and suburb-bedroom level."""
    m = MarketInputs(spark, source_dir)
    occ = market.listing_review_occupancy(m.src.reviews(), _single_date(as_of))
    return market.market_summary(m.prices(), m.cuts(), occ.drop("as_of"), as_of, days)


def _single_date(day):
    return F.array(F.lit(as_date(day)))


def calendar_occupancy(spark: SparkSession, source_dir: str, stay_from=dt.date(2025, 1, 21),
                       stay_to=dt.date(2025, 2, 19)) -> DataFrame:
    """Share of a stay window's nights priced, per cut."""
    m = MarketInputs(spark, source_dir)
    return market.calendar_occupancy(m.prices(), m.cuts(), stay_from, stay_to)


def eligible_markets(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, days: int = 28,
                     minimum: int = 500) -> DataFrame:
    """Markets with enough listings priced in the trailing period."""
    return market.eligible_markets(Sources(spark, source_dir).prices(), as_of, days, minimum)


def adr_growth_mom(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-on-month change of median ADR per cut."""
    m = MarketInputs(spark, source_dir)
    return market.adr_growth_mom(m.prices(), m.cuts())


def adr_history(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Weekly median ADR per market over the last 12 weeks."""
    return market.adr_history(Sources(spark, source_dir).prices(), as_of)


def approx_market_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch ADR quartiles per market and capture week."""
    return market.approx_market_percentiles(Sources(spark, source_dir).prices())


def approx_active_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch count of distinct priced listings per market and week."""
    return market.approx_active_listings(Sources(spark, source_dir).prices())


def lead_time_price_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price change between successive captures by weeks of lead time."""
    return market.lead_time_price_change(Sources(spark, source_dir).prices())


# Wave studies ----------------------------------------------------------------

def revenue_by_cut(spark: SparkSession, source_dir: str, wave_day=DEFAULT_WAVE_DAY) -> DataFrame:
    """Suburb and suburb x bedrooms cuts in one table."""
    w = WaveInputs(spark, source_dir, wave_day)
    return studies.revenue_by_cut(w.wave(), w.details(), w.location(), w.host())


def rank_correlations(spark: SparkSession, source_dir: str, wave_day=DEFAULT_WAVE_DAY) -> DataFrame:
    """Pearson and Spearman correlations of price per suburb and measure."""
    w = WaveInputs(spark, source_dir, wave_day)
    return studies.rank_correlations(w.wave(), w.details(), w.location(), w.host())


def stay_period_adr(spark: SparkSession, source_dir: str, wave_day=DEFAULT_WAVE_DAY,
                    stay_from=dt.date(2025, 2, 1), stay_to=dt.date(2025, 3, 8)) -> DataFrame:
    """Median wave price for a range of stay nights per suburb and bedrooms."""
    w = WaveInputs(spark, source_dir, wave_day)
    return studies.stay_period_adr(w.wave(), w.details(), w.location(), stay_from, stay_to)


def effective_daily_cost(spark: SparkSession, source_dir: str, wave_day=DEFAULT_WAVE_DAY,
                         nights: int = 3) -> DataFrame:
    """Guest's daily cost with the cleaning fee spread over the stay."""
    w = WaveInputs(spark, source_dir, wave_day)
    return studies.effective_daily_cost(w.wave(), w.details(), w.location(), nights)


def system_price(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Trailing-quarter mean price per suburb on de-duplicated inputs."""
    m = MarketInputs(spark, source_dir)
    return studies.system_price(m.prices(), m.location_canon(), as_of)


def portfolio_vs_market(spark: SparkSession, source_dir: str, wave_day=DEFAULT_WAVE_DAY) -> DataFrame:
    """Managed listings' wave price against their cut's market ADR."""
    w = WaveInputs(spark, source_dir, wave_day)
    details = clean.latest_details(w.details())
    return studies.portfolio_vs_market(w.src.managed(), w.wave(), details, w.location(), w.by_suburb_bedrooms())


def suburb_comparison(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, days: int = 28) -> DataFrame:
    """Suburb view with ADR, occupancy, RevPAR, sale cost and long-let rent."""
    summary = market_summary(spark, source_dir, as_of, days)
    ads = Sources(spark, source_dir).ads()
    return studies.suburb_comparison(summary, costs.median_cost_per_m2(ads), costs.long_let_rent(ads))



def seasonality_index(spark: SparkSession, source_dir: str, trailing_months: int = 12) -> DataFrame:
    """Monthly median rate per market and suburb relative to the market's trailing year."""
    m = MarketInputs(spark, source_dir)
    return market.seasonality_index(m.prices(), m.location_canon(), trailing_months)


# Listings side by side ---------------------------------------------------------

def managed_listing_comparables(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The ten nearest comparable listings of each managed listing, with prices."""
    src = Sources(spark, source_dir)
    return comparables.managed_listing_comparables(
        src.managed(), src.prices(), clean.latest_details(src.details()), clean.latest_location(src.locations()), as_of
    )


def suburb_alias_suggestions(spark: SparkSession, source_dir: str) -> DataFrame:
    """A canonical suburb proposed for every unknown suburb name."""
    src = Sources(spark, source_dir)
    return supply.suburb_alias_suggestions(src.locations(), src.ads(), src.aliases(), src.market_suburbs())


def listing_supply_flow(spark: SparkSession, source_dir: str, cities=None) -> DataFrame:
    """Listings per market, suburb and month that are new, continue, return or leave."""
    m = MarketInputs(spark, source_dir, cities=cities)
    return supply.listing_supply_flow(m.prices(), m.location_canon())


def adr_drivers(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Share of the nightly price that each listing attribute explains, per market."""
    m = MarketInputs(spark, source_dir)
    hosts = clean.latest_host(m.src.raw("host_snapshots")).select("owner_id", "is_superhost")
    listings = (
        clean.latest_details(m.src.details())
        .join(comparables.listing_prices(m.prices(), as_of), "airbnb_listing_id")
        .join(m.location_canon().select("airbnb_listing_id", "suburb_norm"), "airbnb_listing_id", "left")
        .join(hosts, "owner_id", "left")
    )
    return drivers.adr_drivers(listings)


def amenity_premium(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Price of listings with an amenity relative to like listings without it, per market."""
    m = MarketInputs(spark, source_dir)
    details = latest_per_key(
        m.src.details().select("airbnb_listing_id", "city", "number_of_bedrooms", "amenities", "scraped_at", "number_of_reviews", "title"),
        ["airbnb_listing_id"], clean.DETAILS_ORDER,
    )
    listings = (
        details.join(m.location_canon().select("airbnb_listing_id", "suburb_norm"), "airbnb_listing_id")
        .join(comparables.listing_prices(m.prices(), as_of), "airbnb_listing_id")
    )
    return drivers.amenity_premium(listings)


def market_entry_scorecard(spark: SparkSession, source_dir: str, cities=None, as_of=DEFAULT_AS_OF, gold_dir: str | None = None) -> DataFrame:
    """Supply, price, occupancy, sale cost and best building return of each market, ranked for entry.

    The building model runs on each market's own latest wave up to ``as_of``.
    """
    m = MarketInputs(spark, source_dir, cities=cities, gold_dir=gold_dir)
    occupancy = market.listing_review_occupancy(m.src.reviews(), _single_date(as_of)).drop("as_of")
    summary = market.market_summary(m.prices(), m.cuts(), occupancy, as_of).where("level = 'city'")
    known = m.gold_table() if gold_dir else m.gold()
    waves = materialize(known.where(F.col("source_wave_date") <= F.lit(as_date(as_of))).groupBy("city").agg(F.max("source_wave_date").alias("wave_date")))
    sale_cost = costs.valid_sale_ads(of_cities(m.src.ads(), cities)).groupBy("city").agg(F.median("price_per_m2").alias("median_cost_per_m2_brl"))
    builds = ModelInputs(spark, source_dir, waves, cities=cities).best_build()
    return market.market_entry_scorecard(market.eligible_markets(m.prices(), as_of), summary, sale_cost, waves, builds)
