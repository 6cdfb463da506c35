"""Multi-market weekly gold: quartiles, occupancy, RevPAR and their series.

Price rows are joined to one details row and one location row per listing
(latest scrape, latest location with aliases applied), bedrooms are bucketed
0-3 and 4 for 4+, and rows without a suburb or bucket are dropped. Weeks
start on Monday of the UTC capture day.

Exact quantiles use Spark's ``percentile`` aggregate, whose partial buffers
are value -> count maps combined map-side; memory per group follows its
number of distinct prices, not its rows. The approximate variants use
``percentile_approx`` / ``approx_count_distinct`` sketches, constant-size
per group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stay_analytics.config import DEFAULT_AS_OF, DEFAULT_OCCUPANCY_RULE, LOW_SAMPLE_MIN, OccupancyRule
from stay_analytics.functions.dates import as_date, captured_between, month_start, utc_day, week_start
from stay_analytics.functions.ordering import latest_per_key
from stay_analytics.operators.clean import bedroom_bucket
from stay_analytics.operators.waves import latest_wave_prices, price_bounds, trailing_period_prices

CUT = ["city", "suburb_norm", "bedrooms"]
GOLD_KEY = [*CUT, "week_start"]
GOLD_COLUMNS = [
    "city", "suburb_norm", "bedrooms", "week_start", "n_listings", "adr_median", "adr_p25", "adr_p75",
    "occupancy_est", "revpar_est", "low_sample", "source_wave_date", "updated_at",
]
GOLD_SCHEMA = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("suburb_norm", T.StringType()),
    T.StructField("bedrooms", T.IntegerType()),
    T.StructField("week_start", T.DateType()),
    T.StructField("n_listings", T.IntegerType()),
    T.StructField("adr_median", T.DecimalType(10, 2)),
    T.StructField("adr_p25", T.DecimalType(10, 2)),
    T.StructField("adr_p75", T.DecimalType(10, 2)),
    T.StructField("occupancy_est", T.DecimalType(5, 4)),
    T.StructField("revpar_est", T.DecimalType(10, 2)),
    T.StructField("low_sample", T.BooleanType()),
    T.StructField("source_wave_date", T.DateType()),
    T.StructField("updated_at", T.TimestampType()),
])


def listing_cuts(details_latest: DataFrame, location_canon: DataFrame) -> DataFrame:
    """One row per listing with its city, canonical suburb and bedroom bucket.

    Listings without a suburb or a bedroom count are dropped. The city is the
    one of the listing's location row.
    """
    return (
        details_latest.select("airbnb_listing_id", bedroom_bucket(F.col("number_of_bedrooms")).alias("bedrooms"))
        .join(location_canon.select("airbnb_listing_id", "city", "suburb_norm"), "airbnb_listing_id")
        .where(F.col("suburb_norm").isNotNull() & F.col("bedrooms").isNotNull())
    )


def with_cut(prices: DataFrame, cuts: DataFrame) -> DataFrame:
    """Attach each fact row's canonical suburb and bedroom bucket.

    The fact row keeps its own city.
    """
    return prices.join(cuts.drop("city"), "airbnb_listing_id")


def _dec(col: Column, precision: int = 10, scale: int = 2) -> Column:
    return F.round(col, scale).cast(f"decimal({precision},{scale})")


# Review-based occupancy -----------------------------------------------------

def _review_points(reviews: DataFrame) -> DataFrame:
    """Review counts without null counts or exact repeats."""
    return reviews.where(F.col("number_of_reviews").isNotNull()).select(
        "airbnb_listing_id", "snapshot_date", "number_of_reviews"
    ).distinct()


def listing_review_occupancy(reviews: DataFrame, as_of_dates: Column | None = None,
                             rule: OccupancyRule = DEFAULT_OCCUPANCY_RULE) -> DataFrame:
    """Per listing and as-of date, review-based occupancy of active listings.

    ``as_of_dates`` is an array column of dates evaluated per listing; by
    default every Sunday (end of a Monday week) from the listing's first
    snapshot until its last snapshot plus the window, i.e. every week in
    which it can be active. Each as-of date needs the latest snapshot on or
    before it (c_end) and on or before it minus the window (c_start): an
    as-of lookup done with a running ``last`` over the listing's own rows.
    The window partition is one listing's snapshots and query points.
    """
    w_days = rule.window_days
    pts = _review_points(reviews)
    if as_of_dates is None:
        span = pts.groupBy("airbnb_listing_id").agg(
            F.min("snapshot_date").alias("_first"), F.max("snapshot_date").alias("_last")
        )
        first_sunday = F.date_add(week_start(F.col("_first")), 6)
        dates = F.sequence(first_sunday, F.date_add(F.col("_last"), w_days - 1), F.expr("INTERVAL 7 DAYS"))
        queries = span.select("airbnb_listing_id", F.explode(dates).alias("as_of"))
    else:
        queries = pts.select("airbnb_listing_id").distinct().select(
            "airbnb_listing_id", F.explode(as_of_dates).alias("as_of")
        )
    q_end = queries.select("airbnb_listing_id", "as_of", F.col("as_of").alias("_at"), F.lit("end").alias("_tag"))
    q_start = queries.select(
        "airbnb_listing_id", "as_of", F.date_sub(F.col("as_of"), w_days).alias("_at"), F.lit("start").alias("_tag")
    )
    snaps = pts.select(
        "airbnb_listing_id", F.lit(None).cast("date").alias("as_of"), F.col("snapshot_date").alias("_at"),
        F.lit(None).cast("string").alias("_tag"),
        F.struct(F.col("snapshot_date").alias("d"), F.col("number_of_reviews").alias("c")).alias("_snap"),
    )
    events = q_end.unionByName(q_start).withColumn("_snap", F.lit(None).cast(snaps.schema["_snap"].dataType))
    events = events.unionByName(snaps)
    # On one date, snapshots sort before query points ("on or before"); ties
    # among snapshots of one date go to the larger count.
    order = Window.partitionBy("airbnb_listing_id").orderBy(
        "_at", F.col("_tag").isNotNull(), F.col("_snap.c")
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    looked = events.withColumn("_seen", F.last("_snap", ignorenulls=True).over(order)).where(F.col("_tag").isNotNull())
    pairs = looked.groupBy("airbnb_listing_id", "as_of").agg(
        F.max(F.when(F.col("_tag") == "end", F.col("_seen"))).alias("_end"),
        F.max(F.when(F.col("_tag") == "start", F.col("_seen"))).alias("_start"),
    )
    active = pairs.where(
        F.col("_end").isNotNull() & F.col("_start").isNotNull()
        & (F.col("_end.d") > F.date_sub(F.col("as_of"), w_days))
    )
    reviews_in_window = F.greatest(F.col("_end.c") - F.col("_start.c"), F.lit(0))
    occ = F.least(
        F.lit(1.0),
        reviews_in_window * F.lit(rule.bookings_per_review * rule.nights_per_booking) / F.lit(float(w_days)),
    )
    return active.select("airbnb_listing_id", "as_of", occ.alias("occupancy"))


def review_occupancy_by_cut(listing_occ: DataFrame, cuts: DataFrame,
                            rule: OccupancyRule = DEFAULT_OCCUPANCY_RULE) -> DataFrame:
    """Mean review occupancy per market cut and as-of date."""
    return (
        listing_occ.join(cuts, "airbnb_listing_id")
        .groupBy(*CUT, "as_of")
        .agg(F.count(F.lit(1)).alias("n_active"), F.avg("occupancy").alias("occupancy_est"))
        .withColumn("method", F.lit(rule.method))
    )


def review_occupancy(reviews: DataFrame, cuts_with_city: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF,
                     rule: OccupancyRule = DEFAULT_OCCUPANCY_RULE) -> DataFrame:
    """Occupancy per market, suburb and bucket at one as-of date."""
    d = as_date(as_of)
    occ = listing_review_occupancy(reviews, F.array(F.lit(d)), rule)
    return review_occupancy_by_cut(occ, cuts_with_city, rule).select(
        *CUT, "as_of", "n_active", "occupancy_est", "method"
    )


# Weekly gold -----------------------------------------------------------------

def weekly_wave_rows(prices: DataFrame) -> DataFrame:
    """Non-null price rows of each market-week's wave, trimmed.

    The wave (``source_wave_date``) is the latest capture day with at least
    half as many rows as the week's fullest day, so the few rows of a capture
    that runs past midnight do not stand for the week. Of its rows, those
    within [p01, p99] of that wave stay.
    """
    rows = (
        prices.where(F.col("price").isNotNull())
        .withColumn("wave_date", utc_day(F.col("aquisition_date")))
        .withColumn("week_start", week_start(F.col("wave_date")))
    )
    keys = ["city", "week_start"]
    days = rows.groupBy(*keys, "wave_date").agg(F.count(F.lit(1)).alias("n"))
    fullest = F.max("n").over(Window.partitionBy(*keys))
    latest = (
        days.withColumn("full_enough", 2 * F.col("n") >= fullest).where("full_enough")
        .groupBy(*keys).agg(F.max("wave_date").alias("wave_date"))
    )
    wave = rows.join(latest, [*keys, "wave_date"])
    bounds = price_bounds(wave, keys)
    return (
        wave.join(bounds, keys)
        .where(F.col("price").between(F.col("p01"), F.col("p99")))
        .withColumnRenamed("wave_date", "source_wave_date")
    )


def prices_of_weeks(prices: DataFrame, weeks: DataFrame) -> DataFrame:
    """Price rows captured in the given market-weeks (city, week_start)."""
    captured = F.struct("city", week_start(utc_day(F.col("aquisition_date"))).alias("week_start"))
    return (
        prices.withColumn("_week", captured)
        .join(weeks.select(F.struct("city", "week_start").alias("_week")), "_week", "left_semi")
        .drop("_week")
    )


def market_metrics(prices: DataFrame, cuts: DataFrame, cut_occupancy: DataFrame,
                   updated_at: dt.datetime | None = None, with_files: bool = False) -> DataFrame:
    """Weekly gold per market, suburb, bedroom bucket and week.

    ``cuts`` maps listings to (suburb_norm, bedrooms); ``cut_occupancy``
    holds review occupancy per (city, suburb_norm, bedrooms, as_of), joined
    at as_of = week_start + 6 days.
    """
    run_time = updated_at or dt.datetime.now(dt.timezone.utc)
    rows = with_cut(weekly_wave_rows(prices), cuts)
    aggs = [
        F.count_distinct("airbnb_listing_id").alias("n_listings"),
        F.percentile("price", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"),
        F.max("source_wave_date").alias("source_wave_date"),
    ]
    if with_files:
        aggs.append(F.array_sort(F.collect_set("source_file")).alias("source_files"))
    grouped = rows.groupBy(*GOLD_KEY).agg(*aggs)
    occ = cut_occupancy.select(
        *CUT, F.date_sub(F.col("as_of"), 6).alias("week_start"), F.col("occupancy_est").alias("_occ")
    )
    out = grouped.join(occ, GOLD_KEY, "left")
    median = _dec(F.col("_q")[1])
    occupancy = _dec(F.col("_occ"), 5, 4)
    cols = [
        "city", "suburb_norm", F.col("bedrooms").cast("int").alias("bedrooms"), "week_start",
        F.col("n_listings").cast("int").alias("n_listings"),
        median.alias("adr_median"), _dec(F.col("_q")[0]).alias("adr_p25"),
        _dec(F.col("_q")[2]).alias("adr_p75"),
        occupancy.alias("occupancy_est"),
        # RevPAR from the published decimals: an exact product, rounded half up.
        F.round(median * occupancy, 2).cast("decimal(10,2)").alias("revpar_est"),
        (F.col("n_listings") < LOW_SAMPLE_MIN).alias("low_sample"),
        "source_wave_date",
        F.lit(run_time).cast("timestamp").alias("updated_at"),
    ]
    if with_files:
        cols.append("source_files")
    return out.select(*cols)


def rank_cuts(gold: DataFrame, measure: str = "adr_median") -> DataFrame:
    """Rank cuts by ``measure`` within market and week; low-sample unranked."""
    if measure not in ("adr_median", "revpar_est"):
        raise ValueError("measure must be adr_median or revpar_est")
    rankable = ~F.col("low_sample") & F.col(measure).isNotNull()
    w = Window.partitionBy("city", "week_start", rankable).orderBy(F.desc(measure))
    return gold.select(
        *GOLD_KEY, F.col(measure).alias("value"), "low_sample",
        F.when(rankable, F.rank().over(w)).cast("int").alias("rank"),
    )


def adr_growth_yoy(gold: DataFrame) -> DataFrame:
    """Year-on-year change of weekly median ADR per cut (52 weeks back)."""
    prev = gold.select(
        *CUT, F.date_add(F.col("week_start"), 364).alias("week_start"), F.col("adr_median").alias("prev_adr_median")
    )
    first = gold.groupBy("city").agg(F.min("week_start").alias("_first"))
    rows = gold.select(*GOLD_KEY, "adr_median").join(prev, GOLD_KEY, "left").join(first, "city")
    status = (
        F.when(F.datediff(F.col("week_start"), F.col("_first")) < 364, F.lit("insufficient_data"))
        .when(F.col("prev_adr_median").isNull(), F.lit("no_prior_cut"))
        .otherwise(F.lit("ok"))
    )
    pct = F.when(
        (status == "ok") & (F.col("prev_adr_median") != 0),
        F.lit(100.0) * (F.col("adr_median") - F.col("prev_adr_median")).cast("double")
        / F.col("prev_adr_median").cast("double"),
    )
    return rows.select(*GOLD_KEY, "adr_median", "prev_adr_median", pct.alias("yoy_pct"), status.alias("status"))


def suburb_detail(gold: DataFrame, weeks: int = 12) -> DataFrame:
    """Latest weekly metrics per cut with its recent median-ADR series."""
    latest = latest_per_key(
        gold.select(*CUT, "week_start", "n_listings", "adr_median", "occupancy_est", "revpar_est", "low_sample"),
        CUT,
        [("week_start", "desc_nulls_last")],
    ).withColumnRenamed("week_start", "latest_week")
    history = (
        gold.select(*CUT, "week_start", "adr_median")
        .join(latest.select(*CUT, "latest_week"), CUT)
        .where(F.col("week_start") > F.date_sub(F.col("latest_week"), 7 * weeks))
        .groupBy(*CUT)
        .agg(F.array_sort(F.collect_list(F.struct("week_start", "adr_median"))).alias("history"))
    )
    return latest.join(history, CUT, "left").select(
        *CUT, "latest_week", "n_listings", "adr_median", "occupancy_est", "revpar_est", "low_sample", "history"
    )


# Trailing-period summaries -------------------------------------------------------

LEVELS = {3: "city", 1: "suburb", 0: "suburb_bedrooms"}


def _level(col: Column) -> Column:
    return F.when(col == 0, F.lit("suburb_bedrooms")).when(col == 1, F.lit("suburb")).otherwise(F.lit("city"))


def market_summary(prices: DataFrame, cuts_with_city: DataFrame, listing_occ: DataFrame,
                   as_of: str | dt.date = DEFAULT_AS_OF, days: int = 28) -> DataFrame:
    """Mean and median ADR, listings, occupancy and RevPAR at three levels.

    Every level is aggregated from the fact rows with grouping sets, never
    from a lower level, since medians and distinct counts do not add up.
    ``listing_occ`` is per-listing review occupancy at ``as_of``.
    """
    rows = with_cut(
        trailing_period_prices(prices, as_of, days).where(F.col("price").isNotNull()),
        cuts_with_city,
    )
    sets = [["city"], ["city", "suburb_norm"], ["city", "suburb_norm", "bedrooms"]]
    facts = (
        rows.groupingSets(sets, "city", "suburb_norm", "bedrooms")
        .agg(
            F.grouping_id().alias("_gid"),
            F.count_distinct("airbnb_listing_id").alias("n_listings"),
            F.avg("price").alias("adr_mean"),
            F.median("price").alias("adr_median"),
        )
    )
    occ_rows = listing_occ.join(cuts_with_city, "airbnb_listing_id")
    occ = occ_rows.groupingSets(sets, "city", "suburb_norm", "bedrooms").agg(
        F.grouping_id().alias("_gid"), F.avg("occupancy").alias("occupancy_est")
    )
    keys = ["city", "suburb_norm", "bedrooms", "_gid"]
    joined = facts.alias("f").join(
        occ.alias("o"),
        [F.col(f"f.{k}").eqNullSafe(F.col(f"o.{k}")) for k in keys],
        "left",
    )
    return joined.select(
        F.col("f.city").alias("city"), _level(F.col("f._gid")).alias("level"),
        F.col("f.suburb_norm").alias("suburb_norm"), F.col("f.bedrooms").cast("int").alias("bedrooms"),
        "n_listings", "adr_mean", "adr_median", "occupancy_est",
        (F.col("adr_median") * F.col("occupancy_est")).alias("revpar_est"),
    )


def calendar_occupancy(prices: DataFrame, cuts: DataFrame, stay_from: str | dt.date = dt.date(2025, 1, 21),
                       stay_to: str | dt.date = dt.date(2025, 2, 19)) -> DataFrame:
    """Share of a stay window's nights each listing prices, per cut."""
    s1, s2 = as_date(stay_from), as_date(stay_to)
    rows = latest_wave_prices(prices, "market").where(F.col("stay_date").between(F.lit(s1), F.lit(s2)))
    available = rows.groupBy("city").agg(F.count_distinct("stay_date").alias("_available"))
    per_listing = rows.groupBy("city", "airbnb_listing_id").agg(
        F.count_distinct(F.when(F.col("price").isNotNull(), F.col("stay_date"))).alias("_priced")
    )
    ratio = per_listing.join(available, "city").withColumn(
        "_ratio", F.col("_priced") / F.col("_available")
    )
    return (
        with_cut(ratio, cuts)
        .groupBy(*CUT)
        .agg(F.count(F.lit(1)).alias("n_listings"), F.avg("_ratio").alias("occupancy_cal"))
        .withColumn("method", F.lit("calendar"))
        .select(*CUT, "n_listings", "occupancy_cal", "method")
    )


def eligible_markets(prices: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF, days: int = 28,
                     minimum: int = 500) -> DataFrame:
    """Markets with at least ``minimum`` listings priced in the period."""
    active = (
        trailing_period_prices(prices, as_of, days)
        .where(F.col("price").isNotNull())
        .groupBy("city")
        .agg(F.count_distinct("airbnb_listing_id").alias("active_listings"))
    )
    cities = prices.select("city").distinct()
    return cities.join(active, "city", "left").select(
        "city", F.coalesce(F.col("active_listings"), F.lit(0)).alias("active_listings"),
        (F.coalesce(F.col("active_listings"), F.lit(0)) >= minimum).alias("eligible"),
    )


def adr_growth_mom(prices: DataFrame, cuts: DataFrame) -> DataFrame:
    """Month-on-month change of median ADR per cut; null after a gap."""
    rows = with_cut(
        prices.where(F.col("price").isNotNull()).withColumn(
            "month", month_start(utc_day(F.col("aquisition_date")))
        ),
        cuts,
    )
    monthly = rows.groupBy(*CUT, "month").agg(F.median("price").alias("median_adr"))
    prev = monthly.select(*CUT, F.add_months(F.col("month"), 1).alias("month"), F.col("median_adr").alias("prev_median_adr"))
    out = monthly.join(prev, [*CUT, "month"], "left")
    pct = F.when(
        F.col("prev_median_adr") != 0,
        F.lit(100.0) * (F.col("median_adr") - F.col("prev_median_adr")) / F.col("prev_median_adr"),
    )
    return out.select(*CUT, "month", "median_adr", "prev_median_adr", pct.alias("mom_pct"))


def adr_history(prices: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF, weeks: int = 12) -> DataFrame:
    """Weekly median ADR per market for the weeks ending with as_of's week."""
    end = as_date(as_of)
    last_monday = end - dt.timedelta(days=end.weekday())
    first_monday = last_monday - dt.timedelta(days=7 * (weeks - 1))
    rows = (
        prices.where(captured_between(F.col("aquisition_date"), first_monday, end) & F.col("price").isNotNull())
        .withColumn("wave_date", utc_day(F.col("aquisition_date")))
        .withColumn("week_start", week_start(F.col("wave_date")))
    )
    latest = rows.groupBy("city", "week_start").agg(F.max("wave_date").alias("wave_date"))
    return (
        rows.join(latest, ["city", "week_start", "wave_date"])
        .groupBy("city", "week_start", "wave_date")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.median("price").alias("median_adr"))
    )


def approx_market_percentiles(prices: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Sketch-based ADR quartiles per market and capture week."""
    rows = prices.where(F.col("price").isNotNull()).withColumn(
        "week_start", week_start(utc_day(F.col("aquisition_date")))
    )
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    return rows.groupBy("city", "week_start").agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q")).select(
        "city", "week_start", "n_rows", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"),
    )


def approx_active_listings(prices: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct priced listings per market-week."""
    rows = prices.withColumn("week_start", week_start(utc_day(F.col("aquisition_date"))))
    priced_id = F.when(F.col("price").isNotNull(), F.col("airbnb_listing_id"))
    return rows.groupBy("city", "week_start").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(priced_id, rsd).alias("active_listings_approx"),
    )


def lead_time_price_change(prices: DataFrame) -> DataFrame:
    """Change between successive captures of one listing-night by lead weeks.

    Prices are first averaged per listing, night and capture day (so a
    listing with many rates per night becomes one value per capture), then
    each listing-night's captures are ordered with ``lag``; a window
    partition holds one listing-night's few capture days.
    """
    daily = (
        prices.where(F.col("price").isNotNull())
        .withColumn("_day", utc_day(F.col("aquisition_date")))
        .groupBy("city", "airbnb_listing_id", "stay_date", "_day")
        .agg(F.avg("price").alias("_p"))
    )
    w = Window.partitionBy("city", "airbnb_listing_id", "stay_date").orderBy("_day")
    pairs = daily.withColumn("_p0", F.lag("_p").over(w)).where(F.col("_p0") > 0)
    changes = pairs.select(
        "city",
        F.floor(F.datediff(F.col("stay_date"), F.col("_day")) / 7).cast("int").alias("lead_weeks"),
        (F.lit(100.0) * (F.col("_p") - F.col("_p0")) / F.col("_p0")).alias("_chg"),
    )
    return changes.groupBy("city", "lead_weeks").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.avg("_chg").alias("mean_change_pct"),
        F.median("_chg").alias("median_change_pct"),
    )


# Seasonality -----------------------------------------------------------------

def seasonality_index(prices: DataFrame, location_canon: DataFrame, trailing_months: int = 12) -> DataFrame:
    """Monthly median nightly rate per market and suburb against the market's year.

    ``month`` is the first day of the priced night's month. For every market,
    suburb and month: the median of all non-null captured prices for nights
    in that month (repeats counted), and the market's median over the
    ``trailing_months`` stay months ending with it, all suburbs included.
    ``seasonality_index`` is their ratio; ``full_year`` says whether the
    market had priced nights in every month of the trailing window.

    The trailing median never copies price rows into each window: rows are
    first reduced to (market, month, price) counts, those counts are spread
    over the windows they belong to, and ``percentile`` with a frequency
    argument reads them. The work follows the number of distinct prices,
    not rows. Rows whose listing has no suburb count only in the market
    median; the suburb's city is that of the price row.
    """
    rows = prices.where(F.col("price").isNotNull()).select(
        "airbnb_listing_id", "city", month_start(F.col("stay_date")).alias("month"), "price"
    )
    by_suburb = (
        rows.join(location_canon.select("airbnb_listing_id", "suburb_norm"), "airbnb_listing_id")
        .where(F.col("suburb_norm").isNotNull())
        .groupBy("city", "suburb_norm", "month")
        .agg(
            F.count_distinct("airbnb_listing_id").alias("n_listings"),
            F.count(F.lit(1)).alias("n_rows"),
            F.median("price").alias("month_median_adr"),
        )
    )
    counts = rows.groupBy("city", "month", "price").agg(F.count(F.lit(1)).alias("_c"))
    windows = F.sequence(
        F.col("month"), F.add_months(F.col("month"), trailing_months - 1), F.expr("INTERVAL 1 MONTH")
    )
    trailing = (
        counts.select("city", "month", "price", "_c", F.explode(windows).alias("_window_end"))
        .groupBy("city", "_window_end")
        .agg(
            F.percentile("price", F.lit(0.5), F.col("_c")).alias("trailing_median_adr"),
            F.count_distinct("month").alias("trailing_months"),
        )
        .withColumnRenamed("_window_end", "month")
    )
    ratio = F.try_divide(F.col("month_median_adr"), F.col("trailing_median_adr"))
    return by_suburb.join(trailing, ["city", "month"]).select(
        "city", "suburb_norm", "month", F.col("n_listings").cast("int").alias("n_listings"), "n_rows",
        "month_median_adr", "trailing_median_adr", F.col("trailing_months").cast("int").alias("trailing_months"),
        (F.col("trailing_months") == trailing_months).alias("full_year"),
        F.round(ratio, 4).alias("seasonality_index"),
    )


def market_entry_scorecard(supply: DataFrame, summary: DataFrame, sale_cost: DataFrame, waves: DataFrame, builds: DataFrame) -> DataFrame:
    """One row per market in ``supply`` with what speaks for entering it, ranked by building return.

    The other tables have at most one row per market; what a market lacks is
    null. Only eligible markets with a return are ranked.
    """
    rows = (
        supply.join(summary.select("city", "adr_median", "occupancy_est", "revpar_est"), "city", "left")
        .join(sale_cost, "city", "left").join(waves, "city", "left")
        .join(builds.select("city", F.col("suburb").alias("build_suburb"), "chosen_mix", "roi_2027_pct"), "city", "left")
    )
    ranked = F.col("eligible") & F.col("roi_2027_pct").isNotNull()
    # One row per market, so one task can order them.
    order = Window.partitionBy(ranked).orderBy(F.desc("roi_2027_pct"))
    return rows.select(
        "city", "active_listings", "eligible", "adr_median", "occupancy_est", "revpar_est", "median_cost_per_m2_brl", "wave_date",
        "build_suburb", "chosen_mix", "roi_2027_pct", F.when(ranked, F.rank().over(order)).cast("int").alias("entry_rank"),
    )
