"""The build-investment model as table operators.

For every market and every reliable candidate suburb at once, estimate the
nightly rate, build cost and condominium fee of 2- and 3-bedroom units,
place the suburb in an occupancy band, project three years of revenue,
operating cost and return for each bedroom mix, and choose the best mix and
the best suburb to build in.

The model's inputs are gathered once, by ``candidate_inputs``, into one
small table with a row per candidate suburb and bedroom count (ADR, build
cost, fee and occupancy band with the source of each estimate). Everything
after that is derived from this table with ``explode`` over the fixed grids
(bedroom mixes, years, sensitivity cases), one grouped sum and a few
windows over per-suburb rows, never with a cross join and without another
pass over the fact rows. Fallbacks test whether a row exists (a match
marker), not whether its value is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stay_analytics.config import DEFAULT_ASSUMPTIONS, Assumptions
from stay_analytics.functions.numeric import round_half_away, round_half_even
from stay_analytics.operators.metrics import nearest_rank_terciles

ROI_COLUMNS = ["year", "revenue_brl", "opex_brl", "noi_brl", "investment_brl", "roi_pct"]
CELL = ["city", "suburb", "bedrooms"]


def _int_array(values) -> Column:
    return F.array(*[F.lit(int(v)) for v in values])


def _lookup(pairs, key: Column, cast: str) -> Column:
    """Value of ``key`` in a small literal map, e.g. area by bedrooms."""
    m = F.create_map(*[x for k, v in pairs for x in (F.lit(k), F.lit(v))])
    return m[key].cast(cast)


def candidates(by_suburb: DataFrame) -> DataFrame:
    """Reliable, named suburbs of each market: the places a building may go."""
    return by_suburb.where(F.col("reliable") & F.col("suburb").isNotNull()).select(
        "city", "suburb", F.col("adr_brl").alias("suburb_adr"), "n_listings_priced"
    )


def candidate_bedrooms(cands: DataFrame, a: Assumptions = DEFAULT_ASSUMPTIONS) -> DataFrame:
    return cands.withColumn("bedrooms", F.explode(_int_array(a.bedrooms)))


# Input lookups: each is a small per-cut table with a match marker. ------------

def _adr_cells(by_suburb_bedrooms: DataFrame) -> DataFrame:
    return by_suburb_bedrooms.where(F.col("reliable")).select(
        "city", "suburb", F.col("number_of_bedrooms").cast("int").alias("bedrooms"),
        F.col("adr_brl").alias("_cell_adr"), F.lit(True).alias("_cell"),
    )


def _bedroom_adrs(by_bedrooms: DataFrame) -> DataFrame:
    return by_bedrooms.where(F.col("number_of_bedrooms").isNotNull()).select(
        "city", F.col("number_of_bedrooms").cast("int").alias("bedrooms"),
        F.col("adr_brl").alias("_bed_adr"), F.lit(True).alias("_bed"),
    )


def _cost_lookups(cost_cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    cells = cost_cells.select(
        "city", "suburb", F.col("bedrooms").cast("int").alias("bedrooms"),
        F.col("avg_price_per_m2_brl").alias("_cost_cell"), F.lit(True).alias("_cost_found"),
    )
    market = cost_cells.groupBy("city").agg(F.avg("avg_price_per_m2_brl").alias("_cost_market"))
    return cells, market


def _fee_lookups(condo_fees: DataFrame) -> tuple[DataFrame, DataFrame]:
    cells = condo_fees.select(
        "city", "suburb", F.col("avg_condo_fee_brl").alias("_fee_cell"), F.lit(True).alias("_fee_found")
    )
    market = condo_fees.groupBy("city").agg(F.avg("avg_condo_fee_brl").alias("_fee_market"))
    return cells, market


# Estimate expressions over the joined lookups. --------------------------------

def _adr_value() -> Column:
    base = F.when(F.col("_bed"), F.col("_bed_adr")).otherwise(F.col("global_adr"))
    scaled = round_half_even(base * F.try_divide(F.col("suburb_adr"), F.col("global_adr")), 0)
    return F.when(F.col("_cell"), F.col("_cell_adr")).otherwise(scaled)


def _adr_source() -> Column:
    return (
        F.when(F.col("_cell"), F.lit("cell"))
        .when(F.col("_bed"), F.lit("scaled_bedrooms"))
        .otherwise(F.lit("scaled_global"))
    )


def _cost_value() -> Column:
    return F.when(F.col("_cost_found"), F.col("_cost_cell")).otherwise(F.col("_cost_market"))


def _cost_source() -> Column:
    return F.when(F.col("_cost_found"), F.lit("cell")).otherwise(F.lit("market_mean"))


def _fee_value() -> Column:
    return F.when(F.col("_fee_found"), F.col("_fee_cell")).otherwise(F.col("_fee_market"))


def _fee_source() -> Column:
    return F.when(F.col("_fee_found"), F.lit("suburb")).otherwise(F.lit("market_mean"))


def band(n: Column, reviews: Column, p33: Column, p66: Column, a: Assumptions = DEFAULT_ASSUMPTIONS) -> Column:
    """Occupancy band from listing count and review level; null tests fail."""
    return (
        F.when((n >= a.high_min_listings) & (reviews >= p66), F.lit(a.occupancy_high))
        .when((n >= a.mid_min_listings) & (reviews >= p33), F.lit(a.occupancy_mid))
        .otherwise(F.lit(a.occupancy_low))
    )


def _band_value(a: Assumptions) -> Column:
    return band(F.col("n_listings_priced"), F.col("avg_reviews"), F.col("reviews_p33"), F.col("reviews_p66"), a)


def candidate_inputs(by_suburb: DataFrame, by_suburb_bedrooms: DataFrame, by_bedrooms: DataFrame,
                     global_adr: DataFrame, cost_cells: DataFrame, condo_fees: DataFrame, demand: DataFrame,
                     terciles: DataFrame, a: Assumptions = DEFAULT_ASSUMPTIONS) -> DataFrame:
    """Every model input per candidate suburb and bedroom count, in one table.

    Each gold table enters the plan once; the result has one row per
    candidate suburb and bedroom count and is worth materializing before the
    model reads it many times.
    """
    cost_cell, cost_market = _cost_lookups(cost_cells)
    fee_cell, fee_market = _fee_lookups(condo_fees)
    rows = (
        candidate_bedrooms(candidates(by_suburb), a)
        .join(_adr_cells(by_suburb_bedrooms), CELL, "left")
        .join(_bedroom_adrs(by_bedrooms), ["city", "bedrooms"], "left")
        .join(global_adr.select("city", "global_adr"), "city", "left")
        .join(cost_cell, CELL, "left")
        .join(cost_market, "city", "left")
        .join(fee_cell, ["city", "suburb"], "left")
        .join(fee_market, "city", "left")
        .join(demand.select("city", "suburb", "avg_reviews"), ["city", "suburb"], "left")
        .join(terciles, "city", "left")
    )
    return rows.select(
        "city", "suburb", F.col("bedrooms").cast("int").alias("bedrooms"), "suburb_adr", "n_listings_priced",
        "avg_reviews",
        _adr_value().alias("adr"), _adr_source().alias("adr_source"),
        _cost_value().alias("cost_per_m2"), _cost_source().alias("cost_source"),
        _fee_value().alias("condo_fee"), _fee_source().alias("fee_source"),
        _band_value(a).alias("base_occupancy"),
    )


# Single estimates: views of the inputs table. -----------------------------------

def estimate_adr(inputs: DataFrame) -> DataFrame:
    """Nightly rate per candidate suburb and bedroom count.

    A reliable suburb x bedrooms cell gives its own ADR. Otherwise the
    market's ADR for that bedroom count (or the wave's global ADR when the
    market has no such row) is scaled by the suburb's premium over the global
    ADR and rounded half to even.
    """
    return inputs.select(*CELL, "adr", F.col("adr_source").alias("source"))


def estimate_cost_per_m2(inputs: DataFrame) -> DataFrame:
    """Sale value per m2 per candidate cell; else the market's mean of cells."""
    return inputs.select(*CELL, "cost_per_m2", F.col("cost_source").alias("source"))


def estimate_condo_fee(inputs: DataFrame) -> DataFrame:
    """Monthly condo fee per candidate suburb; else the market's mean fee."""
    return inputs.select("city", "suburb", "condo_fee", F.col("fee_source").alias("source")).distinct()


def occupancy_band(inputs: DataFrame) -> DataFrame:
    """Base occupancy per candidate suburb; a missing demand row gives low."""
    return inputs.select("city", "suburb", "n_listings_priced", "avg_reviews", "base_occupancy").distinct()


# Projection. -----------------------------------------------------------------------

def _mix_entries(a: Assumptions) -> Column:
    return F.array(*[
        F.struct(F.lit(name).alias("scenario"), F.lit(b).alias("bedrooms"), F.lit(u).alias("units"))
        for name, mix in a.mixes
        for b, u in mix
    ])


def scenario_units(inputs: DataFrame, a: Assumptions = DEFAULT_ASSUMPTIONS) -> DataFrame:
    """Unit rows per candidate suburb, mix scenario and bedrooms.

    Each input row (one bedroom count) takes the mix entries for its bedroom
    count, so no join is needed. Keeps the suburb's ADR and occupancy band
    for the projection.
    """
    rows = inputs.select("*", F.explode(_mix_entries(a)).alias("_m")).where(F.col("_m.bedrooms") == F.col("bedrooms"))
    return rows.select(
        "city", "suburb", F.col("_m.scenario").alias("scenario"), "bedrooms",
        F.col("_m.units").cast("int").alias("units"), "adr",
        _lookup(a.unit_area_m2, F.col("bedrooms"), "double").alias("area_m2"),
        "cost_per_m2", "condo_fee", "suburb_adr", F.col("base_occupancy").alias("occupancy"),
    )


UNIT_COLUMNS = ["city", "suburb", "scenario", "bedrooms", "units", "adr", "area_m2", "cost_per_m2", "condo_fee"]


def _years(a: Assumptions) -> Column:
    growth = dict(a.adr_growth)
    return F.array(*[
        F.struct(F.lit(y).alias("year"), F.lit(growth[y]).alias("growth"), F.lit(r).alias("ramp"))
        for y, r in a.occupancy_ramp
    ])


def cashflows(units: DataFrame, a: Assumptions = DEFAULT_ASSUMPTIONS) -> DataFrame:
    """Unrounded yearly revenue, opex and investment per unit row.

    ``units`` carries an ``occupancy`` column. Revenue multiplies in the
    model's order, (adr x growth) x (occ x ramp) x 365 x units, because
    results that sit on a half depend on it. Other columns are kept.
    """
    rows = units.select("*", F.explode(_years(a)).alias("_y"))
    revenue = (
        (F.col("adr") * F.col("_y.growth")) * (F.col("occupancy") * F.col("_y.ramp")) * F.lit(365)
        * F.col("units")
    )
    opex = (
        F.col("condo_fee") * F.lit(12) * F.col("units")
        + F.col("revenue") * F.lit(a.management_fee_pct)
        + F.col("revenue") * F.lit(a.maintenance_pct)
    )
    investment = F.col("cost_per_m2") * F.col("area_m2") * F.lit(a.build_cost_share) * F.col("units")
    return (
        rows.withColumn("year", F.col("_y.year").cast("int"))
        .withColumn("revenue", revenue)
        .withColumn("opex", opex)
        .withColumn("investment", investment)
        .drop("_y")
    )


def annual_cashflows(units: DataFrame, bands: DataFrame | None = None,
                     a: Assumptions = DEFAULT_ASSUMPTIONS) -> DataFrame:
    """Per unit row and year: revenue, opex and investment, unrounded.

    Occupancy comes from ``units.occupancy`` or, if given, from ``bands``.
    """
    if bands is not None:
        units = units.select(*UNIT_COLUMNS).join(
            bands.select("city", "suburb", F.col("base_occupancy").alias("occupancy")), ["city", "suburb"], "left"
        )
    flows = cashflows(units, a)
    return flows.select("city", "suburb", "scenario", "bedrooms", "year", "revenue", "opex", "investment")


def rounded_projection(flows: DataFrame, keys: list[str]) -> DataFrame:
    """Sum unit rows per ``keys`` and year, then round last.

    ``keys`` may include columns that are constant within a scenario (the
    suburb's ADR or occupancy) to carry them along without a join.
    """
    sums = flows.groupBy(*keys, "year").agg(
        F.sum("revenue").alias("_r"), F.sum("opex").alias("_o"), F.sum("investment").alias("_i")
    )
    noi = F.col("_r") - F.col("_o")
    return sums.select(
        *keys, "year",
        round_half_even(F.col("_r"), 0).alias("revenue_brl"),
        round_half_even(F.col("_o"), 0).alias("opex_brl"),
        round_half_even(noi, 0).alias("noi_brl"),
        round_half_even(F.col("_i"), 0).alias("investment_brl"),
        round_half_even(F.try_divide(F.lit(100.0) * noi, F.nullif(F.col("_i"), F.lit(0.0))), 2).alias("roi_pct"),
    )


def scenario_projection(units: DataFrame, a: Assumptions = DEFAULT_ASSUMPTIONS) -> DataFrame:
    """Yearly projection per suburb and scenario, with the suburb's ADR and band."""
    return rounded_projection(
        cashflows(units, a), ["city", "suburb", "scenario", "suburb_adr", "occupancy"]
    )


def project_roi(flows_or_projection: DataFrame) -> DataFrame:
    """Yearly revenue, opex, NOI, investment and ROI per suburb and scenario."""
    df = flows_or_projection
    if "revenue" in df.columns:
        df = rounded_projection(df, ["city", "suburb", "scenario"])
    return df.select("city", "suburb", "scenario", *ROI_COLUMNS)


def _scenario_rank(a: Assumptions) -> Column:
    return F.array_position(F.array(*[F.lit(n) for n, _ in a.mixes]), F.col("scenario"))


def best_mix_per_suburb(roi: DataFrame, a: Assumptions = DEFAULT_ASSUMPTIONS, keep: list[str] | None = None) -> DataFrame:
    """Per candidate suburb, the mix with the highest final-year ROI.

    Ties go to the mix declared first. One window partition holds one
    suburb's few scenarios. ``keep`` names extra columns to carry along.
    """
    w = Window.partitionBy("city", "suburb").orderBy(F.desc_nulls_last("roi_pct"), _scenario_rank(a))
    return (
        roi.where(F.col("year") == a.final_year)
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select("city", "suburb", F.col("scenario").alias("chosen_mix"), F.col("roi_pct").alias("roi_2027_pct"),
                *(keep or []))
    )


def best_revenue_suburb(inputs: DataFrame) -> DataFrame:
    """Per market, the candidate suburb with the highest rounded ADR."""
    suburbs = inputs.select("city", "suburb", "suburb_adr", "n_listings_priced").distinct()
    w = Window.partitionBy("city").orderBy(F.desc("suburb_adr"), F.desc("n_listings_priced"), F.asc("suburb"))
    return (
        suburbs.where(F.col("suburb_adr").isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select("city", "suburb", F.col("suburb_adr").alias("adr_brl"), "n_listings_priced")
    )


def best_build_suburb(best_mix: DataFrame, best_revenue: DataFrame) -> DataFrame:
    """Per market, the suburb whose best mix has the highest final-year ROI.

    ``best_mix`` carries each suburb's ADR (``suburb_adr``) for the tie-break.
    """
    w = Window.partitionBy("city").orderBy(
        F.desc_nulls_last("roi_2027_pct"), F.desc_nulls_last("suburb_adr"), F.asc("suburb")
    )
    best = best_mix.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
    return best.join(best_revenue.select("city", F.col("suburb").alias("_best_rev")), "city", "left").select(
        "city", "suburb", "chosen_mix", "roi_2027_pct",
        F.coalesce(F.col("suburb") == F.col("_best_rev"), F.lit(False)).alias("equals_best_revenue_suburb"),
        *[c for c in best_mix.columns if c not in ("city", "suburb", "chosen_mix", "roi_2027_pct")],
    )


def _sorted_map(key: Column, value: Column) -> Column:
    """Aggregate expression: a map built from entries sorted by key (nulls skipped)."""
    return F.map_from_entries(F.array_sort(F.collect_list(F.when(key.isNotNull(), F.struct(
        key.alias("k"), value.alias("v"))))))


def investment_answers(inputs: DataFrame, projection: DataFrame, best_mix: DataFrame, best_build: DataFrame,
                       best_revenue: DataFrame, a: Assumptions = DEFAULT_ASSUMPTIONS) -> DataFrame:
    """One answer row per market: where to build, with which mix and return.

    The nested columns are grouped ``collect_list`` over rows bounded per
    market by its candidate suburbs, mixes and years.
    """
    build = best_build.select(
        "city", F.col("suburb").alias("build_suburb"), "chosen_mix",
        F.col("equals_best_revenue_suburb").alias("build_suburb_equals_best_revenue_suburb"),
        F.col("occupancy").alias("base_occupancy_assumption"),
    )
    target = build.select("city", F.col("build_suburb").alias("suburb"), "chosen_mix")
    final = F.col("year") == a.final_year
    chosen = F.col("scenario") == F.col("chosen_mix")
    per_build = projection.join(target, ["city", "suburb"]).groupBy("city").agg(
        _sorted_map(F.when(final, F.col("scenario")), F.col("roi_pct")).alias("bedroom_mix_scenarios_2027_roi_pct"),
        F.array_sort(F.collect_list(F.when(chosen, F.struct(*[F.col(c) for c in ROI_COLUMNS])))).alias(
            "roi_projection"
        ),
    )
    adr_map = inputs.join(target.drop("chosen_mix"), ["city", "suburb"]).groupBy("city").agg(
        _sorted_map(F.col("bedrooms").cast("int"), F.col("adr")).alias("adr_by_bedrooms_brl")
    )
    per_candidate = best_mix.groupBy("city").agg(
        _sorted_map(F.col("suburb"), F.col("roi_2027_pct")).alias("roi_by_candidate_suburb_2027_pct")
    )
    return (
        build.join(best_revenue.select("city", F.col("suburb").alias("best_revenue_suburb")), "city", "left")
        .join(per_build, "city", "left")
        .join(adr_map, "city", "left")
        .join(per_candidate, "city", "left")
        .select(
            "city", "best_revenue_suburb", "build_suburb", "build_suburb_equals_best_revenue_suburb",
            "base_occupancy_assumption", "bedroom_mix_scenarios_2027_roi_pct", "chosen_mix",
            "adr_by_bedrooms_brl", "roi_projection", "roi_by_candidate_suburb_2027_pct",
        )
    )


def roi_sensitivity(units: DataFrame, a: Assumptions = DEFAULT_ASSUMPTIONS) -> DataFrame:
    """Projections under shifted occupancy: conservative, base, optimistic."""
    cases = F.array(*[F.struct(F.lit(n).alias("case"), F.lit(s).alias("shift")) for n, s in a.sensitivity])
    shifted = units.select("*", F.explode(cases).alias("_c")).select(
        *[c for c in units.columns if c != "occupancy"],
        F.col("_c.case").alias("case"), (F.col("occupancy") + F.col("_c.shift")).alias("occupancy"),
    )
    proj = rounded_projection(cashflows(shifted, a), ["city", "case", "suburb", "scenario", "occupancy"])
    return proj.select(
        "city", "case", "suburb", "scenario", "year", "occupancy", "revenue_brl", "opex_brl", "noi_brl",
        "investment_brl", "roi_pct",
    )


def roi_by_unit_type(inputs: DataFrame, a: Assumptions = DEFAULT_ASSUMPTIONS) -> DataFrame:
    """Three-year projection of one unit per candidate suburb and bedrooms."""
    units = inputs.select(
        "city", "suburb", "bedrooms", F.lit(1).alias("units"), "adr", "cost_per_m2", "condo_fee",
        F.col("base_occupancy").alias("occupancy"),
        _lookup(a.unit_area_m2, F.col("bedrooms"), "double").alias("area_m2"),
    )
    keys = ["city", "suburb", "bedrooms", "adr", "occupancy", "cost_per_m2", "condo_fee"]
    proj = rounded_projection(cashflows(units, a), keys)
    return proj.select(
        "city", "suburb", "bedrooms", "year", "adr", F.col("occupancy").alias("base_occupancy"),
        "cost_per_m2", "condo_fee", "revenue_brl", "investment_brl", "roi_pct",
        F.col("cost_per_m2").isNotNull().alias("roi_enabled"),
    )


def best_profile(by_type: DataFrame, a: Assumptions = DEFAULT_ASSUMPTIONS) -> DataFrame:
    """Rank type x bedroom profiles by estimated annual revenue per market."""
    terc = nearest_rank_terciles(by_type, "avg_reviews", ["city"], names=("_t33", "_t66"))
    rows = by_type.join(terc, "city", "left").withColumn(
        "occupancy", band(F.col("n_listings_priced"), F.col("avg_reviews"), F.col("_t33"), F.col("_t66"), a)
    ).withColumn("annual_revenue", F.col("adr_brl") * F.col("occupancy") * F.lit(365))
    rankable = F.col("reliable") & F.col("annual_revenue").isNotNull()
    w = Window.partitionBy("city", rankable).orderBy(F.desc("annual_revenue"))
    return rows.select(
        "city", "listing_type", "number_of_bedrooms", "adr_brl", "occupancy", "annual_revenue", "reliable",
        F.when(rankable, F.rank().over(w)).cast("int").alias("rank"),
    )


def payback_years(projection: DataFrame) -> DataFrame:
    """Years until cumulative NOI repays the investment, per suburb and mix.

    Reads the rounded yearly projection (one row per suburb, scenario and
    year; the investment is the one-off build cost shown on every year).
    Where cumulative NOI reaches the investment inside the projected years,
    the crossing year is interpolated linearly. Otherwise the final year's
    NOI is held flat beyond the horizon; with a final NOI of zero or less the
    building never pays back, and without a final NOI there is no estimate;
    in both cases ``payback_years`` is null. One window
    partition holds one scenario's few years.
    """
    keys = ["city", "suburb", "scenario"]
    w = Window.partitionBy(*keys).orderBy("year")
    rows = projection.select(*keys, "year", "noi_brl", "investment_brl").withColumns({
        "_n": F.row_number().over(w),
        "_cum": F.sum("noi_brl").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    })
    before = F.col("_cum") - F.col("noi_brl")
    crossing = F.when(
        (F.col("noi_brl") > 0) & (before < F.col("investment_brl")) & (F.col("_cum") >= F.col("investment_brl")),
        F.col("_n") - 1 + (F.col("investment_brl") - before) / F.col("noi_brl"),
    )
    last = F.max_by(F.struct("_n", "_cum", "noi_brl", "investment_brl"), F.col("year"))
    agg = rows.groupBy(*keys).agg(
        F.min(crossing).alias("_within"),
        F.min(F.when(F.col("investment_brl") <= 0, F.lit(0.0))).alias("_free"),
        last.alias("_last"),
    )
    held = F.when(
        F.col("_last.noi_brl") > 0,
        F.col("_last._n") + (F.col("_last.investment_brl") - F.col("_last._cum")) / F.col("_last.noi_brl"),
    )
    years = F.coalesce(F.col("_free"), F.col("_within"), held)
    basis = (
        F.when(F.col("_free").isNotNull() | F.col("_within").isNotNull(), F.lit("within_horizon"))
        .when(held.isNotNull(), F.lit("final_year_noi_held"))
        .when(F.col("_last.noi_brl").isNull(), F.lit("no_estimate"))
        .otherwise(F.lit("never"))
    )
    return agg.select(
        *keys,
        F.col("_last.investment_brl").alias("investment_brl"),
        F.col("_last._n").cast("int").alias("projected_years"),
        F.col("_last._cum").alias("cumulative_noi_brl"),
        F.col("_last.noi_brl").alias("final_year_noi_brl"),
        round_half_away(years, 2).alias("payback_years"),
        basis.alias("payback_basis"),
    )
