"""Reports over the rate and chart tables: summaries, rankings, gaps between
levels, completeness and reconciliation.

Grouped results use one hash aggregate each; per-group rankings are windows
partitioned by the natural group (period, or period and area); joins between
levels are equi-joins on period plus the parent's name, whose small side is
one level of the rate table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewatch.functions.columns import is_month_end, months_between_whole, safe_ratio, sigma
from ratewatch.operators.limits import AFTER, BEFORE, phase_of
from ratewatch.operators.reshape import dealt
from ratewatch.spec import IDENTITY, RATE_COLUMNS, ChartSpec, DEFAULT_SPEC


def _level(df: DataFrame, label: str) -> DataFrame:
    return df.where(F.col("org_level") == F.lit(label))


def entity_summary(chart: DataFrame, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """One line per charted identity: span, totals, centre lines and breaches."""
    phase = phase_of("period", spec.cutoff)
    breach = (F.col("rate") > F.col("ucl")) | (F.col("rate") < F.col("lcl"))
    return chart.groupBy(*IDENTITY).agg(
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        F.count(F.lit(1)).alias("points"),
        F.sum("numerator").alias("numerator"),
        F.sum("denominator").alias("denominator"),
        F.max("pbar_all").alias("pbar_all"),
        F.max(F.when(phase == BEFORE, F.col("pbar"))).alias("pbar_before"),
        F.max(F.when(phase == AFTER, F.col("pbar"))).alias("pbar_after"),
        F.count(F.when(breach, 1)).alias("breaches"),
    )


def pre_post_change(chart: DataFrame, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Change of each identity's centre line from before to after the cutoff,
    for identities with points on both sides."""
    phase = phase_of("period", spec.cutoff)
    return (
        chart.groupBy(*IDENTITY)
        .agg(
            F.count(F.when(phase == BEFORE, 1)).alias("_nb"),
            F.count(F.when(phase == AFTER, 1)).alias("_na"),
            F.max(F.when(phase == BEFORE, F.col("pbar"))).alias("pbar_before"),
            F.max(F.when(phase == AFTER, F.col("pbar"))).alias("pbar_after"),
        )
        .where((F.col("_nb") > 0) & (F.col("_na") > 0))
        .withColumn("change", F.col("pbar_after") - F.col("pbar_before"))
        .withColumn("relative_change", safe_ratio("change", "pbar_before"))
        .select(*IDENTITY, "pbar_before", "pbar_after", "change", "relative_change")
    )


def top_decliners(changes: DataFrame, level: str, k: int = 10) -> DataFrame:
    """The ``k`` identities of a level whose centre line fell most.  A top-k
    sort keeps only k rows per partition before the final merge."""
    order = [F.col("change").asc(), F.col("entity_code").asc(), F.col("entity_name").asc_nulls_last()]
    top = _level(changes, level).where(F.col("change").isNotNull()).orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn("position", F.row_number().over(w)).select(
        *IDENTITY, "pbar_before", "pbar_after", "change", "position"
    )


def _join_null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on ``keys`` where NULL matches NULL; keeps one copy of the keys."""
    lt, rt = left.alias("_l"), right.alias("_r")
    cond = None
    for k in keys:
        c = F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}"))
        cond = c if cond is None else cond & c
    extra = [F.col(f"_r.{c}") for c in right.columns if c not in keys]
    return lt.join(rt, cond).select("_l.*", *extra)


def group_rank(
    df: DataFrame, value: str, groups: tuple[str, ...] = (), descending: bool = True, buckets: int = 1024
) -> DataFrame:
    """Adds ``rank`` (1 + number of rows of the same group with a strictly
    greater value, or strictly smaller when ``descending`` is False; ties
    share a rank) and ``units`` (rows in the group), NULL values excluded,
    without gathering a whole group in one task.

    Values are put in ranges by their logarithm, ``buckets`` for every doubling, so an outlier has a
    range of its own and leaves the others as they are.  A row's rank is the number of rows of its
    group in ranges ahead of its own (from a small table of counts) plus its rank inside its own
    range, computed by a window partitioned by group and range.
    """
    g, v = list(groups), F.col(value)
    # Doubles lie between 2**-1074 and 2**1024, so sizes are positive.
    size = F.floor((F.log2(F.abs(v)) + 1100) * buckets)
    pts = df.where(v.isNotNull()).withColumn("_bucket", F.when(v == 0, 0).otherwise(F.signum(v) * size).cast("int"))
    counts = pts.groupBy(*g, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    order = F.col("_bucket").desc() if descending else F.col("_bucket").asc()
    ahead = Window.partitionBy(*g).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *g, "_bucket", F.coalesce(F.sum("_n").over(ahead), F.lit(0)).alias("_ahead"),
        F.sum("_n").over(Window.partitionBy(*g)).alias("units"),
    )
    within = Window.partitionBy(*g, "_bucket").orderBy(v.desc() if descending else v.asc())
    return (
        _join_null_safe(pts, offsets, g + ["_bucket"])
        .withColumn("rank", (F.col("_ahead") + F.rank().over(within)).cast("int"))
        .drop("_bucket", "_ahead")
    )


def rank_desc(df: DataFrame, value: str, buckets: int = 1024) -> DataFrame:
    """``group_rank`` over all rows, largest value first."""
    return group_rank(df, value, (), True, buckets).drop("units")


def latest_period_league(chart: DataFrame, level: str) -> DataFrame:
    """Ranking of a level's identities by rate in the latest period (ties share a rank)."""
    rows = _level(chart, level)
    latest = rows.agg(F.max("period")).scalar()
    pts = rows.where(F.col("rate").isNotNull() & (F.col("period") == latest)).select(
        *IDENTITY, "period", "rate", "denominator"
    )
    return rank_desc(pts, "rate").select(*IDENTITY, "period", "rate", "denominator", "rank")


def rank_within_area(chart: DataFrame, level: str) -> DataFrame:
    """Each unit's rank by rate among the units sharing its area name, per period."""
    pts = _level(chart, level).where(F.col("rate").isNotNull()).select(*IDENTITY, "period", "rate")
    return group_rank(pts, "rate", ("period", "area_name")).select(*IDENTITY, "period", "rate", "rank", "units")


def rate_quantiles(chart: DataFrame, level: str) -> DataFrame:
    """Minimum, quartiles, median and maximum of a level's rates per period
    (exact, linear interpolation between order statistics), read from the rates' ranks."""
    points = _level(chart, level).where(F.col("rate").isNotNull()).select("period", "rate")
    ranked = group_rank(points, "rate", ("period",), descending=False)
    quartiles = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    place = {name: (F.col("units") - 1) * share + 1 for name, share in quartiles.items()}
    # The k-th smallest rate is the largest whose rank is at most k.
    around = [
        F.max(F.when(F.col("rank") <= end(place[name]), F.col("rate"))).alias(f"_{name}_{end.__name__}")
        for name in quartiles
        for end in (F.floor, F.ceil)
    ]
    found = ranked.groupBy("period", "units").agg(F.min("rate").alias("min_rate"), F.max("rate").alias("max_rate"), *around)

    def between(name: str) -> Column:
        low, high = F.col(f"_{name}_floor"), F.col(f"_{name}_ceil")
        return (low + (high - low) * (place[name] - F.floor(place[name]))).alias(name)

    return found.select("period", "units", "min_rate", *map(between, quartiles), "max_rate")


def region_gap_to_national(chart: DataFrame, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Each region's rate minus the national rate of the same period."""
    nat = _level(chart, spec.total_level).groupBy("period").agg(F.max("rate").alias("national_rate"))
    return (
        _level(chart, spec.region_level)
        .join(nat, "period", "left")
        .select(*IDENTITY, "period", "rate", "national_rate")
        .withColumn("gap", F.col("rate") - F.col("national_rate"))
    )


def unit_gap_to_area(chart: DataFrame, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Each unit's rate against its parent area rows (same period and area name)."""
    areas = _level(chart, spec.area_level).select(
        "period",
        F.col("area_name").alias("_parent"),
        F.col("entity_code").alias("area_code"),
        F.col("rate").alias("area_rate"),
    )
    units = _level(chart, spec.unit_level)
    cond = (units["period"] == areas["period"]) & (units["area_name"] == areas["_parent"])
    return (
        units.join(areas, cond, "left")
        .select(*[units[c] for c in IDENTITY], units["period"], units["rate"], "area_code", "area_rate")
        .withColumn("gap", F.col("rate") - F.col("area_rate"))
    )


def unit_share_of_area(rates: DataFrame, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Each unit's share of its area's numerator and denominator in a period."""
    areas = (
        _level(rates, spec.area_level)
        .groupBy("period", F.col("entity_name").alias("_parent"))
        .agg(F.sum("numerator").alias("_an"), F.sum("denominator").alias("_ad"), F.count(F.lit(1)).alias("_m"))
    )
    units = _level(rates, spec.unit_level)
    cond = (units["period"] == areas["period"]) & (units["area_name"] == areas["_parent"])
    return units.join(areas, cond, "left").select(
        "entity_code",
        "entity_name",
        "area_name",
        units["period"],
        safe_ratio(units["numerator"], F.col("_an")).alias("numerator_share"),
        safe_ratio(units["denominator"], F.col("_ad")).alias("denominator_share"),
    )


def funnel_limits(rates: DataFrame, spec: ChartSpec = DEFAULT_SPEC, period=None) -> DataFrame:
    """One period's units against the national rate with 2- and 3-sigma limits
    that narrow as the denominator grows (default period: the latest national one)."""
    nat = _level(rates, spec.total_level)
    chosen = nat.agg(F.max("period")).scalar() if period is None else F.lit(period).cast("date")
    p0 = nat.where(F.col("period") == chosen).agg(F.max("rate")).scalar()
    units = _level(rates, spec.unit_level).where(
        F.col("entity_code").isNotNull() & (F.col("period") == chosen)
    )
    s = sigma(F.col("national_rate"), F.col("denominator"))
    out = units.withColumn("national_rate", p0).select(
        *IDENTITY, "period", "denominator", "rate", "national_rate",
        (F.col("national_rate") + 2 * s).alias("upper2"),
        (F.col("national_rate") - 2 * s).alias("lower2"),
        (F.col("national_rate") + 3 * s).alias("upper3"),
        (F.col("national_rate") - 3 * s).alias("lower3"),
    )
    return out.withColumn(
        "outside",
        F.when(F.col("rate") > F.col("upper3"), F.lit("above")).when(F.col("rate") < F.col("lower3"), F.lit("below")),
    )


def chart_entities(chart: DataFrame) -> DataFrame:
    """Distinct charted identities with their number of points and last period."""
    return chart.groupBy(*IDENTITY).agg(
        F.count(F.lit(1)).alias("points"), F.max("period").alias("last_period")
    )


def shared_entity_codes(rates: DataFrame) -> DataFrame:
    """Codes carried by two or more identities, which a code-only join would mix."""
    ids = rates.where(F.col("entity_code").isNotNull()).select(*IDENTITY).distinct()
    return (
        ids.groupBy("entity_code")
        .agg(
            F.count(F.lit(1)).alias("identities"),
            F.array_sort(F.collect_set("org_level")).alias("levels"),
            F.array_sort(F.collect_set("entity_name")).alias("names"),
        )
        .where(F.col("identities") >= 2)
    )


def chart_dropped_rows(rates: DataFrame, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Known-code rate rows the chart leaves out: on the cutoff or without a period."""
    cutoff = F.lit(spec.cutoff).cast("date")
    reason = F.when(F.col("period").isNull(), F.lit("no_period")).when(
        F.col("period") == cutoff, F.lit("on_cutoff")
    )
    return (
        rates.where(F.col("entity_code").isNotNull())
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(*RATE_COLUMNS, "reason")
    )


def period_completeness(rates: DataFrame, units: DataFrame, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Per national period, how many of today's units report a usable rate."""
    periods = _level(rates, spec.total_level).select("period").distinct()
    current = units.agg(F.countDistinct("unit_code")).scalar()
    reporting = (
        _level(rates, spec.unit_level)
        .where(F.col("entity_code").isNotNull() & F.col("rate").isNotNull())
        .groupBy("period")
        .agg(F.countDistinct("entity_code").alias("reporting"))
    )
    return (
        periods.join(reporting, "period", "left")
        .select(
            "period",
            F.coalesce("reporting", F.lit(0)).alias("reporting"),
            current.alias("current"),
        )
        .withColumn("share", safe_ratio(F.col("reporting").cast("double"), F.col("current").cast("double")))
    )


def national_vs_regions(rates: DataFrame, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Reported national totals against the sum of derived regions per period."""
    is_nat = F.col("org_level") == F.lit(spec.total_level)
    is_reg = F.col("org_level") == F.lit(spec.region_level)
    known = F.col("entity_code").isNotNull()
    return (
        rates.where(is_nat | is_reg)
        .groupBy("period")
        .agg(
            F.sum(F.when(is_nat, F.col("denominator"))).alias("national_den"),
            F.sum(F.when(is_nat, F.col("numerator"))).alias("national_num"),
            F.sum(F.when(is_reg & known, F.col("denominator"))).alias("regions_den"),
            F.sum(F.when(is_reg & known, F.col("numerator"))).alias("regions_num"),
            F.sum(F.when(is_reg & ~known, F.col("denominator"))).alias("unmapped_den"),
        )
        .withColumn("den_gap", F.col("national_den") - F.col("regions_den"))
    )


def stale_units(rates: DataFrame, units: DataFrame, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Current units whose latest usable data is older than the latest national
    period, or that never report."""
    latest = _level(rates, spec.total_level).agg(F.max("period")).scalar()
    last = (
        _level(rates, spec.unit_level)
        .where(F.col("entity_code").isNotNull() & F.col("denominator").isNotNull())
        .groupBy(F.col("entity_code").alias("unit_code"))
        .agg(F.max("period").alias("last_period"))
    )
    out = (
        units.select("unit_code").distinct()
        .join(last, "unit_code", "left")
        .withColumn("latest", latest)
        .where(F.col("last_period").isNull() | (F.col("last_period") < F.col("latest")))
    )
    return out.select(
        "unit_code", "last_period", "latest",
        months_between_whole("latest", "last_period").alias("months_behind"),
    )


def missing_periods(rates: DataFrame, units: DataFrame, spec: ChartSpec = DEFAULT_SPEC, length: int = 0) -> DataFrame:
    """Month-end national periods, from each current unit's first unit-level
    period to the latest, for which the unit has no usable rate.  ``length`` is
    the number of feed rows behind the rates; long feeds are compared by more tasks."""
    calendar = (
        _level(rates, spec.total_level)
        .where(F.col("period").isNotNull() & is_month_end("period"))
        .select("period")
        .distinct()
    )
    # The calendar is bounded by the time span, not by the data volume, so it
    # travels to every task as one small array.
    dates = calendar.agg(F.array_sort(F.collect_list("period"))).scalar()
    unit_rows = _level(rates, spec.unit_level).where(F.col("entity_code").isNotNull())
    first = unit_rows.groupBy(F.col("entity_code").alias("unit_code")).agg(F.min("period").alias("_first"))
    have = unit_rows.where(F.col("rate").isNotNull()).select(
        F.col("entity_code").alias("unit_code"), "period"
    )
    have = dealt(have, length, "unit_code", "period").distinct()
    spans = units.select("unit_code").distinct().join(first, "unit_code")
    expected = (
        spans.select("unit_code", "_first", F.explode(dates).alias("period"))
        .where(F.col("period") >= F.col("_first"))
        .select("unit_code", "period")
    )
    return expected.join(have, ["unit_code", "period"], "left_anti")


def percentile_history(chart: DataFrame, level: str) -> DataFrame:
    """Each identity's relative standing among its level's identities every
    period: percentile = (rank - 1) / (n - 1) by rate ascending (0 lowest,
    1 highest, 0 when alone), ties sharing the lower rank."""
    pts = _level(chart, level).where(F.col("rate").isNotNull()).select(*IDENTITY, "period", "rate")
    ranked = group_rank(pts, "rate", ("period",), descending=False)
    pct = F.when(F.col("units") > 1, (F.col("rank") - 1) / (F.col("units") - 1)).otherwise(F.lit(0.0))
    return ranked.select(*IDENTITY, "period", "rate", pct.alias("percentile"), "units")
