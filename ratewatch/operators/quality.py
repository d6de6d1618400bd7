"""Data-quality checks on the feeds, the crosswalk and the hierarchy.

These explain why the chart looks as it does: repeated and revised keys,
keys reported by both feeds or under both leaf types, codes that only match
after normalisation or not at all, splits in the crosswalk and conflicting
hierarchy rows.  Each is a grouped aggregation (partial on the map side) over
the feeds, with the small dimensions joined by size-checked broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewatch.functions.columns import code_key, is_month_end, safe_ratio
from ratewatch.operators.reshape import PIVOT_KEYS, spread
from ratewatch.spec import FEED_MEASURES, FEED_ORG_TYPES, ChartSpec, DEFAULT_SPEC

KEY = ("org_type", "org_code", "measure", "period")


def _dbl(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def feed_overlap(legacy: DataFrame, current: DataFrame) -> DataFrame:
    """Keys reported by both feeds, with counts, maxima and whether they agree."""

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(*KEY).agg(
            F.count(F.lit(1)).alias(f"{name}_rows"), _dbl(F.max("measure_value")).alias(f"{name}_max")
        )

    both = side(legacy, "legacy").join(side(current, "current"), list(KEY))
    return both.withColumn("differs", ~F.col("legacy_max").eqNullSafe(F.col("current_max"))).select(
        *KEY, "legacy_rows", "current_rows", "legacy_max", "current_max", "differs"
    )


def duplicate_feed_keys(stacked: DataFrame) -> DataFrame:
    """Keys occurring more than once in the stacked feeds and how their values
    disagree.

    Nearly all keys are seen once, so nothing is gained by counting before the
    rows are shuffled.  They are shuffled once, by the key, and every later step
    groups in place.  Exact repeats are collapsed first by a grouped count over
    full rows, then keys seen once are dropped with a window count over the key.
    """
    together = spread(stacked, stacked.count(), *KEY)
    full = together.groupBy(*KEY, "measure_value", "loaded_at", "load_id").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*KEY)
    repeated = full.withColumn("_rows", F.sum("_n").over(w)).where(F.col("_rows") >= 2)
    # One row of each load is marked, so that loads are counted without being collected.
    first = F.row_number().over(Window.partitionBy(*KEY, "loaded_at").orderBy("load_id")) == 1
    repeated = repeated.withColumn("_load", F.when(first & F.col("loaded_at").isNotNull(), 1).otherwise(0))
    per_value = repeated.groupBy(*KEY, "measure_value").agg(
        F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_full"),
        F.sum("_load").alias("_loads"),
    )
    return (
        per_value.groupBy(*KEY)
        .agg(
            F.sum("_n").alias("rows"),
            F.sum("_full").alias("_distinct_rows"),
            F.count("measure_value").alias("distinct_values"),
            _dbl(F.min("measure_value")).alias("min_value"),
            _dbl(F.max("measure_value")).alias("max_value"),
            F.sum("_loads").alias("loads"),
        )
        .select(
            *KEY, "rows", (F.col("rows") - F.col("_distinct_rows")).alias("exact_repeats"),
            "distinct_values", "min_value", "max_value", "loads",
        )
    )


def validation_reason(spec: ChartSpec = DEFAULT_SPEC) -> Column:
    """The first rule a feed row breaks, or NULL for a valid row."""
    v, code = F.col("measure_value"), F.col("org_code")
    return (
        F.when(~F.col("org_type").isin(*FEED_ORG_TYPES) | F.col("org_type").isNull(), F.lit("unknown_type"))
        .when(~F.col("measure").isin(*FEED_MEASURES) | F.col("measure").isNull(), F.lit("unknown_measure"))
        .when(v.isNull(), F.lit("null_value"))
        .when(v < 0, F.lit("negative_value"))
        .when((F.col("measure") == F.lit(spec.denominator)) & (v == 0), F.lit("zero_denominator"))
        .when(F.col("period").isNull() | ~is_month_end("period"), F.lit("not_month_end"))
        .when(code.rlike(r"^\s|\s$") | (code != F.upper(code)), F.lit("code_format"))
    )


def validate_feeds(legacy: DataFrame, current: DataFrame, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Every feed row tagged with its source feed and the first failing rule
    (``reason`` NULL when the row passes); split it with ``where``."""
    tagged = legacy.withColumn("source", F.lit("legacy")).unionByName(
        current.withColumn("source", F.lit("current"))
    )
    return tagged.withColumn("reason", validation_reason(spec)).select(
        "source", *[c for c in legacy.columns], "reason"
    )


def feed_period_profile(legacy: DataFrame, current: DataFrame) -> DataFrame:
    """Row volume and quality per feed, period and organisation type."""
    tagged = legacy.withColumn("source", F.lit("legacy")).unionByName(
        current.withColumn("source", F.lit("current"))
    )
    return tagged.groupBy("source", "period", "org_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("org_code").alias("codes"),
        F.count(F.when(F.col("measure_value").isNull(), 1)).alias("null_values"),
        F.min("loaded_at").alias("first_load"),
        F.max("loaded_at").alias("last_load"),
    )


def code_match_variants(stacked: DataFrame, crosswalk: DataFrame, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Reported leaf codes that equal no crosswalk code exactly but match one
    after ignoring case and trailing spaces."""
    codes = (
        stacked.where(F.col("org_type").isin(*spec.leaf_types))
        .groupBy("org_code")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    old = crosswalk.select("old_code").distinct()
    inexact = codes.join(old, codes["org_code"] == old["old_code"], "left_anti")
    matched = inexact.withColumn("_k", code_key("org_code")).join(
        old.withColumn("_k", code_key("old_code")), "_k"
    )
    return matched.groupBy("org_code", "rows").agg(
        F.array_sort(F.collect_set("old_code")).alias("matched")
    ).select("org_code", "matched", "rows")


def unmapped_codes(
    leaf_pairs: DataFrame, crosswalk: DataFrame, units: DataFrame, spec: ChartSpec = DEFAULT_SPEC
) -> DataFrame:
    """Normalised leaf codes that reach no current unit, with the volume that
    falls into the NULL group and why ('no_crosswalk' or 'no_current_unit')."""
    cs = spec.case_sensitive
    codes = leaf_pairs.groupBy(code_key("org_code", cs).alias("org_code")).agg(
        F.count(F.lit(1)).alias("keys"),
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        F.sum("den").cast("double").alias("denominator"),
    )
    unit_keys = units.select(code_key("unit_code", cs).alias("_n")).distinct().withColumn("_hit", F.lit(True))
    links = (
        crosswalk.where(F.col("new_code").isNotNull())
        .select(code_key("old_code", cs).alias("org_code"), code_key("new_code", cs).alias("_n"))
        .join(unit_keys, "_n", "left")
        .groupBy("org_code")
        .agg(F.max(F.coalesce("_hit", F.lit(False))).alias("_reaches"))
    )
    reason = F.when(F.col("_reaches").isNull(), F.lit("no_crosswalk")).when(
        ~F.col("_reaches"), F.lit("no_current_unit")
    )
    return (
        codes.join(links, "org_code", "left")
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("org_code", "reason", "keys", "first_period", "last_period", "denominator")
    )


def crosswalk_splits(crosswalk: DataFrame, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Old codes sent to two or more distinct successors."""
    cs = spec.case_sensitive
    return (
        crosswalk.where(F.col("new_code").isNotNull())
        .groupBy(code_key("old_code", cs).alias("old_code"))
        .agg(
            F.array_sort(F.collect_set(code_key("new_code", cs))).alias("successors"),
            F.count(F.lit(1)).alias("rows"),
        )
        .withColumn("successor_count", F.size("successors").cast("long"))
        .where(F.col("successor_count") >= 2)
        .select("old_code", "successors", "successor_count", "rows")
    )


def hierarchy_conflicts(units: DataFrame) -> DataFrame:
    """Unit codes with two or more distinct current rows."""
    return (
        units.groupBy("unit_code")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.array_sort(F.collect_set("unit_name")).alias("names"),
            F.array_sort(F.collect_set("area_code")).alias("areas"),
        )
        .where(F.col("versions") >= 2)
    )


def hierarchy_versions(hierarchy: DataFrame) -> DataFrame:
    """Each code's version history: version number and start date derived from
    the end dates (NULL end date = the current, latest version)."""
    rows = hierarchy.distinct()
    ends = rows.select("unit_code", "effective_to").distinct()
    w = Window.partitionBy("unit_code").orderBy(F.col("effective_to").asc_nulls_last())
    versions = (
        ends.withColumn("version", F.row_number().over(w).cast("int"))
        .withColumn("effective_from", F.date_add(F.lag("effective_to").over(w), 1))
    )
    r, v = rows.alias("r"), versions.alias("v")
    cond = (F.col("r.unit_code") == F.col("v.unit_code")) & F.col("r.effective_to").eqNullSafe(
        F.col("v.effective_to")
    )
    return r.join(v, cond).select(
        "r.unit_code", "r.unit_name", "r.area_code", "r.area_name", "r.region_code", "r.region_name",
        "r.effective_to", "r.unit_type", "v.version", "v.effective_from",
        F.col("r.effective_to").isNull().alias("is_current"),
    )


def reports_after_retirement(stacked: DataFrame, hierarchy: DataFrame, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Leaf codes still reporting after every hierarchy version of the code ended."""
    cs = spec.case_sensitive
    retired = (
        hierarchy.groupBy(code_key("unit_code", cs).alias("org_code"))
        .agg(
            F.count(F.when(F.col("effective_to").isNull(), 1)).alias("_open"),
            F.max("effective_to").alias("ended"),
        )
        .where(F.col("_open") == 0)
        .select("org_code", "ended")
    )
    # Counted per code and period first, so that a join by shuffle moves and sorts few rows.
    leaf = stacked.where(F.col("org_type").isin(*spec.leaf_types)).groupBy(
        code_key("org_code", cs).alias("org_code"), "period"
    ).agg(F.count(F.lit(1)).alias("_n"))
    return (
        leaf.join(retired, "org_code")
        .where(F.col("period") > F.col("ended"))
        .groupBy("org_code", "ended")
        .agg(
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
            F.sum("_n").alias("rows"),
        )
    )


def leaf_type_double_reports(stacked: DataFrame, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Codes reported for one measure and period under both leaf types."""
    first, second = spec.leaf_types[0], spec.leaf_types[1]
    t, v = F.col("org_type"), F.col("measure_value")
    return (
        stacked.where(t.isin(first, second))
        .groupBy("org_code", "measure", "period")
        .agg(
            _dbl(F.max(F.when(t == first, v))).alias("ccg_max"),
            _dbl(F.max(F.when(t == second, v))).alias("sub_icb_max"),
            F.count(F.when(t == first, 1)).alias("ccg_rows"),
            F.count(F.when(t == second, 1)).alias("sub_icb_rows"),
        )
        .where((F.col("ccg_rows") > 0) & (F.col("sub_icb_rows") > 0))
    )


def published_rate_mismatch(pivot: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Keys whose published percentage rate disagrees with register / estimate."""
    computed = F.lit(100.0) * F.col("register_65_plus") / F.col("estimate_65_plus")
    return (
        pivot.where(
            F.col("rate_65_plus").isNotNull()
            & F.col("register_65_plus").isNotNull()
            & F.col("estimate_65_plus").isNotNull()
            & (F.col("estimate_65_plus") != 0)
        )
        .withColumn("computed", computed)
        .withColumn("difference", F.col("rate_65_plus") - F.col("computed"))
        .where(F.abs("difference") > F.lit(tolerance))
        .select("org_type", "org_code", "period", "rate_65_plus", "computed", "difference")
    )


def register_sum_mismatch(pivot: DataFrame, tolerance: float = 0.0001) -> DataFrame:
    """Keys whose all-ages register is not the sum of the two age bands."""
    parts = F.col("register_65_plus") + F.col("register_under_65")
    return (
        pivot.where(
            F.col("register_all_ages").isNotNull()
            & F.col("register_65_plus").isNotNull()
            & F.col("register_under_65").isNotNull()
        )
        .withColumn("difference", F.col("register_all_ages") - parts)
        .where(F.abs("difference") > F.lit(tolerance))
        .select("org_type", "org_code", "period", "register_all_ages", "register_65_plus",
                "register_under_65", "difference")
    )


def restatement_bridge(leaf_pairs: DataFrame, restated: DataFrame) -> DataFrame:
    """Per period: reported leaf denominator, what restatement keeps, what it
    loses to unmapped codes, and the excess repeated through splits."""
    zero = F.lit(0.0)
    reported = leaf_pairs.groupBy("period").agg(
        F.coalesce(F.sum("den").cast("double"), zero).alias("reported_den")
    )
    mapped = F.col("unit_code").isNotNull()
    kept = restated.groupBy("period").agg(
        F.coalesce(F.sum(F.when(mapped, F.col("den"))).cast("double"), zero).alias("restated_den"),
        F.coalesce(F.sum(F.when(~mapped, F.col("den"))).cast("double"), zero).alias("unmapped_den"),
    )
    return (
        reported.join(kept, "period", "left")
        .select(
            "period", "reported_den",
            F.coalesce("restated_den", zero).alias("restated_den"),
            F.coalesce("unmapped_den", zero).alias("unmapped_den"),
        )
        .withColumn("excess_den", F.col("restated_den") + F.col("unmapped_den") - F.col("reported_den"))
    )


def merged_unit_contributions(restated: DataFrame, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Each reported code's contribution to a current unit's counts per period."""
    per_code = (
        restated.where(F.col("unit_code").isNotNull())
        .groupBy("unit_code", "unit_name", "period", code_key("org_code", spec.case_sensitive).alias("org_code"))
        .agg(
            F.sum("num").cast("double").alias("numerator"),
            F.sum("den").cast("double").alias("denominator"),
            F.sum("den").alias("_den_x"),
        )
    )
    w = Window.partitionBy("unit_code", "unit_name", "period")
    total = F.sum("_den_x").over(w).cast("double")
    return per_code.withColumn("den_share", safe_ratio(F.col("denominator"), total)).drop("_den_x")


def reported_vs_derived_areas(pairs: DataFrame, rates: DataFrame, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Areas' own reported counts against the counts derived from their units."""
    reported = (
        pairs.where(F.col("org_type").isin(*spec.area_types))
        .groupBy(code_key("org_code", spec.case_sensitive).alias("area_code"), "period")
        .agg(
            F.sum("den").cast("double").alias("reported_den"),
            F.sum("num").cast("double").alias("reported_num"),
        )
    )
    derived = (
        rates.where((F.col("org_level") == F.lit(spec.area_level)) & F.col("entity_code").isNotNull())
        .groupBy(F.col("entity_code").alias("area_code"), "period")
        .agg(F.sum("denominator").alias("derived_den"), F.sum("numerator").alias("derived_num"))
    )
    return (
        reported.join(derived, ["area_code", "period"], "full_outer")
        .withColumn("den_gap", F.col("reported_den") - F.col("derived_den"))
        .select("area_code", "period", "reported_den", "reported_num", "derived_den", "derived_num", "den_gap")
    )


def values_of_load(stacked: DataFrame, columns: Mapping[str, tuple[str, str]]) -> DataFrame:
    """One row per (org_type, org_code, period), with measures as they stood after some of their loads.

    ``columns`` maps output column -> (load, measure name).  For the load 'first' or 'last', the column
    holds the largest non-NULL value among the rows of the measure's earliest or latest load for that key;
    NULL when all of that load's values are NULL.  For 'any' it is the largest of all loads, as in the chart.

    All columns come from one aggregation.  Spark sorts rows to find the largest struct, so the feeds are shuffled
    before it, once, into tasks that can sort their rows in memory.
    """
    v = F.col("measure_value")

    def value(load: str, measure: str) -> Column:
        def largest(x: Column) -> Column:
            return F.max(F.when(F.col("measure") == F.lit(measure), x))

        if load == "any":
            return largest(v)
        if load == "last":  # non-NULL values order after NULLs
            return largest(F.struct("loaded_at", v.isNotNull().alias("some"), v.alias("value")))["value"]
        first = F.struct("loaded_at", v.isNull().alias("none"), (-v).alias("value"))
        return -F.min(F.when(F.col("measure") == F.lit(measure), first))["value"]

    return spread(stacked, stacked.count(), *PIVOT_KEYS).groupBy(*PIVOT_KEYS).agg(*(value(*of).alias(c) for c, of in columns.items()))
