"""Jobs checking the feeds, crosswalk and hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewatch.functions.columns import safe_ratio
from ratewatch.operators import hierarchy as H
from ratewatch.operators import quality as Q
from ratewatch.operators import rates as R
from ratewatch.operators import reshape as S
from ratewatch.plans.core import rate_table
from ratewatch.sources.feeds import load_inputs
from ratewatch.sources.store import export_table, output_path, publish_table
from ratewatch.spec import RATE_COLUMNS, IDENTITY, ChartSpec, DEFAULT_SPEC


def _stacked(spark, folder):
    i = load_inputs(spark, folder)
    return i, S.combine_feeds(i.legacy, i.current)


def _leaf_pairs(stacked, spec):
    return S.measure_pair(
        stacked.where(F.col("org_type").isin(*spec.leaf_types)), spec.numerator, spec.denominator
    )


def feed_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Keys reported by both feeds and whether their values agree."""
    i = load_inputs(spark, folder)
    return Q.feed_overlap(i.legacy, i.current)


def duplicate_feed_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys occurring more than once in the stacked feeds."""
    return Q.duplicate_feed_keys(_stacked(spark, folder)[1])


def feed_validation(
    spark: SparkSession, folder: str, spec: ChartSpec = DEFAULT_SPEC, out_dir: str | None = None
) -> DataFrame:
    """Checks every feed row; passing rows go to a clean table and failing
    rows, with the reason, to a quarantine table; returns the quarantine.

    The rules look at one row each, so both tables are written straight from
    the scan, without a shuffle.
    """
    i = load_inputs(spark, folder)
    checked = Q.validate_feeds(i.legacy, i.current, spec)
    export_table(checked.where("reason is null").drop("reason"), output_path(spark, "feed_clean", out_dir))
    return publish_table(checked.where("reason is not null"), output_path(spark, "feed_quarantine", out_dir))


def feed_period_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Volume and quality per feed, period and organisation type."""
    i = load_inputs(spark, folder)
    return Q.feed_period_profile(i.legacy, i.current)


def code_match_variants(spark: SparkSession, folder: str, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Leaf codes matching the crosswalk only after normalisation."""
    i, stacked = _stacked(spark, folder)
    return Q.code_match_variants(stacked, i.crosswalk, spec)


def unmapped_codes(spark: SparkSession, folder: str, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Leaf codes that reach no current unit."""
    i, stacked = _stacked(spark, folder)
    return Q.unmapped_codes(_leaf_pairs(stacked, spec), i.crosswalk, H.current_units(i.hierarchy, spec), spec)


def crosswalk_splits(spark: SparkSession, folder: str, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Old codes with two or more successors."""
    return Q.crosswalk_splits(load_inputs(spark, folder).crosswalk, spec)


def hierarchy_conflicts(spark: SparkSession, folder: str, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Unit codes with more than one distinct current row."""
    return Q.hierarchy_conflicts(H.current_units(load_inputs(spark, folder).hierarchy, spec))


def hierarchy_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Each code's version history with start dates."""
    return Q.hierarchy_versions(load_inputs(spark, folder).hierarchy)


def reports_after_retirement(spark: SparkSession, folder: str, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Leaf codes reporting after all their hierarchy versions ended."""
    i, stacked = _stacked(spark, folder)
    return Q.reports_after_retirement(stacked, i.hierarchy, spec)


def leaf_type_double_reports(spark: SparkSession, folder: str, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Codes reported under both leaf types for one measure and period."""
    return Q.leaf_type_double_reports(_stacked(spark, folder)[1], spec)


def published_rate_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Keys whose published rate disagrees with register / estimate."""
    return Q.published_rate_mismatch(S.pivot_measures(_stacked(spark, folder)[1]))


def register_sum_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Keys whose all-ages register is not the sum of the age bands."""
    return Q.register_sum_mismatch(S.pivot_measures(_stacked(spark, folder)[1]))


def restatement_bridge(spark: SparkSession, folder: str, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Reported leaf denominators against what restatement keeps, loses and repeats."""
    i, stacked = _stacked(spark, folder)
    pairs = _leaf_pairs(stacked, spec)
    restated = H.restate(pairs, i.crosswalk, H.current_units(i.hierarchy, spec), spec)
    return Q.restatement_bridge(pairs, restated)


def merged_unit_contributions(spark: SparkSession, folder: str, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Each reported code's share of a current unit's counts per period."""
    i, stacked = _stacked(spark, folder)
    restated = H.restate(_leaf_pairs(stacked, spec), i.crosswalk, H.current_units(i.hierarchy, spec), spec)
    return Q.merged_unit_contributions(restated, spec)


def reported_vs_derived_areas(spark: SparkSession, folder: str, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Areas' reported counts against counts derived from their units."""
    i, stacked = _stacked(spark, folder)
    pairs = S.measure_pair(
        stacked.where(F.col("org_type").isin(*spec.area_types)), spec.numerator, spec.denominator
    )
    return Q.reported_vs_derived_areas(pairs, rate_table(spark, folder, spec), spec)


def _loaded_pairs(stacked, spec, **loads):
    """Numerator and denominator of leaf and total keys after the load that each suffix names."""
    measures = {"num": spec.numerator, "den": spec.denominator}
    columns = {f"{c}{suffix}": (load, m) for suffix, load in loads.items() for c, m in measures.items()}
    return Q.values_of_load(stacked.where(F.col("org_type").isin(*spec.leaf_types, spec.total_type)), columns)


def newest_value_rates(spark: SparkSession, folder: str, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """The four-level rate table with the most recently loaded value winning."""
    i, stacked = _stacked(spark, folder)
    pairs = _loaded_pairs(stacked, spec, **{"": "last"})
    return R.rates_from_pairs(pairs, i.crosswalk, i.hierarchy, spec).select(*RATE_COLUMNS)


def revision_impact(spark: SparkSession, folder: str, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """How later revisions moved each rate: first-loaded values against final values.

    Both rates are pooled from the same keys, side by side.
    """
    i, stacked = _stacked(spark, folder)
    pairs = _loaded_pairs(stacked, spec, **{"": "any", "_first": "first"})
    rates = R.rates_from_pairs(pairs, i.crosswalk, i.hierarchy, spec, extra=("num_first", "den_first"))
    first = safe_ratio(F.col("num_first").cast("double"), F.col("den_first").cast("double"))
    return rates.where(F.col("entity_code").isNotNull()).select(
        *IDENTITY, "period", first.alias("rate_first"), F.col("rate").alias("rate_final"), (F.col("rate") - first).alias("change")
    )
