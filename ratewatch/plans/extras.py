"""Further jobs: exports, history replays, reorganisation chains, revised
limits, approximate summaries, audit samples, forecasts, anomaly scores and
imputation."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewatch.functions.columns import code_key
from ratewatch.operators import approx as A
from ratewatch.operators import hierarchy as H
from ratewatch.operators import limits as L
from ratewatch.operators import lineage as G
from ratewatch.operators import models as M
from ratewatch.operators import rates as R
from ratewatch.operators import reshape as S
from ratewatch.plans.core import chart, rates
from ratewatch.sources.feeds import load_inputs
from ratewatch.sources.store import output_path, publish_table
from ratewatch.spec import CHART_COLUMNS, IDENTITY, RATE_COLUMNS, ChartSpec, DEFAULT_SPEC

DEFAULT_AS_OF = datetime(2021, 6, 30, tzinfo=timezone.utc)


def chart_partitioned_export(
    spark: SparkSession,
    folder: str,
    spec: ChartSpec = DEFAULT_SPEC,
    out_dir: str | None = None,
) -> DataFrame:
    """Writes the chart as files split into one folder per level and calendar
    year, replacing the previous export in full; returns the rows read back."""
    target = output_path(spark, "chart_export", out_dir)
    rows = chart(spark, folder, spec).withColumn("year", F.year("period"))
    return publish_table(rows, target, partition_by=("org_level", "year")).select(*CHART_COLUMNS)


def chart_as_of_load(
    spark: SparkSession, folder: str, spec: ChartSpec = DEFAULT_SPEC, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """The chart as it would have been published at ``as_of``: only feed rows
    loaded by then count (the filter reaches the Parquet scan)."""
    i = load_inputs(spark, folder)
    t = F.timestamp_seconds(F.lit(int(as_of.timestamp())))
    stacked = S.combine_feeds(i.legacy, i.current).where(F.col("loaded_at") <= t)
    return L.chart_from_rates(R.rate_table(stacked, i.crosswalk, i.hierarchy, spec), spec)


def reported_level_chart(spark: SparkSession, folder: str, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Control chart of the areas' and regions' own reported counts."""
    i = load_inputs(spark, folder)
    types = list(spec.area_types) + list(spec.region_types)
    pairs = S.measure_pair(
        S.combine_feeds(i.legacy, i.current).where(F.col("org_type").isin(*types)),
        spec.numerator, spec.denominator,
    )
    level = F.when(F.col("org_type").isin(*spec.area_types), F.lit(spec.area_level)).otherwise(
        F.lit(spec.region_level)
    )
    none = F.lit(None).cast("string")
    rows = pairs.select(
        level.alias("org_level"), code_key("org_code", spec.case_sensitive).alias("entity_code"),
        none.alias("entity_name"), none.alias("area_name"), none.alias("region_name"),
        "period", "num", "den",
    )
    out = L.phased_limits(L.history_limits(R.pooled(rows), spec), spec)
    return out.select(
        "org_level", "entity_code", "period", "denominator", "numerator", "rate",
        "pbar", "ucl", "lcl", "pbar_all", "ucl_all", "lcl_all",
    )


def crosswalk_closure(spark: SparkSession, folder: str, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Old codes followed through every reorganisation to today's code."""
    i = load_inputs(spark, folder)
    return G.crosswalk_closure(i.crosswalk, H.current_units(i.hierarchy, spec), spec)


def chain_restated_rates(spark: SparkSession, folder: str, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Unit-level rates with codes restated through the full chain of links."""
    i = load_inputs(spark, folder)
    units = H.current_units(i.hierarchy, spec)
    lookup = G.chain_map(G.crosswalk_closure(i.crosswalk, units, spec), units, spec)
    pairs = S.measure_pair(
        S.combine_feeds(i.legacy, i.current).where(F.col("org_type").isin(*spec.leaf_types)),
        spec.numerator, spec.denominator,
    )
    restated = pairs.withColumn("_code_key", code_key("org_code", spec.case_sensitive)).join(
        lookup, "_code_key", "left"
    )
    return R.level_rates(restated, spec.unit_level, spec).select(*RATE_COLUMNS)


def point_in_time_rates(spark: SparkSession, folder: str, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Unit, area and region rates using the hierarchy version in force at each period."""
    i = load_inputs(spark, folder)
    pairs = S.measure_pair(
        S.combine_feeds(i.legacy, i.current).where(F.col("org_type").isin(*spec.leaf_types)),
        spec.numerator, spec.denominator,
    )
    restated = G.restate_point_in_time(pairs, i.crosswalk, i.hierarchy, spec)
    expanded = restated.select(F.inline(F.array(*R.leaf_levels(spec))), "period", "num", "den")
    return R.pooled(expanded).select(*RATE_COLUMNS)


def revised_limits(spark: SparkSession, folder: str, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Whole-history limits recomputed without out-of-control points."""
    return L.revised_limits(L.history_limits(rates(spark, folder, spec), spec), spec)


def approx_reporting_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct reporting codes per feed and period."""
    i = load_inputs(spark, folder)
    tagged = S.tag_source(i.legacy, "legacy").unionByName(S.tag_source(i.current, "current"))
    return A.approx_reporting_codes(tagged)


def approx_rate_quantiles(spark: SparkSession, folder: str, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Approximate median and 90th percentile of unit rates per period."""
    pts = chart(spark, folder, spec).where(
        (F.col("org_level") == F.lit(spec.unit_level)) & F.col("rate").isNotNull()
    )
    return A.approx_quantiles(pts, "rate", "period")


def approx_heavy_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Organisation codes holding at least 1% of all feed rows."""
    i = load_inputs(spark, folder)
    return A.heavy_codes(S.combine_feeds(i.legacy, i.current))


def audit_sample(
    spark: SparkSession, folder: str, spec: ChartSpec = DEFAULT_SPEC, k: int = 20, seed: int = 20200301
) -> DataFrame:
    """A repeatable random sample of k chart rows per level and region."""
    return A.stratified_sample(
        chart(spark, folder, spec), ["org_level", "region_name"], k, seed, list(IDENTITY) + ["period"]
    ).select(*CHART_COLUMNS)


def rate_forecast(spark: SparkSession, folder: str, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Each unit's rate forecast for the next six month ends."""
    return M.trend_forecast(chart(spark, folder, spec), spec.unit_level)


def rate_anomaly_scores(spark: SparkSession, folder: str, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """How unusual each chart point is for its organisation."""
    return M.anomaly_scores(chart(spark, folder, spec), spec)


def missing_value_imputation(spark: SparkSession, folder: str, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """The four-level rate table after filling missing numerators and
    denominators of reported keys from their own series; ``imputed`` counts
    the filled values pooled into each row."""
    i = load_inputs(spark, folder)
    pairs = S.measure_pair(
        S.combine_feeds(i.legacy, i.current).where(F.col("org_type").isin(*spec.leaf_types, spec.total_type)),
        spec.numerator, spec.denominator,
    )
    imputed = R.rates_from_pairs(M.impute_pairs(pairs, spec), i.crosswalk, i.hierarchy, spec, extra=("imputed",))
    return imputed.select(*RATE_COLUMNS, "imputed")
