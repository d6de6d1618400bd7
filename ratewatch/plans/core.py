"""The chart pipeline and its intermediate tables as jobs over an input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratewatch.operators import hierarchy as H
from ratewatch.operators import limits as L
from ratewatch.operators import rates as R
from ratewatch.operators import reshape as S
from ratewatch.sources.feeds import load_inputs
from ratewatch.sources.store import (
    append_table,
    commit_version,
    new_version,
    output_path,
    publish_table,
    read_published,
)
from ratewatch.spec import CHART_COLUMNS, FEED_SCHEMA, RATE_COLUMNS, ChartSpec, DEFAULT_SPEC


def stacked_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy then current feed, all seven columns, repeats kept."""
    i = load_inputs(spark, folder)
    return S.combine_feeds(i.legacy, i.current)


def rates(spark: SparkSession, folder: str, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """The rate table with its exact decimal sums, as input to other jobs."""
    i = load_inputs(spark, folder)
    return R.rate_table(S.combine_feeds(i.legacy, i.current), i.crosswalk, i.hierarchy, spec)


def rate_table(spark: SparkSession, folder: str, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Pooled rate per organisation and period at unit, area, region and
    national level, with old codes restated on today's units."""
    return rates(spark, folder, spec).select(*RATE_COLUMNS)


def history_limits(spark: SparkSession, folder: str, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Rate rows with each organisation's whole-history centre line and limits."""
    cols = (
        "org_level", "entity_name", "entity_code", "area_name", "region_name", "period",
        "denominator", "numerator", "rate", "pbar_all", "ucl_all", "lcl_all",
    )
    return L.history_limits(rates(spark, folder, spec), spec).select(*cols)


def chart(spark: SparkSession, folder: str, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """The chart table as a lazy plan (not published)."""
    return L.chart_from_rates(rates(spark, folder, spec), spec)


def chart_table(
    spark: SparkSession,
    folder: str,
    spec: ChartSpec = DEFAULT_SPEC,
    out_dir: str | None = None,
    table_name: str | None = None,
) -> DataFrame:
    """Builds the control-chart table and publishes it, replacing the previous
    version in full only once the new one is completely written; returns the
    published table."""
    return publish_table(
        chart(spark, folder, spec), output_path(spark, "chart_table", out_dir), table_name=table_name
    ).select(*CHART_COLUMNS)


def current_units(
    spark: SparkSession, folder: str, spec: ChartSpec = DEFAULT_SPEC, out_dir: str | None = None
) -> DataFrame:
    """Today's units with their area and region, written as a staging table
    that each run replaces."""
    i = load_inputs(spark, folder)
    return publish_table(H.current_units(i.hierarchy, spec), output_path(spark, "current_units", out_dir))


def combined_feed(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Both feeds stacked into one base table: the legacy feed is written as
    the table, then the current feed is appended to it.  Repeats are kept."""
    i = load_inputs(spark, folder)
    target = output_path(spark, "combined_feed", out_dir)
    # Readers see the new version once both steps are complete.
    version = new_version(spark, target)
    i.legacy.select(*S.BASE_COLUMNS).write.parquet(version)
    append_table(i.current.select(*S.BASE_COLUMNS), version)
    commit_version(spark, version)
    schema = T.StructType([FEED_SCHEMA[c] for c in S.BASE_COLUMNS])
    return read_published(spark, target, schema)


def pivot_measures(spark: SparkSession, folder: str) -> DataFrame:
    """One row per organisation type, code and period, one column per measure."""
    return S.pivot_measures(stacked_feeds(spark, folder))


def restated_leaf_rows(spark: SparkSession, folder: str, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Leaf keys' numerator and denominator restated onto today's unit, area and region."""
    i = load_inputs(spark, folder)
    pairs = S.measure_pair(
        S.combine_feeds(i.legacy, i.current).where(F.col("org_type").isin(*spec.leaf_types)),
        spec.numerator,
        spec.denominator,
    )
    out = H.restate(pairs, i.crosswalk, H.current_units(i.hierarchy, spec), spec)
    return out.select(
        "org_type", "org_code", "period",
        F.col("num").cast("double").alias("numerator"), F.col("den").cast("double").alias("denominator"),
        *H.UNIT_COLUMNS,
    )


def phase_baselines(spark: SparkSession, folder: str, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Centre line per identity for the whole history and each side of the cutoff."""
    return L.phase_baselines(rates(spark, folder, spec), spec)


def chart_table_code_joined(spark: SparkSession, folder: str, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """The chart with baselines joined back on the code alone."""
    return L.code_joined_chart(rates(spark, folder, spec), spec)


def national_control_chart(spark: SparkSession, folder: str, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """National rate per period from the reported national rows, with its
    whole-history centre line and limits."""
    pairs = S.measure_pair(
        stacked_feeds(spark, folder).where(F.col("org_type") == F.lit(spec.total_type)),
        spec.numerator,
        spec.denominator,
    )
    rates = R.reported_total(pairs, spec)
    return L.history_limits(rates, spec).select(
        "period", "denominator", "numerator", "rate", "pbar_all", "ucl_all", "lcl_all"
    )
