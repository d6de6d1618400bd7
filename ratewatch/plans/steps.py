"""The pipeline's individual steps as jobs over the input tables, so each can
be run, inspected and checked on its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewatch.functions.columns import code_key, safe_ratio, sigma
from ratewatch.operators import hierarchy as H
from ratewatch.operators import limits as L
from ratewatch.operators import rates as R
from ratewatch.operators import reshape as S
from ratewatch.plans.core import rates, stacked_feeds
from ratewatch.sources.feeds import load_inputs
from ratewatch.sources.store import output_path, publish_table
from ratewatch.spec import IDENTITY, RATE_COLUMNS, ChartSpec, DEFAULT_SPEC


def scan_table(spark: SparkSession, folder: str) -> DataFrame:
    """The legacy feed's five base columns, read with the declared schema."""
    return load_inputs(spark, folder).legacy.select(*S.BASE_COLUMNS)


def sink_overwrite(
    spark: SparkSession, folder: str, spec: ChartSpec = DEFAULT_SPEC, out_dir: str | None = None
) -> DataFrame:
    """Publishes the rate table, replacing the previous version in full."""
    return publish_table(
        rates(spark, folder, spec).select(*RATE_COLUMNS), output_path(spark, "rate_table", out_dir)
    )


def filter_current(spark: SparkSession, folder: str, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Hierarchy rows without an end date and of the unit type, repeats kept."""
    h = load_inputs(spark, folder).hierarchy
    return h.where(F.col("effective_to").isNull() & (F.col("unit_type") == F.lit(spec.unit_type)))


def filter_org_type(spark: SparkSession, folder: str, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Stacked feed rows of the leaf organisation types."""
    return stacked_feeds(spark, folder).where(F.col("org_type").isin(*spec.leaf_types)).select(*S.BASE_COLUMNS)


def filter_phase(spark: SparkSession, folder: str, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Rate rows with a known code strictly before or after the cutoff, tagged
    with their phase."""
    r = rates(spark, folder, spec).where(F.col("entity_code").isNotNull())
    return (
        r.withColumn("phase", L.phase_of("period", spec.cutoff))
        .where(F.col("phase").isNotNull())
        .select(*RATE_COLUMNS, "phase")
    )


def _leaf_pairs(spark, folder, spec, length=0):
    return S.measure_pair(
        stacked_feeds(spark, folder).where(F.col("org_type").isin(*spec.leaf_types)),
        spec.numerator, spec.denominator, length,
    )


def join_crosswalk(spark: SparkSession, folder: str, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Leaf keys with the current code(s) the crosswalk gives them; a miss
    gives NULL and several matches repeat the key."""
    i = load_inputs(spark, folder)
    xw = i.crosswalk.select(code_key("old_code", spec.case_sensitive).alias("_k"), "new_code")
    pairs = _leaf_pairs(spark, folder, spec).withColumn("_k", code_key("org_code", spec.case_sensitive))
    return pairs.join(xw, "_k", "left").select("org_type", "org_code", "period", "new_code")


def join_hierarchy(spark: SparkSession, folder: str, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Crosswalk rows with today's unit, area and region of their new code."""
    i = load_inputs(spark, folder)
    units = H.current_units(i.hierarchy, spec)
    u = units.select(code_key("unit_code", spec.case_sensitive).alias("_n"), *H.UNIT_COLUMNS)
    return (
        i.crosswalk.withColumn("_n", code_key("new_code", spec.case_sensitive))
        .join(u, "_n", "left")
        .select("old_code", "new_code", *H.UNIT_COLUMNS)
    )


def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The hierarchy with repeated rows removed."""
    return load_inputs(spark, folder).hierarchy.distinct()


def union_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Set union of the two feeds' base rows (repeats removed)."""
    i = load_inputs(spark, folder)
    return S.union_distinct(i.legacy.select(*S.BASE_COLUMNS), i.current.select(*S.BASE_COLUMNS))


def grouped_sum(spark: SparkSession, folder: str, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Numerator and denominator of the pivoted keys summed per organisation
    type and period (NULLs skipped; NULL when all are NULL)."""
    pairs = S.measure_pair(stacked_feeds(spark, folder), spec.numerator, spec.denominator)
    return pairs.groupBy("org_type", "period").agg(
        F.sum("num").cast("double").alias("numerator"), F.sum("den").cast("double").alias("denominator")
    )


def ratio_of_sums(spark: SparkSession, folder: str, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Pooled rate Σnumerator / Σdenominator per organisation type and period
    (not the mean of the keys' rates)."""
    return grouped_sum(spark, folder, spec).withColumn("rate", safe_ratio("numerator", "denominator"))


def level_rates(spark: SparkSession, folder: str, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Unit, area and region rates computed one level at a time."""
    i, length = load_inputs(spark, folder), stacked_feeds(spark, folder).count()
    pairs = _leaf_pairs(spark, folder, spec, length)
    restated = H.restate(pairs, i.crosswalk, H.current_units(i.hierarchy, spec), spec, length=length)
    out = None
    for level in (spec.unit_level, spec.area_level, spec.region_level):
        part = R.level_rates(restated, level, spec, length).select(*RATE_COLUMNS)
        out = part if out is None else out.unionByName(part)
    return out


def reported_total(spark: SparkSession, folder: str, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """National rates from the reported national rows, whatever their code."""
    pairs = S.measure_pair(
        stacked_feeds(spark, folder).where(F.col("org_type") == F.lit(spec.total_type)),
        spec.numerator, spec.denominator,
    )
    return R.reported_total(pairs, spec).select(*RATE_COLUMNS)


def centre_line(spark: SparkSession, folder: str, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Whole-history pooled centre line per identity with a known code."""
    r = rates(spark, folder, spec).where(F.col("entity_code").isNotNull())
    return L.centre_line(r)


def binomial_sigma(spark: SparkSession, folder: str, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Standard error sqrt(p(1-p)/n) of each rate row around its whole-history
    centre line, with the row's own denominator."""
    h = L.history_limits(rates(spark, folder, spec), spec)
    return h.select(*IDENTITY, "period", "denominator", "pbar_all", sigma("pbar_all", "denominator").alias("sigma"))
