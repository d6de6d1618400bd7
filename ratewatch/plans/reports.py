"""Jobs that read the chart or rate table and report on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewatch.operators import changes as C
from ratewatch.operators import hierarchy as H
from ratewatch.operators import reports as P
from ratewatch.operators import signals as G
from ratewatch.plans.core import chart, rate_table, stacked_feeds
from ratewatch.sources.feeds import load_inputs
from ratewatch.spec import ChartSpec, DEFAULT_SPEC


def limit_breaches(spark: SparkSession, folder: str, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Chart points outside their phase or whole-history limits."""
    return G.limit_breaches(chart(spark, folder, spec))


def run_rule_signals(spark: SparkSession, folder: str, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Runs of eight or more points on one side of the phase centre line."""
    return G.run_rule_signals(chart(spark, folder, spec), spec)


def trend_signals(spark: SparkSession, folder: str, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Six or more points steadily rising or falling."""
    return G.trend_signals(chart(spark, folder, spec))


def zone_rule_signals(spark: SparkSession, folder: str, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Two of three consecutive points beyond two sigma on the same side."""
    return G.zone_rule_signals(chart(spark, folder, spec), spec)


def entity_summary(spark: SparkSession, folder: str, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """One line per charted organisation."""
    return P.entity_summary(chart(spark, folder, spec), spec)


def pre_post_change(spark: SparkSession, folder: str, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Change of each organisation's centre line across the cutoff."""
    return P.pre_post_change(chart(spark, folder, spec), spec)


def top_decliners(spark: SparkSession, folder: str, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """The ten units whose centre line fell most across the cutoff."""
    return P.top_decliners(P.pre_post_change(chart(spark, folder, spec), spec), spec.unit_level)


def latest_period_league(spark: SparkSession, folder: str, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Units ranked by rate in the latest charted period."""
    return P.latest_period_league(chart(spark, folder, spec), spec.unit_level)


def rank_within_area(spark: SparkSession, folder: str, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Each unit's rank among its area's units, every period."""
    return P.rank_within_area(chart(spark, folder, spec), spec.unit_level)


def month_over_month_change(spark: SparkSession, folder: str, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Change from each organisation's previous charted point."""
    return C.month_over_month(chart(spark, folder, spec))


def rolling_12m_rate(spark: SparkSession, folder: str, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Pooled rate over the twelve months ending at each point."""
    return C.rolling_12m(chart(spark, folder, spec))


def year_over_year_change(spark: SparkSession, folder: str, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Change from the same organisation's point a year earlier."""
    return C.year_over_year(chart(spark, folder, spec))


def rate_quantiles_by_period(spark: SparkSession, folder: str, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Spread of unit rates per period."""
    return P.rate_quantiles(chart(spark, folder, spec), spec.unit_level)


def denominator_jumps(spark: SparkSession, folder: str, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Unit points whose denominator moves by more than a fifth."""
    return C.denominator_jumps(chart(spark, folder, spec), spec.unit_level)


def region_gap_to_national(spark: SparkSession, folder: str, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Each region's rate minus the national rate."""
    return P.region_gap_to_national(chart(spark, folder, spec), spec)


def unit_gap_to_area(spark: SparkSession, folder: str, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Each unit's rate against its parent area's."""
    return P.unit_gap_to_area(chart(spark, folder, spec), spec)


def unit_share_of_area(spark: SparkSession, folder: str, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Each unit's share of its area's counts."""
    return P.unit_share_of_area(rate_table(spark, folder, spec), spec)


def funnel_limits(spark: SparkSession, folder: str, spec: ChartSpec = DEFAULT_SPEC, period=None) -> DataFrame:
    """Funnel plot of one period's units against the national rate."""
    return P.funnel_limits(rate_table(spark, folder, spec), spec, period)


def chart_entities(spark: SparkSession, folder: str, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """The organisations on the chart, for selectors."""
    return P.chart_entities(chart(spark, folder, spec))


def shared_entity_codes(spark: SparkSession, folder: str, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Codes carried by more than one chart identity."""
    return P.shared_entity_codes(rate_table(spark, folder, spec))


def chart_dropped_rows(spark: SparkSession, folder: str, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Rate rows left out of the chart (on the cutoff or without a period)."""
    return P.chart_dropped_rows(rate_table(spark, folder, spec), spec)


def period_completeness(spark: SparkSession, folder: str, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Share of today's units reporting a usable rate per period."""
    i = load_inputs(spark, folder)
    return P.period_completeness(rate_table(spark, folder, spec), H.current_units(i.hierarchy, spec), spec)


def national_vs_regions(spark: SparkSession, folder: str, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Reported national totals against the sum of regions."""
    return P.national_vs_regions(rate_table(spark, folder, spec), spec)


def stale_units(spark: SparkSession, folder: str, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Current units whose latest data is behind the latest period."""
    i = load_inputs(spark, folder)
    return P.stale_units(rate_table(spark, folder, spec), H.current_units(i.hierarchy, spec), spec)


def missing_periods(spark: SparkSession, folder: str, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Month-end periods for which a current unit has no rate."""
    i, length = load_inputs(spark, folder), stacked_feeds(spark, folder).count()
    return P.missing_periods(rate_table(spark, folder, spec), H.current_units(i.hierarchy, spec), spec, length)


def breach_episodes(spark: SparkSession, folder: str, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Runs of consecutive breaches of the phase limits, as episodes."""
    return G.breach_episodes(chart(spark, folder, spec), spec)


def unit_percentile_history(spark: SparkSession, folder: str, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Each unit's percentile among all units by rate, every period."""
    return P.percentile_history(chart(spark, folder, spec), spec.unit_level)
