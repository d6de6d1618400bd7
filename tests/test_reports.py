"""Report jobs over the chart and rate tables against their reference SQL."""

import pytest

from ratewatch.plans import reports as J
from ratewatch.plans import sql
from tests.compare import assert_same

CASES = [
    ("limit_breaches", J.limit_breaches, sql.LIMIT_BREACHES_SQL),
    ("run_rule_signals", J.run_rule_signals, sql.RUN_RULE_SIGNALS_SQL),
    ("trend_signals", J.trend_signals, sql.TREND_SIGNALS_SQL),
    ("zone_rule_signals", J.zone_rule_signals, sql.ZONE_RULE_SIGNALS_SQL),
    ("entity_summary", J.entity_summary, sql.ENTITY_SUMMARY_SQL),
    ("pre_post_change", J.pre_post_change, sql.PRE_POST_CHANGE_SQL),
    ("top_decliners", J.top_decliners, sql.TOP_DECLINERS_SQL),
    ("latest_period_league", J.latest_period_league, sql.LATEST_PERIOD_LEAGUE_SQL),
    ("rank_within_area", J.rank_within_area, sql.RANK_WITHIN_AREA_SQL),
    ("month_over_month_change", J.month_over_month_change, sql.MONTH_OVER_MONTH_CHANGE_SQL),
    ("year_over_year_change", J.year_over_year_change, sql.YEAR_OVER_YEAR_CHANGE_SQL),
    ("rolling_12m_rate", J.rolling_12m_rate, sql.ROLLING_12M_RATE_SQL),
    ("rate_quantiles_by_period", J.rate_quantiles_by_period, sql.RATE_QUANTILES_BY_PERIOD_SQL),
    ("denominator_jumps", J.denominator_jumps, sql.DENOMINATOR_JUMPS_SQL),
    ("region_gap_to_national", J.region_gap_to_national, sql.REGION_GAP_TO_NATIONAL_SQL),
    ("unit_gap_to_area", J.unit_gap_to_area, sql.UNIT_GAP_TO_AREA_SQL),
    ("unit_share_of_area", J.unit_share_of_area, sql.UNIT_SHARE_OF_AREA_SQL),
    ("funnel_limits", J.funnel_limits, sql.FUNNEL_LIMITS_SQL),
    ("chart_entities", J.chart_entities, sql.CHART_ENTITIES_SQL),
    ("shared_entity_codes", J.shared_entity_codes, sql.SHARED_ENTITY_CODES_SQL),
    ("chart_dropped_rows", J.chart_dropped_rows, sql.CHART_DROPPED_ROWS_SQL),
    ("period_completeness", J.period_completeness, sql.PERIOD_COMPLETENESS_SQL),
    ("national_vs_regions", J.national_vs_regions, sql.NATIONAL_VS_REGIONS_SQL),
    ("stale_units", J.stale_units, sql.STALE_UNITS_SQL),
    ("missing_periods", J.missing_periods, sql.MISSING_PERIODS_SQL),
    ("breach_episodes", J.breach_episodes, sql.BREACH_EPISODES_SQL),
    ("unit_percentile_history", J.unit_percentile_history, sql.UNIT_PERCENTILE_HISTORY_SQL),
]


@pytest.mark.parametrize("name,job,statement", CASES, ids=[c[0] for c in CASES])
def test_report_matches_reference_sql(spark, sf001, name, job, statement):
    assert_same(job(spark, sf001), sf001, statement)


def test_distributed_rank_matches_window_rank(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from ratewatch.operators.reports import rank_desc

    # Made-up values with ties, NULLs, negatives and a wide spread.
    vals = [3.0, 3.0, 1.0, None, -2.0, 1e6, 0.5, 0.5, 0.5, 7.25] * 7
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id int, v double")
    got = {r.id: r.rank for r in rank_desc(df, "v", buckets=4).collect()}
    want = {
        r.id: r.rank
        for r in df.where("v IS NOT NULL").withColumn("rank", F.rank().over(Window.orderBy(F.desc("v")))).collect()
    }
    assert got == want
    same = spark.createDataFrame([(i, 1.0) for i in range(5)], "id int, v double")
    assert {r.rank for r in rank_desc(same, "v").collect()} == {1}


def test_grouped_rank_matches_window_rank(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from ratewatch.operators.reports import group_rank

    # Made-up groups and values with ties, NULLs and a group of one.
    rows = [(g, i, v) for i, (g, v) in enumerate(
        [("a", 3.0), ("a", 3.0), ("a", 1.0), ("a", None), ("b", -2.0), ("b", 1e6), ("b", 0.5),
         ("b", 0.5), (None, 0.5), (None, 7.25), ("c", 4.0)] * 5)]
    df = spark.createDataFrame(rows, "g string, id int, v double")
    for desc in (True, False):
        got = {r.id: (r.rank, r.units) for r in group_rank(df, "v", ("g",), desc, buckets=3).collect()}
        o = F.desc("v") if desc else F.asc("v")
        w = Window.partitionBy("g")
        want = {
            r.id: (r.rank, r.units)
            for r in df.where("v IS NOT NULL")
            .withColumn("rank", F.rank().over(w.orderBy(o)))
            .withColumn("units", F.count(F.lit(1)).over(w))
            .collect()
        }
        assert got == want
