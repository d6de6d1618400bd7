"""Core chart jobs against their reference SQL on the sf0.01 tables."""

import pytest

from ratewatch.plans import core
from ratewatch.plans import sql
from tests.compare import assert_same

IDENT_PERIOD = ["org_level", "entity_code", "entity_name", "area_name", "region_name", "period"]

CASES = [
    ("rate_table", core.rate_table, sql.RATE_TABLE_SQL, IDENT_PERIOD),
    ("history_limits", core.history_limits, sql.HISTORY_LIMITS_SQL, IDENT_PERIOD),
    ("chart_table", core.chart, sql.CHART_TABLE_SQL, IDENT_PERIOD),
    ("current_units", core.current_units, sql.CURRENT_UNITS_SQL, None),
    ("pivot_measures", core.pivot_measures, sql.PIVOT_MEASURES_SQL, ["org_type", "org_code", "period"]),
    ("restated_leaf_rows", core.restated_leaf_rows, sql.RESTATED_LEAF_ROWS_SQL, None),
    ("phase_baselines", core.phase_baselines, sql.PHASE_BASELINES_SQL, None),
    ("national_control_chart", core.national_control_chart, sql.NATIONAL_CONTROL_CHART_SQL, ["period"]),
    ("chart_table_code_joined", core.chart_table_code_joined, sql.CHART_TABLE_CODE_JOINED_SQL, IDENT_PERIOD),
]


@pytest.mark.parametrize("name,job,statement,keys", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, sf001, name, job, statement, keys):
    assert_same(job(spark, sf001), sf001, statement, key_cols=keys)


def test_combined_feed_keeps_every_row(spark, sf001):
    assert_same(core.combined_feed(spark, sf001), sf001, sql.COMBINED_FEED_SQL)


def test_published_chart_equals_lazy_chart(spark, sf0001):
    lazy = core.chart(spark, sf0001)
    published = core.chart_table(spark, sf0001)
    assert published.count() == lazy.count()
    assert published.exceptAll(lazy).count() == 0
    again = core.chart_table(spark, sf0001)
    assert lazy.exceptAll(again).count() == 0
