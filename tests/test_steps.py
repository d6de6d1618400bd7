"""Individual pipeline steps against their reference SQL."""

import pytest

from ratewatch.plans import sql, steps
from tests.compare import assert_same

NAMES = [
    "scan_table", "sink_overwrite", "filter_current", "filter_org_type", "filter_phase",
    "join_crosswalk", "join_hierarchy", "distinct_rows", "union_distinct", "grouped_sum",
    "ratio_of_sums", "level_rates", "reported_total", "centre_line", "binomial_sigma",
]


@pytest.mark.parametrize("name", NAMES)
def test_step_matches_reference_sql(spark, sf001, name):
    assert_same(getattr(steps, name)(spark, sf001), sf001, getattr(sql, name.upper() + "_SQL"))
