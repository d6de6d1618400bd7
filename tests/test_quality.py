"""Feed, crosswalk and hierarchy checks against their reference SQL."""

import pytest

from ratewatch.plans import quality as J
from ratewatch.plans import sql
from tests.compare import assert_same, duck

CASES = [
    ("feed_overlap", J.feed_overlap, sql.FEED_OVERLAP_SQL),
    ("duplicate_feed_keys", J.duplicate_feed_keys, sql.DUPLICATE_FEED_KEYS_SQL),
    ("feed_validation", J.feed_validation, sql.FEED_VALIDATION_SQL),
    ("feed_period_profile", J.feed_period_profile, sql.FEED_PERIOD_PROFILE_SQL),
    ("code_match_variants", J.code_match_variants, sql.CODE_MATCH_VARIANTS_SQL),
    ("unmapped_codes", J.unmapped_codes, sql.UNMAPPED_CODES_SQL),
    ("crosswalk_splits", J.crosswalk_splits, sql.CROSSWALK_SPLITS_SQL),
    ("hierarchy_conflicts", J.hierarchy_conflicts, sql.HIERARCHY_CONFLICTS_SQL),
    ("hierarchy_versions", J.hierarchy_versions, sql.HIERARCHY_VERSIONS_SQL),
    ("reports_after_retirement", J.reports_after_retirement, sql.REPORTS_AFTER_RETIREMENT_SQL),
    ("leaf_type_double_reports", J.leaf_type_double_reports, sql.LEAF_TYPE_DOUBLE_REPORTS_SQL),
    ("published_rate_mismatch", J.published_rate_mismatch, sql.PUBLISHED_RATE_MISMATCH_SQL),
    ("register_sum_mismatch", J.register_sum_mismatch, sql.REGISTER_SUM_MISMATCH_SQL),
    ("restatement_bridge", J.restatement_bridge, sql.RESTATEMENT_BRIDGE_SQL),
    ("merged_unit_contributions", J.merged_unit_contributions, sql.MERGED_UNIT_CONTRIBUTIONS_SQL),
    ("reported_vs_derived_areas", J.reported_vs_derived_areas, sql.REPORTED_VS_DERIVED_AREAS_SQL),
    ("newest_value_rates", J.newest_value_rates, sql.NEWEST_VALUE_RATES_SQL),
    ("revision_impact", J.revision_impact, sql.REVISION_IMPACT_SQL),
]


@pytest.mark.parametrize("name,job,statement", CASES, ids=[c[0] for c in CASES])
def test_check_matches_reference_sql(spark, sf001, name, job, statement):
    assert_same(job(spark, sf001), sf001, statement)


def test_validation_splits_every_row_once(spark, sf001):
    import os
    import tempfile

    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    quarantine = J.feed_validation(spark, sf001, out_dir=out)
    clean = spark.read.parquet(os.path.join(out, "feed_clean"))
    assert clean.columns == ["source", "org_type", "org_code", "measure", "measure_value", "period", "loaded_at", "load_id"]
    _, total = duck(sf001, "SELECT (SELECT count(*) FROM feed_legacy) + (SELECT count(*) FROM feed_current)")
    assert clean.count() + quarantine.count() == total[0][0]
    statement = sql.FEED_VALIDATION_SQL.replace("SELECT * FROM r WHERE reason IS NOT NULL", "SELECT * EXCLUDE (reason) FROM r WHERE reason IS NULL")
    assert_same(clean, sf001, statement)
    # A rerun replaces both tables in full.
    n = clean.count()
    J.feed_validation(spark, sf001, out_dir=out)
    assert spark.read.parquet(os.path.join(out, "feed_clean")).count() == n
    assert sorted(os.listdir(out)) == ["feed_clean", "feed_quarantine"]
