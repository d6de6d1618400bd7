"""The flagship plan stays the plan we want: pushed-down scan filters and
pruned columns, broadcast joins for the dimensions, one shuffle shared by
both centre-line windows, and no Python in the plan."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from ratewatch.operators import reshape
from ratewatch.plans import core, extras, quality, reports, steps
from ratewatch.sources.feeds import CROSSWALK, CURRENT_FEED, HIERARCHY, LEGACY_FEED, read_crosswalk
from ratewatch.streaming import jobs, partials


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_chart_plan_shape(spark, sf0001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(core.chart(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert plan.count("Window (") >= 2
    shuffles = re.findall(r"Arguments: hashpartitioning\(([^)]*)\)", plan)
    # Pivot, current-unit distinct (broadcast side), level aggregation, identity windows.
    assert len(shuffles) == 4, shuffles
    identity = r"org_level#\d+, entity_code#\d+, entity_name#\d+, area_name#\d+, region_name#\d+, \d+"
    assert sum(bool(re.fullmatch(identity, s)) for s in shuffles) == 1
    assert "PushedFilters: [In(org_type" in plan
    assert "ReadSchema: struct<org_type:string,org_code:string,measure:string,measure_value:decimal(18,4),period:date>" in plan


@pytest.mark.parametrize("job", [quality.revision_impact, quality.newest_value_rates])
def test_revised_rates_shuffle_the_feeds_once(spark, sf0001, job):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(job(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # Pivot, current-unit distinct (broadcast side) and level aggregation.
    assert len(re.findall(r"Arguments: hashpartitioning\(", plan)) == 3


def test_repeated_keys_are_found_with_one_shuffle(spark, sf0001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(quality.duplicate_feed_keys(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(re.findall(r"Arguments: hashpartitioning\(", plan)) == 1


def _tasks(plan):
    return max(int(n) for n in re.findall(r"Arguments: hashpartitioning\([^)]*, (\d+)\)", plan))


@pytest.mark.parametrize("job", [quality.duplicate_feed_keys, quality.newest_value_rates, quality.revision_impact])
def test_longer_feeds_are_sorted_by_more_tasks(spark, sf0001, monkeypatch, job):
    monkeypatch.setattr(reshape, "TASK_ROWS", 100)
    assert _tasks(_plan(job(spark, sf0001))) > int(spark.conf.get("spark.sql.shuffle.partitions"))


@pytest.mark.parametrize("job", [
    core.history_limits,
    steps.level_rates,
    reports.missing_periods,
    reports.pre_post_change,
    extras.revised_limits,
    reports.unit_gap_to_area,
    reports.unit_share_of_area,
    reports.period_completeness,
])
def test_rates_of_longer_feeds_are_pooled_by_more_tasks(spark, sf0001, monkeypatch, job):
    usual = job(spark, sf0001)
    monkeypatch.setattr(reshape, "TASK_ROWS", 1000)
    found = job(spark, sf0001)
    assert _tasks(_plan(found)) > int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Sums of doubles depend on the order of rows in their last digits.
    found, usual = (x.select(*(F.round(c, 9) if t == "double" else c for c, t in x.dtypes)) for x in (found, usual))
    assert found.exceptAll(usual).isEmpty() and found.count() == usual.count()


def test_long_feeds_are_shuffled_without_sorting_while_tasks_can_grow():
    million = reshape.TASK_ROWS
    assert [reshape._tasks(n * million) for n in (0, 20, 200, 1200, 4000)] == [0, 20, 200, 200, 500]


@pytest.mark.parametrize("job", [jobs.late_revision_stream, jobs.latest_value_upsert, jobs.measure_store_upsert])
def test_longer_first_loads_are_sorted_by_more_tasks(spark, sf0001, tmp_path, monkeypatch, job):
    plans, write = [], partials._write

    def written(rows, store, number):
        plans.append(_plan(rows))
        write(rows, store, number)

    monkeypatch.setattr(partials, "_write", written)
    monkeypatch.setattr(reshape, "TASK_ROWS", 1000)
    found = job(spark, sf0001, out_dir=str(tmp_path))
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert [_tasks(p) > usual for p in plans] == [True]
    if job == jobs.late_revision_stream:
        assert _tasks(_plan(found)) > usual


@pytest.mark.parametrize("job", [jobs.measure_store_upsert, jobs.latest_value_upsert, jobs.late_revision_stream])
def test_first_load_of_a_store_is_shuffled_once(spark, sf0001, tmp_path, monkeypatch, job):
    plans, write = [], partials._write

    def written(rows, store, number):
        plans.append(_plan(rows))
        write(rows, store, number)

    monkeypatch.setattr(partials, "_write", written)
    job(spark, sf0001, out_dir=str(tmp_path))
    assert [len(re.findall(r"Arguments: \w+partitioning\(", p, re.I)) for p in plans] == [1]


def test_reports_are_counted_before_they_meet_the_hierarchy(spark, sf0001):
    plan = _plan(quality.reports_after_retirement(spark, sf0001))
    assert re.search(r"Arguments: hashpartitioning\(_groupingexpression#\d+, period#\d+, ", plan)


@pytest.mark.parametrize("job", [core.history_limits, steps.level_rates, extras.point_in_time_rates])
def test_reported_keys_are_not_sorted_for_a_long_crosswalk(spark, sf0001, tmp_path, job):
    """A crosswalk too long to be broadcast, made up for this test, beside the usual tables."""
    for name in (LEGACY_FEED, CURRENT_FEED, HIERARCHY):
        (tmp_path / name).symlink_to(f"{sf0001}/{name}")
    code = F.format_string("made up %d", "id")
    made_up = spark.range(25_000).select(code.alias("old_code"), code.alias("new_code"))
    read_crosswalk(spark, f"{sf0001}/{CROSSWALK}").unionByName(made_up, allowMissingColumns=True).write.parquet(str(tmp_path / CROSSWALK))
    plan = _plan(job(spark, str(tmp_path)))
    assert "ShuffledHashJoin LeftOuter" in plan
    keys = ["org_level", "entity_code", "entity_name", "area_name", "period"]
    other = job(spark, str(tmp_path)).select(*keys, "rate").exceptAll(job(spark, sf0001).select(*keys, "rate"))
    assert other.isEmpty()
