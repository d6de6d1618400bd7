"""Incremental jobs: loads arriving as separate files, out of order and
repeated, over several micro-batches with a stop in between, must end with
the same tables as a batch computation over all the files."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ratewatch.operators.hierarchy import current_units
from ratewatch.plans import sql
from ratewatch.sources.feeds import CROSSWALK, CURRENT_FEED, HIERARCHY, LEGACY_FEED, load_inputs
from ratewatch.streaming import jobs
from ratewatch.streaming.partials import read_store, write_periods
from tests.compare import assert_same


@pytest.fixture(scope="module")
def arriving(spark, sf0001):
    """A folder where each feed is a directory of load files: loads split
    into several files, written newest first, one load delivered twice."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    i = load_inputs(spark, sf0001)
    for name, feed in ((LEGACY_FEED, i.legacy), (CURRENT_FEED, i.current)):
        loads = [r[0] for r in feed.select("load_id").distinct().orderBy(F.desc("load_id")).collect()]
        groups = [loads[k::4] for k in range(4)]
        batches = [feed.where(F.col("load_id").isin(g)) for g in groups]
        # The same load delivered a second time.
        batches.append(feed.where(F.col("load_id") == loads[0]))
        os.makedirs(os.path.join(root, name))
        for n, rows in enumerate(batches):
            staging = os.path.join(root, f"_staging_{name}_{n}")
            rows.coalesce(1).write.parquet(staging)
            part = [f for f in os.listdir(staging) if f.endswith(".parquet")][0]
            os.rename(os.path.join(staging, part), os.path.join(root, name, f"load-{n}.parquet"))
    for name in (CROSSWALK, HIERARCHY):
        spark.read.parquet(os.path.join(sf0001, name)).write.parquet(os.path.join(root, name))
    return root


def _flat_view(spark, root):
    """The arriving folder copied as single-directory tables for the reference SQL."""
    flat = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in (LEGACY_FEED, CURRENT_FEED, CROSSWALK, HIERARCHY):
        spark.read.parquet(os.path.join(root, name)).coalesce(
            1
        ).write.parquet(os.path.join(flat, name + ".d"))
    for name in (LEGACY_FEED, CURRENT_FEED, CROSSWALK, HIERARCHY):
        os.symlink(
            [os.path.join(flat, name + ".d", f) for f in os.listdir(os.path.join(flat, name + ".d")) if f.endswith(".parquet")][0],
            os.path.join(flat, name),
        )
    return flat


CASES = [
    ("measure_store_upsert", jobs.measure_store_upsert, sql.MEASURE_STORE_UPSERT_SQL),
    ("latest_value_upsert", jobs.latest_value_upsert, sql.LATEST_VALUE_UPSERT_SQL),
    ("late_revision_stream", jobs.late_revision_stream, sql.LATE_REVISION_STREAM_SQL),
    ("load_monitor", jobs.load_monitor, sql.LOAD_MONITOR_SQL),
    ("chart_incremental_refresh", jobs.chart_incremental_refresh, sql.CHART_INCREMENTAL_REFRESH_SQL),
]


@pytest.mark.parametrize("name,job,statement", CASES, ids=[c[0] for c in CASES])
def test_stream_matches_batch(spark, arriving, name, job, statement):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = job(spark, arriving, out_dir=out, max_files_per_trigger=2).count()
    # A restart finds nothing new and leaves the table as it was.
    again = job(spark, arriving, out_dir=out, max_files_per_trigger=2)
    assert again.count() == first
    assert_same(again, _flat_view(spark, arriving), statement)


def test_stream_on_single_file_tables(spark, sf0001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert_same(jobs.measure_store_upsert(spark, sf0001, out_dir=out), sf0001, sql.MEASURE_STORE_UPSERT_SQL)


@pytest.mark.parametrize("name,job,statement", CASES, ids=[c[0] for c in CASES])
def test_restart_after_stop_counts_each_row_once(spark, arriving, name, job, statement):
    """Half of the load files arrive, the job stops, the rest arrive, the job
    resumes from its checkpoint: every row counts exactly once."""
    import shutil

    partial = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for feed in (LEGACY_FEED, CURRENT_FEED):
        os.makedirs(os.path.join(partial, feed))
    for table in (CROSSWALK, HIERARCHY):
        shutil.copytree(os.path.join(arriving, table), os.path.join(partial, table))
    files = {n: sorted(os.listdir(os.path.join(arriving, n))) for n in (LEGACY_FEED, CURRENT_FEED)}
    for n, fs in files.items():
        for f in fs[:2]:
            shutil.copy(os.path.join(arriving, n, f), os.path.join(partial, n, f))
    job(spark, partial, out_dir=out, max_files_per_trigger=1).count()
    for n, fs in files.items():
        for f in fs[2:]:
            shutil.copy(os.path.join(arriving, n, f), os.path.join(partial, n, f))
    done = job(spark, partial, out_dir=out)
    assert_same(done, _flat_view(spark, arriving), statement)


def test_each_input_folder_has_its_own_store(spark, arriving, sf0001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for folder in (sf0001, arriving, sf0001):
        source = _flat_view(spark, folder) if folder == arriving else folder
        assert_same(jobs.measure_store_upsert(spark, folder, out_dir=out), source, sql.MEASURE_STORE_UPSERT_SQL)


def test_unfinished_batches_are_not_read(spark):
    rows, store = spark.range(10).withColumn("period", F.lit("2020-01-31").cast("date")), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_periods(rows, store, 0)
    write_periods(rows.where("id < 3"), store, 1)
    assert read_store(spark, store, rows.schema).count() == 3
    os.remove(f"{store}/batch=1/_SUCCESS")
    assert read_store(spark, store, rows.schema).count() == 10


def test_a_store_holds_one_row_per_key_and_rewrites_only_what_changed(spark, arriving, sf0001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    found = jobs.measure_store_upsert(spark, arriving, out_dir=out, max_files_per_trigger=2)
    assert found.count() == found.select(*jobs.KEY).distinct().count()
    files = {f for f in found.inputFiles()}
    late = load_inputs(spark, sf0001).current.where("org_type = 'CCG'").limit(1)
    late.coalesce(1).write.parquet(f"{out}/late")
    part = next(f for f in os.listdir(f"{out}/late") if f.endswith(".parquet"))
    os.rename(f"{out}/late/{part}", os.path.join(arriving, CURRENT_FEED, "load-late.parquet"))
    again = jobs.measure_store_upsert(spark, arriving, out_dir=out, max_files_per_trigger=2)
    assert again.count() == found.count() and len({os.path.dirname(f) for f in set(again.inputFiles()) - files}) == 1
    assert again.agg(F.sum("rows")).first()[0] == found.agg(F.sum("rows")).first()[0] + 1


def test_overdue_units_equal_a_plain_check(spark, arriving):
    def code(c):
        return c.rstrip(" ").upper()

    inputs = load_inputs(spark, arriving)
    rows = [(r.org_type, code(r.org_code), r.period, r.loaded_at) for r in inputs.legacy.union(inputs.current).collect()]
    units = {code(r.unit_code) for r in current_units(inputs.hierarchy).collect()}
    newest, first = max(r[3] for r in rows).date(), {}
    for kind, unit, period, loaded in rows:
        if kind in ("CCG", "SUB_ICB_LOC") and unit in units:
            month = (period.replace(day=1) + dt.timedelta(days=32)).replace(day=1) - dt.timedelta(days=1)
            first[unit, month] = min(loaded, first.get((unit, month), loaded))
    expected, months = set(), sorted({m for _, m in first})
    for unit in units:
        for month in months:
            deadline, came = month + dt.timedelta(days=92), first.get((unit, month))
            known = any(u == unit and m < month and at.date() <= deadline for (u, m), at in first.items())
            if known and newest > deadline and (came is None or came.date() > deadline):
                expected.add((unit, month, deadline, came))
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for files in (1, None):
        found = [tuple(r) for r in jobs.overdue_reports(spark, arriving, out_dir=out, max_files_per_trigger=files).collect()]
        assert set(found) == expected and len(found) == len(expected) > 0
