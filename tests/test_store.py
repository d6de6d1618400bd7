"""Publishing: a failed run leaves the previous table readable and no staging
folder behind; a later run replaces the table in full."""

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from ratewatch.plans.quality import feed_validation
from ratewatch.sources import store
from ratewatch.sources.feeds import CROSSWALK, CURRENT_FEED, HIERARCHY, LEGACY_FEED, load_inputs
from ratewatch.sources.store import publish_table, read_published


def test_failed_publish_keeps_previous_version(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    target = os.path.join(root, "table")
    publish_table(spark.range(5).withColumn("v", F.col("id") * 2), target)
    failing = spark.range(10).withColumn("v", F.col("id") / F.lit(0)).withColumn(
        "v", F.assert_true(F.col("id") < 3).cast("double")
    )
    with pytest.raises(Exception):
        publish_table(failing, target)
    assert sorted(r.id for r in read_published(spark, target).collect()) == [0, 1, 2, 3, 4]
    assert os.listdir(root) == ["table"]
    publish_table(spark.range(3).withColumn("v", F.col("id") * 3), target)
    assert sorted(r.v for r in read_published(spark, target).collect()) == [0, 3, 6]
    assert os.listdir(root) == ["table"]


def test_a_run_stopped_at_any_step_loses_nothing(spark, monkeypatch):
    """Each step of a named publication fails in turn, then the run after it fails too."""
    failing = spark.range(10).select(F.when(F.col("id") < 3, F.col("id")).otherwise(F.raise_error("made up")).alias("id"))
    rows = 1
    for step, calls_made in {"_write_new": 2, "_mark": 3, "_move_all": 2}.items():
        for call in range(calls_made):
            target, name = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "table"), f"stopped{step}_{call}"
            first = publish_table(spark.range(rows), target, table_name=name)
            calls, real = iter(range(100)), getattr(store, step)

            def stopped(*args, **kwargs):
                if next(calls) == call:
                    raise KeyboardInterrupt
                return real(*args, **kwargs)

            with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
                patched.setattr(store, step, stopped)
                publish_table(spark.range(rows + 1), target, table_name=name)
            with pytest.raises(Exception):
                publish_table(failing, target, table_name=name)
            spark.catalog.refreshTable(name)
            whole = {rows, rows + 1}
            assert {spark.table(name).count(), read_published(spark, target).count(), spark.read.parquet(target).count()} <= whole
            publish_table(spark.range(rows + 2), target, table_name=name)
            assert spark.table(name).count() == spark.read.parquet(target).count() == rows + 2
            assert first.count() == rows


def test_ordinary_readers_see_each_row_once(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "table")
    results = []
    for rows in (8, 5, 6):
        results.append(publish_table(spark.range(rows).withColumn("part", F.col("id") % 3), target, partition_by=["part"]))
        assert sorted(r.id for r in spark.read.parquet(target).collect()) == list(range(rows))
    assert [r.count() for r in results] == [8, 5, 6]
    assert duckdb.sql(f"SELECT count(*) FROM read_parquet('{target}/part=*/*.parquet')").fetchall() == [(6,)]
    old = store.superseded(spark, target)
    assert len(old) == 5 and not any(f in old for f in results[-1].inputFiles())
    assert sum("_versions" in f for f in old) == 2


def test_named_table_shows_each_new_version(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "table")
    for rows in (3, 5, 2):
        publish_table(spark.range(rows), target, table_name="published_numbers")
        assert spark.table("published_numbers").count() == rows


def test_feed_validation_of_only_valid_only_failing_and_no_rows(spark, sf0001):
    def validated(legacy):
        folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        legacy.write.parquet(os.path.join(folder, LEGACY_FEED))
        legacy.where("false").write.parquet(os.path.join(folder, CURRENT_FEED))
        for name in (CROSSWALK, HIERARCHY):
            os.symlink(os.path.join(sf0001, name), os.path.join(folder, name))
        failing = feed_validation(spark, folder, out_dir=folder).drop("source", "reason")
        return read_published(spark, os.path.join(folder, "feed_clean")).drop("source"), failing

    rows = load_inputs(spark, sf0001).current.limit(1000)
    rows = rows.union(rows.limit(10).withColumn("measure", F.lit("made-up measure")))
    clean, failing = validated(rows)
    assert clean.count() + failing.count() == 1010 and failing.count() >= 10
    assert [t.count() for t in validated(clean)] == [clean.count(), 0]
    assert [t.count() for t in validated(failing)] == [0, failing.count()]
    assert [t.count() for t in validated(rows.where("false"))] == [0, 0]
