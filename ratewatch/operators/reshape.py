"""Stacking feeds, pivoting long measures into columns, and set unions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewatch.spec import FEED_MEASURES, FEED_SCHEMA

FEED_COLUMNS = tuple(f.name for f in FEED_SCHEMA.fields)
BASE_COLUMNS = ("org_type", "org_code", "measure", "measure_value", "period")
PIVOT_KEYS = ("org_type", "org_code", "period")
#: Feed rows that one task sorts or groups.
TASK_ROWS = 1_000_000
#: Rows shuffled to more tasks than this are first sorted, in memory or on disk, by the tasks that read them.
UNSORTED_TASKS = 200


def _tasks(length: int) -> int:
    """One task for each ``TASK_ROWS``; once that would be too many to shuffle without sorting, tasks grow up to 8 times as long."""
    return max(min(length // TASK_ROWS, UNSORTED_TASKS), length // (8 * TASK_ROWS))


def dealt(rows: DataFrame, length: int, *keys: str) -> DataFrame:
    """``rows`` as they are, or shuffled by ``keys`` into more tasks than usual if ``length`` feed rows need more.

    What groups or joins by ``keys`` next then keeps these tasks.  Spark's own number is fixed, or
    so low that each core has one task, which holds more rows the longer the feeds are.
    """
    spark, tasks = rows.sparkSession, _tasks(length)
    usual = min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return rows.repartition(tasks, *keys) if tasks > usual else rows


def spread(rows: DataFrame, length: int, *keys: str) -> DataFrame:
    """``rows`` shuffled by ``keys``, into more tasks than the session's number if ``length`` feed rows need more.

    With a fixed number, each task would hold more rows the longer the feeds are, and spill them.
    """
    tasks = _tasks(length)
    if tasks > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return rows.repartition(tasks, *keys)
    return rows.repartition(*keys)


def combine_feeds(*feeds: DataFrame, columns: Sequence[str] = FEED_COLUMNS) -> DataFrame:
    """Stacks successive feeds by column name, keeping every row.

    No date trimming and no deduplication: where feeds overlap, both copies
    survive and the pivot settles them.  A bag union needs no shuffle.
    """
    if not feeds:
        raise ValueError("combine_feeds needs at least one feed")
    out = feeds[0].select(*columns)
    for feed in feeds[1:]:
        out = out.unionByName(feed.select(*columns))
    return out


def tag_source(feed: DataFrame, source: str) -> DataFrame:
    """Adds a constant ``source`` column naming the feed a row came from."""
    return feed.withColumn("source", F.lit(source))


def pivot_columns(
    long: DataFrame,
    measures: Mapping[str, str],
    keys: Sequence[str] = PIVOT_KEYS,
    name_col: str = "measure",
    value_col: str = "measure_value",
    as_double: bool = True,
    length: int = 0,
) -> DataFrame:
    """One row per distinct key with one column per listed measure.

    ``measures`` maps output column -> measure name.  Each column holds the
    largest value among that key's rows with exactly that measure name, as a
    double; NULL when there is none.  Keys that carry only other measures still
    yield a row.  Written as conditional maxima, so the pivot is one hash
    aggregate with map-side partial aggregation and a single shuffle.  With
    ``as_double=False`` values keep their exact decimal type.  A long feed, of
    ``length`` rows, is shuffled first, so that more tasks than usual share its keys.
    """
    name, value = F.col(name_col), F.col(value_col)
    wide = long.select(*keys, *(F.when(name == F.lit(m), value).alias(out) for out, m in measures.items()))
    largest = {out: F.max(out).cast("double") if as_double else F.max(out) for out in measures}
    return dealt(wide, length, *keys).groupBy(*keys).agg(*(agg.alias(out) for out, agg in largest.items()))


def pivot_measures(stacked: DataFrame, measures: Sequence[str] = FEED_MEASURES) -> DataFrame:
    """The stacked feeds as one row per (org_type, org_code, period) with a
    lower-case column per measure name."""
    return pivot_columns(stacked, {m.lower(): m for m in measures})


def measure_pair(stacked: DataFrame, numerator: str, denominator: str, length: int = 0) -> DataFrame:
    """Pivot of the numerator and denominator measures into ``num`` and ``den``,
    kept in the feed's exact decimal type so that later sums are exact."""
    return pivot_columns(stacked, {"num": numerator, "den": denominator}, as_double=False, length=length)


def union_distinct(*frames: DataFrame) -> DataFrame:
    """Set union by position; the first frame supplies the column names."""
    if not frames:
        raise ValueError("union_distinct needs at least one frame")
    names = frames[0].columns
    out = frames[0]
    for f in frames[1:]:
        out = out.union(f.toDF(*names))
    return out.distinct()
