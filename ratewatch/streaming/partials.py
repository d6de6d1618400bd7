"""Keyed stores that arriving files are merged into.

A store holds one row per key, in one folder per period.  Each micro-batch is merged with what the
store holds of the periods it brings, and these periods are written anew under the batch's number;
a period is read from the newest batch that has it.  So a small load rewrites few periods, nothing is
changed in place, and no streaming state is needed.  Spark marks a finished batch with ``_SUCCESS``:
unfinished ones are not read, and a batch that is replayed after a stop is written again only if it
had not finished.  The stream's progress lies in the store as well, so the two cannot be mixed up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ratewatch.operators.reshape import spread
from ratewatch.sources.store import _fs, output_path

Step = Callable[[DataFrame], DataFrame]


def store_path(spark: SparkSession, name: str, folder: str, out_dir: str | None, settings: object = "") -> str:
    """Where the store ``name`` over the feeds in ``folder`` lies; each folder and ``settings`` have their own."""
    fs, path = _fs(spark, folder)
    source = f"{fs.makeQualified(path).toString()}{settings}"
    return f"{output_path(spark, name, out_dir)}-{hashlib.sha1(source.encode()).hexdigest()[:16]}"


def _finished(spark: SparkSession, store: str) -> set[int]:
    fs, marks = _fs(spark, f"{store}/batch=*/_SUCCESS")
    return {int(mark.getPath().getParent().getName().removeprefix("batch=")) for mark in fs.globStatus(marks) or []}


def _periods(spark: SparkSession, store: str) -> dict[str, int]:
    """Each period's folder name and the newest finished batch that has it."""
    fs, folders = _fs(spark, f"{store}/batch=*/period=*")
    finished, newest = _finished(spark, store), {}
    for found in fs.globStatus(folders) or []:
        number = int(found.getPath().getParent().getName().removeprefix("batch="))
        if number in finished:
            name = found.getPath().getName()
            newest[name] = max(number, newest.get(name, number))
    return newest


def read_store(spark: SparkSession, store: str, schema: T.StructType, periods: Collection[str] | None = None) -> DataFrame:
    """The store's rows, all or those of some ``periods`` (folder names)."""
    live = {p: n for p, n in _periods(spark, store).items() if periods is None or p in periods}
    if not live:
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema).option("basePath", store)
    return reader.parquet(*(f"{store}/batch={n}/{p}" for p, n in sorted(live.items()))).select(*schema.names)


def write_periods(rows: DataFrame, store: str, number: int) -> None:
    """Replaces the periods that ``rows`` has with these rows."""
    _write(rows.hint("rebalance", "period"), store, number)


def _write(rows: DataFrame, store: str, number: int) -> None:
    rows.write.mode("overwrite").partitionBy("period").parquet(f"{store}/batch={number}")


def add_available(
    rows: DataFrame,
    summarise: Step,
    merge: Step,
    store: str,
    after_batch: Callable[[int, list[str]], None] | None = None,
    together: Sequence[str] = (),
) -> None:
    """Merges every file of the stream ``rows`` that is available now into the store, then stops; a rerun resumes.

    ``summarise`` makes one row per key of arriving rows, and ``merge`` one of several such rows.  Both
    have a column ``period``.  ``after_batch`` gets the batch's number and the periods it changed.

    A store with about as many keys as rows arrive names in ``together`` the period and further columns
    of its key.  The first load, which may hold years, is then shuffled once, by these columns, both to
    be summarised and to be written.
    """
    spark, schema = rows.sparkSession, summarise(rows).schema

    def add(batch: DataFrame, number: int) -> None:
        finished = _finished(spark, store)
        if not finished:  # nothing to merge with
            if together:
                _write(summarise(spread(batch, batch.count(), *together)), store, number)
            else:
                write_periods(summarise(batch), store, number)
        elif number not in finished:
            new = summarise(batch).persist()
            found = [r.period for r in new.select("period").distinct().collect()]
            names = {f"period={'__HIVE_DEFAULT_PARTITION__' if p is None else p}" for p in found}
            write_periods(merge(new.unionByName(read_store(spark, store, schema, names))), store, number)
            new.unpersist()
        if after_batch:
            after_batch(number, [p for p, n in _periods(spark, store).items() if n == number])

    progress = {"checkpointLocation": f"{store}/_progress"}
    rows.writeStream.foreachBatch(add).options(**progress).trigger(availableNow=True).start().awaitTermination()
