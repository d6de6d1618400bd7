"""Publishing result tables safely.

A published table is an ordinary Parquet folder that any tool can open.  Beside the files that
readers see, it keeps each version in a hidden folder of its own, ``_versions/<number>``, which is
never written again.  What a job returns, and the catalog table of a named publication, read such a
version, so neither a failed run nor a later publication takes rows away from them.

The visible files are replaced in two steps, after everything new is completely written: the old
files move to ``_previous``, and the new ones move in.  A run that is stopped between them is
completed by the next one.  Nothing that an earlier run wrote is deleted; ``superseded`` lists what
an operator may delete.  A table is published by one run at a time.

Folders default to the session's warehouse directory (shared storage on a cluster).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

VERSIONS, STAGED, PREVIOUS = "_versions", "_next", "_previous"
#: Marks inside folders: all rows are there; the table's old files have moved out.
_COMPLETE, _CLEARED = "_complete", "_cleared"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs publish tables when no folder is given."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/ratewatch"


def output_path(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    """Folder of the published table ``name``: under ``out_dir`` when given,
    else under ``output_root``."""
    return (out_dir.rstrip("/") if out_dir else output_root(spark)) + "/" + name


def shared_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and streaming state.

    Uses ``spark.checkpoint.dir`` from the session; where the session names
    none, a folder under the warehouse directory.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = output_root(spark) + "/_checkpoints"
    return root.rstrip("/")


def _names(spark: SparkSession, folder: str, visible: bool = False) -> list[str]:
    """What a folder holds, sorted; only what readers see if ``visible``."""
    fs, path = _fs(spark, folder)
    names = sorted(s.getPath().getName() for s in fs.listStatus(path)) if fs.exists(path) else []
    return [n for n in names if n[0] not in "_."] if visible else names


def _mark(spark: SparkSession, folder: str, name: str) -> None:
    fs, path = _fs(spark, f"{folder}/{name}")
    fs.create(path, True).close()


def _new_folder(spark: SparkSession, parent: str) -> str:
    """A folder under ``parent`` that no run has used, numbered after those that are there."""
    return f"{parent}/{max((int(n) for n in _names(spark, parent, visible=True)), default=0) + 1:08d}"


def _write_new(df: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> None:
    """Writes ``df`` to a new folder, which is removed again if that fails."""
    try:
        df.write.partitionBy(*partition_by).parquet(folder)
    except BaseException:
        fs, path = _fs(df.sparkSession, folder)
        fs.delete(path, True)
        raise


def _move_all(spark: SparkSession, source: str, target: str) -> None:
    fs, folder = _fs(spark, target)
    fs.mkdirs(folder)
    for name in _names(spark, source, visible=True):
        if not fs.rename(_fs(spark, f"{source}/{name}")[1], folder):
            raise OSError(f"can't move {source}/{name} to {target}")


def _switch(spark: SparkSession, staged: str, target: str) -> None:
    """Puts the complete files of ``staged`` in the place of those of ``target``; can be repeated."""
    if _CLEARED not in _names(spark, staged):
        _move_all(spark, target, f"{target}/{PREVIOUS}/{staged.rsplit('/', 1)[1]}")
        _mark(spark, staged, _CLEARED)
    _move_all(spark, staged, target)


def _finish_switch(spark: SparkSession, target: str) -> None:
    """Completes what a run that was stopped while it replaced the visible files left undone."""
    for number in _names(spark, f"{target}/{STAGED}", visible=True)[-1:]:
        staged = f"{target}/{STAGED}/{number}"
        if _COMPLETE in _names(spark, staged):
            _switch(spark, staged, target)


def export_table(df: DataFrame, target: str, partition_by: Sequence[str] = ()) -> None:
    """Replaces the Parquet folder ``target`` with ``df`` in full, once all of it is written.

    Writes the rows once and keeps no version for readers of the former files.
    """
    spark = df.sparkSession
    _finish_switch(spark, target)
    staged = _new_folder(spark, f"{target}/{STAGED}")
    _write_new(df, staged, partition_by)
    _mark(spark, staged, _COMPLETE)
    _switch(spark, staged, target)


def new_version(spark: SparkSession, target: str) -> str:
    """The folder for the next version of ``target``; no other version is ever written there."""
    return _new_folder(spark, f"{target}/{VERSIONS}")


def commit_version(spark: SparkSession, version: str) -> None:
    """Makes a completely written version the one that ``read_published`` returns."""
    _mark(spark, version, _COMPLETE)


def publish_table(
    df: DataFrame,
    target: str,
    partition_by: Sequence[str] = (),
    table_name: str | None = None,
) -> DataFrame:
    """Replaces the table at ``target`` with ``df`` in full and returns the new version.

    The visible files are split into folders by ``partition_by``.  When ``table_name`` is given, the
    session catalog's table of that name shows the new version too.
    """
    spark = df.sparkSession
    _finish_switch(spark, target)
    version = new_version(spark, target)
    _write_new(df, version)
    commit_version(spark, version)
    rows = spark.read.schema(df.schema).parquet(version)
    export_table(rows.hint("rebalance", *partition_by) if partition_by else rows, target, partition_by)

    if table_name:
        if spark.catalog.tableExists(table_name):
            spark.sql(f"ALTER TABLE {table_name} SET LOCATION '{version}'")
        else:
            spark.catalog.createTable(table_name, path=version, source="parquet")
    return rows


def append_table(df: DataFrame, target: str) -> None:
    """Appends ``df`` to the Parquet folder ``target``, keeping duplicates."""
    df.write.mode("append").parquet(target)


def _complete_versions(spark: SparkSession, target: str) -> list[str]:
    folder = f"{target}/{VERSIONS}"
    return [f"{folder}/{n}" for n in _names(spark, folder, visible=True) if _COMPLETE in _names(spark, f"{folder}/{n}")]


def is_published(spark: SparkSession, target: str) -> bool:
    return bool(_complete_versions(spark, target))


def read_published(spark: SparkSession, target: str, schema=None) -> DataFrame:
    """The newest version of a published table, or the files of an exported one."""
    versions = _complete_versions(spark, target)
    if not versions:
        _finish_switch(spark, target)
        if not _names(spark, target, visible=True):
            raise FileNotFoundError(f"nothing is published at {target}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(versions[-1] if versions else target)


def superseded(spark: SparkSession, target: str, keep: int = 1) -> list[str]:
    """Folders under ``target`` that an operator may delete once nobody reads results of older runs.

    The newest ``keep`` versions are not among them; a catalog table reads the newest.
    """
    kept = _complete_versions(spark, target)[-keep:]
    versions = [f"{target}/{VERSIONS}/{n}" for n in _names(spark, f"{target}/{VERSIONS}", visible=True)]
    previous = [f"{target}/{PREVIOUS}/{n}" for n in _names(spark, f"{target}/{PREVIOUS}", visible=True)]
    return previous + [v for v in versions if v not in kept and v < max(kept, default="")]
