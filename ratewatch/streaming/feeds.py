"""The feeds as streams of arriving files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewatch.sources.feeds import CURRENT_FEED, LEGACY_FEED
from ratewatch.spec import FEED_SCHEMA


def _stream_path(spark: SparkSession, path: str) -> str:
    """A file-stream source reads a folder of arriving files.  A table held in
    a single file is read through a glob that matches exactly that file."""
    fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = fs_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(fs_path) and fs.getFileStatus(fs_path).isFile():
        return path[:-1] + "[" + path[-1] + "]"
    return path


def feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A measure feed as a stream of appended rows, with the declared schema."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(_stream_path(spark, path))


def both_feeds(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The legacy and current feeds as one stream, tagged with ``source``."""
    legacy = feed_stream(spark, os.path.join(folder, LEGACY_FEED), max_files_per_trigger)
    current = feed_stream(spark, os.path.join(folder, CURRENT_FEED), max_files_per_trigger)
    return legacy.withColumn("source", F.lit("legacy")).unionByName(
        current.withColumn("source", F.lit("current"))
    )
