"""Scans of the four inputs, always with declared schemas.

Declaring the schema avoids schema inference (a full listing and footer read
per file at scale) and makes a drifted source fail loudly instead of silently
changing types.  Projection and filters applied later are pushed into the
Parquet scan by Catalyst.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratewatch.spec import CROSSWALK_SCHEMA, FEED_SCHEMA, HIERARCHY_SCHEMA

# File names of the inputs inside a data folder.
LEGACY_FEED = "feed_legacy.parquet"
CURRENT_FEED = "feed_current.parquet"
CROSSWALK = "code_crosswalk.parquet"
HIERARCHY = "org_hierarchy.parquet"


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """A long-format measure feed (seven columns, see ``FEED_SCHEMA``)."""
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def read_crosswalk(spark: SparkSession, path: str) -> DataFrame:
    """The old-code to current-code lookup."""
    return spark.read.schema(CROSSWALK_SCHEMA).parquet(path)


def read_hierarchy(spark: SparkSession, path: str) -> DataFrame:
    """The effective-dated organisation hierarchy."""
    return spark.read.schema(HIERARCHY_SCHEMA).parquet(path)


@dataclass(frozen=True)
class NamedTable:
    """A catalog table and the names used here for its columns; columns not listed keep their name."""

    name: str
    columns: Mapping[str, str]

    def read(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """The columns of ``schema``; the table may hold others, in any order."""
        table = spark.table(self.name)
        source = {f.name: f.name for f in schema} | {ours: theirs for theirs, ours in self.columns.items()}
        there = {c.lower() for c in table.columns}
        if missing := [c for c in (*source.values(), *self.columns) if c.lower() not in there]:
            raise ValueError(f"table {self.name} has no column {', '.join(dict.fromkeys(missing))}")
        quoted = {ours: "`" + theirs.replace("`", "``") + "`" for ours, theirs in source.items()}
        return table.select(*(F.col(quoted[f.name]).cast(f.dataType).alias(f.name) for f in schema))


@dataclass(frozen=True)
class Inputs:
    """The four inputs of a chart job as lazy DataFrames."""

    legacy: DataFrame
    current: DataFrame
    crosswalk: DataFrame
    hierarchy: DataFrame
    folder: str = ""

    def feed_paths(self) -> tuple[str, str]:
        return (os.path.join(self.folder, LEGACY_FEED), os.path.join(self.folder, CURRENT_FEED))


def load_inputs(spark: SparkSession, folder: str) -> Inputs:
    """Reads the legacy feed, current feed, crosswalk and hierarchy from a folder."""
    return Inputs(
        legacy=read_feed(spark, os.path.join(folder, LEGACY_FEED)),
        current=read_feed(spark, os.path.join(folder, CURRENT_FEED)),
        crosswalk=read_crosswalk(spark, os.path.join(folder, CROSSWALK)),
        hierarchy=read_hierarchy(spark, os.path.join(folder, HIERARCHY)),
        folder=folder,
    )


def named_inputs(
    spark: SparkSession, legacy: NamedTable, current: NamedTable, crosswalk: NamedTable, hierarchy: NamedTable
) -> Inputs:
    """The four inputs from catalog tables with column names of their own."""
    return Inputs(
        legacy=legacy.read(spark, FEED_SCHEMA),
        current=current.read(spark, FEED_SCHEMA),
        crosswalk=crosswalk.read(spark, CROSSWALK_SCHEMA),
        hierarchy=hierarchy.read(spark, HIERARCHY_SCHEMA),
    )
