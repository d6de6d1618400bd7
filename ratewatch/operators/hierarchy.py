"""Today's organisation structure and restatement of reported codes onto it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewatch.functions.columns import code_key
from ratewatch.operators.reshape import dealt
from ratewatch.spec import ChartSpec, DEFAULT_SPEC

UNIT_COLUMNS = ("unit_code", "unit_name", "area_code", "area_name", "region_code", "region_name")
#: Crosswalk rows whose lookup Spark may still broadcast.
BROADCAST_ROWS = 20_000


def current_units(hierarchy: DataFrame, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Distinct current units with their area and region, values unchanged.

    Current means no end date at all (a future end date also excludes the
    row) and the configured unit type (hubs are excluded).  A code with two
    differing current rows keeps both.
    """
    return (
        hierarchy.where(F.col("effective_to").isNull() & (F.col("unit_type") == F.lit(spec.unit_type)))
        .select(*UNIT_COLUMNS)
        .distinct()
    )


def code_map(crosswalk: DataFrame, units: DataFrame, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Old-code key -> current unit columns.

    One row per crosswalk row and matching current unit row; a crosswalk row
    whose new code is NULL or not a current unit gives one row with NULL unit
    columns.  Joining the two small dimensions first lets the large fact side
    be joined once instead of twice.
    """
    cs = spec.case_sensitive
    xw = crosswalk.select(
        code_key("old_code", cs).alias("_code_key"), code_key("new_code", cs).alias("_new_key")
    )
    u = units.select(code_key("unit_code", cs).alias("_new_key"), *UNIT_COLUMNS)
    return xw.join(u, "_new_key", "left").drop("_new_key")


def _is_long(crosswalk: DataFrame) -> bool:
    return crosswalk.count() > BROADCAST_ROWS


def joined_by_hash(lookup: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """``lookup``, marked for a hash join by shuffle if the crosswalk is too long to be broadcast.

    Spark would otherwise sort both sides, and each task would hold its reported keys sorted in memory.
    Parquet files give the row count without being read.
    """
    return lookup.hint("shuffle_hash") if _is_long(crosswalk) else lookup


def restate(
    keys: DataFrame,
    crosswalk: DataFrame,
    units: DataFrame,
    spec: ChartSpec = DEFAULT_SPEC,
    leaf_only: bool = True,
    length: int = 0,
) -> DataFrame:
    """Attaches today's unit, area and region to reported leaf keys.

    Leaf keys (org_type in ``spec.leaf_types``) match the crosswalk on the
    code key and then current units; every match repeats the key and a miss
    leaves NULL unit columns.  With ``leaf_only=False`` other rows pass
    through once with NULL unit columns.  ``length`` is the number of feed rows
    behind the keys; long feeds are joined by more tasks.
    """
    is_leaf = F.col("org_type").isin(*spec.leaf_types)
    if leaf_only:
        keys = keys.where(is_leaf)
        key = code_key("org_code", spec.case_sensitive)
    else:
        key = F.when(is_leaf, code_key("org_code", spec.case_sensitive))
    lookup = joined_by_hash(code_map(crosswalk, units, spec), crosswalk)
    keys = keys.withColumn("_code_key", key)
    if length and _is_long(crosswalk):
        keys = dealt(keys, length, "_code_key")
    return keys.join(lookup, "_code_key", "left").drop("_code_key")
