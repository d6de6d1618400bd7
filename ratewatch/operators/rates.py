"""Pooled rates per organisation and period at four levels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewatch.functions.columns import safe_ratio
from ratewatch.operators.hierarchy import current_units, restate
from ratewatch.operators.reshape import dealt, measure_pair
from ratewatch.spec import IDENTITY, RATE_COLUMNS, ChartSpec, DEFAULT_SPEC

def _null() -> Column:
    return F.lit(None).cast("string")


def _level(label: str, code: Column, name: Column, area: Column, region: Column) -> Column:
    return F.struct(
        F.lit(label).alias("org_level"),
        code.alias("entity_code"),
        name.alias("entity_name"),
        area.alias("area_name"),
        region.alias("region_name"),
    )


def leaf_levels(spec: ChartSpec = DEFAULT_SPEC) -> list[Column]:
    """The unit, area and region identities of a restated leaf row.

    Unit rows carry their parent area's name; area rows their own name and
    parent region; region rows only their own name.
    """
    c = F.col
    return [
        _level(spec.unit_level, c("unit_code"), c("unit_name"), c("area_name"), _null()),
        _level(spec.area_level, c("area_code"), c("area_name"), c("area_name"), c("region_name")),
        _level(spec.region_level, c("region_code"), c("region_name"), _null(), c("region_name")),
    ]


def total_level(spec: ChartSpec = DEFAULT_SPEC) -> Column:
    return _level(spec.total_level, F.lit(spec.total_code), F.lit(spec.total_name), _null(), _null())


EXACT = ("_num_x", "_den_x")


def pooled(rows: DataFrame, keys=IDENTITY + ("period",), extra: tuple[str, ...] = ()) -> DataFrame:
    """Sums numerator and denominator per key (NULLs skipped, all-NULL gives
    NULL) and adds rate = numerator / denominator, NULL for a 0 or NULL
    denominator.  Columns named in ``extra`` are summed too.

    Decimal inputs are summed exactly (``_num_x``, ``_den_x``) and cast to
    double afterwards, so results do not depend on the order in which
    partitions are combined: a rerun gives the same bits however the input
    is split.  The exact sums stay available to the centre lines.
    """
    return (
        rows.groupBy(*keys)
        .agg(
            F.sum("den").alias("_den_x"),
            F.sum("num").alias("_num_x"),
            *[F.sum(c).alias(c) for c in extra],
        )
        .withColumn("denominator", F.col("_den_x").cast("double"))
        .withColumn("numerator", F.col("_num_x").cast("double"))
        .withColumn("rate", safe_ratio("numerator", "denominator"))
    )


def rates_from_pairs(
    pairs: DataFrame,
    crosswalk: DataFrame,
    hierarchy: DataFrame,
    spec: ChartSpec = DEFAULT_SPEC,
    with_total: bool = True,
    extra: tuple[str, ...] = (),
    length: int = 0,
) -> DataFrame:
    """Four-level rate table from pivoted (org_type, org_code, period, num, den) keys.

    Leaf keys are restated on today's units and counted once at each of the
    unit, area and region levels; the national level is the sum of the
    reported total rows whatever their code.  All levels are produced by one
    aggregation: every key is expanded into its level identities and a single
    hash aggregate (partial on the map side, one shuffle) pools them.  Keys
    of unmapped codes form NULL-code groups, which are kept.

    ``length`` is the number of feed rows behind the keys.  Long feeds are pooled
    by more tasks, and each organisation's rates then lie in one of them.
    """
    wanted = list(spec.leaf_types) + ([spec.total_type] if with_total else [])
    keys = pairs.where(F.col("org_type").isin(*wanted))
    restated = restate(keys, crosswalk, current_units(hierarchy, spec), spec, leaf_only=False, length=length)
    return rates_from_restated(restated, spec, extra, length)


def rates_from_restated(
    restated: DataFrame, spec: ChartSpec = DEFAULT_SPEC, extra: tuple[str, ...] = (), length: int = 0
) -> DataFrame:
    """Four-level rate table from leaf keys with their unit columns and reported total keys."""
    levels = F.when(
        F.col("org_type") == F.lit(spec.total_type), F.array(total_level(spec))
    ).otherwise(F.array(*leaf_levels(spec)))
    expanded = restated.select(F.inline(levels), "period", "num", "den", *extra)
    rates = pooled(dealt(expanded, length, *IDENTITY, "period"), extra=extra)
    return dealt(rates, length, *IDENTITY).select(*RATE_COLUMNS, *extra, *EXACT)


def rate_table(
    stacked: DataFrame, crosswalk: DataFrame, hierarchy: DataFrame, spec: ChartSpec = DEFAULT_SPEC
) -> DataFrame:
    """Pooled rate per organisation and period at unit, area, region and
    national level, with historical codes restated on today's units."""
    length = stacked.count()
    reported = stacked.where(F.col("org_type").isin(*spec.leaf_types, spec.total_type))
    pairs = measure_pair(reported, spec.numerator, spec.denominator, length)
    return rates_from_pairs(pairs, crosswalk, hierarchy, spec, length=length)


def level_rates(restated: DataFrame, level: str, spec: ChartSpec = DEFAULT_SPEC, length: int = 0) -> DataFrame:
    """Rates of a single level (unit, area or region label) from restated leaf keys, behind which are ``length`` feed rows."""
    by_label = {spec.unit_level: 0, spec.area_level: 1, spec.region_level: 2}
    if level not in by_label:
        raise ValueError(f"unknown level {level!r}")
    ident = leaf_levels(spec)[by_label[level]]
    rows = restated.select(ident.alias("_id"), "period", "num", "den").select("_id.*", "period", "num", "den")
    # The level's own name is the same in all rows, so Spark doesn't group by it.
    return pooled(dealt(rows, length, "entity_code", "period")).select(*RATE_COLUMNS, *EXACT)


def reported_total(pairs: DataFrame, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """National level taken from its own reported rows, bypassing restatement."""
    rows = pairs.where(F.col("org_type") == F.lit(spec.total_type)).select(
        total_level(spec).alias("_id"), "period", "num", "den"
    )
    return pooled(rows.select("_id.*", "period", "num", "den")).select(*RATE_COLUMNS, *EXACT)
