"""Forecasts of counts whose levels add up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewatch.functions.columns import is_month_end, months_between_whole, safe_ratio
from ratewatch.spec import IDENTITY, ChartSpec, DEFAULT_SPEC

YEAR = 12
COUNTS = ("numerator", "denominator")


def own_forecasts(rows: DataFrame, half_life: float) -> DataFrame:
    """Each identity's counts carried on along a line, twelve months from the latest period and from a year before.

    Points lose half their weight every ``half_life`` months.  No forecast is negative.
    """
    latest = rows.agg(F.max("period")).scalar()
    at = -months_between_whole(latest, "period")
    rows = rows.select(*IDENTITY, *COUNTS, at.alias("at"), F.explode(F.array(F.lit(0), F.lit(-YEAR))).alias("start"))
    x = F.col("at") - F.col("start")
    w = F.when(x <= 0, F.pow(F.lit(0.5), -x / half_life))
    sums = [F.sum(w).alias("w"), F.sum(w * x).alias("x"), F.sum(w * x * x).alias("xx"), F.count(w).alias("points")]
    for c in COUNTS:
        sums += [F.sum(w * F.col(c)).alias(f"{c}_y"), F.sum(w * x * F.col(c)).alias(f"{c}_xy")]
    actual = F.collect_list(F.when((x > 0) & (x <= YEAR), F.struct(x.alias("step"), F.struct(*COUNTS).alias("counts"))))
    fits = rows.groupBy(*IDENTITY, "start").agg(*sums, F.map_from_entries(actual).alias("actual")).where("points > 0")
    mean, step = F.col("x") / F.col("w"), F.col("step")
    spread = F.col("xx") / F.col("w") - mean * mean

    def line(c: str) -> Column:
        height = F.col(f"{c}_y") / F.col("w")
        slope = F.when((F.col("points") >= 6) & (spread > 1e-6), (F.col(f"{c}_xy") / F.col("w") - mean * height) / spread)
        return F.greatest(height + F.coalesce(slope, F.lit(0.0)) * (step - mean), F.lit(0.0)).alias(c)

    fits = fits.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(YEAR))))
    return fits.select(
        *IDENTITY, "start", "step", F.last_day(F.add_months(latest, F.col("start") + step)).alias("period"),
        *(line(c) for c in COUNTS), F.try_element_at("actual", step).alias("actual"),
    )


def _reconciled(made: DataFrame, c: str, spec: ChartSpec, trust: float) -> DataFrame:
    """Replaces the forecasts in column ``c`` with the closest ones whose levels add up.

    Errors are taken to grow with the size of what is forecast, so that least squares share out what is
    missing or too much in proportion to size.  An area's or region's own forecast weighs ``trust`` times
    as much as the sum of its units': a unit that misses a month distorts the history of all above it.
    """
    unit, area, region = (F.col("org_level") == level for level in (spec.unit_level, spec.area_level, spec.region_level))
    in_area = Window.partitionBy("start", "step", region, "area_name")
    in_region = Window.partitionBy("start", "step", unit, "region_name")

    def total(rows: Column, value: str, window: Window) -> Column:
        return F.coalesce(F.sum(F.when(rows, F.col(value))).over(window), F.lit(0.0))

    def part(rows: Column, value: str, window: Window) -> Column:
        """A row's share of all ``rows``; equal shares if there is nothing to go by."""
        whole = total(rows, value, window)
        return F.when(whole > 0, F.col(value) / whole).otherwise(1 / F.count(F.when(rows, 1)).over(window))

    has_units = F.count(F.when(unit, 1)).over(in_area) > 0
    both = (total(unit, c, in_area) + trust * total(area, c, in_area)) / (1 + trust)
    made = made.withColumn("_filled", area & has_units)  # an area without units has nothing to share out
    filled = F.col("_filled")
    made = made.withColumn("_area", F.when(filled, part(area, c, in_area) * both))
    whole = (trust * total(region, c, in_region) + (1 + trust) * total(filled, "_area", in_region)) / (1 + 2 * trust)
    whole = F.when(F.count(F.when(filled, 1)).over(in_region) > 0, whole).otherwise(0.0)
    made = made.withColumn(
        "_upper", F.when(region, part(region, c, in_region) * whole).when(filled, part(filled, "_area", in_region) * whole).when(area, 0.0)
    )
    lower = part(unit, c, in_area) * total(area, "_upper", in_area)
    return made.withColumn(c, F.when(unit, lower).otherwise(F.col("_upper"))).drop("_filled", "_area", "_upper")


def reconciled_forecast(rates: DataFrame, spec: ChartSpec = DEFAULT_SPEC, half_life: float = 12.0, trust: float = 0.1) -> DataFrame:
    """Counts and rates of units, areas and regions for the twelve months after the latest ('future'), and for
    the twelve up to it, learned from what came before ('held_out').  Areas add up from their units, and regions
    from their areas."""
    known = F.col("entity_code").isNotNull() & F.col("numerator").isNotNull() & F.col("denominator").isNotNull()
    rows = rates.where(F.col("org_level").isin(*spec.levels[:3]) & known & is_month_end("period"))
    made = own_forecasts(rows.select(*IDENTITY, "period", *COUNTS), half_life)
    for c in COUNTS:
        made = _reconciled(made, c, spec, trust)
    return made.select(
        *IDENTITY, F.when(F.col("start") == 0, "future").otherwise("held_out").alias("kind"), "period", *COUNTS,
        safe_ratio(*COUNTS).alias("rate"), *(F.col(f"actual.{c}").alias(f"actual_{c}") for c in COUNTS),
    )
