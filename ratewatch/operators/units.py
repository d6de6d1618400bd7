"""Comparing units fairly: rates steadied against chance, and what drives an area's change."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewatch.functions.columns import is_month_end
from ratewatch.operators.lineage import ensure_checkpoint_dir
from ratewatch.spec import IDENTITY, ChartSpec, DEFAULT_SPEC


def _usable_units(rates: DataFrame, spec: ChartSpec) -> DataFrame:
    known = F.col("entity_code").isNotNull() & F.col("numerator").isNotNull() & (F.col("denominator") > 0)
    return rates.where((F.col("org_level") == spec.unit_level) & known)


def _of_period(values: dict[dt.date, float]) -> Column:
    """The value of a row's period, 0 where there is none."""
    if not values:
        return F.lit(0.0)
    known = F.map_from_arrays(F.lit(list(values)), F.lit(list(values.values())))
    return F.coalesce(F.try_element_at(known, F.col("period")), F.lit(0.0))


def shrunk_rates(rates: DataFrame, spec: ChartSpec = DEFAULT_SPEC, steps: int = 60) -> DataFrame:
    """Draws each unit's rate towards the common rate of its period, the more the smaller the unit is.

    How far units truly differ (``prior_sd``) is what their spread shows beyond chance.  It is found by
    Newton's method, which from 0 never overshoots; every step is one grouped sum over all periods,
    and the driver holds one number per period.
    """
    period = Window.partitionBy("period")
    mean = F.sum("numerator").over(period) / F.sum("denominator").over(period)
    rows = _usable_units(rates, spec).select(*IDENTITY, "period", "denominator", "rate", mean.alias("m"))
    rows = rows.withColumn("v", F.when((F.col("m") > 0) & (F.col("m") < 1), F.col("m") * (1 - F.col("m")) / F.col("denominator")))
    ensure_checkpoint_dir(rows.sparkSession)
    rows = rows.checkpoint()

    between: dict[dt.date, float] = {}
    y = F.col("rate") - F.col("m")  # near 0, so that little is lost in the sums of squares
    for _ in range(steps):
        w = 1 / (_of_period(between) + F.col("v"))
        sums = {"k": F.count("*"), "w0": F.sum(w), "w1": F.sum(w * y), "w2": F.sum(w * y * y),
                "u0": F.sum(w * w), "u1": F.sum(w * w * y), "u2": F.sum(w * w * y * y)}
        moved = False
        for s in rows.where("v is not null").groupBy("period").agg(*(c.alias(k) for k, c in sums.items())).collect():
            centre = s.w1 / s.w0
            excess = s.w2 - s.w1 * centre - (s.k - 1)
            slope = s.u2 - 2 * centre * s.u1 + centre * centre * s.u0
            if excess > 1e-12 * s.k and slope > 0:
                step = excess / slope
                moved |= step > 1e-12 * between.get(s.period, 0.0)
                between[s.period] = between.get(s.period, 0.0) + step
        if not moved:
            break

    t, v = _of_period(between), F.col("v")
    centre = F.sum(F.col("rate") / (t + v)).over(period) / F.sum(1 / (t + v)).over(period)
    return rows.withColumn("prior_mean", centre).select(
        *IDENTITY, "period", "denominator", "rate", "prior_mean",
        F.when(v.isNotNull(), F.sqrt(t)).alias("prior_sd"),
        ((t * F.col("rate") + v * F.col("prior_mean")) / (t + v)).alias("shrunk_rate"),
    )


def rate_change_drivers(rates: DataFrame, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Each unit's part in its area's change of rate over a year: by its own rate, and by its weight in the area.

    A unit that reports in only one of both years has weight 0 in the other.  An area's parts add up to its change.
    """
    area = Window.partitionBy("area_name", "period")
    total = F.sum("denominator").over(area)
    rows = _usable_units(rates, spec).where(is_month_end("period")).select(
        "entity_code", "entity_name", "area_name", "period",
        F.struct(
            (F.col("denominator") / total).alias("share"), "rate", (F.sum("numerator").over(area) / total).alias("area_rate")
        ).alias("point"),
    )
    # Each point takes part twice: in its own year, and as the year before of the next.
    later = F.last_day(F.add_months("period", 12))
    sides = F.array(
        F.struct("period", F.col("point").alias("now"), F.lit(None).alias("past")),
        F.struct(later.alias("period"), F.lit(None).alias("now"), F.col("point").alias("past")),
    )
    unit = ["entity_code", "entity_name", "area_name"]
    pairs = rows.select(*unit, F.inline(sides)).groupBy(*unit, "period").agg(F.max("now").alias("now"), F.max("past").alias("past"))
    now, past = F.max("now.area_rate").over(area), F.max("past.area_rate").over(area)
    pairs = pairs.withColumns({"area_now": now, "area_past": past}).where("area_now is not null and area_past is not null")
    share = [F.coalesce(f"{side}.share", F.lit(0.0)) for side in ("now", "past")]
    rate = [F.coalesce(f"{side}.rate", f"{other}.rate") for side, other in (("now", "past"), ("past", "now"))]
    return pairs.select(
        *unit, "period",
        ((share[0] + share[1]) / 2 * (rate[0] - rate[1])).alias("rate_effect"),
        ((share[0] - share[1]) * ((rate[0] + rate[1]) / 2 - (F.col("area_now") + F.col("area_past")) / 2)).alias("mix_effect"),
        (F.col("area_now") - F.col("area_past")).alias("area_change"),
    )
