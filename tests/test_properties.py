"""Properties of the chart that hold for any input."""

import math

from pyspark.sql import functions as F

from ratewatch.operators import limits as L
from ratewatch.operators import rates as R
from ratewatch.operators import reshape as S
from ratewatch.plans import core
from ratewatch.sources.feeds import load_inputs


def _chart(spark, stacked, i):
    return L.chart_from_rates(R.rate_table(stacked, i.crosswalk, i.hierarchy))


def test_limits_are_symmetric_about_the_centre_lines(spark, sf0001):
    for r in core.chart(spark, sf0001).collect():
        if r.ucl is not None:
            assert math.isclose(r.ucl + r.lcl, 2 * r.pbar, rel_tol=1e-9, abs_tol=1e-12)
        if r.ucl_all is not None:
            assert math.isclose(r.ucl_all + r.lcl_all, 2 * r.pbar_all, rel_tol=1e-9, abs_tol=1e-12)


def test_repeating_a_feed_changes_nothing(spark, sf0001):
    i = load_inputs(spark, sf0001)
    once = _chart(spark, S.combine_feeds(i.legacy, i.current), i)
    twice = _chart(spark, S.combine_feeds(i.legacy, i.current, i.current, i.legacy), i)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_four_times_the_counts_halves_the_limit_width(spark, sf0001):
    i = load_inputs(spark, sf0001)
    stacked = S.combine_feeds(i.legacy, i.current)
    base = {(r.org_level, r.entity_code, r.entity_name, r.area_name, r.region_name, r.period): r
            for r in _chart(spark, stacked, i).collect()}
    scaled = stacked.withColumn("measure_value", F.col("measure_value") * 4)
    for r in _chart(spark, scaled, i).collect():
        b = base[(r.org_level, r.entity_code, r.entity_name, r.area_name, r.region_name, r.period)]
        assert (r.pbar is None) == (b.pbar is None)
        if r.pbar is not None:
            assert math.isclose(r.pbar, b.pbar, rel_tol=1e-12)
        if r.ucl is not None and b.ucl is not None:
            assert math.isclose(r.ucl - r.pbar, (b.ucl - b.pbar) / 2, rel_tol=1e-9, abs_tol=1e-15)


def test_levels_add_up_with_one_to_one_lookups(spark, sf0001):
    """With a crosswalk mapping every reported leaf code to itself and a
    hierarchy with one current row per unit, unit, area and region totals of
    a period agree."""
    i = load_inputs(spark, sf0001)
    stacked = S.combine_feeds(i.legacy, i.current)
    units = (
        i.hierarchy.where(F.col("effective_to").isNull() & (F.col("unit_type") == "CLINICAL COMMISSIONING GROUP"))
        .dropDuplicates(["unit_code"])
    )
    codes = units.select(F.col("unit_code").alias("old_code"), F.col("unit_code").alias("new_code"))
    leaf = stacked.join(units.select(F.col("unit_code").alias("org_code")), "org_code", "left_semi")
    rates = R.rate_table(leaf, codes, units)
    sums = {
        (r.period, r.org_level): r.d
        for r in rates.where(F.col("org_level") != "National").groupBy("period", "org_level")
        .agg(F.sum("denominator").alias("d")).collect()
    }
    for (period, level), d in sums.items():
        for other in ("Sub ICB", "ICB", "Region"):
            o = sums[(period, other)]
            assert (d is None and o is None) or math.isclose(d, o, rel_tol=1e-12)
