"""A small hand-built case with known chart rows, and its edge cases.

All codes, names and counts below are made up for the test.  Parameters:
measures NUM/DEN, unit type UNIT, levels unit/area/region/total, total code
and name ALL, cutoff 2020-03-01.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ratewatch.operators import limits as L
from ratewatch.operators import rates as R
from ratewatch.operators import reshape as S
from ratewatch.spec import CROSSWALK_SCHEMA, HIERARCHY_SCHEMA, ChartSpec

SPEC = ChartSpec(
    numerator="NUM",
    denominator="DEN",
    unit_type="UNIT",
    levels=("unit", "area", "region", "total"),
    total_code="ALL",
    total_name="ALL",
)
D = dt.date
JAN, FEB, CUT, OCT = D(2020, 1, 31), D(2020, 2, 29), D(2020, 3, 1), D(2022, 10, 31)

HIERARCHY = [
    ("U1", "Unit One", "A1", "Area One", "R1", "Region One", None, "UNIT"),
    ("U1", "Unit One", "A1", "Area One", "R1", "Region One", None, "UNIT"),
    ("U2", "Unit Two", "A1", "Area One", "R1", "Region One", None, "UNIT"),
    ("U2", "Unit Two", "A0", "Area Zero", "R1", "Region One", D(2021, 3, 31), "UNIT"),
    ("H1", "Hub", "A1", "Area One", "R1", "Region One", None, "HUB"),
]
CROSSWALK = [("O1", "U1"), ("O2", "U1"), ("U1", "U1"), ("U2", "U2")]
# (org_type, org_code, period, DEN, NUM) - each line is a DEN row and a NUM row.
FEED = [
    ("CCG", "O1", JAN, 60, 45),
    ("CCG", "O2", JAN, 40, 25),
    ("CCG", "O2", JAN, None, 20),
    ("CCG", "U2", JAN, 400, 200),
    ("CCG", "ZZ", JAN, 50, 10),
    ("STP", "A1", JAN, 999, 999),
    ("COUNTRY_RESPONSIBILITY", "ENG", JAN, 550, 280),
    ("CCG", "O1", FEB, 400, 330),
    ("CCG", "O1", CUT, 100, 50),
    ("SUB_ICB_LOC", "U1", OCT, 400, 200),
    ("SUB_ICB_LOC", "U2", OCT, 4, 3),
    ("COUNTRY_RESPONSIBILITY", "ENG", OCT, 404, 203),
]
# org_level, entity_code, period, den, num, rate, pbar, ucl, lcl, pbar_all, ucl_all, lcl_all
EXPECTED = [
    ("unit", "U1", JAN, 100, 70, 0.700000, 0.800000, 0.920000, 0.680000, 0.650000, 0.793091, 0.506909),
    ("unit", "U1", FEB, 400, 330, 0.825000, 0.800000, 0.860000, 0.740000, 0.650000, 0.721545, 0.578455),
    ("unit", "U1", OCT, 400, 200, 0.500000, 0.500000, 0.575000, 0.425000, 0.650000, 0.721545, 0.578455),
    ("unit", "U2", JAN, 400, 200, 0.500000, 0.500000, 0.575000, 0.425000, 0.502475, 0.577474, 0.427476),
    ("unit", "U2", OCT, 4, 3, 0.750000, 0.750000, 1.399519, 0.100481, 0.502475, 1.252466, -0.247516),
    ("area", "A1", JAN, 500, 270, 0.540000, 0.666667, 0.729912, 0.603421, 0.607550, 0.673062, 0.542038),
    ("area", "A1", FEB, 400, 330, 0.825000, 0.666667, 0.737377, 0.595956, 0.607550, 0.680794, 0.534305),
    ("area", "A1", OCT, 404, 203, 0.502475, 0.502475, 0.577102, 0.427848, 0.607550, 0.680431, 0.534669),
    ("region", "R1", JAN, 500, 270, 0.540000, 0.666667, 0.729912, 0.603421, 0.607550, 0.673062, 0.542038),
    ("region", "R1", FEB, 400, 330, 0.825000, 0.666667, 0.737377, 0.595956, 0.607550, 0.680794, 0.534305),
    ("region", "R1", OCT, 404, 203, 0.502475, 0.502475, 0.577102, 0.427848, 0.607550, 0.680431, 0.534669),
    ("total", "ALL", JAN, 550, 280, 0.509091, 0.509091, 0.573041, 0.445141, 0.506289, 0.570244, 0.442334),
    ("total", "ALL", OCT, 404, 203, 0.502475, 0.502475, 0.577102, 0.427848, 0.506289, 0.580911, 0.431667),
]


def _feed(spark, lines, extra=()):
    rows = []
    for t, c, p, den, num in lines:
        rows.append((t, c, "DEN", None if den is None else Decimal(den), p))
        rows.append((t, c, "NUM", None if num is None else Decimal(num), p))
    rows.extend(extra)
    return spark.createDataFrame(
        rows, "org_type string, org_code string, measure string, measure_value decimal(18,4), period date"
    )


def build(spark, feed=FEED, crosswalk=CROSSWALK, hierarchy=HIERARCHY, spec=SPEC, extra=()):
    stacked = _feed(spark, feed, extra)
    xw = spark.createDataFrame(crosswalk, CROSSWALK_SCHEMA)
    h = spark.createDataFrame(hierarchy, HIERARCHY_SCHEMA)
    rates = R.rate_table(stacked, xw, h, spec)
    return rates, L.chart_from_rates(rates, spec)


def _rows(df):
    return {(r.org_level, r.entity_code, r.period): r for r in df.collect()}


def _close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and abs(a - b) <= 1e-6)


def test_golden_chart(spark):
    rates, chart = build(spark)
    assert rates.count() == 19
    got = _rows(chart)
    assert len(got) == 13
    for lvl, code, p, den, num, rate, pbar, ucl, lcl, pa, ua, la in EXPECTED:
        r = got[(lvl, code, p)]
        assert (r.denominator, r.numerator) == (den, num)
        for a, b in ((r.rate, rate), (r.pbar, pbar), (r.ucl, ucl), (r.lcl, lcl),
                     (r.pbar_all, pa), (r.ucl_all, ua), (r.lcl_all, la)):
            assert _close(a, b), (lvl, code, p, a, b)
    names = {(r.org_level, r.entity_code): (r.entity_name, r.area_name, r.region_name) for r in chart.collect()}
    assert names[("unit", "U1")] == ("Unit One", "Area One", None)
    assert names[("area", "A1")] == ("Area One", "Area One", "Region One")
    assert names[("region", "R1")] == ("Region One", None, "Region One")
    assert names[("total", "ALL")] == ("ALL", None, None)


def test_cutoff_and_missing_period_rows_count_in_history_only(spark):
    feed = [f if f[2] != CUT else (f[0], f[1], None, f[3], f[4]) for f in FEED]
    for lines in (FEED, feed):
        _, chart = build(spark, feed=lines)
        got = _rows(chart)
        assert len(got) == 13
        assert _close(got[("unit", "U1", JAN)].pbar_all, 0.65)


def test_unmapped_code_forms_null_groups(spark):
    rates, chart = build(spark)
    nulls = rates.where(F.col("entity_code").isNull()).collect()
    assert len(nulls) == 3 and all(r.denominator == 50 for r in nulls)
    assert chart.where(F.col("entity_code").isNull()).count() == 0


def test_split_counts_in_full_under_each_successor(spark):
    rates, _ = build(spark, crosswalk=CROSSWALK + [("O1", "U2")])
    jan = {(r.org_level, r.entity_code): r.denominator for r in rates.where(F.col("period") == JAN).collect()}
    assert (jan[("unit", "U1")], jan[("unit", "U2")], jan[("area", "A1")]) == (100, 460, 560)


def test_any_end_date_retires_a_unit(spark):
    h = [r if not (r[0] == "U2" and r[6] is None) else r[:6] + (D(2999, 12, 31), "UNIT") for r in HIERARCHY]
    _, chart = build(spark, hierarchy=h)
    got = _rows(chart)
    assert not any(k[1] == "U2" for k in got)
    assert got[("area", "A1", JAN)].denominator == 100


def test_larger_value_wins_and_type_differences_add(spark):
    for t, den in (("CCG", 110), ("SUB_ICB_LOC", 170)):
        _, chart = build(spark, extra=[(t, "O1", "DEN", Decimal(70), JAN)])
        assert _rows(chart)[("unit", "U1", JAN)].denominator == den


def test_key_with_only_other_measures_still_yields_a_row(spark):
    _, chart = build(spark, extra=[("CCG", "U2", "OTHER", Decimal(1), FEB)])
    r = _rows(chart)[("unit", "U2", FEB)]
    assert _close(r.pbar, 0.5)
    assert (r.denominator, r.numerator, r.rate, r.ucl, r.lcl) == (None, None, None, None, None)


def test_missing_numerators_lower_the_pooled_rate(spark):
    feed = [f if f[1] != "O2" else (f[0], f[1], f[2], f[3], None) for f in FEED]
    _, chart = build(spark, feed=feed)
    assert _close(_rows(chart)[("unit", "U1", JAN)].rate, 45 / 100)


def test_zero_denominator_and_rate_above_one_give_nulls(spark):
    zero = [f if (f[1], f[2]) != ("U2", OCT) else (f[0], f[1], f[2], 0, f[4]) for f in FEED]
    r = _rows(build(spark, feed=zero)[1])[("unit", "U2", OCT)]
    assert (r.rate, r.pbar, r.ucl, r.lcl) == (None, None, None, None)
    assert r.ucl_all is None and r.lcl_all is None
    over = [f if (f[1], f[2]) != ("U2", OCT) else (f[0], f[1], f[2], f[3], 5) for f in FEED]
    r = _rows(build(spark, feed=over)[1])[("unit", "U2", OCT)]
    assert _close(r.rate, 1.25) and _close(r.pbar, 1.25) and r.ucl is None and r.lcl is None


def test_limits_are_not_clipped(spark):
    r = _rows(build(spark)[1])[("unit", "U2", OCT)]
    assert r.ucl > 1 and r.lcl_all < 0


@pytest.mark.parametrize("case_sensitive,mapped", [(False, True), (True, False)])
def test_codes_match_ignoring_case_and_trailing_spaces(spark, case_sensitive, mapped):
    feed = [f if f[1] != "O1" else (f[0], "o1 ", f[2], f[3], f[4]) for f in FEED]
    rates, chart = build(spark, feed=feed, spec=SPEC.with_(case_sensitive=case_sensitive))
    got = _rows(chart)
    if mapped:
        assert got[("unit", "U1", JAN)].denominator == 100
    else:
        assert got[("unit", "U1", JAN)].denominator == 40


def test_union_distinct_keeps_first_names_and_one_copy(spark):
    a = spark.createDataFrame([(1, "x"), (2, "y")], "k int, v string")
    b = spark.createDataFrame([(2, "y"), (3, "z")], "key int, value string")
    out = S.union_distinct(a, b)
    assert out.columns == ["k", "v"]
    assert sorted(tuple(r) for r in out.collect()) == [(1, "x"), (2, "y"), (3, "z")]


def test_total_is_reported_not_derived(spark):
    rates, _ = build(spark)
    jan = {(r.org_level, r.entity_code): r.denominator for r in rates.where(F.col("period") == JAN).collect()}
    assert jan[("total", "ALL")] == 550 and jan[("region", "R1")] == 500


def test_decimal_and_integer_inputs_give_the_same_doubles(spark):
    _, chart = build(spark)
    base = sorted(tuple(r) for r in chart.collect())
    stacked = _feed(spark, FEED).withColumn("measure_value", F.col("measure_value").cast("bigint"))
    xw = spark.createDataFrame(CROSSWALK, CROSSWALK_SCHEMA)
    h = spark.createDataFrame(HIERARCHY, HIERARCHY_SCHEMA)
    other = L.chart_from_rates(R.rate_table(stacked, xw, h, SPEC), SPEC)
    assert sorted(tuple(r) for r in other.collect()) == base


def test_input_order_and_partitioning_do_not_matter(spark):
    _, chart = build(spark)
    base = sorted(tuple(r) for r in chart.collect())
    stacked = _feed(spark, list(reversed(FEED))).repartition(7)
    xw = spark.createDataFrame(CROSSWALK, CROSSWALK_SCHEMA).repartition(3)
    h = spark.createDataFrame(HIERARCHY, HIERARCHY_SCHEMA)
    other = L.chart_from_rates(R.rate_table(stacked, xw, h, SPEC), SPEC)
    assert sorted(tuple(r) for r in other.collect()) == base
