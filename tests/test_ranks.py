"""Ranks inside groups, also with an outlier, and the ranges they are computed in."""

import random

from ratewatch.operators.reports import group_rank


def test_ranks_are_exact_with_an_outlier(spark):
    pick = random.Random(8)
    values = [round(pick.gauss(0.6, 0.1), 2) for _ in range(400)] + [1e12, 0.0, -0.5, -2.0, None]
    rows = spark.createDataFrame([(g, v) for g in ("a", None) for v in values], "g string, v double")
    known = [v for v in values if v is not None]
    for descending in (True, False):
        found = group_rank(rows, "v", ("g",), descending).collect()
        assert len(found) == 2 * len(known)
        for r in found:
            ahead = sum(v > r.v if descending else v < r.v for v in known)
            assert (r["rank"], r.units) == (ahead + 1, len(known))
