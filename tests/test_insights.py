"""Small shifts, phases, fair comparisons, code repairs and the clustered export against plain versions."""

import math
import os
import random
import tempfile
from itertools import combinations

import numpy as np
import pytest

from ratewatch.operators.candidates import code_candidates
from ratewatch.operators.phases import best_phases
from ratewatch.plans import core, sql
from ratewatch.spec import IDENTITY


def histories(rows, *more):
    found = {}
    for r in rows:
        found.setdefault(tuple(r[c] for c in (*IDENTITY, *more)), []).append(r)
    return [sorted(h, key=lambda r: r.period) for h in found.values()]


def test_phases_are_the_best_of_all_partitions():
    pick = np.random.default_rng(2)
    for _ in range(60):
        n = int(pick.integers(1, 34))
        d = pick.integers(50, 5000, n).astype(float)
        level = np.repeat(pick.uniform(0.3, 0.7, 5), 7)[:n]
        r = np.round(d * np.clip(level + pick.normal(0, 0.01, n), 0, 1))
        rate = r / d
        noise = np.mean(np.diff(rate) ** 2 / (1 / d[1:] + 1 / d[:-1])) if n > 1 else 0
        options = []
        for k in range(n // 8):
            for cuts in combinations(range(8, n - 7), k):
                edges = [0, *cuts, n]
                if all(b - a >= 8 for a, b in zip(edges, edges[1:])):
                    cost = 0
                    for a, b in zip(edges, edges[1:]):
                        centre = r[a:b].sum() / d[a:b].sum()
                        cost += (d[a:b] * (rate[a:b] - centre) ** 2).sum() + 3 * math.log(n) * noise
                    options.append((cost, edges[:-1]))
        least = min((c for c, _ in options), default=0)
        expected = min((len(e), e) for c, e in options if c <= least * (1 + 1e-9))[1] if n >= 16 else [0]
        assert best_phases(r, d) == expected
    assert best_phases(np.full(40, 5.0), np.full(40, 10.0)) == [0]


def test_one_edit_is_found_whatever_it_is(spark):
    pick = random.Random(1)
    codes = sorted({"".join(pick.choice("AB1") for _ in range(pick.randint(0, 5))) for _ in range(120)})

    def one_edit(a, b):
        same = {a[:i] + a[i + 1 :] for i in range(len(a))} | {a[:i] + c + a[i:] for i in range(len(a) + 1) for c in "AB1"}
        same |= {a[:i] + c + a[i + 1 :] for i in range(len(a)) for c in "AB1"}
        return b in same | {a[:i] + a[i + 1] + a[i] + a[i + 2 :] for i in range(len(a) - 1)}

    asked, known = codes[::2], codes[1::2] + codes[:5:2]
    units = spark.createDataFrame([(c,) * 6 for c in known], ", ".join(f"{c} string" for c in core.H.UNIT_COLUMNS))
    none = spark.createDataFrame([], "old_code string, new_code string, org_code string, period date")
    found = code_candidates(spark.createDataFrame([(c,) for c in asked], "org_code string"), none, none, units).collect()
    expected = {(a, b, 0 if a == b else 1) for a in asked for b in known if a == b or one_edit(a, b)}
    assert {(r.org_code, r.candidate, r.edits) for r in found} == expected and len(found) == len(expected)
