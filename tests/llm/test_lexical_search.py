"""Ranked search against scoring every document.  All texts here are made up."""

import math
import random
import re
from collections import Counter

import pytest

from ratewatch.llm.lexical_search import search_documents

PICK = random.Random(11)
TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def prose(words, kinds=300):
    return " ".join(f"W{int(kinds ** PICK.random())}{PICK.choice([',', '', '', '-x', 'é'])}" for _ in range(words))


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def by_hand(docs, items, k=10):
    counted = [(i, Counter(terms(t))) for i, t in docs]
    counted = [(i, c) for i, c in counted if c]
    number, length = len(counted), sum(sum(c.values()) for _, c in counted)
    frequency = Counter(t for _, c in counted for t in c)
    found = []
    for item, text in items:
        scored = []
        for i, c in counted:
            longer = 100 - 90 + 90 * sum(c.values()) * number // length
            score = sum(
                math.floor(1000 * math.log((2 * number + 2) / (2 * frequency[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * longer))
                for t in set(terms(text)) if t in c
            )
            if score > 0 and i is not None:
                scored.append((-score, i))
        found += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("limits", [{}, {"postings_at_once": 150}, {"terms_at_once": 60}])
def test_equals_scoring_every_document(spark, limits):
    docs = [(i, prose(PICK.randint(1, 60))) for i in range(400)] + [(500 + i, "W1 w2 tie") for i in range(30)]
    docs += [(700, None), (701, ""), (702, "...!"), (None, "tie tie"), (703, "the same"), (703, "the same")]
    items = [(i, prose(PICK.choice([3, 12, 90]))) for i in range(12)] + [(50, "tie"), (51, None), (52, "nowhere"), (53, "SAME same")]
    kinds = "text string, term string, row string, n string"
    d = spark.createDataFrame([(*r, "x", "x", "x") for r in docs], f"doc_id long, {kinds}").repartition(3)
    q = spark.createDataFrame([(*r, "x", "x", "x") for r in items], f"item_id long, {kinds}")
    assert sorted(map(tuple, search_documents(d, q, **limits).collect())) == by_hand(docs, items)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert search_documents(docs.where("false"), items).count() == 0
    assert search_documents(docs, items.where("false")).count() == 0
