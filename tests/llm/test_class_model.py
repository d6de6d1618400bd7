"""The class-based model against counts made by hand.  All texts here are made up."""

import math
import random
from collections import Counter
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ratewatch.llm.class_model import FORMS, count_words, exchange, fit_classes, pack_words, score_texts
from ratewatch.llm.hashing import Words

PICK = random.Random(9)
ANIMALS, VERBS, PLACES = (["cat", "dog", "cow", "owl"], ["sees", "likes", "hears"], ["barn", "river", "hill", "wood", "lake"])


def sentence():
    return f"The {PICK.choice(ANIMALS)} {PICK.choice(VERBS)} the {PICK.choice(PLACES)}"


TEXTS = ["\n".join(sentence() for _ in range(PICK.randint(1, 40))) for _ in range(200)] + [None, "", " \n", "ÉTÉ été x1 new-word!"]
HELD = "doc_id % 7 = 2"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)


def words(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split()


def test_counts_equal_brute_force_and_classes_help(docs):
    learned = Counter(w for i, t in enumerate(TEXTS) if i % 7 != 2 for w in [*words(t), None])
    total, kinds = sum(learned.values()), len(learned)
    found = {r.doc_id: r for r in score_texts(docs, F.expr(HELD)).collect()}
    assert len(found) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        own, row = [*words(text), None], found[i]
        assert (row.held_out, row.n_tokens, row.train_tokens) == (i % 7 == 2, len(own), total)
        assert row.n_known == sum(w in learned for w in own)
        assert row.base_score == pytest.approx(sum(math.log10((learned[w] + 1) / (total + kinds + 1)) for w in own))
    held = [found[i] for i in range(200) if i % 7 == 2]
    assert sum(r.score for r in held) > 0.6 * sum(r.base_score for r in held)  # both are negative


def test_probabilities_add_up(docs):
    packed = pack_words(docs, F.expr(HELD))
    vocabulary = count_words(packed)
    model = fit_classes(packed, vocabulary, classes=5, neighbours=8, least_share=0.01)
    assert (10**model.steps).sum(1) == pytest.approx(np.ones(len(model.steps)))
    inside = np.zeros(len(model.steps))
    inside[0] = 1
    for row in vocabulary.collect():
        place = dict(zip(model.words, model.classes)).get(row.word, row.form)
        inside[place] += (row.n - model.discounts[place]) / model.totals[place]
    inside[1 : FORMS + 1] += 10 ** model.unseen[1 : FORMS + 1]
    assert inside[model.totals > 0] == pytest.approx(np.ones((model.totals > 0).sum()))


def test_words_with_the_same_neighbours_share_a_class():
    groups = np.repeat(np.eye(3) * 50, 6, axis=0)[[0, 6, 12, *range(1, 6), *range(7, 12), *range(13, 18)]]
    found = exchange(groups + np.random.default_rng(1).poisson(3, groups.shape), 3)
    assert len({tuple(sorted(set(found[groups[:, k] > 0]))) for k in range(3)}) == 3
    assert all(len(set(found[groups[:, k] > 0])) == 1 for k in range(3))


def test_odd_rows_and_empty_tables(spark, docs):
    kinds = "doc_id long, text string, word string, chunk string, held string, n string"
    rows = [(None, None), (None, "a"), (1, "b b"), (1, "b b"), (1, None), (2, " ".join(f"w{i}" for i in range(100_000)))]
    odd = spark.createDataFrame([(*r, "x", "x", "x", "x") for r in rows], kinds)
    assert sorted((str(r.doc_id), r.n_tokens) for r in score_texts(odd, F.lit(False)).collect()) == [
        ("1", 1), ("1", 3), ("1", 3), ("2", 100_001), ("None", 1), ("None", 2)]
    assert score_texts(odd, F.lit(True)).where("score > 0 or isnan(score) or n_known > 0").count() == 0
    assert score_texts(odd.where("false"), F.lit(True)).count() == 0


def test_chunks_are_written_and_read_one_by_one(spark):
    long = spark.range(0, 3, 1, 1).selectExpr("id doc_id", "repeat('word ', 500000) text")
    (file,) = pack_words(long, F.lit(False), chunk_words=1).inputFiles()
    sizes = pq.ParquetFile(unquote(urlparse(file).path)).metadata
    assert (sizes.num_rows, sizes.num_row_groups) == (3, 3)


def test_rare_neighbours_tell_words_apart(spark):
    # Made-up words: a0 to a5 stand before b0 to b5, c0 to c5 before d0 to d5, and "the" before all of them.
    pick = random.Random(3)
    pairs = [f"the {x}{pick.randrange(6)} {y}{pick.randrange(6)}" for x, y in ("ab", "cd") for _ in range(3000)]
    packed = pack_words(spark.createDataFrame([(1, " ".join(pick.sample(pairs, 6000)))], "doc_id long, text string"), F.lit(False))
    model = fit_classes(packed, count_words(packed), classes=5, neighbours=1, least_share=0.001)
    classes = dict(zip(model.words.tolist(), model.classes.tolist()))
    found = {x: {classes[h] for h in hashes([f"{x}{i}" for i in range(6)])} for x in "abcd"}
    assert all(not found[x] & found[y] for x in "abcd" for y in "abcd" if x < y)


def hashes(words):
    return Words([w.encode() for w in words]).windows(1)[1].view(np.int64).tolist()
