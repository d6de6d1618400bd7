"""The toxicity models on small texts.  All texts and labels here are made up for the test."""

import math
import random
from collections import Counter

import pytest

from ratewatch.llm.class_words import fit_class_words, word_hashes
from ratewatch.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity

PICK = random.Random(3)
PLAIN = [f"word{i}" for i in range(60)]
#: Made-up insults: a Latin and a Cyrillic one.
INSULTS = ["grobnik", "дурбень"]


def text(toxic):
    words = PICK.choices(PLAIN, k=30)
    return " ".join([*words, *PICK.choices(INSULTS, k=3)] if toxic else words)


def brute_force(rows, discount=0.75):
    counts = [Counter(w for t, label in rows if label == k for w in (t or "").lower().split()) for k in (0, 1)]
    shared = Counter(w for t, _ in rows for w in set((t or "").lower().split()))

    def chance(word, own):
        rest = discount * len(own) * shared[word] / sum(shared.values())
        return (max(own[word] - discount, 0) + rest) / sum(own.values())

    return {w: math.log(chance(w, counts[1]) / chance(w, counts[0])) for w in shared if counts[0][w] + counts[1][w]}


@pytest.mark.parametrize("share", [0, 0.02, 1])
def test_word_ratios_equal_brute_force(spark, share):
    rows = [("A b b c", 0), ("b d é", 1), ("d d a", 1), ("e a", None), (None, 1), ("", 0), ("b d é", 1)]
    found = fit_class_words(spark.createDataFrame(rows, "text string, label int"), share)
    ratios = dict(zip(found.words.tolist(), found.ratios.tolist())) | {r.word: r.ratio for r in found.rare.collect()}
    expected = brute_force(rows)
    got = {w: ratios[word_hashes([w])[0][0]] for w in expected}
    assert got == pytest.approx(expected, rel=1e-5)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    return table.select("doc_id", "text"), table.select("doc_id", "label")


def test_one_word_of_any_script_changes_a_score(spark, labelled):
    plain = " ".join(PLAIN[:30])
    texts = [plain, *(f"{plain} {insult}" for insult in INSULTS), plain, None, ""]
    docs = spark.createDataFrame([(min(i, 3), t) for i, t in enumerate(texts)], "doc_id long, text string")
    model = fit_toxicity(*labelled)
    scores = {}
    for row in score_toxicity(docs, model).collect():
        scores.setdefault(row.doc_id, []).append(row.score)
    assert scores[1][0] > 2 * scores[0][0] and scores[2][0] > 2 * scores[0][0]
    assert len(scores[3]) == 3 and scores[0][0] in scores[3]


def test_rare_words_count_like_frequent_ones(spark, labelled):
    docs, labels = labelled
    model = fit_toxicity(docs, labels)
    words = model.words
    moved = spark.createDataFrame(
        list(zip(words.words.tolist(), words.ratios.tolist())), "word long, ratio double"
    ).unionByName(words.rare)
    rare = type(model)(model.ratios, type(words)(words.words[:0], words.ratios[:0], moved), model.calibration)
    twice = docs.unionByName(docs.where("doc_id < 5"))
    first, second = (sorted(tuple(r) for r in score_toxicity(twice, m).collect()) for m in (model, rare))
    assert len(first) == len(second) == 405
    assert [s for _, s in first] == pytest.approx([s for _, s in second], abs=1e-6)


def test_toxic_rows_go_and_others_stay_whole(spark, labelled):
    docs, labels = labelled
    kept = drop_toxic(docs.selectExpr("*", "doc_id as copy", "text as row"), fit_toxicity(docs, labels)).collect()
    assert {r.doc_id for r in kept} == {i for i in range(400) if i % 4}
    assert all(r.copy == r.doc_id and r.row == r.text for r in kept)
