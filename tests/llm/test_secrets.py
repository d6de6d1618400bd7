"""Secret scans of long texts, and the models of random strings.  All secrets here are made up."""

import random
import re
import string
import time

from pyspark.sql import functions as F

from ratewatch.llm.secrets import find_secrets, fit_markov, running

PICK = random.Random(8)
WORDS = "value count total index buffer reader writer config section handler request response table column window stream".split()


def key(length=40):
    return "".join(PICK.choice(string.ascii_letters + string.digits) for _ in range(length))


def identifier():
    return "_".join(PICK.choice(WORDS) for _ in range(5))


def model(spark):
    samples = [(key(), True) for _ in range(400)] + [(identifier(), False) for _ in range(400)]
    return fit_markov(spark.createDataFrame(samples, "value string, secret boolean"))


def test_random_keys_are_found_and_identifiers_left_alone(spark):
    keys, names = [key() for _ in range(100)], [identifier() for _ in range(100)]
    rows = [(i, f"see {k} there") for i, k in enumerate(keys)] + [(100 + i, f"call {n} here") for i, n in enumerate(names)]
    rows.append((200, f"token={key()} and {key()}"))  # the first is found by how it is written
    found = {r.doc_id: r.random for r in find_secrets(spark.createDataFrame(rows, "doc_id long, text string"), model(spark)).collect()}
    assert sum([(s.start, s.end) for s in found[i]] == [(4, 44)] for i in range(100)) >= 90
    assert sum(bool(found[100 + i]) for i in range(100)) <= 2
    assert len(found[200]) == 1


def test_many_matches_in_one_text_take_seconds(spark):
    text = " ".join(f"{i:024x}" if i % 3 else identifier() for i in range(64_000))
    docs, ratios = spark.createDataFrame([(1, text)], "doc_id long, text string"), model(spark)
    began = time.time()
    row = find_secrets(docs, ratios).first()
    assert time.time() - began < 30
    assert [(s.start, s.end) for s in row.hex] == [m.span() for m in re.finditer("[0-9a-f]{24,}", text)]


def test_running_values(spark):
    rows = [[], [3], list(range(600)), [PICK.randint(0, 99) for _ in range(513)]]
    frame = spark.createDataFrame([(r,) for r in rows], "x array<int>")
    for (found,), row in zip(frame.select(running(F.col("x"), lambda a, b: a + b, F.lit(0))).collect(), rows):
        assert found == [sum(row[: i + 1]) for i in range(len(row))]
