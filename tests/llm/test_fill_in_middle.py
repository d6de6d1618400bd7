"""Rearranged texts against a plain version, and the way back.  All texts here are made up."""

import hashlib
import random
import re

from ratewatch.llm.fill_in_middle import fill_in_middle, restored

PICK = random.Random(4)
PIECES = ["one line", "", "é😀 ß", "x" * 50, "<", "P>", "<S", ">", "\r", "a\tb"]
TEXTS = ["\n".join(PICK.choice(PIECES) for _ in range(PICK.randint(1, 12))) for _ in range(300)]
TEXTS += [None, "", "\n", "\n\n", "no break", "has <M> inside\nand more", "ends\n", "long\n" * 100_000]


def plainly(i, text, percent):
    draws = [int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[8 * k : 8 * k + 8], 16) for k in range(4)]
    lines = re.findall(r"[^\n]*\n|[^\n]+", text or "")
    a, b = sorted(d % (len(lines) + 1) for d in draws[:2])
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= percent:
        return len(lines), "plain", None, None, text or ""
    spm = f"<S>{suffix}<P>{prefix}<M>{middle}"
    form, output = ("spm", spm) if draws[3] % 100 < 50 else ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}")
    return len(lines), form, len(prefix), len(middle), output


def test_equals_plain_version_and_can_be_undone(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, draw0 string")
    for percent in (100, 30):
        made = fill_in_middle(docs, percent=percent)
        rows = {r.doc_id: r for r in made.withColumn("back", restored(made.output, made.form)).collect()}
        assert len(rows) == len(TEXTS)
        for i, text in enumerate(TEXTS):
            assert tuple(rows[i])[1:6] == plainly(i, text, percent)
            assert rows[i].back == (text or "")
        assert {r.form for r in rows.values()} == {"plain", "psm", "spm"}


def test_odd_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a\nb"), (None, None), (1, "a"), (1, "a")], "doc_id long, text string")
    assert fill_in_middle(docs).count() == 4
    assert fill_in_middle(docs.where("false")).count() == 0
