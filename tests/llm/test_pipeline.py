"""The corpus stages in a row, on a small folder of tables.  All texts and labels are made up for the test."""

import random

import corpus_pipeline
import pytest

PICK = random.Random(11)
WORDS = [f"word{i}" for i in range(300)]


def prose(words):
    return " ".join(PICK.choice(WORDS) for _ in range(words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("corpus"))
    question, notice, original = prose(30), "Printed by the reading club of our town", prose(80)
    texts = {i: f"{prose(40)} grobnik grobnik" if i % 4 == 0 else prose(50) for i in range(240)}
    texts |= {301: original, 302: original.replace(original.split()[40], "changed", 1), 303: f"{prose(20)} {question}"}
    texts |= {304: f"{notice}\n{prose(30)}", 305: f"{notice}\n{prose(30)}", 306: notice, 307: None, 308: ""}
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in texts.items()], "doc_id long, text string, n_chars long")
    docs.write.parquet(f"{target}/documents.parquet")
    labels = [(i, 1, int(i % 4 == 0)) for i in range(240)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{target}/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{target}/benchmark.parquet")
    return target


def test_each_stage_drops_only_what_it_is_for(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    schema, before = docs.schema, {r.doc_id: r.text for r in docs.collect()}
    gone = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.schema.names == schema.names
        rows = kept.collect()
        after = {r.doc_id: r.text for r in rows}
        assert len(after) == len(rows)
        gone[name] = set(before) - set(after)
        docs, before = spark.createDataFrame(rows, schema), after
    assert gone == {
        "toxicity": {i for i in range(240) if i % 4 == 0},
        "line dedup": {306},
        "near copies": {302},
        "decontamination": {303},
    }
    assert "reading club" in before[304] and "reading club" not in before[305]
