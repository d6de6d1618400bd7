"""Every corpus operator on odd rows and on an empty table.  All texts here are made up."""

import os
import uuid

import pytest

from ratewatch.llm.decontamination import drop_leaks, find_leaks
from ratewatch.llm.line_dedup import dedup_lines
from ratewatch.llm.ngram_join import join_similar, keep_first_similar
from ratewatch.llm.packing import pack_documents
from ratewatch.llm.quality import fit_quality, score_quality
from ratewatch.llm.secrets import find_secrets, fit_markov, labelled_samples
from ratewatch.llm.substring_dedup import remove_repeats
from ratewatch.llm.token_files import read_token_files, write_token_files
from ratewatch.llm.tokens import vocabulary_file
from ratewatch.llm.top_k import top_k
from ratewatch.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity

QUESTION = "which of the seven rivers in the old kingdom runs north before it turns to the sea"
TEXTS = [
    (None, "a row without an id"),
    (None, None),
    (1, None),
    (2, ""),
    (3, " \n\n "),
    (4, "the same short row"),
    (4, "the same short row"),
    (4, "another row of that id"),
    (5, " ".join(f"long{i}" for i in range(120_000))),
    (6, f"intro {QUESTION} outro"),
]
#: Columns that users may have, named like those that operators work with.
EXTRA = "copy row _id _copy _text spans label words size batch features bands score item_id".split()
SCHEMA = "doc_id long, text string, n_chars int, " + ", ".join(f"{c} string" for c in EXTRA)

needs_vocabulary = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no vocabulary")


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, len(t or ""), *(f"{c}!" for c in EXTRA)) for i, t in TEXTS]
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def labels_of(docs):
    return docs.sparkSession.createDataFrame([(1, 0), (4, 1), (5, 0), (6, 1), (99, 1)], "doc_id long, label int")


def benchmark_of(docs):
    rows = [(1, QUESTION, "x"), (2, None, "x"), (3, "", "x"), (None, QUESTION, "x")]
    return docs.sparkSession.createDataFrame(rows, "item_id long, text string, template string")


def stored(docs):
    folder = f"file:{docs.sparkSession.conf.get('spark.checkpoint.dir').removeprefix('file:')}/ids-{uuid.uuid4().hex[:8]}"
    return read_token_files(docs.sparkSession, folder, write_token_files(docs, vocabulary_file(), folder))


ONE_ROW_EACH = {
    "passages": remove_repeats,
    "lines": dedup_lines,
    "similar": join_similar,
    "secrets": lambda docs: find_secrets(docs, fit_markov(labelled_samples(docs))),
    "quality": lambda docs: score_quality(docs, fit_quality(docs, labels_of(docs))),
    "toxicity": lambda docs: score_toxicity(docs, fit_toxicity(docs, labels_of(docs))),
}


@pytest.mark.parametrize("name", ONE_ROW_EACH)
def test_every_row_is_answered(odd, empty, name):
    found = [r.doc_id for r in ONE_ROW_EACH[name](odd).select("doc_id").collect()]
    assert sorted(found, key=str) == sorted((i for i, _ in TEXTS), key=str)
    assert ONE_ROW_EACH[name](empty).count() == 0


@needs_vocabulary
def test_every_row_has_its_ids(odd, empty):
    whole = stored(odd).toPandas().sort_values("start")
    assert len(whole) == len(TEXTS) and (whole.start.diff().dropna() == whole.n_tokens[:-1].to_numpy()).all()
    pieces = pack_documents(odd, vocabulary_file()).toPandas()
    assert pieces.length.sum() == whole.n_tokens.sum()
    assert stored(empty).count() == pack_documents(empty, vocabulary_file()).count() == 0


FILTERS = {
    "lines": (dedup_lines, 0),
    "similar": (keep_first_similar, 1),  # the repeated row
    "leaks": (lambda docs: drop_leaks(docs, benchmark_of(docs)), 1),  # the row with the question
    "toxic": (lambda docs: drop_toxic(docs, fit_toxicity(docs, labels_of(docs).where("label = 0"))), 0),
}


@pytest.mark.parametrize("name", FILTERS)
def test_filters_keep_all_columns(odd, empty, name):
    work, dropped = FILTERS[name]
    left = work(odd)
    assert [(f.name, f.dataType) for f in left.schema] == [(f.name, f.dataType) for f in odd.schema]
    rows = left.collect()
    assert len(rows) == len(TEXTS) - dropped
    assert all(r[c] == f"{c}!" for r in rows for c in EXTRA)
    assert work(empty).count() == 0


def test_leaks_need_items(odd):
    none = benchmark_of(odd).where("false")
    assert find_leaks(odd, none).count() == 0
    assert drop_leaks(odd, none).count() == len(TEXTS)


def test_vectors_that_cannot_be_scored(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, None), (4, []), (5, [None, 1.0]), (6, [float("inf"), 1.0]), (None, [1.0, 1.0])]
    vectors = spark.createDataFrame([(*r, "x", "x") for r in rows], "vec_id long, embedding array<float>, number string, parts string")
    found = sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in top_k(vectors, vectors.where("vec_id = 2")).collect())
    assert found == [(2, 1, 1, 4096), (2, 2, 1, 4096)]
    assert top_k(vectors.where("false"), vectors).count() == top_k(vectors, vectors.where("false")).count() == 0
