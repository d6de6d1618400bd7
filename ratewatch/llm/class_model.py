"""Scoring texts with a class-based bigram model of words.

Exchange clustering puts words that stand beside the same neighbours into one class.  A text's
probability is that of its classes, each after the one before it, times that of each word in its class.

Words are counted over the whole corpus, in a table that grows with it.  Exchange clustering
needs evidence, so it places the words that make up at least ``least_share`` of all tokens, of which
there are at most ``1 / least_share``.  Rarer words, and words never seen in training, are placed by
their form (length, digits, punctuation, script).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewatch.llm.hashing import Words
from ratewatch.llm.rows import stored
from ratewatch.llm.tokens import text_slices

#: Class 0 is the end of a text, the next ones are the forms of rare words.
END, FORMS = 0, 32
PACKED = "chunk long, ids array<long>, held binary, sizes binary, words binary, forms binary, tokens binary"


@dataclass(frozen=True)
class ClassModel:
    """``words`` (sorted hashes) have the classes in ``classes``; probabilities are log10.

    ``steps[a, b]`` is the probability of class b after class a.  A word seen n times has the
    probability (n - discount) / totals in its class; ``unseen`` is that of any word never seen.
    """

    words: np.ndarray
    classes: np.ndarray
    steps: np.ndarray
    totals: np.ndarray
    discounts: np.ndarray
    unseen: np.ndarray
    tokens: int
    kinds: int


def _forms(words: Words) -> np.ndarray:
    """The class, 1 to 32, that the form of each word gives."""
    data = np.frombuffer(words.data, np.uint8)
    digits = np.concatenate(([0], np.cumsum((data >= 48) & (data < 58), dtype=np.int32)))
    foreign = np.concatenate(([0], np.cumsum(data >= 128, dtype=np.int32)))
    last = data[words.ends - 1]
    letter = ((last >= 97) & (last < 123)) | (last >= 128) | ((last >= 48) & (last < 58))
    flags = (digits[words.ends] > digits[words.starts]) * 1 + (foreign[words.ends] > foreign[words.starts]) * 2 + letter * 4
    return (1 + flags * 4 + np.digitize(words.ends - words.starts, [4, 7, 11])).astype(np.uint8)


def pack_words(docs: DataFrame, held_out: Column, chunk_words: int = 1_000_000) -> DataFrame:
    """The texts as numbered words, in chunks of about ``chunk_words`` with a list of their words each.

    ``held_out`` marks the documents that nothing is learned from; null counts as false.  Null texts
    have no words.  The result is stored, so that later steps agree on the numbers.
    """

    def packed(parts: list[tuple]) -> pa.RecordBatch:
        ids, held, sizes, hashes, forms = (np.concatenate(p) for p in zip(*parts))
        known, first, number, count = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
        order = np.argsort(-count, kind="stable")  # frequent words get small numbers, which take less space
        place = np.empty(len(order), np.uint32)
        place[order] = np.arange(len(order), dtype=np.uint32)
        arrays = held.astype(np.uint8), sizes, known[order], forms[first[order]], place[number]
        columns = [pa.array([np.random.default_rng().integers(1 << 62)]), pa.array([ids.tolist()], pa.list_(pa.int64()))]
        columns += [pa.array([x.tobytes()], pa.binary()) for x in arrays]
        return pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in PACKED.split(", ")])

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch, texts in text_slices(batches, "text", 2_000_000):
            words = Words([(t or "").encode().lower() for t in texts])
            _, hashes = words.windows(1)
            ids = np.array(batch.column("doc_id").to_pylist(), dtype=object)
            parts.append((ids, batch.column("held").to_numpy(zero_copy_only=False), np.diff(words.first), hashes, _forms(words)))
            size += len(hashes)
            if size >= chunk_words:
                yield packed(parts)
                parts, size = [], 0
        if parts:
            yield packed(parts)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(held_out, F.lit(False)).alias("held"))
    return stored(rows.mapInArrow(pack, PACKED), large=True)


class _Chunk:
    """One row of packed words as arrays; ``text`` is the index of each token's text."""

    def __init__(self, row: dict):
        self.id, self.ids = row["chunk"], row["ids"]
        self.held = np.frombuffer(row["held"], np.uint8).astype(bool)
        self.sizes = np.frombuffer(row["sizes"], np.int64)
        self.words = np.frombuffer(row["words"], np.int64)
        self.forms = np.frombuffer(row["forms"], np.uint8)
        self.tokens = np.frombuffer(row["tokens"], np.uint32)
        self.text = np.repeat(np.arange(len(self.sizes)), self.sizes)

    def learned(self) -> np.ndarray:
        """How often each word stands in texts that are learned from."""
        return np.bincount(self.tokens[~self.held[self.text]], minlength=len(self.words))

    def pairs(self, value: np.ndarray, end: int, learned: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``value`` of neighbouring tokens, ends of texts included, and the index of their text."""
        texts = np.flatnonzero(~self.held) if learned else np.arange(len(self.sizes))
        tokens = value[self.tokens]
        if learned:
            tokens = tokens[~self.held[self.text]]
        sizes = self.sizes[texts]
        after = np.full(len(tokens) + len(texts), end, dtype=tokens.dtype)
        inside = np.ones(len(after), bool)
        inside[np.cumsum(sizes + 1) - 1] = False
        after[inside] = tokens
        before = np.concatenate((np.array([end], dtype=after.dtype), after[:-1]))
        return before, after, np.repeat(texts, sizes + 1)


def _chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[_Chunk]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield _Chunk(batch.slice(i, 1).to_pylist()[0])


def _rows(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], names=list(columns))


def count_words(packed: DataFrame) -> DataFrame:
    """``word`` (a hash), ``form`` and ``n`` of every word in texts that are learned from."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            n = chunk.learned()
            yield _rows(word=chunk.words[n > 0], form=chunk.forms[n > 0].astype(np.int32), n=n[n > 0])

    rows = packed.mapInArrow(count, "word long, form int, n long")
    return stored(rows.groupBy("word").agg(F.first("form").alias("form"), F.sum("n").alias("n")))


def _summed_pairs(packed: DataFrame, words: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Value, next value and number of all neighbouring tokens; ``values`` belong to ``words``, other words go by form."""
    shared = packed.sparkSession.sparkContext.broadcast((words, values))  # at most 1 / least_share words

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            before, after, _ = chunk.pairs(placed(chunk.words, chunk.forms, *shared.value), END, learned=True)
            pair, n = np.unique(before.astype(np.int64) << 32 | after, return_counts=True)
            yield _rows(before=pair >> 32, after=pair & 0xFFFFFFFF, n=n)

    rows = packed.mapInArrow(count, "before long, after long, n long")
    summed = rows.groupBy("before", "after").agg(F.sum("n").alias("n")).toArrow()
    return np.stack([c.to_numpy() for c in summed.columns])


def _beside(packed: DataFrame, words: np.ndarray, ranks: np.ndarray, kinds: np.ndarray, width: int) -> np.ndarray:
    """How often each kind of token stands after (first ``width`` columns) and before each word, one row a rank.

    ``ranks`` belong to ``words`` and follow the forms; ``kinds`` has the kind of the end of a text, of each form and of each rank.
    """
    shared = packed.sparkSession.sparkContext.broadcast((words, ranks, kinds))
    first, size = 1 + FORMS, len(words) * 2 * width

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, places, kind = shared.value
        counts = np.zeros(size, np.int64)
        for chunk in _chunks(batches):
            before, after, _ = chunk.pairs(placed(chunk.words, chunk.forms, known, places), END, learned=True)
            for own, other, shift in ((before, after, 0), (after, before, width)):
                use = own >= first
                counts += np.bincount((own[use] - first).astype(np.int64) * 2 * width + kind[other[use]] + shift, minlength=size)
        cells = np.flatnonzero(counts)
        yield _rows(cell=cells, n=counts[cells])

    summed = packed.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    found = np.zeros(size, np.float32)
    found[summed.column("cell").to_numpy()] = summed.column("n").to_numpy()
    return found.reshape(len(words), 2 * width)


def placed(words: np.ndarray, forms: np.ndarray, known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The value of each word that is in ``known`` (sorted), else its form."""
    found = forms.astype(np.int32)
    if len(known):
        at = np.minimum(np.searchsorted(known, words), len(known) - 1)
        found = np.where(known[at] == words, values[at], found)
    return found


def exchange(counts: np.ndarray, classes: int, sweeps: int = 20) -> np.ndarray:
    """Classes of words from how often each neighbour stands beside them, one row a word, frequent ones first.

    The first words start with a class each.  Every sweep moves each word to the class whose neighbours
    make its own likeliest, until none moves.
    """
    classes = min(classes, len(counts))
    place = np.full(len(counts), -1)
    place[:classes] = np.arange(classes)
    common = (counts.sum(0) + 1) / (counts.sum() + counts.shape[1])
    for _ in range(sweeps):
        sums = np.zeros((classes, counts.shape[1]))
        np.add.at(sums, place[place >= 0], counts[place >= 0])
        chance = np.log((sums + 10 * common) / (sums.sum(1, keepdims=True) + 10))
        best = np.argmax(counts @ chance.T, axis=1)
        if (best == place).all():
            break
        place = best
    return place


def fit_classes(
    packed: DataFrame, vocabulary: DataFrame, classes: int = 96, neighbours: int = 64, least_share: float = 1e-4, discount: float = 0.7
) -> ClassModel:
    """Clusters the frequent words by all their neighbours and counts the steps between classes.

    The ``neighbours`` commonest words are told apart as neighbours; every other one counts by its class.
    """
    by_form = vocabulary.groupBy("form").agg(F.count("*").alias("kinds"), F.sum("n").alias("n")).toPandas()  # 32 rows
    tokens = int(by_form.n.sum())
    frequent = vocabulary.where(F.col("n") >= max(least_share * tokens, 1)).toPandas()  # at most 1 / least_share rows
    frequent = frequent.sort_values(["n", "word"], ascending=[False, True])
    rank = np.arange(len(frequent)) + 1 + FORMS
    words = frequent.word.to_numpy(dtype=np.int64)
    order = np.argsort(words)

    # Neighbours are the end of a text, the forms of rare words, the commonest words and the classes of all others,
    # which are dealt out in turn at first and then are those that were found.
    place, width = rank, 1 + FORMS + neighbours + classes
    kinds_beside = np.concatenate((np.arange(1 + FORMS + neighbours), 1 + FORMS + neighbours + np.arange(len(words)) % classes))
    for _ in range(2 if len(words) else 0):
        beside = _beside(packed, words[order], rank[order], kinds_beside[: 1 + FORMS + len(words)], width)
        place = exchange(beside, classes) + 1 + FORMS
        kinds_beside[1 + FORMS + neighbours :][: max(len(words) - neighbours, 0)] = neighbours + place[neighbours:]

    size = 1 + FORMS + classes
    before, after, n = _summed_pairs(packed, words[order], place[order])
    steps = np.zeros((size, size))
    steps[before, after] = n
    totals = steps.sum(0)
    share = (totals + 1) / (totals.sum() + size)
    steps = np.log10((steps + 20 * share) / (steps.sum(1, keepdims=True) + 20))
    kinds = np.zeros(size)
    kinds[by_form.form] = by_form.kinds
    np.subtract.at(kinds, frequent.form.to_numpy(dtype=int), 1)
    # Only words placed by their form can be new, so only there is something put aside for new ones.
    rare = (np.arange(size) > 0) & (np.arange(size) <= FORMS)
    return ClassModel(
        words[order], place[order], steps, totals + rare, np.where(rare, discount, 0.0),
        np.log10((discount * kinds + 1) / (totals + 1)), tokens + int(totals[END]), int(by_form.kinds.sum()) + int(totals[END] > 0),
    )


def score_words(packed: DataFrame, vocabulary: DataFrame, model: ClassModel) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, base_score, score`` of every text.

    ``base_score`` is the log10 probability by word counts alone, with one added to each.
    """
    shared = packed.sparkSession.sparkContext.broadcast(model)

    def listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            yield _rows(word=chunk.words, chunk=np.full(len(chunk.words), chunk.id), place=np.arange(len(chunk.words), dtype=np.int32))

    def score(texts: pa.Table, counts: pa.Table) -> pa.Table:
        found = shared.value
        results = []
        for chunk in _chunks(texts.to_batches()):
            n = np.zeros(len(chunk.words))
            n[counts.column("place").to_numpy()] = counts.column("n").to_numpy()
            place = placed(chunk.words, chunk.forms, found.words, found.classes)
            inside = np.where(n > 0, np.log10(np.maximum(n - found.discounts[place], 0.1) / found.totals[place]), found.unseen[place])
            before, after, text = chunk.pairs(place, END, learned=False)
            texts_ = len(chunk.sizes)

            def summed(value: np.ndarray) -> np.ndarray:
                return np.bincount(chunk.text, weights=value[chunk.tokens], minlength=texts_)

            ends = found.totals[END]
            size = chunk.sizes + 1
            results.append(_rows(
                doc_id=pa.array(chunk.ids, pa.int64()),
                held_out=chunk.held,
                n_tokens=size,
                n_known=(summed((n > 0).astype(float)) + (ends > 0)).astype(np.int64),
                base_score=summed(np.log10(n + 1)) + np.log10(ends + 1) - size * np.log10(found.tokens + found.kinds + 1),
                score=summed(inside) + np.bincount(text, weights=found.steps[before, after], minlength=texts_),
            ))
        return pa.Table.from_batches(results)

    counted = packed.mapInArrow(listed, "word long, chunk long, place int").join(vocabulary.select("word", "n"), "word")
    return packed.groupBy("chunk").cogroup(counted.select("chunk", "place", "n").groupBy("chunk")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    )


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Scores every row of ``docs`` by a model learned from those that ``held_out`` does not mark.

    Texts are lower-cased (A to Z) and cut at ASCII white space; the end of a text is a token too.
    Null texts count as empty.  ``train_tokens`` is the number of tokens learned from.
    """
    packed = pack_words(docs, held_out)
    vocabulary = count_words(packed)
    model = fit_classes(packed, vocabulary)
    return score_words(packed, vocabulary, model).withColumn("train_tokens", F.lit(model.tokens).cast("long"))
