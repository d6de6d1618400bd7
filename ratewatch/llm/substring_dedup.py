"""Removing passages that occur more than once, word by word.

A repeated window of 35 words always holds a whole block of 18 words that starts at a multiple of
18 in its document.  So the blocks are the index, every rolling window of 18 words is a probe, and
a block that a second place repeats is an anchor.  Around the anchors all windows of 35 words are
compared; those that occur twice overlap into the maximal repeats.

Documents are dealt into batches of bounded size, and hashes travel packed: a batch sends each of its
distinct hashes once, in one row for each bucket of hashes, and gets back one bit for each hash it
asked about.  So a very frequent passage costs a bucket one hash a batch.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewatch.llm.hashing import Words

QUESTIONS = "step int, bucket int, batch int, hashes binary, asked binary"
ANSWERS = "step int, bucket int, batch int, bits binary"
#: Bytes of a hash that are sent; its highest bits are known from the bucket.  Anchors may be too many, never too few.
ANCHOR_BYTES, WINDOW_BYTES = 6, 8
SLICE = 1_000_000
#: Bytes of text in a batch, on average; a bucket takes the hashes of twice as much.
BATCH_BYTES = 5_000_000


class _Batch:
    """The documents of a batch, always in the same order, cut into slices of bounded size."""

    def __init__(self, table: pa.Table):
        rows = zip(table.column("doc_id").to_pylist(), table.column("text").to_pylist())
        rows = sorted(((i is None, i, (t or "").encode()) for i, t in rows), key=lambda r: (r[0], r[1] or 0, r[2]))
        self.ids = [r[1] for r in rows]
        texts = [r[2] for r in rows]
        cuts, held = [0], 0
        for i, text in enumerate(texts):
            if held and held + len(text) > SLICE:
                cuts.append(i)
                held = 0
            held += len(text)
        self.slices = [Words(texts[a:b]) for a, b in zip(cuts, [*cuts[1:], len(texts)])]

    def probes(self, block: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every rolling window, and which of them are blocks of the index."""
        hashes, blocks = [], []
        for words in self.slices:
            at, found = words.windows(block)
            hashes.append(found)
            blocks.append((at - words.first[words.text[at]]) % block == 0)
        return np.concatenate(hashes), np.concatenate(blocks)

    def windows(self, anchors: np.ndarray, block: int, window: int) -> tuple[list[np.ndarray], np.ndarray]:
        """First words (by slice) and hashes of the windows that hold an anchor."""
        places, hashes, used = [], [], 0
        for words in self.slices:
            blocks, _ = words.windows(block)
            anchored = np.zeros(len(words.starts) + 1, dtype=np.int64)
            anchored[blocks[anchors[used : used + len(blocks)]] + 1] = 1
            used += len(blocks)
            before = np.cumsum(anchored)
            at, found = words.windows(window, seed=1)
            near = before[at + window - block + 1] > before[at]
            places.append(at[near])
            hashes.append(found[near])
        return places, np.concatenate(hashes)


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return (((hashes >> np.uint64(40)) * np.uint64(buckets)) >> np.uint64(24)).astype(np.int32)


def _distinct(hashes: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, ...]:
    """A batch's distinct hashes in order, which to ask about, which repeat within it, and each hash's place there."""
    order = np.argsort(hashes)
    ranked = hashes[order]
    first = np.flatnonzero(np.append(np.ones(min(1, len(ranked)), bool), ranked[1:] != ranked[:-1]))
    counts = np.diff(np.append(first, len(ranked)))
    place = np.empty(len(ranked), dtype=np.int64)
    place[order] = np.repeat(np.arange(len(first)), counts)
    wanted = np.logical_or.reduceat(asked[order], first) if len(first) else asked
    return ranked[first], wanted & (counts == 1), counts > 1, place


def _questions(step: int, batch: int, hashes: np.ndarray, asked: np.ndarray, width: int, buckets: int) -> pa.Table:
    hashes, wanted, _, _ = _distinct(hashes, asked)
    packed = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
    cuts = np.searchsorted(_bucket(hashes, buckets), np.arange(buckets + 1))
    rows = [
        {"step": step, "bucket": k, "batch": batch, "hashes": packed[a:b].tobytes(), "asked": np.packbits(wanted[a:b]).tobytes()}
        for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:]))
        if b > a
    ]
    kinds = [("step", pa.int32()), ("bucket", pa.int32()), ("batch", pa.int32()), ("hashes", pa.binary()), ("asked", pa.binary())]
    return pa.Table.from_pylist(rows, schema=pa.schema(kinds))


def _answers(width: int) -> Callable[[pa.Table], pa.Table]:
    """For each hash of a bucket that was asked about: does it occur more than once?"""

    def answer(table: pa.Table) -> pa.Table:
        sent = table.column("hashes").to_pylist()
        full = np.zeros((sum(map(len, sent)) // width, 8), dtype=np.uint8)
        full[:, :width] = np.frombuffer(b"".join(sent), np.uint8).reshape(-1, width)
        hashes = full.view("<u8").ravel()
        order = np.argsort(hashes)
        equal = hashes[order[1:]] == hashes[order[:-1]]
        repeated = np.zeros(len(hashes), dtype=bool)
        repeated[order[1:][equal]] = repeated[order[:-1][equal]] = True
        bits, at = [], 0
        for some, asked in zip(sent, table.column("asked").to_pylist()):
            count = len(some) // width
            chosen = np.unpackbits(np.frombuffer(asked, np.uint8), count=count).astype(bool)
            bits.append(np.packbits(repeated[at : at + count][chosen]).tobytes())
            at += count
        return table.select(["step", "bucket", "batch"]).append_column("bits", pa.array(bits, pa.binary()))

    return answer


def _read(answers: pa.Table, step: int, hashes: np.ndarray, asked: np.ndarray, buckets: int) -> np.ndarray:
    """Which of ``hashes`` occur more than once, in their order; False where nothing was asked."""
    distinct, wanted, repeated, place = _distinct(hashes, asked)
    counts = np.bincount(_bucket(distinct[wanted], buckets), minlength=buckets)
    bits = {r["bucket"]: r["bits"] for r in answers.to_pylist() if r["step"] == step}
    found = [np.unpackbits(np.frombuffer(bits[k], np.uint8), count=n) for k, n in enumerate(counts.tolist()) if n]
    repeated[wanted] = np.concatenate(found) if found else False
    return repeated[place] & asked


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """``doc_id, text, n_words, n_removed`` of every row of ``docs``.

    A word goes if it lies in a run of ``window`` words that also starts anywhere else, in the same
    document or another; all places lose it, and runs are judged on the input.  What is left is
    joined by single spaces.  Words are what ASCII white space separates, unchanged.  A null text has
    no words; rows that repeat an id or a text count as documents of their own.
    """
    spark, block = docs.sparkSession, (window + 1) // 2
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    batches = 2 * math.ceil((size + 1) / (2 * BATCH_BYTES))
    buckets = batches // 2
    dealt = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        "text",
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(batches)).cast("int").alias("batch"),
    ).repartition(partitions, "batch")

    def probe(table: pa.Table) -> pa.Table:
        hashes, blocks = _Batch(table).probes(block)
        return _questions(1, table.column("batch")[0].as_py(), hashes, blocks, ANCHOR_BYTES, buckets)

    def anchored(batch: _Batch, answers: pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
        return batch.windows(_read(answers, 1, *batch.probes(block), buckets), block, window)

    def extend(table: pa.Table, answers: pa.Table) -> pa.Table:
        _, hashes = anchored(_Batch(table), answers)
        number = table.column("batch")[0].as_py()
        return _questions(2, number, hashes, np.ones(len(hashes), bool), WINDOW_BYTES, buckets)

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        batch = _Batch(table)
        places, hashes = anchored(batch, answers)
        repeated = _read(answers, 2, hashes, np.ones(len(hashes), bool), buckets)
        texts, counts, removed, used = [], [], [], 0
        for words, at in zip(batch.slices, places):
            starts = at[repeated[used : used + len(at)]]
            used += len(at)
            change = np.zeros(len(words.starts) + window + 1, dtype=np.int64)
            change[starts] += 1
            change[starts + window] -= 1
            kept = np.cumsum(change)[: len(words.starts)] == 0
            lines = words.data.split(b"\n")
            for line, a, b in zip(lines, words.first[:-1].tolist(), words.first[1:].tolist()):
                left = int(kept[a:b].sum())
                texts.append(line if left == b - a else b" ".join(compress(line.split(b" "), kept[a:b])))
                counts.append(b - a)
                removed.append(b - a - left)
        columns = [pa.array(batch.ids, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(counts), pa.array(removed)]
        return pa.table(columns, names=["doc_id", "text", "n_words", "n_removed"])

    groups = dealt.groupBy("batch")
    first = groups.applyInArrow(probe, QUESTIONS).groupBy("bucket").applyInArrow(_answers(ANCHOR_BYTES), ANSWERS)
    second = groups.cogroup(first.groupBy("batch")).applyInArrow(extend, QUESTIONS)
    second = second.groupBy("bucket").applyInArrow(_answers(WINDOW_BYTES), ANSWERS)
    result = "doc_id long, text string, n_words long, n_removed long"
    return groups.cogroup(first.union(second).groupBy("batch")).applyInArrow(remove, result)
