"""Ranked search for the words of questions in documents, exact to the last place.

Rare words weigh more, repeats count ever less, and long documents need more of them.  For each
question, bitmaps tell which of its words a document holds, and documents of one mask form a group.
Groups are taken by falling highest possible score, and scored exactly, until no group that is
left can reach the best documents found.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewatch.llm.rows import stored
from ratewatch.llm.tokens import text_slices

#: Letters and digits of ASCII in lower case, and every byte of other characters; all else separates.
_TERM_BYTES = bytes(ord(chr(i).lower()) if i >= 128 or chr(i).isalnum() else 32 for i in range(128)) + bytes(range(128, 256))


def count_terms(texts: DataFrame, key: str) -> DataFrame:
    """``row, key, n, term, tf``: how often each term stands in each text, which has ``n`` terms in all.

    Every text with terms also has a row with an empty term.  ``row`` tells rows of one key apart.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, values in text_slices(batches, "text", 8_000_000):
            counted = [Counter(t.encode().translate(_TERM_BYTES).split()) if t else {} for t in values]
            sizes = np.array([len(c) + 1 if c else 0 for c in counted])
            totals = np.array([sum(c.values()) for c in counted])
            terms, numbers = [], []
            for found, total in zip(counted, totals.tolist()):
                if found:
                    terms += [b"", *found]
                    numbers += [total, *found.values()]
            at = pa.array(np.repeat(np.arange(len(values)), sizes))
            columns = [batch.column("row").take(at), batch.column(key).take(at), pa.array(np.repeat(totals, sizes), pa.int64())]
            columns += [pa.array(terms, pa.binary()), pa.array(numbers, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["row", key, "n", "term", "tf"])

    rows = texts.select(F.monotonically_increasing_id().alias("row"), F.col(key).cast("long").alias(key), "text")
    return rows.mapInArrow(count, f"row long, {key} long, n long, term binary, tf long")


class _Questions:
    """Some questions as arrays: their terms' numbers and weights."""

    def __init__(self, rows: list, documents: int, length: int):
        self.documents, self.length = documents, length
        frequency = {r.term: r.df for r in rows}
        self.terms = sorted(frequency)
        number = {term: i for i, term in enumerate(self.terms)}
        self.weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * frequency[t] + 1))) for t in self.terms])
        self.items: dict[int, np.ndarray] = {}
        for r in rows:
            self.items.setdefault(r.item_id, []).append(number[r.term])
        self.items = {i: np.array(sorted(t)) for i, t in self.items.items()}


class _Block:
    """Postings of some documents, by term; ``impact`` is what a posting adds per unit of weight."""

    def __init__(self, table: pa.Table, asked: _Questions):
        term = pc.index_in(table.column("term"), value_set=pa.array(asked.terms, pa.binary())).combine_chunks()
        use = pc.is_valid(term).to_numpy(zero_copy_only=False)
        term = term.drop_null().to_numpy().astype(np.int64)
        row, ids, n, tf = (table.column(c).to_numpy()[use] for c in ("row", "doc_id", "n", "tf"))
        first = np.concatenate(([True], row[1:] != row[:-1])) if len(row) else np.zeros(0, bool)
        self.ids = ids[first]
        longer = 10 + 90 * n * asked.documents // asked.length
        impact = 1_000_000_000 * tf // (1000 * tf + 8 * longer)
        order = np.argsort(term, kind="stable")
        self.docs, self.impact = (np.cumsum(first) - 1)[order], impact[order]
        self.starts = np.searchsorted(term[order], np.arange(len(asked.terms) + 1))

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the documents that are among the best ``k`` of the block and score ``least`` or more."""
        lists = [slice(self.starts[t], self.starts[t + 1]) for t in terms]
        bounds = np.array([w * self.impact[s].max(initial=0) for s, w in zip(lists, weights)])
        group = np.zeros(len(self.ids), np.int64)
        masks = np.zeros((1, 0), bool)
        for start in range(0, len(terms), 32):  # 32 terms at a time refine the groups
            bits = np.zeros(len(self.ids), np.int64)
            for place, s in enumerate(lists[start : start + 32]):
                bits[self.docs[s]] |= 1 << place
            found, group = np.unique(group << 32 | bits, return_inverse=True)
            new = found[:, None] >> np.arange(len(lists[start : start + 32])) & 1
            masks = np.concatenate((masks[found >> 32], new.astype(bool)), axis=1)
        most = masks @ bounds
        members = np.argsort(-most[group], kind="stable")
        highest = most[group][members]
        docs, scores, done = np.zeros(0, np.int64), np.zeros(0, np.int64), 0
        while done < len(members) and highest[done] >= max(least, 1):
            # Whole groups are taken, about as many documents as are asked for and then ever more.
            end = np.searchsorted(-highest, -highest[min(done + max(4 * k, done), len(members)) - 1], side="right")
            chosen = np.sort(members[done:end])
            score = np.zeros(len(chosen), np.int64)
            for s, w in zip(lists, weights):
                own = self.docs[s]
                if len(own):
                    at = np.minimum(np.searchsorted(own, chosen), len(own) - 1)
                    score += np.where(own[at] == chosen, w * self.impact[s][at], 0)
            docs, scores, done = np.concatenate((docs, chosen)), np.concatenate((scores, score)), end
            if len(scores) >= k:
                least = max(least, np.partition(scores, len(scores) - k)[len(scores) - k])
        good = scores >= max(least, 1)
        return self.ids[docs[good]], scores[good]


def _by_document(batches: Iterable[pa.RecordBatch], most: int) -> Iterator[pa.Table]:
    """Postings sorted by document in tables of about ``most`` rows that don't cut a document."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= most:
            table = pa.Table.from_batches(held)
            rows = table.column("row").to_numpy()
            cut = int(np.searchsorted(rows, rows[-1]))
            if cut:
                yield table.slice(0, cut)
                held, size = table.slice(cut).to_batches(), size - cut
    if size:
        yield pa.Table.from_batches(held)


def search_documents(
    docs: DataFrame, items: DataFrame, k: int = 10, terms_at_once: int = 500_000, postings_at_once: int = 2_000_000
) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents that score highest for each item, if above 0.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.  Ties go to the smaller
    id.  Null and empty texts match nothing; rows without an id count but are never returned.  Rows of one
    item's id are one item; rows of one document's id are documents of their own.  All items are searched
    in one pass if they have at most ``terms_at_once`` terms together, else in several; a task holds about
    ``postings_at_once`` postings.
    """
    asked = stored(count_terms(items.where("item_id is not null"), "item_id").select("item_id", "term").distinct())
    postings = stored(count_terms(docs, "doc_id").join(asked.select("term").distinct(), "term", "left_semi"))
    lengths = postings.where("term = X''").agg(F.count("*").alias("documents"), F.sum("n").alias("length")).first()
    frequency = postings.groupBy("term").agg(F.count("*").alias("df"))
    asked = asked.where("term != X''").join(frequency, "term")
    parts = max(1, math.ceil(asked.count() / terms_at_once))
    by_document = postings.where("term != X'' and doc_id is not null").repartition("row").sortWithinPartitions("row")
    found = None
    for part in range(parts):
        rows = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).collect()  # about terms_at_once rows
        best = _search(by_document, _Questions(rows, lengths.documents, lengths.length or 1), k, postings_at_once)
        found = best if found is None else found.unionByName(best)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.select("item_id", F.row_number().over(order).alias("rank"), "doc_id", "score")
    return ranked.where(F.col("rank") <= k)


def _search(by_document: DataFrame, asked: _Questions, k: int, postings_at_once: int) -> DataFrame:
    """Each task's best documents for every item."""
    shared = by_document.sparkSession.sparkContext.broadcast(asked)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = shared.value
        best = {item: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for item in asked.items}
        for table in _by_document(batches, postings_at_once):
            block = _Block(table, asked)
            for item, terms in asked.items.items():
                ids, scores = best[item]
                new = block.search(terms, asked.weights[terms], k, scores[-1] if len(scores) == k else 1)
                ids, scores = np.concatenate((ids, new[0])), np.concatenate((scores, new[1]))
                order = np.lexsort((ids, -scores))[:k]
                best[item] = ids[order], scores[order]
        for item, (ids, scores) in best.items():
            columns = [pa.array(np.full(len(ids), item)), pa.array(ids), pa.array(scores)]
            yield pa.RecordBatch.from_arrays(columns, names=["item_id", "doc_id", "score"])

    return by_document.mapInArrow(search, "item_id long, doc_id long, score long")
