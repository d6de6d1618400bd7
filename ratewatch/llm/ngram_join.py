"""Joining documents whose sets of five-word shingles are alike (Jaccard similarity).

MinHash signatures are cut into bands; documents that agree on a band meet there and are compared
on their full shingle sets.  Documents of the same words form one text, which is compared once.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewatch.llm.graph import connected_groups, kept
from ratewatch.llm.hashing import Stretches, Words, mixed
from ratewatch.llm.rows import keyed
from ratewatch.llm.tokens import text_slices

SHINGLE = 5
#: A comparison takes at most about this many shingles and texts; larger groups are compared part by part.
PART_SHINGLES, PART_TEXTS = 1_000_000, 1500
#: Characters whose shingles are hashed at once; hashing takes about 60 bytes for each.
SLICE_CHARS = 500_000


def bands_and_rows(similarity: float, recall: float, most_hashes: int = 100) -> tuple[int, int]:
    """The bands with the most rows that still let pairs of ``similarity`` meet with ``recall``.

    More rows make unlike documents meet less often, and need more bands.
    """
    best = (1, 1)
    for rows in range(1, most_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))
        if bands * rows > most_hashes:
            break
        best = (bands, rows)
    return best


def shingles(texts: list[str | None]) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words of the texts, and shingle hashes with the index of their text, in order.

    A text of one to four words is a single shingle.
    """
    words = Words([(t or "").lower().encode() for t in texts])
    at, hashes = words.windows(SHINGLE)
    counts = np.diff(words.first)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    if len(short):
        whole = Stretches(words.data).hashes(words.starts[words.first[short]], words.ends[words.first[short + 1] - 1])
        owner = np.concatenate([words.text[at], short])
        order = np.argsort(owner, kind="stable")
        return words, np.concatenate([hashes, whole])[order], owner[order]
    return words, hashes, words.text[at]


def _signatures(docs: DataFrame, bands: int, rows: int) -> DataFrame:
    """``doc_id, copy, words`` (a digest), ``size`` and ``bands`` of every row; without words the digest is null."""
    factors = (mixed(np.arange(1, bands * rows + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    weights = mixed(np.arange(1000, 1000 + bands * rows, dtype=np.uint64)) | np.uint64(1)

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, "text", SLICE_CHARS):
            words, hashes, owner = shingles(texts)
            found, first = np.unique(owner, return_index=True)
            short = (hashes >> np.uint64(32)).astype(np.uint32)
            values = np.zeros((len(texts), bands), dtype=np.uint64)
            for k in range(bands * rows if len(found) else 0):
                lowest = np.minimum.reduceat(short * factors[k], first)
                values[found, k // rows] += lowest * weights[k]
            lines = words.data.split(b"\n")
            digests = [xxhash.xxh3_128_digest(line) if line else None for line in lines[: len(texts)]]
            columns = [
                batch.column("doc_id"),
                batch.column("copy"),
                pa.array(digests, pa.binary()),
                pa.array(np.bincount(owner, minlength=len(texts))),
                pa.FixedSizeListArray.from_arrays(pa.array(mixed(values).view(np.int64).ravel()), bands).cast(pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "copy", "words", "size", "bands"])

    return docs.select("doc_id", "copy", "text").mapInArrow(
        sign, "doc_id long, copy long, words binary, size long, bands array<long>"
    )


def _compare(similarity: float):
    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        """Links of each text within a group (or between two parts of it), and the group it belongs to there."""
        _, x, y = key
        rows = rows.drop_duplicates("words", ignore_index=True)  # repeated rows bring their text again
        count = len(rows)
        sets = [np.frombuffer(s, np.uint64) for s in rows.shingles]
        sizes = np.array([len(s) for s in sets], dtype=np.float32)
        owner = np.repeat(np.arange(count), sizes.astype(int))
        _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        common = uses[column] > 1
        owner, column = owner[common], np.unique(column[common], return_inverse=True)[1]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        both = np.zeros((count, count), dtype=np.float32)
        for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
            a, b = np.searchsorted(column, [start, start + 4096])
            held = np.zeros((count, 4096), dtype=np.float32)
            held[owner[a:b], column[a:b] - start] = 1
            both += held @ held.T
        alike = both >= np.float32(similarity) * (sizes[:, None] + sizes - both) - 1e-3
        np.fill_diagonal(alike, False)
        part = rows.part.to_numpy()
        if x != y:
            alike &= part[:, None] != part
        # A pair that meets in several bands is counted in the first.
        bands, band = np.stack(rows.bands.to_numpy()), int(rows.band.iloc[0])
        new = alike.copy()
        for k in range(band):
            new &= bands[:, k][:, None] != bands[:, k]
        links = new @ rows.copies.to_numpy().astype(np.int64)
        root = np.arange(count)
        while True:
            lower = np.minimum(root, np.where(alike, root, count).min(axis=1))
            if (lower == root).all():
                break
            root = lower
        words = rows.words.to_numpy()
        return pd.DataFrame({"a": words, "b": words[root], "links": links})

    return compare


def join_similar(docs: DataFrame, similarity: float = 0.8, recall: float = 0.999) -> DataFrame:
    """``doc_id, copy, class_id, n_links, first_of_class`` of every row of ``docs``.

    ``n_links`` counts the other rows whose shingles have at least ``similarity``; ``class_id`` is
    the smallest id among the rows connected by such links.  Pairs at just ``similarity`` are found
    with probability ``recall``, closer ones almost surely.  Case and white space don't matter.  A null
    text, or one without words, is like no other.  ``copy`` is a hash of the text, which tells rows
    of one id apart.
    """
    bands, rows = bands_and_rows(similarity, recall)
    texts_by_id = keyed(docs).select("doc_id", "copy", "row.text")
    signed = kept(_signatures(texts_by_id, bands, rows))
    texts = signed.where("words is not null").groupBy("words").agg(
        F.min(F.struct("doc_id", "copy")).alias("place"),
        F.count("*").alias("copies"),
        F.first("size").alias("size"),
        F.first("bands").alias("bands"),
    )
    texts = kept(texts)

    # Texts that meet in a band.  Bands in which the very same texts meet are compared once.
    meetings = texts.select("words", "size", F.posexplode("bands").alias("band", "value"))
    groups = meetings.groupBy("band", "value").agg(
        F.count("*").alias("n"), F.sum("size").alias("total"), F.bit_xor(F.xxhash64("words")).alias("members")
    )
    parts = F.ceil(F.greatest(F.col("total") / PART_SHINGLES, F.col("n") / PART_TEXTS)).cast("int").alias("parts")
    groups = groups.where("n > 1").groupBy("members", "n", "total").agg(F.min(F.struct("band", "value")).alias("at"))
    groups = groups.select("at.band", "at.value", parts)
    joined = (
        meetings.select("words", "band", "value")
        .join(groups.hint("merge"), ["band", "value"])
        .groupBy("words")
        .agg(F.collect_list(F.struct("band", "value", "parts")).alias("groups"))
    )
    needed = texts.join(joined.hint("merge"), "words").select("place.*", "words", "copies", "bands", "groups")
    same = (F.col("doc_id").eqNullSafe(F.col("_id"))) & (F.col("copy") == F.col("_copy"))
    needed = needed.withColumnsRenamed({"doc_id": "_id", "copy": "_copy"})
    chosen = texts_by_id.join(needed.hint("merge"), same).select("words", "copies", "bands", "groups", "text")
    compared = _with_shingles(chosen).groupBy("group", "x", "y")
    compared = kept(compared.applyInPandas(_compare(similarity), "a binary, b binary, links long"))

    links = compared.groupBy(F.col("a").alias("words")).agg(F.sum("links").alias("links"))
    roots = connected_groups(compared.select("a", "b")).withColumnRenamed("node", "words")
    placed = texts.select("words", "place", "copies").join(links, "words", "left").join(roots, "words", "left")
    placed = placed.withColumn("root", F.coalesce("root", "words"))
    least = placed.groupBy("root").agg(F.min("place").alias("first"))
    answers = placed.join(least, "root").select(
        "words", "first", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    own = F.struct("doc_id", "copy")
    return signed.join(answers.hint("merge"), "words", "left").select(
        "doc_id",
        "copy",
        F.coalesce("first", own)["doc_id"].alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("first", own).eqNullSafe(own).alias("first_of_class"),
    )


def keep_first_similar(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` with one row of each class of similar documents, the one with the smallest id.

    All columns stay.  Of rows that repeat both id and text one stays.
    """
    first = join_similar(docs, similarity).where("first_of_class").selectExpr("doc_id _id", "copy _copy").distinct()
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("copy") == F.col("_copy"))
    found = keyed(docs).join(first.hint("merge"), same, "left_semi")
    return found.dropDuplicates(["doc_id", "copy"]).select("row.*")


def _with_shingles(chosen: DataFrame) -> DataFrame:
    """A row for each group, or pair of its parts, in which a text is compared."""

    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, "text", SLICE_CHARS):
            _, hashes, owner = shingles(texts)
            cuts = np.searchsorted(owner, np.arange(len(texts) + 1))
            found = [np.unique(hashes[a:b]).tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
            rest = batch.drop_columns(["text"])
            yield rest.append_column("shingles", pa.array(found, pa.binary()))

    kind = "words binary, copies long, bands array<long>, groups array<struct<band:int,value:long,parts:int>>"
    rows = chosen.mapInArrow(sets, kind + ", shingles binary").select("*", F.explode("groups").alias("g")).drop("groups")
    part = F.pmod(F.xxhash64("words"), F.col("g.parts")).cast("int")
    rows = rows.select("*", F.col("g.band").alias("band"), part.alias("part"), F.xxhash64("g.band", "g.value").alias("group"))
    rows = rows.select("*", F.explode(F.sequence(F.lit(0), F.col("g.parts") - 1)).alias("other")).drop("g")
    return rows.select("*", F.least("part", "other").alias("x"), F.greatest("part", "other").alias("y")).drop("other")
