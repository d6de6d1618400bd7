"""Toxicity by models of toxic and of ordinary text, at two levels.

Both levels are interpolated Kneser-Ney models whose counts belong to a class, while what they fall back
on is shared and comes from every document, labelled or not.  Characters are judged by the three
before them, which also catches disguised spellings; for this, text is reduced to 32 symbols.  Words
are judged whole and in any script, by a table that grows with the corpus (``class_words``).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewatch.llm.calibration import fit_logistic, label_sample
from ratewatch.llm.class_words import SLICE_CHARS, ClassWords, fit_class_words, word_hashes
from ratewatch.llm.rows import stored
from ratewatch.llm.tokens import text_slices

SYMBOLS, ORDER = 32, 4
ENTRIES = SYMBOLS**ORDER
#: 0: anything but a letter; 1 to 26: a to z; 27 to 31: other letters, by their last UTF-8 byte.
_SYMBOL = bytes(27 + i % 5 if i >= 128 else i - 96 if chr(i).islower() else 0 for i in range(256))
_FIRST_BYTES = bytes(range(0xC0, 256))
_BLANK = b"\0" * (ORDER - 1)
#: Ratios above this are strong evidence.
STRONG = 2.0


@dataclass(frozen=True)
class ToxicityModel:
    """Log-likelihood ratios of each group of four symbols and of words, and the calibration."""

    ratios: np.ndarray
    words: ClassWords
    calibration: np.ndarray


def _grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Number of every four symbols in a row, and how many each text has (three at least)."""
    data = [(t or "").lower().encode().translate(_SYMBOL, _FIRST_BYTES) + _BLANK for t in texts]
    symbols = np.frombuffer(_BLANK + b"".join(data), np.uint8).astype(np.int32)
    grams = symbols[ORDER - 1 :].copy()
    for back in range(1, ORDER):
        grams |= symbols[ORDER - 1 - back : len(symbols) - back] << (5 * back)
    return grams, np.array([len(x) for x in data])


def count_grams(labelled: DataFrame) -> DataFrame:
    """``gram, ordinary, toxic, unlabelled``: occurrences in all texts, by the ``label`` of their document."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((3, ENTRIES), dtype=np.int64)
        for batch, texts in text_slices(batches, "text", SLICE_CHARS):
            grams, sizes = _grams(texts)
            label = np.repeat(batch.column("label").fill_null(2).to_numpy(), sizes)
            for k in range(3):
                counts[k] += np.bincount(grams[label == k], minlength=ENTRIES)
        seen = np.flatnonzero(counts.any(axis=0))
        columns = [pa.array(seen), *(pa.array(c[seen]) for c in counts)]
        yield pa.RecordBatch.from_arrays(columns, names=["gram", "ordinary", "toxic", "unlabelled"])

    counted = labelled.select("text", "label").mapInArrow(count, "gram long, ordinary long, toxic long, unlabelled long")
    return counted.groupBy("gram").agg(*(F.sum(c).alias(c) for c in ("ordinary", "toxic", "unlabelled")))


def _smoothed(counts: np.ndarray, shorter: np.ndarray, discount: float) -> np.ndarray:
    """Interpolated Kneser-Ney: ``shorter`` gets what is discounted from the counts of a context."""
    total, kinds = counts.sum(-1, keepdims=True), (counts > 0).sum(-1, keepdims=True)
    known = (np.maximum(counts - discount, 0) + discount * kinds * shorter) / np.maximum(total, 1)
    return np.where(total > 0, known, shorter)


def likelihood_ratios(ordinary: np.ndarray, toxic: np.ndarray, seen: np.ndarray, discount: float = 0.75) -> np.ndarray:
    """log p(symbol | three before it) under the toxic model minus that under the ordinary one."""
    cube = (SYMBOLS,) * ORDER
    # Continuation counts: before how many different symbols does a shorter group stand?
    three = seen.reshape(cube).sum(0)
    two = (three > 0).sum(0)
    one = (two > 0).sum(0) + 0.5
    shared = _smoothed(three, _smoothed(two, one / one.sum(), discount), discount)
    ordinary, toxic = (_smoothed(c.reshape(cube), shared, discount).ravel() for c in (ordinary, toxic))
    return (np.log(toxic) - np.log(ordinary)).astype(np.float32)


def _evidence(ratio: np.ndarray, text: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Per text: the sum of the ratios, and of their strong parts."""
    return tuple(np.bincount(text, weights=r, minlength=texts) for r in (ratio, np.maximum(ratio - STRONG, 0)))


def _measure(docs: DataFrame, ratios: np.ndarray, words: ClassWords) -> DataFrame:
    """``doc_id, copy, features`` of every row of ``docs``; ``copy`` is a hash that tells texts of one id apart.

    Frequent words are looked up at once.  Rare ones are joined with their table, each beside the key of its row.
    """
    shared = docs.sparkSession.sparkContext.broadcast((ratios, words.words, words.ratios))  # at most 4 MB and 1 / share words

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams_, known, values = shared.value
        for batch, texts in text_slices(batches, "text", SLICE_CHARS // 2):  # holds characters and words at once
            grams, sizes = _grams(texts)
            total, strong = _evidence(grams_[grams], np.repeat(np.arange(len(texts)), sizes), len(texts))
            hashes, text = word_hashes(texts)
            at = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
            found = known[at] == hashes if len(known) else np.zeros(len(hashes), bool)
            word_total, word_strong = _evidence(values[at[found]], text[found], len(texts))
            sums = np.column_stack([sizes, total, strong, np.bincount(text, minlength=len(texts)), word_total, word_strong])
            ends = np.concatenate(([0], np.cumsum(np.bincount(text[~found], minlength=len(texts)))))
            rare = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(hashes[~found]))
            columns = [batch.column("doc_id"), batch.column("copy"), pa.array(list(sums), pa.list_(pa.float64())), rare]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "copy", "sums", "rare"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("copy"), "text")
    summed = rows.mapInArrow(measure, "doc_id long, copy int, sums array<double>, rare array<long>")
    # The first place of a row carries its sums and meets no word; its own hash spreads such places over all tasks.
    places = summed.select("doc_id", "copy", "sums", F.posexplode(F.concat(F.array(F.xxhash64("doc_id", "copy")), "rare")).alias("place", "word"))
    places = places.withColumn("sums", F.when(F.col("place") == 0, F.col("sums"))).withColumn("place", F.col("place") > 0)
    met = places.join(words.rare.withColumnRenamed("word", "rare"), F.col("place") & (F.col("word") == F.col("rare")), "left")
    told = met.where("not place or ratio is not null").groupBy("doc_id", "copy").agg(
        F.first("sums", ignorenulls=True).alias("sums"),
        F.count("sums").cast("int").alias("rows"),
        F.coalesce(F.sum("ratio"), F.lit(0.0)).alias("total"),
        F.coalesce(F.sum(F.greatest(F.col("ratio") - STRONG, F.lit(0.0))), F.lit(0.0)).alias("strong"),
    )
    size, total, strong, word_size, word_total, word_strong = (F.col("sums")[i] for i in range(6))
    word_total, word_strong = word_total + F.col("total") / F.col("rows"), word_strong + F.col("strong") / F.col("rows")
    word_size = F.greatest(word_size, F.lit(1.0))
    features = F.array(
        20 * total / size, F.log1p(100 * strong / size), F.log1p(strong), F.log(size),
        word_total / word_size, F.log1p(100 * word_strong / word_size), F.log1p(word_strong),
    )
    # Rows with the same id and text were summed together; each gets its own row again.
    return told.select("doc_id", "copy", features.alias("features"), F.explode(F.sequence(F.lit(1), "rows"))).drop("col")


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, labelled_rows: int = 200_000, calibration_rows: int = 10_000
) -> ToxicityModel:
    """Counts all of ``docs``, and takes the labels of at most ``labelled_rows`` documents of each class.

    ``labels`` has one row per ``doc_id`` with ``label`` (1: toxic).  One labelled document in four is
    kept from the class counts, and at most ``calibration_rows`` of these in each class set the calibration.
    If a class has none, every score is the (smoothed) share of toxic documents.
    """
    sizes = {r.label: r["count"] for r in labels.groupBy("label").count().collect()}
    sample = stored(label_sample(labels, labelled_rows))  # 2 * labelled_rows short rows at most
    kept = F.pmod(F.hash("doc_id"), F.lit(4)) == 0
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    labelled = texts.join(F.broadcast(sample.where(~kept)), "doc_id", "left")

    table = count_grams(labelled).toPandas()  # at most 32**4 rows
    counts = np.zeros((3, ENTRIES))
    counts[:, table.gram] = table[["ordinary", "toxic", "unlabelled"]].to_numpy().T
    ratios = likelihood_ratios(counts[0], counts[1], counts.any(axis=0))
    words = fit_class_words(labelled)

    judges = F.broadcast(label_sample(sample.where(kept), calibration_rows))
    known = _measure(texts.join(judges, "doc_id", "left_semi"), ratios, words).join(judges, "doc_id").toPandas()
    if known.label.nunique() < 2:
        share = (sizes.get(1, 0) + 1) / (sum(sizes.values()) + 2)
        return ToxicityModel(ratios, words, np.array([0.0] * 7 + [np.log(share / (1 - share))]))
    weights = known.label.map({k: sizes[k] / (known.label == k).sum() for k in (0, 1)}).to_numpy()
    features = np.stack(known.features.to_numpy())
    return ToxicityModel(ratios, words, fit_logistic(features, known.label.to_numpy(), weights * len(known) / weights.sum()))


def _scored(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    *slopes, constant = model.calibration.tolist()
    sum_ = F.lit(constant)
    for i, slope in enumerate(slopes):
        sum_ = sum_ + F.col("features")[i] * slope
    return _measure(docs, model.ratios, model.words).select("doc_id", "copy", (1 / (1 + F.exp(-sum_))).alias("score"))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is more toxic) of every row of ``docs``.

    Whole texts are scored.  A null text counts as empty and gets the score of no text.
    """
    return _scored(docs, model).select("doc_id", "score")


def drop_toxic(docs: DataFrame, model: ToxicityModel, least: float = 0.5) -> DataFrame:
    """``docs`` without the rows that score ``least`` or more; all columns and other rows stay.

    Null and empty texts are judged as texts without words; rows without an id are judged like others.
    """
    toxic = _scored(docs, model).where(F.col("score") >= least).select("doc_id", "copy").distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("_id"), F.hash("text").alias("_copy"))
    same = F.col("_id").eqNullSafe(F.col("doc_id")) & (F.col("_copy") == F.col("copy"))
    return rows.join(toxic, same, "left_anti").select("row.*")
