"""Text quality by compression with dictionaries of good and of bad text.

A text that looks like good documents compresses better with a dictionary built from them than
with one built from bad documents.  The difference of the two sizes, relative to their sum, is
calibrated against labels together with how far the text compresses at all.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewatch.llm.calibration import fit_logistic, label_sample, probability
from ratewatch.llm.tokens import text_slices


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of bad and good text and the calibration; without dictionaries a constant."""

    dictionaries: tuple[bytes, ...]
    calibration: np.ndarray


def _measured(texts: list[str | None], dictionaries: tuple[bytes, ...]) -> np.ndarray:
    """Per text: the normalised size difference, both compression ratios, and the length."""
    bad, good = (
        zstandard.ZstdCompressor(
            level=3, dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False, write_dict_id=False
        )
        for d in dictionaries
    )
    data = [(t or "").encode() for t in texts]
    sizes = np.array([(len(bad.compress(x)), len(good.compress(x)), len(x) + 1) for x in data], dtype=float)
    with_bad, with_good, plain = sizes.reshape(-1, 3).T
    difference = (with_bad - with_good) / (with_bad + with_good)
    return np.column_stack([20 * difference, np.log(with_bad / plain), np.log(with_good / plain), np.log(plain) / 10])


def _dictionary(texts: list[str | None], size: int) -> bytes:
    """A trained dictionary; of texts too few to train on, the texts themselves."""
    pieces = [x[i : i + 4000] for x in ((t or "").encode() for t in texts) for i in range(0, len(x), 4000)]
    try:
        return zstandard.train_dictionary(size, pieces).as_bytes()
    except zstandard.ZstdError:
        return b"".join(pieces)[:size] or b" " * 8


def fit_quality(
    docs: DataFrame, labels: DataFrame, rows_per_class: int = 3000, dictionary_bytes: int = 112_640
) -> QualityModel:
    """Learns from at most ``rows_per_class`` documents of each label (1: good, 0: bad).

    ``labels`` has one row per ``doc_id`` with ``label``.  Two thirds of the sample build the
    dictionaries, the rest calibrates the score at the classes' true shares.  If a class has too
    few documents, every score is the (smoothed) share of good ones.
    """
    counts = {r.label: r["count"] for r in labels.groupBy("label").count().collect()}
    sample = F.broadcast(label_sample(labels, rows_per_class))  # 2 * rows_per_class short rows at most
    rows = docs.selectExpr("cast(doc_id as long) doc_id", "text").join(sample, "doc_id").collect()
    rows.sort(key=lambda r: (r.doc_id, r.text or ""))
    fit = {k: [r.text for i, r in enumerate(x for x in rows if x.label == k) if i % 3] for k in (0, 1)}
    rest = {k: [r.text for i, r in enumerate(x for x in rows if x.label == k) if not i % 3] for k in (0, 1)}
    if min(map(len, (*fit.values(), *rest.values()))) == 0:
        share = (counts.get(1, 0) + 1) / (sum(counts.values()) + 2)
        return QualityModel((), np.array([np.log(share / (1 - share))]))
    dictionaries = tuple(_dictionary(fit[k], dictionary_bytes) for k in (0, 1))
    known = np.repeat([0, 1], [len(rest[0]), len(rest[1])])
    weights = np.array([counts[k] / len(rest[k]) for k in (0, 1)])[known]
    features = _measured(rest[0] + rest[1], dictionaries)
    return QualityModel(dictionaries, fit_logistic(features, known, weights * len(known) / weights.sum()))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every row of ``docs``.

    Whole texts are compressed.  A null text counts as empty and gets the score of no text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # two dictionaries of fixed size

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = shared.value
        for batch, texts in text_slices(batches, "text"):
            features = _measured(texts, found.dictionaries) if found.dictionaries else np.zeros((len(texts), 0))
            scores = probability(features, found.calibration)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(score, "doc_id long, score double")
