"""How much more likely each word is in toxic than in ordinary text.

Two interpolated Kneser-Ney models of words share one distribution to fall back on: in how many
documents of the corpus, labelled or not, a word stands.  Words are compared whole and in any
script.  The table of words grows with the corpus and stays in Spark; only words so frequent
that there can be but ``1 / share`` of them are handed to every task.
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


#: Characters whose words are hashed at once; hashing takes about 60 bytes for each.
SLICE_CHARS = 1_000_000


@dataclass(frozen=True)
class ClassWords:
    """Log-likelihood ratios: ``ratios`` belong to the frequent ``words`` (sorted hashes), ``rare`` has the others.

    Words that no labelled document holds have the ratio 0.
    """

    words: np.ndarray
    ratios: np.ndarray
    rare: DataFrame


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every lower-cased word, and the index of its text."""
    words = Words([(t or "").lower().encode() for t in texts])
    _, hashes = words.windows(1)
    return hashes.view(np.int64), words.text


def count_class_words(labelled: DataFrame) -> DataFrame:
    """``word, ordinary, toxic, documents``: occurrences by label, and the number of documents with the word.

    ``labelled`` has ``text`` and ``label`` (0, 1 or null).
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, "text", SLICE_CHARS):
            hashes, text = word_hashes(texts)
            known, place = np.unique(hashes, return_inverse=True)
            label = batch.column("label").fill_null(2).to_numpy()[text]
            ordinary, toxic = (np.bincount(place[label == k], minlength=len(known)) for k in (0, 1))
            once = np.unique(place * len(texts) + text) // len(texts)
            columns = known, ordinary, toxic, np.bincount(once, minlength=len(known))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["word", "ordinary", "toxic", "documents"])

    counted = labelled.select("text", "label").mapInArrow(count, "word long, ordinary long, toxic long, documents long")
    return counted.groupBy("word").agg(*(F.sum(c).alias(c) for c in ("ordinary", "toxic", "documents")))


def _ratio(counts: DataFrame, discount: float) -> Column:
    sums = counts.agg(
        *(F.sum(c).alias(c) for c in ("ordinary", "toxic", "documents")),
        *(F.count_if(F.col(c) > 0).alias(f"{c}_kinds") for c in ("ordinary", "toxic")),
    ).first()
    if not sums.ordinary or not sums.toxic:
        return F.lit(0.0)
    shared = F.col("documents") / sums.documents

    def chance(label: str) -> Column:
        return (F.greatest(F.col(label) - discount, F.lit(0.0)) + discount * sums[f"{label}_kinds"] * shared) / sums[label]

    return F.when(F.col("ordinary") + F.col("toxic") > 0, F.log(chance("toxic")) - F.log(chance("ordinary"))).otherwise(0.0)


def fit_class_words(labelled: DataFrame, share: float = 2e-6, discount: float = 0.75) -> ClassWords:
    """Counts all of ``labelled``; words with at least ``share`` of all places in documents are frequent."""
    counts = stored(count_class_words(labelled))
    ratios = counts.select("word", "documents", _ratio(counts, discount).alias("ratio"))
    least = share * (counts.agg(F.sum("documents")).first()[0] or 0)
    frequent = ratios.where(F.col("documents") >= least).select("word", F.col("ratio").cast("float")).toArrow().sort_by("word")
    rare = ratios.where((F.col("documents") < least) & (F.col("ratio") != 0)).select("word", "ratio")
    return ClassWords(frequent.column("word").to_numpy(), frequent.column("ratio").to_numpy(), rare)
