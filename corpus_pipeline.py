"""From raw documents to training sequences, in five stages.

Each stage takes what the one before it kept.  All but the last return the columns of
``documents``; the last returns packed sequences.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ratewatch.llm.calibration import one_label
from ratewatch.llm.decontamination import drop_leaks
from ratewatch.llm.jobs import held_out, read_table
from ratewatch.llm.line_dedup import dedup_lines
from ratewatch.llm.ngram_join import keep_first_similar
from ratewatch.llm.packing import pack_documents
from ratewatch.llm.tokens import vocabulary_file
from ratewatch.llm.toxicity import drop_toxic, fit_toxicity
from ratewatch.sources.store import shared_root


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops toxic documents, as learned from ``labels``."""
    labels = one_label(read_table(spark, folder, "labels"), "toxic", ~held_out(5, 0))
    return drop_toxic(docs, fit_toxicity(docs, labels))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deletes runs of lines that an earlier document holds, and documents of nothing else."""
    return dedup_lines(docs, drop_emptied=True)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return keep_first_similar(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold an item of ``benchmark``."""
    return drop_leaks(docs, read_table(spark, folder, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs what is left into sequences."""
    return pack_documents(docs, vocabulary_file())


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_repeated_lines),
    ("near copies", without_near_copies),
    ("decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to ``documents``; each stage's result is kept in the shared folder."""
    target = f"{shared_root(spark)}/corpus-{uuid.uuid4().hex[:12]}"
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        kept = stage(spark, docs, folder)
        kept.write.parquet(f"{target}/{number}")
        docs = spark.read.schema(kept.schema).parquet(f"{target}/{number}")
    return docs
