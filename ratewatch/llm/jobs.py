"""Corpus jobs ``(spark, folder) -> DataFrame`` over the tables in a folder.

``documents`` has ``doc_id`` and ``text``; each job names what else it reads.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewatch.llm.calibration import one_label
from ratewatch.llm.class_model import score_texts
from ratewatch.llm.decontamination import find_leaks
from ratewatch.llm.fill_in_middle import fill_in_middle, restored
from ratewatch.llm.lexical_search import search_documents
from ratewatch.llm.line_dedup import dedup_lines
from ratewatch.llm.ngram_join import join_similar
from ratewatch.llm.packing import pack_documents
from ratewatch.llm.quality import fit_quality, score_quality
from ratewatch.llm.secrets import PATTERNS, RANDOM, find_secrets, fit_markov, labelled_samples, listed
from ratewatch.llm.substring_dedup import remove_repeats
from ratewatch.llm.token_files import read_token_files, write_token_files
from ratewatch.llm.tokens import vocabulary_file
from ratewatch.llm.top_k import top_k
from ratewatch.llm.toxicity import fit_toxicity, score_toxicity
from ratewatch.sources.store import shared_root


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut into pieces of binary length, with a checksum of each piece's ids."""
    pieces = pack_documents(read_table(spark, folder, "documents"), vocabulary_file())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as flat id files in the shared folder, and checks them by reading back."""
    target = f"{shared_root(spark)}/token-files-{uuid.uuid4().hex[:12]}"
    parts = write_token_files(read_table(spark, folder, "documents"), vocabulary_file(), target)
    return read_token_files(spark, target, parts).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def held_out(parts: int, kept: int) -> Column:
    """True for the documents, one in ``parts``, whose labels are never learned from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts)) == kept


def _judged(scores: DataFrame, unseen: Column, least: float) -> DataFrame:
    return scores.select(
        "doc_id",
        F.coalesce(unseen, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= least).cast("int").alias("predicted"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is good text, learned from ``labels.quality``."""
    docs, unseen = read_table(spark, folder, "documents"), held_out(4, 2)
    model = fit_quality(docs, one_label(read_table(spark, folder, "labels"), "quality", ~unseen))
    return _judged(score_quality(docs, model), unseen, 0.7)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from ``labels.toxic``."""
    docs, unseen = read_table(spark, folder, "documents"), held_out(5, 0)
    model = fit_toxicity(docs, one_label(read_table(spark, folder, "labels"), "toxic", ~unseen))
    return _judged(score_toxicity(docs, model), unseen, 0.5)


def repeated_lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without runs of lines that an earlier document holds."""
    return dedup_lines(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold an item of ``benchmark``, also with other numbers, names or units."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's class of near copies and its number of similar documents."""
    return join_similar(read_table(spark, folder, "documents")).select("doc_id", "class_id", "n_links")


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts of each document, and a digest of what is left without repeated passages."""
    left = remove_repeats(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors of highest inner product for every 20th vector id."""
    vectors = read_table(spark, folder, "embeddings")
    return top_k(vectors, vectors.where("vec_id % 20 = 0"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds passwords, keys, tokens and other random strings."""
    docs, kinds = read_table(spark, folder, "documents"), [kind for kind, *_ in PATTERNS]
    found = find_secrets(docs, fit_markov(labelled_samples(docs)))
    return found.select(
        "doc_id",
        *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(listed(*kinds), 256).alias("base_sha256"),
        listed(*kinds, RANDOM).alias("spans"),
    )


def middles_moved(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its middle last, as digests of the rearranged and of the restored text."""
    made = fill_in_middle(read_table(spark, folder, "documents"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def documents_for_questions(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match the words of each item of ``benchmark`` best."""
    return search_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document's words are in this order, learned from six of seven documents."""
    scored = score_texts(read_table(spark, folder, "documents"), held_out(7, 2))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
