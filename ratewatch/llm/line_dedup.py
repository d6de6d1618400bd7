"""Removing runs of lines that an earlier document already holds.

From every line, forwards and backwards, a window takes lines until it has ``least_words`` words;
most lines are a window of their own.  Windows are matched by a hash of all their lines.  A longer
run is the union of the windows in it; each of its places but the first is deleted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewatch.llm.rows import keyed
from ratewatch.llm.tokens import text_slices

WINDOW_SCHEMA = "run long, doc_id long, copy long, first int, last int"


def line_windows(text: str, least_words: int) -> Iterator[tuple[int, int, int]]:
    """Content hash, first and last line of each window; blank lines don't count."""
    hashes, words, numbers = [], [], []
    for number, line in enumerate(text.split("\n")):
        if found := line.split():
            hashes.append(xxhash.xxh3_64_intdigest(" ".join(found)) - 2**63)
            words.append(len(found))
            numbers.append(number)
    before = np.concatenate(([0], np.cumsum(words)))
    # Forwards from line i: up to the first line where the words suffice.  Backwards: the same.
    ends = np.searchsorted(before, before[:-1] + least_words)
    starts = np.searchsorted(before, before[1:] - least_words, side="right") - 1
    spans = {(i, int(e)) for i, e in enumerate(ends) if e < len(before)}
    spans |= {(int(s), i + 1) for i, s in enumerate(starts) if s >= 0}
    for start, end in spans:
        yield xxhash.xxh3_64_intdigest(np.array(hashes[start:end]).tobytes()) - 2**63, numbers[start], numbers[end - 1]


def dedup_lines(docs: DataFrame, least_words: int = 4, drop_emptied: bool = False) -> DataFrame:
    """``docs`` without the lines of repeated runs of at least ``least_words`` words.

    A run may be a single line.  The least number of words only spares trivial lines.
    The first place in order of ``doc_id`` and line keeps its lines, also when both places lie in
    one document.  Only ``text`` changes, and ``n_chars`` where there is such a column; a document
    may end up without words, and is then dropped if ``drop_emptied``.  Null and empty texts stay as
    they are.  Rows with the same id and text count as one document and are treated alike; rows
    without an id come first.
    """

    def windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in WINDOW_SCHEMA.split(", ")]
        types = [pa.int64()] * 3 + [pa.int32()] * 2
        for batch, texts in text_slices(batches, "text"):
            keys = zip(batch.column("doc_id").to_pylist(), batch.column("copy").to_pylist())
            rows = [
                (run, *key, first, last)
                for key, text in zip(keys, texts)
                for run, first, last in line_windows(text, least_words)
            ]
            columns = zip(*rows) if rows else [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    rows = keyed(docs).withColumn("doc_id", F.coalesce("doc_id", F.lit(-(2**63))))
    found = (
        rows.where("row.text is not null")
        .select("doc_id", "copy", "row.text")
        .mapInArrow(windows, WINDOW_SCHEMA)
    )
    place = F.struct("doc_id", "copy", "first")
    earliest = found.groupBy("run").agg(F.min(place).alias("kept"), F.max(place).alias("latest"))
    repeated = earliest.where("kept != latest").drop("latest")
    # A document has each span once, however many copies of it exist.
    later = (
        found.join(repeated.hint("merge"), "run")
        .where(place > F.col("kept"))
        .groupBy("doc_id", "copy")
        .agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    )
    return _without(rows, later, drop_emptied)


def _without(rows: DataFrame, later: DataFrame, drop_emptied: bool) -> DataFrame:
    later = later.select(F.col("doc_id").alias("_id"), F.col("copy").alias("_copy"), "spans")
    same = (F.col("doc_id") == F.col("_id")) & (F.col("copy") == F.col("_copy"))
    joined = rows.join(later.hint("merge"), same, "left")
    deleted = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["first"], s["last"]))))
    lines = F.split("row.text", "\n", -1)
    numbers = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), deleted)
    rest = F.array_join(F.transform(numbers, lambda i: F.get(lines, i)), "\n")
    changed = F.col("row").withField("text", rest)
    fields = rows.schema["row"].dataType
    if "n_chars" in fields.names:
        changed = changed.withField("n_chars", F.length(rest).cast(fields["n_chars"].dataType))
    result = joined.select("spans", F.when(F.col("spans").isNull(), F.col("row")).otherwise(changed).alias("row"))
    if drop_emptied:
        result = result.where(F.col("spans").isNull() | F.col("row.text").rlike(r"\S"))
    return result.select("row.*")
