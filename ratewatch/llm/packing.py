"""Packing documents into training sequences without padding or mixed documents.

Each document's ids are cut by the binary form of their count: 5,000 ids become pieces of
2048, 2048, 512, 256, 128 and 8.  A piece is a sequence of its own, and sequences of equal
length share a range of sequence ids (a bucket), from which batches of one length are drawn.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ratewatch.llm.tokens import ID_TYPE, text_encoder, text_slices

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
#: Sequence id: the bucket's power of two, then the task's partition, then a count within it.
_BUCKET_BIT, _PARTITION_BIT = 58, 34


def binary_lengths(count: int, longest: int) -> list[int]:
    """Lengths that sum to ``count``: as many of ``longest`` as fit, then falling powers of two."""
    rest = count % longest
    return [longest] * (count // longest) + [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]


def pack_documents(docs: DataFrame, vocabulary: str, longest: int = 2048, end_id: int = 1) -> DataFrame:
    """One row per piece: where it lies in its document, its sequence, and its ids.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  ``longest`` is a power of
    two.  ``ids`` holds little-endian unsigned 32-bit integers.  A null or empty text still has
    its end id, so every row of ``docs`` gives at least one piece; repeated rows are packed as
    often as they occur.  No shuffle is needed.
    """
    if longest & (longest - 1) or longest < 1:
        raise ValueError("longest must be a power of two")

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, size = text_encoder(vocabulary), ID_TYPE.itemsize
        end = end_id.to_bytes(size, "little")
        made, partition = 0, TaskContext.get().partitionId() << _PARTITION_BIT
        for batch, texts in text_slices(batches, "text"):
            rows: list[tuple] = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(texts)):
                ids += end
                total, start = len(ids) // size, 0
                for length in binary_lengths(total, longest):
                    bucket = (length.bit_length() - 1) << _BUCKET_BIT
                    piece = ids[start * size : (start + length) * size]
                    rows.append((doc_id, start, length, total, bucket | partition | made, 0, piece))
                    start, made = start + length, made + 1
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 6 + [pa.binary()])]
            yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in PIECE_SCHEMA.split(", ")])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(pack, PIECE_SCHEMA)
