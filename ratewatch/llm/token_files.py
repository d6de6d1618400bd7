"""Tokenised corpora as flat files: ids, and where each document's ids begin.

Three files per part, in ascending order of document id over all parts:

* ``part-N.ids``: ids of all its documents in a row, as the smallest unsigned integers that hold
  the vocabulary (16 bits for up to 65,536 ids);
* ``part-N.offsets``: unsigned 64-bit positions in the part, one per document and the end;
* ``part-N.docs``: signed 64-bit document ids.

All are little-endian and can be memory-mapped.  A part's place in the whole corpus is the sum
of the parts before it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewatch.llm.tokens import ID_TYPE, text_encoder, text_slices

PART_SCHEMA = "part string, id_type string, tokens long"
TOKEN_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
#: Written for a null document id, which sorts first.
NULL_ID = -(2**63)


def write_token_files(docs: DataFrame, vocabulary: str, folder: str, end_id: int = 1) -> list[tuple[str, str, int]]:
    """Writes every text of ``docs`` under ``folder`` and returns each part, its type of id and its first position.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  ``folder`` is a URI that
    all executors reach.  A null or empty text has only its end id; repeated rows are written as
    often as they occur; an empty table gives no part.  A task writes under names of its own
    attempt, so a lost or doubled task leaves no half-written part in the returned list.
    """

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        encoder = text_encoder(vocabulary)
        name = f"part-{TaskContext.get().partitionId():07d}-{uuid.uuid4().hex[:8]}"
        position, out = 0, None
        for batch, texts in text_slices(batches, "text"):
            if out is None:
                store.create_dir(root, recursive=True)
                out = [store.open_output_stream(f"{root}/{name}.{kind}") for kind in ("ids", "offsets", "docs")]
                out[1].write(np.zeros(1, "<u8").tobytes())
            end = end_id.to_bytes(ID_TYPE.itemsize, "little")
            ids = [x + end for x in encoder.encode(texts)]
            ends = position + np.cumsum([len(x) // ID_TYPE.itemsize for x in ids], dtype="<u8")
            out[0].write(np.frombuffer(b"".join(ids), ID_TYPE).astype(encoder.narrow).tobytes())
            out[1].write(ends.astype("<u8").tobytes())
            out[2].write(batch.column("doc_id").fill_null(NULL_ID).to_numpy().astype("<i8").tobytes())
            position = int(ends[-1])
        if out:
            for stream in out:
                stream.close()
            yield pa.RecordBatch.from_pylist([{"part": name, "id_type": encoder.narrow.str, "tokens": position}])

    # The text's hash parts the rows of one id that is very frequent.
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    parts = (
        docs.selectExpr("cast(doc_id as long) doc_id", "text")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(write, PART_SCHEMA)
        .collect()  # one short row per part
    )
    parts.sort(key=lambda p: p.part)
    bases = accumulate((p.tokens for p in parts), initial=0)
    return [(p.part, p.id_type, base) for p, base in zip(parts, bases)]


def read_token_files(spark: SparkSession, folder: str, parts: list[tuple[str, str, int]]) -> DataFrame:
    """Reads the parts back: each document's place in the corpus and its ids."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for part in batch.to_pylist():
                ids, offsets, docs = (_mapped(store, f"{root}/{part['part']}.{kind}") for kind in ("ids", "offsets", "docs"))
                ids = np.frombuffer(ids, part["id_type"])
                offsets, docs = np.frombuffer(offsets, "<u8").astype("i8"), np.frombuffer(docs, "<i8")
                for at in range(0, len(docs), 1000):
                    ends = offsets[at : at + 1001]
                    some = docs[at : at + 1000]
                    data, cut = ids[ends[0] : ends[-1]].astype(ID_TYPE).tobytes(), (ends - ends[0]) * ID_TYPE.itemsize
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(some, mask=some == NULL_ID),
                            pa.array(ends[:-1] + part["base"]),
                            pa.array(np.diff(ends)),
                            pa.array([data[a:b] for a, b in zip(cut[:-1].tolist(), cut[1:].tolist())], pa.binary()),
                        ],
                        names=["doc_id", "start", "n_tokens", "ids"],
                    )

    table = spark.createDataFrame(parts, "part string, id_type string, base long")
    return table.repartition(max(1, len(parts))).mapInArrow(read, TOKEN_SCHEMA)


def _mapped(store: fs.FileSystem, path: str) -> pa.Buffer:
    """The file's bytes: memory-mapped where the store is a mounted folder."""
    if isinstance(store, fs.LocalFileSystem):
        with pa.memory_map(path) as source:
            return source.read_buffer()
    with store.open_input_file(path) as source:
        return source.read_buffer()
