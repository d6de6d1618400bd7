"""Exact search for the vectors with the largest inner products.

Components are quantised to integers.  A search takes those of a block of vectors in segments of
falling impact (absolute value), and adds the scores of one segment after the other.  What
the segments to come can still add is bounded by the norms of what is left of both vectors; once
few members can reach the best ``k``, those are scored exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS, QUERY_ROWS = 4096, 1024
#: Shares of all components, by falling impact, after which a segment ends.
SEGMENTS = (0.5, 0.8, 1.0)


def quantised(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """``vec_id`` and ``parts``, the floor of ``scale`` times each component.

    Vectors that are null or empty, or hold a null or non-finite component, are left out.
    """
    parts = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)) & (F.size("embedding") > 0))
    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), parts.alias("parts"))


def _blocks(rows: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
    """Rows of about ``size`` vectors each (ids, and components as 64-bit integers), and their number."""
    count = max(1, math.ceil(rows.count() / size))

    def block(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        data = pa.concat_arrays([c.flatten() for c in table.column("parts").chunks])
        ids = table.column("vec_id").to_numpy()
        return pa.table({name: [table.column("number")[0].as_py()], f"{name}_ids": [ids.tobytes()], f"{name}_parts": [data.to_numpy().tobytes()]})

    numbered = rows.withColumn("number", F.pmod(F.xxhash64("vec_id"), F.lit(count)))
    kind = f"{name} long, {name}_ids binary, {name}_parts binary"
    return numbered.groupBy("number").applyInArrow(block, kind), count


def search_block(queries: np.ndarray, vectors: np.ndarray, same: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Query, member and score of each query's best ``k`` members, the earlier member first in a tie.

    ``same`` marks pairs that don't count.
    """
    impact = np.abs(vectors)
    exact = np.float32 if impact.max() * np.abs(queries).max() * vectors.shape[1] < 2**23 else np.float64
    q, scores = queries.astype(exact), np.zeros((len(queries), len(vectors)), dtype=exact)
    q_norm = np.sqrt((queries.astype(float) ** 2).sum(1))
    k, above = min(k, len(vectors)), np.inf
    for share in SEGMENTS:
        level = np.quantile(impact, 1 - share) if share < 1 else -1
        scores += q @ np.where((impact > level) & (impact <= above), vectors, 0).astype(exact).T
        above = level
        rest = np.sqrt((np.where(impact <= level, vectors, 0).astype(float) ** 2).sum(1))
        slack = (q_norm[:, None] * rest).astype(exact) + (1 if share < 1 else 0)
        lowest = np.where(same, -np.inf, scores - slack)
        least = np.partition(lowest, len(vectors) - k, axis=1)[:, len(vectors) - k]
        possible = (scores + slack >= least[:, None]) & ~same
        if possible.sum() <= 4 * k * len(queries):
            break
    query, member = np.nonzero(possible)
    score = np.einsum("ij,ij->i", queries[query], vectors[member])
    order = np.lexsort((member, -score, query))
    query, member, score = query[order], member[order], score[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    best = place < k
    return query[best], member[best], score[best]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: int = 64) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``k`` vectors of highest integer inner product.

    Both tables have ``vec_id`` and ``embedding`` of one dimension.  A query never finds vectors of its
    own id.  Ties go to the smaller id, and queries with fewer vectors than ``k`` get them all.
    Every block of vectors meets every block of queries, and only its best ``k`` go on.
    """
    members, count = _blocks(quantised(vectors, scale), BLOCK_ROWS, "member")
    asked, _ = _blocks(quantised(queries, scale), QUERY_ROWS, "query")
    # Queries are the smaller side: each of their blocks is sent to each block of vectors.
    asked = asked.select("*", F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias("member"))
    met = members.join(asked, "member").select("member_ids", "member_parts", "query_ids", "query_parts")

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in zip(*(c.to_pylist() for c in batch.columns)):
                ids, parts, query_ids, query_parts = (np.frombuffer(x, np.int64) for x in pair)
                parts, query_parts = parts.reshape(len(ids), -1), query_parts.reshape(len(query_ids), -1)
                query, member, score = search_block(query_parts, parts, query_ids[:, None] == ids, k)
                columns = [pa.array(query_ids[query]), pa.array(ids[member]), pa.array(score)]
                yield pa.RecordBatch.from_arrays(columns, names=["query_id", "vec_id", "score"])

    found = met.mapInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    rank = F.row_number().over(best).alias("rank")
    return found.select("query_id", rank, "vec_id", "score").where(F.col("rank") <= k)
