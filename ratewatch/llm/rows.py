"""Rows as operators hold them between their steps."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewatch.sources.store import shared_root


def keyed(docs: DataFrame) -> DataFrame:
    """Whole rows beside the keys that operators join on, so that no column of the input can clash.

    Returns ``row`` (all columns of ``docs``), ``doc_id``, and ``copy``, a hash of the text that tells rows of one id apart.
    """
    return docs.select(
        F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("copy")
    )


def stored(rows: DataFrame, large: bool = False) -> DataFrame:
    """``rows`` written to the shared checkpoint folder as a compressed table, so that nothing before is computed again.

    With ``large``, for rows of megabytes, each row is written out at once, so that tasks hold few of them at a time.
    """
    folder = f"{shared_root(rows.sparkSession)}/rows-{uuid.uuid4().hex[:12]}"
    one_by_one = {"parquet.block.row.count.limit": 1, "parquet.page.size.row.check.min": 1} if large else {}
    rows.write.options(compression="zstd", **one_by_one).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
