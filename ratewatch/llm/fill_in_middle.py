"""Rearranging texts so that a model learns to fill in their middle.

A text is cut into lines, and its lines into a prefix, a middle and a suffix.  Markers tell the parts,
and the middle comes last.  All work is done on whole Arrow columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewatch.llm.tokens import text_slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"
COLUMNS = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


def _draws(seed: int) -> list[Column]:
    """Four numbers from 0 to 2**32 - 1 that depend on ``seed`` and the document's id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def _text(value: str) -> pa.Scalar:
    return pa.scalar(value, pa.large_string())


def _joined(*parts: pa.Array | str) -> pa.Array:
    return pc.binary_join_element_wise(*(_text(p) if isinstance(p, str) else p for p in parts), _text(""))


def _parts(texts: pa.Array, first: np.ndarray, second: np.ndarray) -> tuple[pa.Array, list[pa.Array]]:
    """The number of lines of each text, and its prefix, middle and suffix.

    ``first`` and ``second`` are drawn numbers; modulo the number of places to cut they give the two cuts.
    """
    lines = pc.split_pattern(texts, "\n")
    text, values = pc.list_parent_indices(lines).to_numpy(), pc.list_flatten(lines)
    size = pc.list_value_length(lines).to_numpy()
    starts = np.cumsum(size) - size
    ordinal = np.arange(len(values)) - starts[text]
    # Every line but the last has its line break back; a last line that is empty is none.
    last = ordinal == size[text] - 1
    values = _joined(values, pc.if_else(pa.array(last), _text(""), _text("\n")))
    n = size - np.add.reduceat(last & (pc.binary_length(values).to_numpy() == 0), starts)
    cuts = np.sort(np.stack([first % (n + 1), second % (n + 1)]), axis=0)
    role = (ordinal >= cuts[0][text]).astype(int) + (ordinal >= cuts[1][text])
    parts = []
    for k in range(3):
        chosen = role == k
        offsets = np.concatenate(([0], np.cumsum(np.bincount(text[chosen], minlength=len(texts)))))
        rebuilt = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values.filter(pa.array(chosen)))
        parts.append(pc.binary_join(rebuilt, _text("")))
    return pa.array(n), parts


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, spm_percent: int = 50) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for every row of ``docs``.

    ``n`` is the number of lines.  ``percent`` of the texts are rearranged, and of these ``spm_percent``
    have the suffix first; which, and where they are cut, depends on ``seed`` and the document's id.
    Empty texts and those that hold a marker stay ``plain``, with null lengths.  A null text counts as
    empty, and a null id as one without digits.
    """

    def arrange(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _ in text_slices(batches, "text", 32_000_000):
            texts = batch.column("text").cast(pa.large_string())
            draws = [batch.column(f"draw{i}").to_numpy() for i in range(4)]
            n, (prefix, middle, suffix) = _parts(texts, draws[0], draws[1])
            marked = pc.or_(pc.or_(pc.match_substring(texts, PREFIX), pc.match_substring(texts, SUFFIX)), pc.match_substring(texts, MIDDLE))
            plain = pc.or_(pc.or_(marked, pc.equal(pc.binary_length(texts), 0)), pa.array(draws[2] % 100 >= percent))
            form = pc.if_else(plain, PLAIN, pc.if_else(pa.array(draws[3] % 100 < spm_percent), SPM, PSM))
            output = pc.if_else(
                pc.equal(form, SPM),
                _joined(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle),
                _joined(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle),
            )
            none = pa.scalar(None, pa.int64())
            lengths = [pc.if_else(plain, none, pc.utf8_length(p).cast(pa.int64())) for p in (prefix, middle)]
            columns = [batch.column("doc_id"), n, form, *lengths, pc.if_else(plain, texts, output).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in COLUMNS.split(", ")])

    drawn = [draw.alias(f"draw{i}") for i, draw in enumerate(_draws(seed))]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), *drawn)
    return rows.mapInArrow(arrange, COLUMNS)


def restored(output: Column, form: Column) -> Column:
    """The original text, from what ``fill_in_middle`` made of it and the form."""
    middle = F.instr(output, MIDDLE)

    def two(first: str, second: str) -> tuple[Column, Column]:
        at = F.instr(output, second)
        return F.substring(output, F.lit(len(first) + 1), at - len(first) - 1), F.substring(output, at + len(second), middle - at - len(second))

    end = F.substring(output, middle + len(MIDDLE), F.length(output))
    (prefix, suffix), (suffix_first, prefix_second) = two(PREFIX, SUFFIX), two(SUFFIX, PREFIX)
    return (
        F.when(form == PSM, F.concat(prefix, end, suffix))
        .when(form == SPM, F.concat(prefix_second, end, suffix_first))
        .otherwise(output)
    )
