"""Encoding texts with a public subword vocabulary inside Spark tasks.

The vocabulary splits text at white space before it merges subwords, so a text's ids are the
ids of its words in a row.  Arrow finds the distinct words of many texts at once and puts their ids
together; a Python worker encodes each distinct part of a word once, then looks it up.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

VOCABULARY = "word_bpe_49k.json"
ID_TYPE = np.dtype("<u4")

# Latin letters, then punctuation without an apostrophe: the tokenizer cuts exactly between them.
_PLAIN_WORD = r"^(?P<head>[A-Za-zÀ-ÖØ-öø-įı-ɏ]+)(?P<tail>[!-&(-/:-@\[-`{-~]*)$"
_NO_GAP = pa.scalar(b"", pa.large_binary())


def vocabulary_file(folder: str | None = None) -> str:
    """The vocabulary in ``folder``, by default the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


class TextEncoder:
    """Turns texts into little-endian unsigned 32-bit ids.

    ``max_words`` bounds the parts of words remembered; beyond it they are forgotten and encoded anew.
    ``narrow`` is the smallest unsigned type that holds every id of the vocabulary.
    """

    def __init__(self, vocabulary: str, max_words: int = 600_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(vocabulary)
        tokens = self.tokenizer.get_vocab()
        self.narrow = np.min_scalar_type(max(tokens.values())).newbyteorder("<")
        self.ends_word = np.zeros(max(tokens.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in tokens.items() if token.endswith("</w>")]] = True
        self.max_words = max_words
        self.parts: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text; a null text has none."""
        if len(self.parts) > self.max_words:
            self.parts.clear()
        # A special token's text may run across the cuts made here, so such texts are encoded whole.
        whole = [t is not None and "<|" in t for t in texts]
        cut = pa.array(["" if t is None or w else t for t, w in zip(texts, whole)], pa.large_string())
        words = pc.ascii_split_whitespace(cut)
        each = words.flatten().dictionary_encode()
        ids = self._word_ids(each.dictionary).take(each.indices)
        joined = pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), _NO_GAP).to_pylist()
        return [
            _packed(self.tokenizer.encode(t, add_special_tokens=False).ids) if w else found
            for t, w, found in zip(texts, whole, joined)
        ]

    def _word_ids(self, words: pa.Array) -> pa.Array:
        plain = pc.extract_regex(words, _PLAIN_WORD)
        heads = pc.fill_null(pc.utf8_lower(pc.struct_field(plain, "head")), "")
        tails = pc.coalesce(pc.struct_field(plain, "tail"), words)
        return pc.binary_join_element_wise(self._part_ids(heads, letters=True), self._part_ids(tails), _NO_GAP)

    def _part_ids(self, parts: pa.Array, letters: bool = False) -> pa.Array:
        each = parts.dictionary_encode()
        texts = each.dictionary.to_pylist()
        rest = [t for t in texts if t not in self.parts]
        if letters:
            self._learn_heads([t for t in rest if t])
            rest = [t for t in rest if t not in self.parts]
        for text, found in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            self.parts[text] = _packed(found.ids)
        return pa.array(list(map(self.parts.__getitem__, texts)), pa.large_binary()).take(each.indices)

    def _learn_heads(self, heads: list[str]) -> None:
        """Encodes words of letters together: each ends at its one word-final token."""
        for at in range(0, len(heads), 2000):
            some = heads[at : at + 2000]
            found = self.tokenizer.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0]
            ids = np.array(found.ids, dtype=ID_TYPE)
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) == len(some):
                data, start = ids.tobytes(), 0
                for word, end in zip(some, (ends * ID_TYPE.itemsize).tolist()):
                    self.parts[word] = data[start:end]
                    start = end


@lru_cache(maxsize=1)
def text_encoder(vocabulary: str) -> TextEncoder:
    """The encoder of this Python worker, which later tasks find with the words it knows."""
    return TextEncoder(vocabulary)


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, dtype=ID_TYPE).tobytes()


def text_slices(batches: Iterable[pa.RecordBatch], text: str, max_chars: int = 4_000_000) -> Iterator[tuple]:
    """Cuts Arrow batches so that a slice holds few texts at a time, however long they are.

    Yields each slice and its texts.  One text longer than ``max_chars`` is a slice of its own.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.utf8_length(batch.column(text)), 0).to_pylist()
        start, held = 0, 0
        for i, size in enumerate(sizes):
            if i > start and held + size > max_chars:
                yield _with_texts(batch.slice(start, i - start), text)
                start, held = i, 0
            held += size
        if sizes[start:]:
            yield _with_texts(batch.slice(start), text)


def _with_texts(part: pa.RecordBatch, text: str) -> tuple[pa.RecordBatch, list[str | None]]:
    return part, part.column(text).to_pylist()
