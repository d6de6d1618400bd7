"""The encoder cuts texts into words and puts their ids together; the tokenizer encodes them whole."""

import numpy as np
import pytest

from ratewatch.llm.tokens import TextEncoder, vocabulary_file

# Made up for this test.
TEXTS = [
    None, "", " ", "  two  spaces ", "\n\tTabs, lines.\x0bfeeds\x0c", "don't 12,5 'quoted' (so)!", "<|endoftext|> a <|",
    "Ünï, ÇÀ! no break  wide \x1c unit\x85", "日本語 text. ﬁ ſ İstanbul ıI", "".join(map(chr, range(0xC0, 0x250))), "x" * 5000,
]


@pytest.mark.parametrize("max_words", [600_000, 3])
def test_ids_equal_those_of_whole_texts(max_words):
    encoder = TextEncoder(vocabulary_file(), max_words)
    for _ in range(2):
        for text, ids in zip(TEXTS, encoder.encode(TEXTS)):
            whole = encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
            assert np.frombuffer(ids, "<u4").tolist() == whole, text
