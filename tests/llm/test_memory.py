"""Workers hold few texts at a time, however many a batch brings."""

import tracemalloc

import pyarrow as pa

from ratewatch.llm.ngram_join import _signatures


def test_many_texts_are_compared_in_little_memory():
    """Texts of made-up words; numpy's memory is traced too."""

    class Docs:
        def select(self, *columns):
            return self

        def mapInArrow(self, sign, schema):
            return sign

    texts = [" ".join(f"w{i}x{j}" for j in range(1000)) for i in range(250)]
    ids = pa.array(range(len(texts)))
    batch = pa.RecordBatch.from_arrays([ids, ids, pa.array(texts)], names=["doc_id", "copy", "text"])
    sign = _signatures(Docs(), 2, 2)
    tracemalloc.start()
    try:
        assert sum(len(b) for b in sign([batch])) == len(texts)
        assert tracemalloc.get_traced_memory()[1] < 50e6
    finally:
        tracemalloc.stop()
