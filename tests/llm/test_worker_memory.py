"""Test memory retention in Python workers, which share executor memory and outlive their tasks."""

import gc
import os
import tracemalloc
from itertools import product
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

from ludolake.llm.bpe import BacktrackingEncoder
from ludolake.llm.tasks import WorkerSingleton, make_text_udf
from tests.llm.corpora import documents


def test_encoder_pair_cache_is_bounded():
    letters = [chr(code) for code in range(256, 456)]
    encoder = BacktrackingEncoder(
        {letter: id_ for id_, letter in enumerate(letters)}, []
    )

    tracemalloc.start()
    try:
        for left, right in product(range(len(letters)), repeat=2):
            assert encoder.encode(letters[left] + letters[right]) == [left, right]
        retained_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()

    assert retained_bytes < 1 << 20


def test_pair_cache_collisions_do_not_affect_encoding(monkeypatch):
    monkeypatch.setattr("ludolake.llm.bpe._PAIRS_REMEMBERED", 1)
    vocab = {"a": 0, "b": 1, "c": 2, "bc": 3, "ab": 4}
    encoder = BacktrackingEncoder(vocab, [("b", "c"), ("a", "b")])

    words = "ca", "abc", "aba", "abc", "abcab"

    assert list(map(encoder.encode, words)) == [
        [2, 0],
        [0, 3],
        [4, 0],
        [0, 3],
        [0, 3, 4],
    ]


def test_unreachable_model_is_garbage_collected_before_next_build(spark):
    class Abandoned:
        def __init__(self):
            self.itself = self

    def count_abandoned() -> int:
        return sum(type(obj).__name__ == "Abandoned" for obj in gc.get_objects())

    model = WorkerSingleton(spark, count_abandoned)
    gc.disable()
    try:
        Abandoned()
        assert model.get() == 0
    finally:
        gc.enable()


def test_working_memory_is_released_after_each_slice(spark):
    class HeapFragmenter:
        """Measure RSS in bytes, then allocate and free 120 MB between small retained blocks."""

        def __init__(self):
            self._kept = []

        def __call__(self, texts):
            pages = int(Path("/proc/self/statm").read_text().split()[1])
            blocks = [np.ones(60_000, np.uint8) for _ in range(2000)]
            self._kept += blocks[99::100]
            return ([pages * os.sysconf("SC_PAGE_SIZE")] * len(texts),)

    rss_udf = make_text_udf(WorkerSingleton(spark, HeapFragmenter), "resident long")
    docs_df = documents(spark, ["a" * (5 << 20), "b"]).coalesce(1)

    before, after = (
        row[0].resident for row in docs_df.select(rss_udf(F.col("text"))).collect()
    )

    assert after - before < 40 << 20
