import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ludolake.llm import decontamination, jobs
from ludolake.llm.decontamination import WuManber, drop_contaminated, find_contamination
from ludolake.sources.storage import exists
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    collect_ordered_column,
    make_random_text,
    read_texts,
)


def words_of(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(texts: list, items: list[tuple]) -> list[tuple]:
    ngram_index = {}
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            ngram_index.setdefault(tuple(words[start : start + 10]), set()).add(item_id)
    results = []
    for words in map(words_of, texts):
        hits, matched_ids = set(), set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if ids := ngram_index.get(tuple(words[start : start + size])):
                    hits.update(range(start, start + size))
                    matched_ids |= ids
        results.append(
            (len(words), sorted(hits), sorted(map(str, matched_ids - {None})))
        )
    return results


@settings(deadline=None)
@given(
    st.sets(st.text("ab", min_size=1, max_size=20), min_size=1),
    st.text("ab", max_size=200),
)
def test_wu_manber_finds_all_occurrences(patterns, text):
    patterns, text = [pattern.encode() for pattern in patterns], text.encode() * 12

    assert sorted(WuManber(patterns).find(text)) == sorted(
        (offset, pattern)
        for pattern in patterns
        for offset in range(len(text))
        if text.startswith(pattern, offset)
    )


LONG_TEXT = make_random_text(1, 30)
BENCHMARK_ITEMS = [
    (10, LONG_TEXT),
    (9, LONG_TEXT.upper()),
    (9, LONG_TEXT.upper()),
    (2, "Straße"),
    (3, "a"),
    (4, None),
    (5, "?!"),
    (None, "two spaces and"),
    (6, "É x"),
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    LONG_TEXT.replace(" ", ",\n "),
    " ".join(LONG_TEXT.split()[:9]),
    " ".join(LONG_TEXT.split()[9:18]),
    f"{make_random_text(2, 40_000)} {' '.join(LONG_TEXT.split()[5:17])}",
    "é x É X",
    "é x É X",
]


@pytest.mark.parametrize("block_bytes", [1 << 20, 1000])
def test_hits_match_brute_force(spark, block_bytes):
    benchmark = spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string")
    name_collision_df = documents(spark, TEXTS).withColumn("hit_words", F.lit("x"))

    actual = collect_by_doc_id(
        find_contamination(name_collision_df, benchmark, block_bytes=block_bytes)
    )

    assert [
        (row["n_words"], row["hit_words"], row["item_ids"])
        for _, row in sorted(actual.items())
    ] == brute_force_contamination(TEXTS, BENCHMARK_ITEMS)


def test_multi_block_run_materializes_no_text_and_retains_one_table(spark, monkeypatch):
    materialized = []
    original_materialize = decontamination.materialize

    def materialize_spy(df, stem):
        materialized.append(original_materialize(df, stem))
        return materialized[-1]

    monkeypatch.setattr(decontamination, "materialize", materialize_spy)
    benchmark = spark.createDataFrame([(1, LONG_TEXT)], "item_id long, text string")

    clean_df = drop_contaminated(
        documents(spark, [LONG_TEXT, LONG_TEXT, "clean"]), benchmark, block_bytes=300
    )

    assert collect_ordered_column(clean_df, "text") == ["clean"]
    assert len(materialized) >= 6 and not any(
        "text" in table.columns for table in materialized
    )
    assert [exists(spark, table.inputFiles()[0]) for table in materialized].count(
        True
    ) == 1


def test_drop_contaminated_preserves_clean_rows(spark):
    benchmark = spark.createDataFrame([(1, LONG_TEXT)], "item_id long, text string")
    df = documents(spark, [LONG_TEXT, "clean", None]).withColumn(
        "n_words", F.lit("mine")
    )

    assert collect_by_doc_id(drop_contaminated(df, benchmark)) == collect_by_doc_id(
        df.filter("doc_id > 0")
    )
    assert drop_contaminated(df, benchmark.limit(0)).count() == 3


def test_contamination_job(spark, sample_dir):
    items = list(enumerate(read_texts(sample_dir, "benchmark")))
    expected = [
        (
            doc_id,
            n_words,
            len(hits),
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            bool(hits),
        )
        for doc_id, (n_words, hits, ids) in enumerate(
            brute_force_contamination(read_texts(sample_dir), items)
        )
    ]

    assert (
        sorted(map(tuple, jobs.benchmark_contamination(spark, sample_dir).collect()))
        == expected
    )
    assert any(row[-1] for row in expected)
