"""Tests for the corpus pipeline and the invariants shared by all corpus jobs.

All addresses and passwords are synthetic test data.
"""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ludolake.llm import jobs
from ludolake.llm.tables import read_corpus_table, tokenizer_path
from ludolake.sources.storage import materialize
from tests.llm.corpora import SCHEMAS, collect_by_doc_id, make_random_text, write_corpus
from tests.support import get_physical_plan

NATIVE_JOBS = [
    jobs.license_findings,
    jobs.quality_verdicts,
    jobs.shard_assignments,
    jobs.personal_data_spans,
]
OTHER_JOBS = [
    jobs.stored_token_digests,
    jobs.bpe_round_trip,
    jobs.near_duplicate_classes,
    jobs.predicted_languages,
    jobs.token_counts,
    jobs.benchmark_contamination,
    jobs.tokenizer_alignments,
    jobs.packed_pieces,
    corpus_pipeline.run,
]


@pytest.mark.parametrize("job", NATIVE_JOBS + OTHER_JOBS, ids=lambda job: job.__name__)
def test_jobs_handle_empty_input_and_avoid_cross_joins(spark, tmp_path, job):
    result_df = job(spark, write_corpus(tmp_path))

    plan = get_physical_plan(result_df)
    assert result_df.collect() == []
    assert "Cartesian" not in plan and "NestedLoop" not in plan
    assert job in OTHER_JOBS or not any(
        marker in plan for marker in ("Python", "Arrow", "RDD")
    )


def test_repartitions_large_single_file_input(spark, sample_dir, large_dir):
    small_df, large_df = (
        read_corpus_table(spark, path, "documents") for path in (sample_dir, large_dir)
    )

    assert "Exchange" not in get_physical_plan(
        small_df
    ) and "RoundRobin" in get_physical_plan(large_df)
    assert large_df.select("doc_id").distinct().count() == large_df.count() == 10_000


def test_each_stage_produces_expected_output(spark, tmp_path):
    texts = {
        0: make_random_text(0, 200),
        1: make_random_text(1, 200, "äöüßzkw"),
        2: "12345 ?!",
        3: None,
        4: make_random_text(0, 200).upper(),
        5: f"{make_random_text(0, 200)} edited",
        6: f"{make_random_text(6, 100)} {make_random_text(60, 12)}",
        7: f"{make_random_text(7, 100)} {make_random_text(0, 9)} Quux me@example.org",
        8: make_random_text(8, 30_000),
    }
    rows = [
        {"doc_id": doc_id, "text": text, "lang": {0: "aa", 1: "bb"}.get(doc_id)}
        for doc_id, text in texts.items()
    ]
    benchmark = [
        {"item_id": 1, "text": make_random_text(60, 12)},
        {"item_id": None, "text": None},
    ]
    corpus_dir = write_corpus(tmp_path, documents=rows + rows[:1], benchmark=benchmark)
    conflicting_cols = dict.fromkeys(
        ["score", "tokens", "n_words", "spans", "ids", "row"], F.lit("mine")
    )
    docs_df, ids_by_stage = (
        read_corpus_table(spark, corpus_dir, "documents").withColumns(conflicting_cols),
        [],
    )

    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == [*SCHEMAS["documents"].names, *conflicting_cols]
        docs_df = materialize(stage(spark, docs_df, corpus_dir), name)
        ids_by_stage.append(
            sorted(row.doc_id for row in docs_df.select("doc_id").collect())
        )

    assert ids_by_stage == [
        [0, 0, 1, 4, 5, 6, 7, 8],
        [0, 1, 6, 7, 8],
        *[[0, 1, 7, 8]] * 3,
    ]
    assert collect_by_doc_id(docs_df)[7]["ids"] == reference_token_ids(
        f"{make_random_text(7, 100)} {make_random_text(0, 9)} Quux [EMAIL]"
    )


def reference_token_ids(text: str) -> list[int]:
    return Tokenizer.from_file(tokenizer_path(jobs.WORD_TOKENIZER)).encode(text).ids


def test_downstream_stages_keep_rows_with_nulls_and_recompute_n_chars(spark, tmp_path):
    rows = [{}, {"doc_id": 1, "n_chars": 9}, {"doc_id": 2, "text": ""}]
    rows.append({"doc_id": 3, "text": "to me@example.org", "n_chars": 17})
    corpus_dir = write_corpus(tmp_path, documents=rows, benchmark=[{}])
    docs_df = read_corpus_table(spark, corpus_dir, "documents")

    for name, stage in corpus_pipeline.STAGES[1:-1]:
        docs_df = materialize(stage(spark, docs_df, corpus_dir), name)
    encoded = collect_by_doc_id(
        corpus_pipeline.encode_tokens(spark, docs_df, corpus_dir)
    )

    texts = {
        doc_id: (row["text"], row["n_chars"])
        for doc_id, row in collect_by_doc_id(docs_df).items()
    }
    assert texts == {
        None: (None, None),
        1: (None, None),
        2: ("", 0),
        3: ("to [EMAIL]", 10),
    }
    assert [encoded[doc_id]["ids"] for doc_id in (None, 1, 2)] == [[], [], []]


def test_full_run_masks_secrets_and_removes_intermediate_checkpoints(spark, tmp_path):
    texts = [
        f"{make_random_text(1, 300)} password = made-up-4-tests",
        make_random_text(2, 300),
        make_random_text(2, 300),
    ]
    rows = [
        {"doc_id": doc_id, "text": text, "lang": "aa"}
        for doc_id, text in enumerate(texts)
    ]
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*"))

    result = collect_by_doc_id(
        corpus_pipeline.run(spark, write_corpus(tmp_path, documents=rows))
    )

    expected = [
        reference_token_ids(text)
        for text in (f"{make_random_text(1, 300)} [SECRET]", texts[1])
    ]
    assert {doc_id: row["ids"] for doc_id, row in result.items()} == dict(
        enumerate(expected)
    )
    (final_checkpoint,) = set(checkpoint_dir.glob("*")) - existing_checkpoints
    assert final_checkpoint.name.startswith("bpe_encoding")
