import zlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ludolake.llm import jobs
from ludolake.llm.language import (
    SuffixAutomaton,
    identify_languages,
    filter_by_language_confidence,
    build_language_references,
    split_segments,
)
from ludolake.llm.tables import read_corpus_table
from ludolake.llm.tasks import to_flat_bytes
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    collect_ordered_column,
    make_random_text,
    write_corpus,
)

REFERENCES = {
    "aa": make_random_text(1, 2000, "abcdef"),
    "bb": make_random_text(2, 300, "defghé"),
}


def count_phrases_naive(text: str, reference: str) -> int:
    phrase_count, phrase = 0, ""
    for char in text:
        if phrase and phrase + char in reference:
            phrase += char
        else:
            phrase = char if char in reference else ""
            phrase_count += bool(phrase)
    return phrase_count


def count_phrases_with_automaton(texts: list[str], reference: str) -> list[int]:
    automaton = SuffixAutomaton(reference.encode())
    return automaton.count_phrases(
        *split_segments(*to_flat_bytes(pa.array(texts)))
    ).tolist()


@settings(deadline=None)
@given(
    st.text("abc", min_size=1, max_size=60), st.text("abcd", min_size=1, max_size=60)
)
def test_automaton_finds_longest_matches(reference, text):
    texts = [text, text * 100, text]

    assert count_phrases_with_automaton(texts, reference) == [
        count_phrases_naive(sample, reference) for sample in texts
    ]


def test_matches_span_segments_in_long_texts():
    reference = f"{REFERENCES['aa']} {'a' * 301} {'ab' * 20}"
    texts = [
        reference,
        reference[:512],
        make_random_text(3, 3000, "abcdefx"),
        "a" * 20_000,
        "ab" * 9000,
    ]

    counts = count_phrases_with_automaton(texts, reference)

    assert (
        counts == [count_phrases_naive(text, reference) for text in texts]
        and counts[0] == 1
    )


def test_score_decreases_with_language_mixing_and_is_equal_for_duplicates(spark):
    texts = [
        f"{make_random_text(3, 300, 'abcdef')} {make_random_text(4, num_words, 'defghé')}"
        for num_words in (0, 50, 150)
    ]

    predictions = identify_languages(
        documents(spark, texts * 2, ids=[0, 1, 2] * 2), REFERENCES
    )

    pure, mixed, more_mixed = collect_ordered_column(predictions, "score")
    assert 1 > pure > mixed > more_mixed > 0.5 and pure - more_mixed > 0.05
    assert (predictions.count(), predictions.distinct().count()) == (6, 3)


def test_held_out_labels_do_not_leak_into_predictions(spark, tmp_path):
    ids = [*range(20), None]
    held_out = [
        doc_id is None or zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in ids
    ]
    rows = [
        {
            "doc_id": doc_id,
            "text": make_random_text(seed, 50),
            "lang": "leaked" if is_held_out else "aa",
        }
        for seed, (doc_id, is_held_out) in enumerate(zip(ids, held_out))
    ]

    predictions = collect_by_doc_id(
        jobs.predicted_languages(spark, write_corpus(tmp_path, documents=rows))
    )

    assert [predictions[doc_id]["held_out"] for doc_id in ids] == held_out and sum(
        held_out
    ) > 1
    assert {row["lang_pred"] for row in predictions.values()} == {"aa"}


def test_classifies_full_text_and_marks_non_alphabetic_text_undetermined(spark):
    mostly_bb_text = (
        f"{make_random_text(3, 500, 'abcdef')} {make_random_text(4, 30_000, 'defghé')}"
    )
    texts = [
        make_random_text(5, 9, "abcdef"),
        make_random_text(6, 9, "DEFGHÉ"),
        mostly_bb_text,
        None,
        "",
        "12 ?! ٣ €",
    ]
    name_collision_df = documents(spark, texts).withColumn("score", F.lit("x"))

    predictions = identify_languages(name_collision_df, REFERENCES)

    assert collect_ordered_column(predictions, "lang_pred") == [
        "aa",
        "bb",
        "bb",
        "und",
        "und",
        "und",
    ]
    assert collect_ordered_column(predictions, "confidence") == pytest.approx(
        [1, 1, 1, 0, 0, 0], abs=1e-3
    )


def test_ties_are_broken_alphabetically(spark):
    prediction = identify_languages(
        documents(spark, ["abc"]), {"y": "abc", "x": "abc"}
    ).first()

    assert (prediction.lang_pred, prediction.score) == ("x", 0.5)


def test_empty_references_predict_undetermined_and_drop_only_non_alphabetic_text(spark):
    df = documents(spark, ["abc", "12", None])

    assert (
        collect_ordered_column(identify_languages(df, {}), "lang_pred") == ["und"] * 3
    )
    assert list(collect_by_doc_id(filter_by_language_confidence(df, {}))) == [0]


def test_text_in_unknown_language_is_rejected(spark):
    references = {name: make_random_text(seed, 500) for seed, name in enumerate("xy")}
    df = documents(spark, [references["y"][:100], "日本語のテキスト", None])

    assert collect_by_doc_id(
        filter_by_language_confidence(df, references)
    ) == collect_by_doc_id(df.filter("doc_id = 0"))


def test_nearest_language_has_zero_confidence_for_out_of_distribution_text(spark):
    foreign_texts = [
        make_random_text(7, 300, "абвгде"),
        make_random_text(8, 300, "abcdefghijklmnopqrstuvwxyz"),
    ]
    text_with_quote = (
        f"{make_random_text(9, 300, 'abcdef')} {make_random_text(10, 10, 'абвгде')}"
    )
    df = documents(spark, [*foreign_texts, text_with_quote])

    predictions = identify_languages(df, REFERENCES)

    assert set(collect_ordered_column(predictions, "lang_pred")) <= REFERENCES.keys()
    assert collect_ordered_column(predictions, "confidence") == pytest.approx([0, 0, 1])
    assert list(collect_by_doc_id(filter_by_language_confidence(df, REFERENCES))) == [2]
    assert list(
        collect_by_doc_id(filter_by_language_confidence(df, {"aa": REFERENCES["aa"]}))
    ) == [2]


def test_references_are_bounded_and_independent_of_partitioning(spark):
    rows = [("big", make_random_text(seed, 200)) for seed in range(300)]
    rows += [("copied", "the same text")] * 900 + [
        (None, "abc"),
        ("empty", None),
        ("digits", "1"),
    ]
    labelled = spark.createDataFrame(rows, "lang string, text string")

    references = build_language_references(
        labelled, sample_documents=20, reference_chars=5000
    )

    assert (
        references.keys() == {"big", "copied"}
        and references["copied"] == "the same text"
    )
    assert 4500 < len(references["big"]) < 5100
    assert build_language_references(labelled.repartition(7), 20, 5000) == references


def test_accuracy_on_held_out_documents(spark, sample_dir):
    ground_truth = read_corpus_table(spark, sample_dir, "documents").select(
        "doc_id", "lang"
    )
    held_out = (
        jobs.predicted_languages(spark, sample_dir)
        .filter("held_out")
        .join(ground_truth, "doc_id")
    )

    total, correct = held_out.agg(
        F.count("*"), F.count_if(F.expr("lang = lang_pred"))
    ).first()

    assert total > 150 and correct / total > 0.97
