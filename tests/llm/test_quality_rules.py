import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from ludolake.llm import jobs
from ludolake.llm.quality import (
    FEATURES,
    Condition,
    DecisionList,
    apply_rules,
    fit_decision_list,
    learn_rules,
)
from ludolake.llm.tables import read_corpus_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    collect_ordered_column,
    make_random_text,
    read_texts,
)

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def plain_counts(text: str | None) -> tuple:
    text, word_pattern = text or "", r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def collect_metrics(df) -> list[tuple]:
    return list(map(tuple, df.orderBy("doc_id").select(*METRIC_COLUMNS).collect()))


def test_metrics_match_brute_force(spark):
    half_repeated = (
        f"{make_random_text(1, 25)} {make_random_text(2, 50)} {make_random_text(1, 25)}"
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "x\n \nx\n \nx \n<#>",
        half_repeated,
        half_repeated,
        "a b " * 50_000,
    ]
    conflicting_df = documents(spark, texts).withColumns(
        {"n_words": F.lit("x"), "KEPT": F.lit("y")}
    )

    result_df = apply_rules(conflicting_df, DecisionList())

    assert collect_metrics(result_df) == list(map(plain_counts, texts))
    assert collect_ordered_column(result_df, "kept") == [
        text == half_repeated for text in texts
    ]


def test_recovers_conjunctive_rules_from_noisy_labels():
    rng = np.random.default_rng(0)
    features = rng.random((6000, len(FEATURES)))
    is_low_quality = (features[:, 0] > 0.9) | (features[:, 1] > 0.6) & (
        features[:, 3] <= 0.3
    )
    noisy_labels = is_low_quality ^ (rng.random(len(is_low_quality)) < 0.03)

    model = fit_decision_list(features, ~noisy_labels)

    columns = dict(zip(FEATURES, features.T))
    rule_matches = [
        np.all([condition.holds(columns[condition.feature]) for condition in rule], 0)
        for rule in model.rules
    ]
    assert model.keep_by_default and len(model.rules) <= 4
    assert (np.any(rule_matches, 0) == is_low_quality).mean() > 0.99


def test_first_matching_rule_applies_and_threshold_is_exclusive(spark):
    model = DecisionList(
        [(Condition("n_words", True, 80),), (Condition("n_words", True, 60),)], False
    )

    result_df = apply_rules(
        documents(spark, [make_random_text(1, n) for n in (81, 80, 60, 5)]), model
    )

    assert collect_ordered_column(result_df, "rule") == [
        "n_words > 80",
        "n_words > 60",
        None,
        None,
    ]
    assert collect_ordered_column(result_df, "kept") == [True, True, False, False]


def test_learns_no_rules_from_null_tied_or_unmatched_labels(spark):
    rows = [(0, None), (1, 0), (1, 1), (9, 0), (None, 0)]
    labels_df = spark.createDataFrame(rows, "doc_id long, quality int")

    assert (
        learn_rules(
            documents(spark, [make_random_text(1, 60), make_random_text(2, 60)]),
            labels_df,
        )
        == DecisionList()
    )


def test_rules_generalize_to_holdout_set(spark, sample_dir):
    docs_df, labels_df = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )

    model = learn_rules(docs_df, labels_df.filter("doc_id % 3 > 0"))

    holdout_df = apply_rules(docs_df, model).join(
        labels_df.filter("doc_id % 3 = 0"), "doc_id"
    )
    accuracy = F.avg(F.expr("kept = (quality = 1)").cast("int"))
    assert (
        model.rules
        and holdout_df.filter("NOT base_failed").agg(accuracy).first()[0] > 0.95
    )


def test_quality_job(spark, sample_dir):
    expected = list(map(plain_counts, read_texts(sample_dir)))

    assert collect_metrics(jobs.quality_verdicts(spark, sample_dir)) == expected


def test_quality_job_matches_row_by_row_rule_evaluation(spark, sample_dir):
    docs_df, labels_df = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    model = learn_rules(docs_df, labels_df)

    def should_keep(row: dict) -> bool:
        matches_rule = any(
            all(condition.holds(row[condition.feature]) for condition in rule)
            for rule in model.rules
        )
        return not row["base_failed"] and matches_rule != model.keep_by_default

    expected = [
        should_keep(row)
        for _, row in sorted(
            collect_by_doc_id(apply_rules(docs_df, DecisionList())).items()
        )
    ]
    assert (
        collect_ordered_column(jobs.quality_verdicts(spark, sample_dir), "kept")
        == expected
    )
    assert 0.5 < sum(expected) / len(expected) < 1
