"""Tests for PII and secret masking. All names, addresses, numbers and credentials are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ludolake.llm import jobs, privacy
from ludolake.llm.privacy import SECRET_ENTITY_TYPE, Sanitizer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    collect_ordered_column,
    make_random_text,
    read_texts,
)


def digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value: str) -> bool:
    terms = (
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(digits(value)[::-1])
    )
    return 13 <= len(digits(value)) <= 19 and sum(terms) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(digits(value)) <= 15,
    ),
}


def plain_spans(text: str | None) -> list[tuple]:
    return [
        (entity_type, *match.span())
        for entity_type, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_spans(df) -> list[list[tuple]]:
    return [
        [tuple(span.values()) for span in spans]
        for spans in collect_ordered_column(df, "spans")
    ]


def test_entity_spans_match_reference_detectors(spark):
    rng = random.Random(3)
    fragments = [
        *"0123456789....  -+@_aé😀()\n",
        "4111 1111 1111 1111",
        "a@b.c",
        "10.0.0.1",
        "+1 555 0100",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "😀 a@b.c_d@e.f, 256.1.1.1 1.2.3.4.5.6.7.8 0001.02.3.255 4111-1111-1111-1112",
        "1 " * 50_000 + "x" * 3000 + " a@b" + ".c" * 20_000,
        "mail me@example.org or 10.0.0.7 " * 3000,
        *("".join(rng.choices(fragments, k=40)) for _ in range(1000)),
    ]
    conflicting_df = documents(spark, texts).withColumns(
        {"spans": F.lit(1), "_key": F.lit(2), "row": F.lit(3)}
    )

    spans_df = Sanitizer(min_contexts=10**6).find(conflicting_df)

    assert spans_df.columns == ["doc_id", "text", "_key", "row", "spans"]
    assert collect_spans(spans_df) == list(map(plain_spans, texts))


@pytest.fixture(scope="module")
def corpus(spark):
    pii_texts = [
        f"the {make_random_text(n, 3)} Zelda of Quuxford zq@example.org {make_random_text(-n, 3)}"
        for n in (11, 22, 33)
    ]
    duplicate_texts = ["the only Wording at copied@example.org"] * 5
    clean_texts = [
        "the road to quuxford",
        "quuxford again",
        None,
        *(f"the end of {n}" for n in range(189)),
    ]
    return documents(spark, pii_texts + duplicate_texts + clean_texts)


def test_disclosure_is_normalized_pmi_excluding_most_frequent_context(corpus):
    disclosures = dict(Sanitizer(generalise_at=0.7).disclosures(corpus).collect())

    self_information = math.log(200 / 3)
    conditional_probs = {"zelda": 2 / 3, "quuxford": 2 / 5}
    assert disclosures == pytest.approx(
        {
            term: 1 + math.log(prob) / self_information
            for term, prob in conditional_probs.items()
        }
    )


def test_sanitizes_terms_corpus_wide_only_at_or_above_threshold(corpus):
    disclosures = dict(Sanitizer(generalise_at=0.7).disclosures(corpus).collect())
    sanitizer = Sanitizer(
        generalise_at=disclosures["quuxford"], remove_at=disclosures["zelda"]
    )

    before = collect_ordered_column(corpus, "text")
    after = collect_ordered_column(sanitizer.sanitize(corpus), "text")

    assert (
        after[0]
        == f"the {make_random_text(11, 3)}  of Q* [EMAIL] {make_random_text(-11, 3)}"
    )
    assert after[3] == "the only Wording at [EMAIL]"
    assert after[8:] == ["the road to q*", "q* again", *before[10:]]


def reference_term_spans(texts: list[str]) -> list[list[tuple]]:
    """Return the quasi-identifier spans expected with the default settings.

    Assumes at most one entity per text, delimited by whitespace.
    """

    def extract_terms(text: str) -> tuple:
        return tuple(dict.fromkeys(re.findall(r"\w+", text.lower())))

    term_counts = Counter(term for text in texts for term in extract_terms(text))
    entity_counts = Counter()
    contexts = defaultdict(Counter)
    disclosures = defaultdict(float)
    for text in texts:
        for _, start, end in plain_spans(text):
            entity_counts[text[start:end]] += 1
            context = extract_terms(
                " ".join(text[:start].split()[-8:] + text[end:].split()[:8])
            )
            for term in context:
                contexts[text[start:end], term][context] += 1
    for (entity, term), context_counts in contexts.items():
        if cooccurrences := context_counts.total() - max(context_counts.values()):
            score = 1 + math.log(
                cooccurrences / term_counts[term], len(texts) / entity_counts[entity]
            )
            disclosures[term] = max(disclosures[term], score)
    return [
        sorted(
            (
                "revealing" if disclosures[match[0].lower()] >= 0.95 else "suggestive",
                *match.span(),
            )
            for match in re.finditer(r"\w+", text)
            if disclosures[match[0].lower()] >= 0.8
        )
        for text in texts
    ]


@pytest.mark.parametrize("literal_terms", [0, 100])
def test_term_spans_match_brute_force_with_any_whitespace(
    spark, monkeypatch, literal_terms
):
    monkeypatch.setattr(privacy, "_LITERAL_TERMS", literal_terms)
    rng, common_words, texts = random.Random(8), make_random_text(0, 30).split(), []

    def add_document(*words: str) -> None:
        doc_words = [
            *rng.choices(common_words, k=9),
            *words,
            make_random_text(len(texts) + 1, 1),
            *rng.choices(common_words, k=9),
        ]
        texts.append(rng.choice([" ", "\n", "\t\r\n", "\u3000"]).join(doc_words))

    for person_id in range(12):
        for _ in range(person_id + 1):
            add_document(
                f"Far{person_id}",
                *rng.choices(common_words, k=7),
                f"Name{person_id}",
                f"p{person_id}@example.org",
            )
        for _ in range(person_id % 3):
            add_document(f"NAME{person_id}")
    texts += [
        *texts[:1] * 20,
        *(" ".join(rng.choices(common_words, k=20)) for _ in range(500)),
    ]

    actual = collect_spans(Sanitizer().find(documents(spark, texts)))

    assert actual == [
        plain_spans(text) + term_spans
        for text, term_spans in zip(texts, reference_term_spans(texts))
    ]
    masked = {
        text[start:end].lower()
        for text, spans in zip(texts, actual)
        for _, start, end in spans
    }
    assert {word for word in masked if "@" not in word} == {
        f"name{n}" for n in range(1, 12)
    }


def test_masks_secrets_but_not_harmless_mentions(spark):
    value = "0123abcd" * 5
    secrets = [
        f'token = "{value}"',
        "API_KEY: made-up-4-tests",
        f'"{value.upper()}"',
        f"Bearer {value}",
        f"ghp_{value}",
        f"-----BEGIN PRIVATE KEY-----\n{value}\n-----END PRIVATE KEY-----",
    ]
    harmless = [
        "a token of thanks",
        "password: forgotten",
        "token = 42",
        f"commit {value}",
    ]
    docs_df = documents(spark, [f"see {text} here" for text in secrets + harmless])

    masked = collect_ordered_column(
        Sanitizer(kinds=[SECRET_ENTITY_TYPE]).sanitize(docs_df), "text"
    )

    assert masked == [
        f"see {text} here" for text in ["[SECRET]"] * len(secrets) + harmless
    ]


def test_merges_overlapping_spans_into_one_mask(spark):
    texts = [
        "é😀 +1 10.20.30.40 55, 10.0.0.1@a.b!",
        "1.1.1.1 " * 4000,
        "1.1.1.1 " * 4000,
        None,
    ]
    docs_df = documents(spark, texts).withColumn("spans", F.lit("mine"))

    masked = collect_by_doc_id(Sanitizer(min_contexts=2).sanitize(docs_df))

    assert masked[0] == {"doc_id": 0, "text": "é😀 [PHONE], [EMAIL]!", "spans": "mine"}
    assert [masked[doc_id]["text"] for doc_id in (1, 2, 3)] == ["[IP] " * 4000] * 2 + [
        None
    ]


def test_personal_data_job(spark, sample_dir):
    rows_by_id = collect_by_doc_id(jobs.personal_data_spans(spark, sample_dir))

    for doc_id, spans in enumerate(map(plain_spans, read_texts(sample_dir))):
        serialized_spans, row = (
            ",".join(":".join(map(str, span)) for span in spans),
            rows_by_id[doc_id],
        )
        assert (
            row["base_sha256"] == hashlib.sha256(serialized_spans.encode()).hexdigest()
        )
        assert row["spans"].startswith(serialized_spans) and bool(row["spans"]) == bool(
            spans
        )
        assert all(
            row[f"n_{entity_type}"] == [span[0] for span in spans].count(entity_type)
            for entity_type in REFERENCE_DETECTORS
        )
