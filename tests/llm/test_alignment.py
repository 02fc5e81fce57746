import hashlib
import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ludolake.llm import alignment, jobs
from ludolake.llm.alignment import AlignmentIndex
from ludolake.llm.bitmaps import DOCUMENTS_PER_BLOCK, invert, weighted_counts
from ludolake.llm.tables import tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    make_random_text,
    read_texts,
)


@pytest.fixture(scope="module")
def files() -> tuple[str, str]:
    return tokenizer_path(jobs.STORE_TOKENIZER), tokenizer_path(jobs.PIECE_MODEL)


def reference_alignment(
    text: str | None, tokenizer_a: Tokenizer, tokenizer_b: SentencePieceProcessor
) -> tuple[list, list]:
    """Return a text's alignment groups as (A IDs, B IDs) and its links as token ID pairs."""
    b_ids = tokenizer_b.encode(text or "")
    b_bytes = [
        (
            bytes([int(piece[3:5], 16)])
            if tokenizer_b.is_byte(b_id)
            else piece.replace("▁", " ").encode()
        )
        for b_id, piece in zip(b_ids, map(tokenizer_b.id_to_piece, b_ids))
    ]
    if not text or b"".join(b_bytes) != f" {text}".encode():
        return [], []
    a_ids = tokenizer_a.encode(f" {text}", add_special_tokens=False).ids
    a_sizes = [len(tokenizer_a.id_to_token(a_id)) for a_id in a_ids]
    b_sizes = list(map(len, b_bytes))
    byte_to_a, byte_to_b = (
        [i for i, size in enumerate(sizes) for _ in range(size)]
        for sizes in (a_sizes, b_sizes)
    )
    boundaries = [0, *sorted(set(accumulate(a_sizes)) & set(accumulate(b_sizes)))]
    groups = [
        (
            a_ids[byte_to_a[start] : byte_to_a[end - 1] + 1],
            b_ids[byte_to_b[start] : byte_to_b[end - 1] + 1],
        )
        for start, end in zip(boundaries, boundaries[1:])
    ]
    return groups, [(a_ids[i], b_ids[j]) for i, j in set(zip(byte_to_a, byte_to_b))]


def brute_force_alignment(
    texts: list, tokenizer_paths: tuple[str, str]
) -> tuple[dict, list[list]]:
    """Return the expected alignment scores keyed by doc_id, and each document's links."""
    tokenizer_a = Tokenizer.from_file(tokenizer_paths[0])
    tokenizer_b = SentencePieceProcessor(model_file=tokenizer_paths[1])
    tokenizer_a.encode_special_tokens = True
    alignments = [reference_alignment(text, tokenizer_a, tokenizer_b) for text in texts]
    counts = Counter(link for _, links in alignments for link in links)
    max_counts = defaultdict(int)
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    scores = {
        doc_id: {
            "doc_id": doc_id,
            "n_a": sum(len(a_ids) for a_ids, _ in groups),
            "n_b": sum(len(b_ids) for _, b_ids in groups),
            "n_groups": len(groups),
            "n_links": len(links),
            "n_best": sum(counts[link] == max_counts[link[1]] for link in links),
            "count_sum": sum(counts[link] for link in links),
            "groups": ";".join(
                "|".join(",".join(map(str, ids)) for ids in group) for group in groups
            ),
        }
        for doc_id, (groups, links) in enumerate(alignments)
    }
    return scores, [links for _, links in alignments]


@given(
    st.dictionaries(
        st.tuples(
            st.sampled_from([0, 1, 2**48 - 1]), st.integers(0, DOCUMENTS_PER_BLOCK - 1)
        ),
        st.integers(1, 300),
    )
)
def test_bitmaps_round_trip_counts(counts):
    keys, doc_offsets = (
        np.array(list(Counter(counts).elements()), np.int64).reshape(-1, 2).T
    )

    inverted = invert(keys, doc_offsets)

    assert inverted.keys.tolist() == sorted(set(keys.tolist()))
    for i, key in enumerate(inverted.keys):
        expected = np.bincount(doc_offsets[keys == key], minlength=DOCUMENTS_PER_BLOCK)
        assert inverted.documents[i] == np.count_nonzero(expected)
        assert inverted.uses[i] == expected.sum()
        assert (
            weighted_counts(inverted.planes, 3 * (inverted.keys == key)) == 3 * expected
        ).all()


def test_index_matches_brute_force_on_edge_cases(spark, files, tmp_path, monkeypatch):
    rng = random.Random(5)
    fragments = [
        " ",
        "  ",
        "\n",
        "\t",
        "\r\n",
        "'s",
        "é",
        "日本",
        "😀",
        "12",
        "...",
        "the",
        "\xa0",
        " ",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "end ",
        make_random_text(1, 20_000),
        f"{make_random_text(2, 50)} ▁ {make_random_text(3, 50)}",
    ]
    texts += [
        "".join(rng.choices(fragments, k=8)) for _ in range(DOCUMENTS_PER_BLOCK + 100)
    ]
    name_collision_df = documents(spark, texts).withColumns(
        dict.fromkeys(["a", "groups"], F.lit("x"))
    )
    expected, links = brute_force_alignment(texts, files)

    index = AlignmentIndex(spark, str(tmp_path)).write(
        name_collision_df.coalesce(1), *files
    )

    assert collect_by_doc_id(index.scores()) == expected
    monkeypatch.setattr(alignment, "_BROADCAST_PAIRS", 0)
    assert collect_by_doc_id(index.scores()) == expected

    n_links = Counter(link for doc_links in links for link in doc_links)
    n_documents = Counter(link for doc_links in links for link in set(doc_links))
    pairs = {
        (row.a, row.b): (row.n_documents, row.n_links)
        for row in index.pairs().collect()
    }
    assert pairs == {pair: (n_documents[pair], n_links[pair]) for pair in n_links}
    ((top_pair, _),) = n_documents.most_common(1)
    postings = {
        doc_id: doc_links.count(top_pair)
        for doc_id, doc_links in enumerate(links)
        if top_pair in doc_links
    }
    assert dict(index.documents_linking(*top_pair).collect()) == postings


def test_tied_pairs_count_as_best_and_each_row_is_scored_separately(
    spark, files, tmp_path
):
    df = documents(spark, ["21", "21", "12", "12", "1"], ids=[7, 7, None, 8, 9])

    scores = AlignmentIndex(spark, str(tmp_path)).write(df, *files).scores()

    # Tokenizer B splits a number into digits, while tokenizer A encodes it as one token.
    actual = (
        scores.select("doc_id", "n_a", "n_b", "n_best", "count_sum")
        .orderBy("doc_id")
        .collect()
    )
    tied = [(doc_id, 1, 3, 3, 6) for doc_id in (None, 7, 7, 8)]
    assert list(map(tuple, actual)) == [*tied, (9, 1, 2, 0, 2)]


def test_alignment_job(spark, sample_dir, files):
    expected, _ = brute_force_alignment(read_texts(sample_dir), files)
    for row in expected.values():
        groups = row.pop("groups")
        row["groups_sha256"] = groups and hashlib.sha256(groups.encode()).hexdigest()

    assert collect_by_doc_id(jobs.tokenizer_alignments(spark, sample_dir)) == expected
