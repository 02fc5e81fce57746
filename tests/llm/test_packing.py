import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ludolake.llm import jobs
from ludolake.llm.packing import SequencePacker, solve_subset_sum, plan_windows
from ludolake.llm.tables import tokenizer_path
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_random_text, read_texts


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return tokenizer_path(jobs.STORE_TOKENIZER)


def encode_texts(tokenizer_file: str, texts: list) -> list[list[int]]:
    texts = [text or "" for text in texts]
    encodings = Tokenizer.from_file(tokenizer_file).encode_batch(
        texts, add_special_tokens=False
    )
    return [[*encoding.ids, 0] for encoding in encodings]


def unpack_token_ids(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


def get_contiguous_sizes(
    pieces: list, group_col: str, offset_col: str
) -> dict[int, int]:
    """Return token counts per document or sequence, asserting its pieces are contiguous from 0."""
    sizes = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        assert piece[offset_col] == sizes[piece[group_col]] and piece["length"] > 0
        sizes[piece[group_col]] += piece["length"]
    return sizes


@given(
    st.dictionaries(st.integers(1, 30), st.integers(0, 6), max_size=4),
    st.integers(0, 60),
)
def test_subset_sum_matches_brute_force(counts, capacity):
    choices = product(*(range(count + 1) for count in counts.values()))
    totals = [
        sum(length * n for length, n in zip(counts, choice)) for choice in choices
    ]

    subset = solve_subset_sum(counts, capacity)

    assert subset <= Counter(counts)
    assert sum(subset.elements()) == max(total for total in totals if total <= capacity)


@given(st.dictionaries(st.integers(1, 32), st.integers(0, 40)), st.integers(0, 32))
def test_plan_assigns_each_piece_once_without_overlap(counts, max_slack):
    assigned_pieces, used_positions = [], []
    for length, first, end, copies, position, stride in plan_windows(
        counts, 32, max_slack
    ):
        for i in range(end - first):
            offset = position + i // copies * stride + i % copies * length
            assigned_pieces.append((length, first + i))
            used_positions += range(offset, offset + length)

    assert sorted(assigned_pieces) == [
        (size, n) for size in sorted(counts) for n in range(counts[size])
    ]
    token_counts = Counter(pos // 32 for pos in used_positions)
    assert sorted(used_positions) == [
        32 * n + offset
        for n in range(len(token_counts))
        for offset in range(token_counts[n])
    ]
    assert all(
        token_counts[window] >= 32 - max_slack
        for window in range(len(token_counts) - 1)
    )


def test_finds_exact_fits_missed_by_longest_first_packing():
    plan = plan_windows({4: 10**12, 3: 2 * 10**12}, capacity=10, max_slack=10)

    assert plan == [(4, 0, 10**12, 1, 0, 10), (3, 0, 2 * 10**12, 2, 4, 10)]


@pytest.mark.parametrize("max_slack", [0, 64])
def test_edge_case_rows_round_trip_through_pieces_and_sequences(
    spark, tokenizer_file, max_slack
):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        make_random_text(1, 20_000),
        *[" b" * 40] * 30,
    ]
    conflicting_df = documents(spark, texts).withColumns(
        dict.fromkeys(["ids", "length"], F.lit("x"))
    )
    packer = SequencePacker(tokenizer_file, capacity=64, max_slack=max_slack)

    pieces_df = packer.pieces(conflicting_df.repartition(3))
    pieces = pieces_df.collect()
    sequences = packer.sequences(pieces_df, pad_id=7).collect()

    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        by_document[piece.doc_id] += unpack_token_ids(piece.ids)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        by_sequence[piece.sequence_id] += unpack_token_ids(piece.ids)
    assert by_document == dict(enumerate(encode_texts(tokenizer_file, texts)))
    for sequence in sequences:
        assert (
            unpack_token_ids(sequence.ids)
            == (by_sequence[sequence.sequence_id] + [7] * 64)[:64]
        )
    token_counts = get_contiguous_sizes(pieces, "sequence_id", "offset")
    assert (
        sorted(token_counts) == list(range(len(sequences)))
        and max(token_counts.values()) == 64
    )
    if max_slack:
        assert all(piece.start % 64 == 0 for piece in pieces)
    else:
        assert sum(count < 64 for count in token_counts.values()) <= 1


def test_packs_rows_with_duplicate_or_null_ids(spark, tokenizer_file):
    docs_df = documents(spark, [" a", " a", None], ids=[4, 4, None])

    pieces = (
        SequencePacker(tokenizer_file, capacity=5)
        .pieces(docs_df)
        .orderBy("offset")
        .collect()
    )

    assert Counter((piece.doc_id, piece.length) for piece in pieces) == {
        (4, 2): 2,
        (None, 1): 1,
    }
    assert get_contiguous_sizes(pieces, "sequence_id", "offset") == {0: 5}


def test_packing_job(spark, sample_dir, tokenizer_file):
    expected = encode_texts(tokenizer_file, read_texts(sample_dir))

    pieces = jobs.packed_pieces(spark, sample_dir).collect()

    for piece in pieces:
        ids = np.array(expected[piece.doc_id], "<u4")
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.start : piece.start + piece.length]
        )
        assert piece.doc_tokens == len(ids)
    assert get_contiguous_sizes(pieces, "doc_id", "start") == dict(
        enumerate(map(len, expected))
    )
    token_counts = get_contiguous_sizes(pieces, "sequence_id", "offset").values()
    assert max(token_counts) == 1024 and sum(token_counts) > 0.998 * 1024 * len(
        token_counts
    )
    assert sum(piece.start % 1024 > 0 for piece in pieces) < len(expected) / 10
