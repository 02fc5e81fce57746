"""Test the encoder, token counter and token store against the reference tokenizer libraries."""

import hashlib
import json
import operator
import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ludolake.llm import jobs
from ludolake.llm.bpe import BacktrackingEncoder, decode_documents, encode_documents
from ludolake.llm.tables import tokenizer_path
from ludolake.llm.token_counts import (
    START_STATE,
    CountingTransducer,
    StateMap,
    count_tokens,
    prefix_scan,
)
from ludolake.llm.token_store import TokenStore
from ludolake.llm.words import PieceEncoder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    collect_ordered_column,
    make_random_text,
    read_texts,
)


def make_fuzz_texts(count: int) -> list[str]:
    rng = random.Random(1)
    parts = [*"aeinst AB\n\t\r'.-=01é▁ 　́漢😀", "  ", "the", "'s", "<|endoftext|>"]
    return ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(count)]


TEXTS = [*EDGE_CASE_TEXTS, make_random_text(0, 30_000), *make_fuzz_texts(1500)]


def reference_token_ids(name: str, texts: list) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("name", [jobs.WORD_TOKENIZER, jobs.STORE_TOKENIZER])
def test_encode_and_decode_match_reference_tokenizer(spark, name):
    path = tokenizer_path(name)
    conflicting_df = documents(spark, TEXTS).withColumns(
        {"IDS": F.lit("x"), "_fields": F.lit(1)}
    )

    result = decode_documents(encode_documents(conflicting_df, path), path)

    expected = reference_token_ids(name, TEXTS)
    assert result.columns == ["doc_id", "text", "_fields", "ids", "decoded"]
    assert collect_ordered_column(result, "ids") == expected
    decoded = Tokenizer.from_file(path).decode_batch(
        expected, skip_special_tokens=False
    )
    assert collect_ordered_column(result, "decoded") == decoded


def test_decode_skips_null_and_unknown_ids(spark):
    rows = [(0, None), (1, []), (2, [-1, 64, None, 10**6, 65])]
    encoded_df = spark.createDataFrame(rows, "doc_id long, ids array<int>")

    decoded_df = decode_documents(encoded_df, tokenizer_path(jobs.STORE_TOKENIZER))

    assert collect_ordered_column(decoded_df, "decoded") == ["", "", "ab"]


def apply_merges(word: str, merges: list) -> list[str]:
    symbols = list(word)
    while candidates := [
        (merges.index(pair), pos)
        for pos, pair in enumerate(zip(symbols, symbols[1:]))
        if pair in merges
    ]:
        pos = min(candidates)[1]
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
    return symbols


@settings(deadline=None, max_examples=300)
@given(st.randoms(use_true_random=False), st.text("abc", min_size=1, max_size=40))
def test_backtracking_matches_naive_bpe_for_random_merges(rng, word):
    tokens, merges = list("abc"), []
    for _ in range(25):
        pair = rng.choice(tokens), rng.choice(tokens)
        if "".join(pair) not in tokens and len("".join(pair)) < 7:
            merges.append(pair)
            tokens.append("".join(pair))
    encoder = BacktrackingEncoder(
        {token: id_ for id_, token in enumerate(tokens)}, merges
    )

    assert [tokens[id_] for id_ in encoder.encode(word)] == apply_merges(word, merges)


BYTE_LEVEL_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": False,
}
TRAILING_NEWLINE_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": r"\S+\n*"},
    "behavior": "Isolated",
    "invert": False,
}


@pytest.mark.parametrize(
    "splitter",
    [
        BYTE_LEVEL_PRE_TOKENIZER | {"add_prefix_space": True},
        {
            "type": "Sequence",
            "pretokenizers": [TRAILING_NEWLINE_PRE_TOKENIZER, BYTE_LEVEL_PRE_TOKENIZER],
        },
    ],
)
def test_rejects_unsupported_pre_tokenizer(spark, tmp_path, splitter):
    config = json.loads(
        Tokenizer.from_file(tokenizer_path(jobs.STORE_TOKENIZER)).to_str()
    )
    config["pre_tokenizer"] = splitter
    (tmp_path / "other.json").write_text(json.dumps(config))

    with pytest.raises(ValueError, match="byte-level"):
        encode_documents(documents(spark, ["a"]), (tmp_path / "other.json").as_uri())


def test_piece_cache_eviction_does_not_change_ids():
    def encode_lengths(pieces):
        return [np.int32(len(piece)).tobytes() for piece in pieces]

    encode = PieceEncoder(encode_lengths, memory_bytes=1)

    for _ in range(3):
        assert encode(pa.array(["ab c  d", "", "ab"])).to_pylist() == [
            [2, 2, 3],
            [],
            [2],
        ]


def test_round_trip_job(spark, sample_dir):
    ids = reference_token_ids(jobs.WORD_TOKENIZER, read_texts(sample_dir))
    decoded = Tokenizer.from_file(tokenizer_path(jobs.WORD_TOKENIZER)).decode_batch(
        ids, False
    )

    assert sorted(map(tuple, jobs.bpe_round_trip(spark, sample_dir).collect())) == [
        (doc_id, len(token_ids), sha256(" ".join(map(str, token_ids))), sha256(text))
        for doc_id, (token_ids, text) in enumerate(zip(ids, decoded))
    ]


@pytest.fixture(scope="module")
def pieces():
    return SentencePieceProcessor(model_file=tokenizer_path(jobs.PIECE_MODEL))


@pytest.mark.parametrize("chunk_bytes", [4, 7, 1024])
def test_token_counts_are_independent_of_chunk_boundaries(spark, pieces, chunk_bytes):
    conflicting_df = documents(spark, TEXTS).withColumn("n_tokens", F.lit("x"))

    counts_df = count_tokens(
        conflicting_df, tokenizer_path(jobs.PIECE_MODEL), chunk_bytes
    )

    assert collect_ordered_column(counts_df, "n_tokens") == [
        len(pieces.encode(text or "")) for text in TEXTS
    ]


def test_running_counts_match_prefix_token_counts(spark, pieces):
    text = make_random_text(3, 40)

    counts_df = count_tokens(
        documents(spark, [text, None]), tokenizer_path(jobs.PIECE_MODEL), 10
    )

    prefixes = [text[:end] for end in range(10, len(text) + 10, 10)]
    assert collect_ordered_column(counts_df, "running_tokens") == [
        list(map(len, pieces.encode(prefixes))),
        [],
    ]


def test_prefix_scan_preserves_order():
    for size in range(20):
        items = [chr(97 + i) for i in range(size)]
        assert prefix_scan(items, operator.add) == list(accumulate(items))


def test_text_without_spaces_is_processed_once(monkeypatch):
    processed_chunks = []
    original_run = CountingTransducer.run

    def spy_run(self, state, text):
        processed_chunks.append(text)
        return original_run(self, state, text)

    monkeypatch.setattr(CountingTransducer, "run", spy_run)
    chunks = [f"{i:09b}" for i in range(300)]
    state_maps = [StateMap((), START_STATE), *(StateMap((chunk,)) for chunk in chunks)]

    scanned = prefix_scan(state_maps, CountingTransducer({"0": 0.0, "1": 0.0}).compose)

    assert sorted(processed_chunks) == chunks and scanned[-1].emitted == 9 * 300


def test_count_job(spark, sample_dir, pieces):
    texts = read_texts(sample_dir)
    counts = list(map(len, pieces.encode(texts)))

    assert sorted(map(tuple, jobs.token_counts(spark, sample_dir).collect())) == [
        (doc_id, len(text.encode()), count, count > 4096)
        for doc_id, (text, count) in enumerate(zip(texts, counts))
    ]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    shuffled_df = documents(spark, TEXTS).withColumn("start", F.lit("x")).repartition(5)
    store = TokenStore(spark, str(tmp_path_factory.mktemp("store")))
    return store.write(
        shuffled_df, tokenizer_path(jobs.STORE_TOKENIZER), block_bytes=4096
    )


def test_store_returns_token_ids_in_order(store):
    expected = [[*ids, 0] for ids in reference_token_ids(jobs.STORE_TOKENIZER, TEXTS)]
    offsets = [0, *accumulate(map(len, expected))][:-1]

    assert collect_ordered_column(store.read(), "ids") == expected
    assert (
        collect_ordered_column(store.read(), "start")
        == collect_ordered_column(store.index(), "start")
        == offsets
    )


def test_store_fetches_documents_by_id(spark, store):
    doc_ids_df = spark.createDataFrame(
        [(0,), (7,), (7,), (900,), (-1,), (None,)], "doc_id long"
    )

    all_docs = collect_by_doc_id(store.read())
    assert collect_by_doc_id(store.fetch(doc_ids_df)) == {
        doc_id: all_docs[doc_id] for doc_id in (0, 7, 900)
    }


def test_store_keeps_duplicate_and_null_doc_ids(spark, tmp_path):
    docs_df = documents(spark, ["a", "a", "b c", "d"], ids=[5, 5, None, 2])

    token_store = TokenStore(spark, str(tmp_path)).write(
        docs_df, tokenizer_path(jobs.STORE_TOKENIZER)
    )

    offsets = token_store.read().orderBy("start").select("doc_id", "start").collect()
    assert list(map(tuple, offsets)) == [(None, 0), (2, 3), (5, 5), (5, 7)]


def test_store_handles_all_identical_documents(spark, tmp_path):
    duplicates_df = documents(spark, [make_random_text(1, 50)] * 500)

    token_store = TokenStore(spark, str(tmp_path)).write(
        duplicates_df, tokenizer_path(jobs.STORE_TOKENIZER)
    )

    (ids,) = reference_token_ids(jobs.STORE_TOKENIZER, [make_random_text(1, 50)])
    assert collect_ordered_column(token_store.read(), "ids") == [[*ids, 0]] * 500


def test_dictionary_improves_compression_of_short_documents(
    spark, sample_dir, tmp_path
):
    short_docs_df = documents(spark, [text[:300] for text in read_texts(sample_dir)])

    def measure_frame_bytes(name: str, **options) -> int:
        store = TokenStore(spark, str(tmp_path / name))
        store.write(short_docs_df, tokenizer_path(jobs.STORE_TOKENIZER), **options)
        return store.index().agg(F.sum("length")).first()[0]

    assert measure_frame_bytes("with") < 0.85 * measure_frame_bytes(
        "without", dictionary_bytes=0
    )


def test_dictionary_is_trained_for_long_documents(spark, tmp_path):
    long_docs_df = documents(
        spark, [make_random_text(seed, 1500) for seed in range(40)]
    )

    TokenStore(spark, str(tmp_path)).write(
        long_docs_df, tokenizer_path(jobs.STORE_TOKENIZER)
    )

    assert (
        len(spark.read.parquet(str(tmp_path / "dictionary")).first().dictionary) > 1000
    )


def test_rejects_blocks_with_mismatched_dictionary(spark, store, tmp_path):
    spark.read.parquet(f"{store.folder}/blocks").write.parquet(str(tmp_path / "blocks"))
    mismatched_df = spark.createDataFrame(
        [(b"", sha256(""), 2)], "dictionary binary, sha256 string, b int"
    )
    mismatched_df.write.parquet(str(tmp_path / "dictionary"))

    with pytest.raises(Exception, match="another dictionary"):
        TokenStore(spark, str(tmp_path)).read().collect()


def test_store_job(spark, sample_dir):
    ids = [
        [*token_ids, 0]
        for token_ids in reference_token_ids(
            jobs.STORE_TOKENIZER, read_texts(sample_dir)
        )
    ]
    offsets = accumulate(map(len, ids), initial=0)

    result = jobs.stored_token_digests(spark, sample_dir).drop("frame_bytes")

    assert sorted(map(tuple, result.collect())) == [
        (
            doc_id,
            start,
            len(token_ids),
            zlib.crc32(np.array(token_ids, "<u4").tobytes()),
        )
        for doc_id, (start, token_ids) in enumerate(zip(offsets, ids))
    ]
