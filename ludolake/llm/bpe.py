"""Backtracking byte-pair encoding (BPE) and offset-table decoding.

A token sequence matches the BPE output if and only if every adjacent pair is compatible, meaning
that encoding the pair's text alone yields the same two tokens. The encoder therefore does not need
to replay merges. It takes the longest Aho-Corasick match at the current position, falls back to
shorter tokens until one is compatible with the previous token, and backtracks if none is. No
position is entered twice, so the running time is linear in the word length.
"""

import json
import re
from array import array
from collections.abc import Mapping, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ludolake.llm.expressions import with_struct_fields
from ludolake.llm.tables import read_file
from ludolake.llm.tasks import WorkerSingleton, make_text_udf
from ludolake.llm.words import PieceEncoder, decode_utf8, byte_level_char_map

_NO_MERGE_RANK = 1 << 30
# The cache size is prime so that the slot depends on both tokens of a pair.
_PAIRS_REMEMBERED = (1 << 18) - 5
_PIECE_BYTES = 1 << 25
_ROWS_PER_BATCH = 200

# Encoding needs about 12 times the input size in working memory.
_SLICE_BYTES = 2 << 20

# Probe text, split before whitespace, covering cases where common pre-tokenizers differ.
_PROBE_PIECES = ("It's", " a.", "\n\nb,", "\t12", "  ?!", "\r\n É", " 3", " \n")


class BacktrackingEncoder:
    """Encodes individual words, given a vocabulary and its merges in rank order."""

    def __init__(
        self,
        vocab: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        suffix: str = "",
    ):
        vocab_size = max(vocab.values()) + 1
        merged_tokens = {left + right for left, right in merges}
        if len(merged_tokens) < len(merges):
            raise ValueError("each token must come from one merge")

        # Represent each token as a pattern with one character per base (unmerged) symbol.
        patterns = {
            id_: chr(id_ + 1)
            for token, id_ in vocab.items()
            if token not in merged_tokens
        }
        symbols = {
            token: patterns[id_] for token, id_ in vocab.items() if id_ in patterns
        }
        self._inner = {
            ord(token): pattern for token, pattern in symbols.items() if len(token) == 1
        }
        self._final = {chr(code): symbols[chr(code) + suffix] for code in self._inner}

        self._ranks = [-1] * vocab_size
        self._parts = [None] * vocab_size
        self._merge_ranks = {}
        for rank, (left, right) in enumerate(merges):
            token, parts = vocab[left + right], (vocab[left], vocab[right])
            if (
                parts[0] in patterns
                and parts[1] in patterns
                and self._stay_apart(*parts)
            ):
                patterns[token] = patterns[parts[0]] + patterns[parts[1]]
                self._ranks[token], self._parts[token], self._merge_ranks[parts] = (
                    rank,
                    parts,
                    rank,
                )

        self._matches = ahocorasick.Automaton()
        self._lengths = [0] * vocab_size
        self._shorter = [None] * vocab_size
        token_ids = {pattern: token for token, pattern in patterns.items()}
        for pattern, token in token_ids.items():
            self._matches.add_word(pattern, (len(pattern) - 1, token))
            self._lengths[token] = len(pattern)
            prefixes = (pattern[:end] for end in range(len(pattern) - 1, 0, -1))
            self._shorter[token] = next(
                (token_ids[p] for p in prefixes if p in token_ids), None
            )
        self._matches.make_automaton()
        # A full compatibility table would have billions of entries, so cache results on demand.
        self._verdicts = array("q", [-1]) * _PAIRS_REMEMBERED

    def _compatible(self, left: int, right: int) -> int:
        """Memoize `_stay_apart`. A slot stores its latest pair, with the result in the low bit."""
        pair_key = left << 31 | right
        slot = pair_key % _PAIRS_REMEMBERED
        cached = self._verdicts[slot]
        if cached >> 1 != pair_key:
            cached = self._verdicts[slot] = pair_key << 1 | self._stay_apart(
                left, right
            )
        return cached & 1

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether BPE keeps two adjacent tokens separate.

        Undoes their merges in reverse order, checking that no cross-boundary merge applies first.
        """
        ranks, rank_limit = self._ranks, _NO_MERGE_RANK
        while self._merge_ranks.get((left, right), _NO_MERGE_RANK) >= rank_limit:
            if ranks[left] > ranks[right]:
                rank_limit = ranks[left]
                left = self._parts[left][1]
            elif ranks[right] >= 0:
                rank_limit = ranks[right] + 1
                right = self._parts[right][0]
            else:
                return True
        return False

    def encode(self, word: str) -> list[int]:
        """Return the token IDs of a non-empty word."""
        symbols = word[:-1].translate(self._inner) + self._final[word[-1]]
        n_symbols = len(symbols)
        lengths = self._lengths
        longest_prefix = self._shorter
        longest_match = [None] * (n_symbols + 1)
        for last_pos, (offset, token) in self._matches.iter(symbols):
            longest_match[last_pos - offset] = token

        ids = []
        pos = 0
        token = longest_match[0]
        dead_ends = set()
        while pos < n_symbols:
            if token is None:
                dead_ends.add(pos)
                token = ids.pop()
                pos -= lengths[token]
            end = pos + lengths[token]
            if end not in dead_ends and (not ids or self._compatible(ids[-1], token)):
                ids.append(token)
                pos, token = end, longest_match[end]
            else:
                token = longest_prefix[token]
        return ids


def _splits_on_whitespace(tokenizer: Tokenizer) -> bool:
    """Return whether pre-tokenization is byte-level and unaffected by splitting at whitespace."""
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str

    def split_words(text: str) -> list[str]:
        return [
            word
            for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalize(text))
        ]

    if not tokenizer.pre_tokenizer or split_words("é") != [
        "é".encode().decode("latin-1")
    ]:
        return False
    return split_words("".join(_PROBE_PIECES)) == sum(
        map(split_words, _PROBE_PIECES), []
    )


def _check_supported(definition: str) -> None:
    config = json.loads(definition)
    model = config["model"]
    added_tokens = config["added_tokens"]
    model_supported = model["type"] == "BPE" and not any(
        map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
    )
    added_tokens_supported = not any(
        token[flag]
        for token in added_tokens
        for flag in ("single_word", "lstrip", "rstrip", "normalized")
    )
    decoder_supported = (
        not config["decoder"] or config["decoder"]["type"] == "ByteLevel"
    )
    is_supported = model_supported and added_tokens_supported and decoder_supported
    if not (is_supported and _splits_on_whitespace(Tokenizer.from_str(definition))):
        raise ValueError(
            "only byte-level BPE that splits its text at white space is supported"
        )


def _build_pre_tokenizer(config: dict) -> Tokenizer:
    """Build the configured normalizer and pre-tokenizer without a second copy of the vocabulary."""
    components = {name: config.get(name) for name in ("normalizer", "pre_tokenizer")}
    empty_model = {"type": "BPE", "vocab": {}, "merges": []}
    return Tokenizer.from_str(json.dumps(components | {"model": empty_model}))


class _TextEncoder:
    """Normalizes and pre-tokenizes text as configured, then encodes each word by backtracking."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        model = config["model"]
        tokenizer = _build_pre_tokenizer(config)
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        suffix = model["end_of_word_suffix"] or ""
        self._words = BacktrackingEncoder(model["vocab"], merges, suffix)
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._around_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._pieces = PieceEncoder(
            lambda pieces: map(self._encode_piece, pieces), _PIECE_BYTES
        )

    def _encode_piece(self, piece: str) -> bytes:
        ids = array("i")
        for part in self._around_added.split(piece):
            if part in self._added:
                ids.append(self._added[part])
            else:
                for word, _ in self._split(self._normalize(part)):
                    ids.extend(self._words.encode(word))
        return ids.tobytes()

    def __call__(self, texts: pa.Array) -> tuple:
        return (self._pieces(texts),)


class OffsetDecoder:
    """Decodes token IDs using an offset table into a single buffer of token bytes."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        self._byte_level = bool(config["decoder"])
        char_map = byte_level_char_map()
        tokens = {
            id_: (
                token.translate(char_map).encode("latin-1")
                if self._byte_level
                else token.encode()
            )
            for token, id_ in config["model"]["vocab"].items()
        }
        tokens |= {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        self._table = pa.array(
            [tokens.get(id_) for id_ in range(max(tokens) + 1)], pa.binary()
        )

    def __call__(self, ids: pa.Array) -> pa.Array:
        """Decode each list of IDs, treating null lists as empty and skipping unknown IDs."""
        batch_starts = range(0, max(len(ids), 1), _ROWS_PER_BATCH)
        return pa.concat_arrays(
            [self._decode(ids[i : i + _ROWS_PER_BATCH]) for i in batch_starts]
        )

    def _decode(self, ids: pa.Array) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        in_range = (flat_ids >= 0) & (flat_ids < len(self._table))
        tokens = self._table.take(pa.array(flat_ids, mask=~in_range))
        offsets = np.concatenate(
            [[0], pc.list_value_length(ids).fill_null(0).to_numpy().cumsum()]
        )
        offsets -= np.searchsorted(np.flatnonzero(tokens.is_null()), offsets)
        token_lists = pa.ListArray.from_arrays(
            offsets.astype(np.int32), tokens.drop_null()
        )
        joined = pc.binary_join(token_lists, b"" if self._byte_level else b" ")
        return pa.array(decode_utf8(joined), pa.string())


class _RoundTripCodec:
    def __init__(self, definition: str):
        self._encode = _TextEncoder(definition)
        self._decode = OffsetDecoder(definition)

    def __call__(self, texts: pa.Array) -> tuple:
        (ids,) = self._encode(texts)
        return ids, self._decode(ids)


def _load_tokenizer_definition(df: DataFrame, tokenizer_file: str) -> str:
    definition = read_file(df.sparkSession, tokenizer_file).decode()
    _check_supported(definition)
    return definition


def encode_documents(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add or replace the `ids` column with the token IDs of each document's full `text`.

    `tokenizer_file` uses the `tokenizers` library format. The IDs match that library's output with
    no special tokens added, no padding and no truncation. Null text is treated as empty and yields
    no IDs. Rows are encoded independently without a shuffle, so duplicates are preserved and empty
    input produces empty output.
    """
    model = WorkerSingleton(
        documents.sparkSession,
        _TextEncoder,
        _load_tokenizer_definition(documents, tokenizer_file),
    )
    encode_udf = make_text_udf(model, "ids array<int>", _SLICE_BYTES)
    return with_struct_fields(documents, encode_udf(F.col("text")))


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add or replace the `decoded` column with the text decoded from `ids`.

    Special tokens are preserved. If the file specifies no decoder, tokens are joined with spaces.
    Null or empty `ids` decode to an empty string, unknown IDs are skipped, and invalid UTF-8
    becomes the replacement character.
    """
    model = WorkerSingleton(
        encoded.sparkSession,
        OffsetDecoder,
        _load_tokenizer_definition(encoded, tokenizer_file),
    )

    def decode(ids: pa.Array) -> pa.Array:
        return model.get()(ids)

    return encoded.withColumn("decoded", F.arrow_udf(decode, "string")("ids"))


def encode_and_decode(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Combine `encode_documents` and `decode_documents` in a single Python worker per task."""
    model = WorkerSingleton(
        documents.sparkSession,
        _RoundTripCodec,
        _load_tokenizer_definition(documents, tokenizer_file),
    )
    round_trip_udf = make_text_udf(
        model, "ids array<int>, decoded string", _SLICE_BYTES
    )
    return with_struct_fields(documents, round_trip_udf(F.col("text")))
