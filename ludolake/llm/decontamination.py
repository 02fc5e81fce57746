"""Benchmark contamination detection using Wu-Manber multi-pattern search.

See Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching" (1994). The patterns are word
n-grams of the benchmark items. A shift table, indexed by the hash of the last byte block in the
search window, skips positions where no pattern can end. When the shift is zero, that block selects
a bucket of patterns, and those whose prefix also matches are compared byte by byte.

The n-grams are broadcast in size-bounded blocks, one at a time. A single block needs no corpus
shuffle. With multiple blocks, each pass materializes only its hits, and the combined hits are
joined to the documents once.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludolake.llm.expressions import text_hash, with_struct_fields
from ludolake.llm.tasks import WorkerSingleton, make_text_udf
from ludolake.llm.words import (
    SPACE,
    build_translation_table,
    byte_windows,
    normalize_word_spacing,
)
from ludolake.operators.columns import union_batches
from ludolake.operators.joins import lookup_join
from ludolake.sources.storage import materialize, release_materialized

# A word is a run of ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_WORD_BYTE_TABLE = build_translation_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

_RESULT_SCHEMA = "n_words long, hit_words array<int>, item_ids array<string>"
_HIT_COLUMNS = "hit_words", "item_ids"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_TABLE_BITS = 22
_LANE_BYTES = 1024

# The shortest pattern caps the shift distance, so group patterns by length and search each group.
_LENGTH_CLASSES = (12, 32)


class WuManber:
    """Finds every occurrence of a set of non-empty byte strings."""

    def __init__(self, patterns: list[bytes]):
        self._frame = min(255, *map(len, patterns))
        self._block = min(8, (self._frame + 1) // 2)
        self._last = self._frame - self._block
        prefixes = np.frombuffer(
            b"".join(pattern[: self._frame] for pattern in patterns), np.uint8
        )
        blocks = byte_windows(prefixes)
        starts = np.arange(len(patterns)) * self._frame

        self._shifts = np.full(1 << _TABLE_BITS, self._last + 1, np.uint8)
        for offset in range(self._last + 1):
            self._shifts[self._hash(blocks[starts + offset])] = self._last - offset

        keys = self._bucket_keys(blocks, starts)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._patterns = [patterns[i] for i in order]

    def _hash(self, blocks: np.ndarray) -> np.ndarray:
        masked_blocks = blocks & np.uint64((1 << 8 * self._block) - 1)
        return (masked_blocks * _HASH_MULTIPLIER >> np.uint64(64 - _TABLE_BITS)).astype(
            np.int64
        )

    def _bucket_keys(self, blocks: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Pack each window's last-block hash (high bits) and first-block hash (low bits)."""
        return self._hash(blocks[starts + self._last]) << _TABLE_BITS | self._hash(
            blocks[starts]
        )

    def _stops(self, blocks: np.ndarray, size: int) -> np.ndarray:
        """Return candidate (zero-shift) window positions, scanning the text in vectorized lanes."""
        end = size - self._frame + 1
        positions = np.arange(0, max(end, 0), _LANE_BYTES)
        lane_ends = np.minimum(positions + _LANE_BYTES, end)
        candidates = [positions[:0]]
        while len(positions):
            shifts = self._shifts[self._hash(blocks[positions + self._last])]
            candidates.append(positions[shifts == 0])
            positions = positions + np.maximum(shifts, 1)
            is_active = positions < lane_ends
            positions = positions[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(candidates)

    def find(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        """Yield (start, pattern) for every match, including overlaps, in no particular order."""
        blocks = byte_windows(np.frombuffer(text, np.uint8))
        candidates = self._stops(blocks, len(text))
        keys = self._bucket_keys(blocks, candidates)
        lows, highs = (
            np.searchsorted(self._keys, keys, side) for side in ("left", "right")
        )
        for start, low, high in np.column_stack([candidates, lows, highs])[
            lows < highs
        ].tolist():
            for pattern in self._patterns[low:high]:
                if text.startswith(pattern, start):
                    yield start, pattern


class _NgramMatcher:
    def __init__(self, ngrams: pa.Table):
        self._items = defaultdict(list)
        for ngram, item_id in zip(*ngrams.to_pydict().values()):
            self._items[f" {ngram} ".encode()].append(item_id)
        length_groups = defaultdict(list)
        for pattern in self._items:
            length_groups[
                sum(len(pattern) >= bound for bound in _LENGTH_CLASSES)
            ].append(pattern)
        self._searches = [WuManber(patterns) for patterns in length_groups.values()]

    def __call__(self, texts: pa.Array) -> tuple:
        data, offsets = normalize_word_spacing(texts, _WORD_BYTE_TABLE)
        text = data.tobytes()
        space_positions = np.flatnonzero(data == SPACE)
        word_offsets = np.searchsorted(space_positions, offsets)
        matches = [match for matcher in self._searches for match in matcher.find(text)]
        starts = np.array([start for start, _ in matches], np.int64)
        rows = np.searchsorted(offsets, starts, "right") - 1
        word_positions = np.searchsorted(space_positions, starts) - word_offsets[rows]

        hit_words = defaultdict(set)
        patterns = defaultdict(set)
        for row, word_pos, (_, pattern) in zip(
            rows.tolist(), word_positions.tolist(), matches
        ):
            hit_words[row].update(range(word_pos, word_pos + pattern.count(b" ") - 1))
            patterns[row].add(pattern)
        all_rows = range(len(texts))
        return (
            np.diff(word_offsets) - 1,
            [sorted(hit_words.get(row, ())) for row in all_rows],
            [self._item_ids(patterns.get(row, ())) for row in all_rows],
        )

    def _item_ids(self, patterns: set[bytes]) -> list[str]:
        return sorted(
            {item for pattern in patterns for item in self._items[pattern]} - {None}
        )


def extract_benchmark_ngrams(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return distinct (window, item_id) rows, where `window` is a space-joined word n-gram."""
    lowered = F.translate(
        F.col("text").cast("string"), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()
    )
    items = benchmark.select(
        F.col("item_id").cast("string"),
        F.regexp_extract_all(lowered, F.lit(_WORD_PATTERN), 0).alias("words"),
    ).filter(F.size("words") > 0)
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    ngrams = F.transform(
        starts, lambda pos: F.array_join(F.slice("words", pos, window_words), " ")
    )
    return items.select(F.explode(ngrams).alias("window"), "item_id").distinct()


def _iter_ngram_blocks(ngrams: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Yield n-grams in blocks of about `block_bytes` to limit how much is collected at once."""
    ngrams = materialize(ngrams, "windows")
    total_bytes = ngrams.agg(F.sum(F.octet_length("window"))).first()[0] or 0
    n_blocks = max(1, math.ceil(total_bytes / block_bytes))
    for block_id in range(n_blocks):
        yield ngrams.filter(
            F.pmod(F.xxhash64("window", "item_id"), n_blocks) == block_id
        ).toArrow()
    release_materialized(ngrams)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    block_bytes: int = 1 << 25,
) -> DataFrame:
    """Annotate documents with their n-gram overlap with a benchmark of (item_id, text) rows.

    Texts are compared word by word after ASCII lowercasing. An n-gram is `window_words` consecutive
    words of an item, or the entire item if it is shorter. Adds or replaces these columns:

    - `n_words`: the document's word count.
    - `hit_words`: sorted, zero-based positions of the words covered by a matching n-gram.
    - `item_ids`: IDs of the items that contain a matching n-gram, as sorted strings.

    Null or empty text in either input has no words. Items with a null ID produce hits but are not
    listed. Duplicate items count once, and duplicate documents are preserved. Texts are never
    truncated. An empty benchmark produces no hits, and empty `documents` produces no rows. Each
    `block_bytes` of n-grams requires one pass over the documents.
    """
    blocks = _iter_ngram_blocks(
        extract_benchmark_ngrams(benchmark, window_words), block_bytes
    )
    first_block_udf = make_text_udf(
        WorkerSingleton(documents.sparkSession, _NgramMatcher, next(blocks)),
        _RESULT_SCHEMA,
    )
    block_hits = [_materialize_hits(documents, block) for block in blocks]
    if not block_hits:
        return with_struct_fields(documents, first_block_udf(F.col("text")))

    agg_exprs = (F.flatten(F.collect_list(name)).alias(name) for name in _HIT_COLUMNS)
    other_hits = materialize(
        union_batches(*block_hits).groupBy("key").agg(*agg_exprs), "hits"
    )
    release_materialized(*block_hits)
    df = documents.drop("n_words", *_HIT_COLUMNS).select(
        F.struct("*").alias("row"), text_hash()
    )
    df = lookup_join(df, other_hits, ["key"], "left").withColumn(
        "own", first_block_udf(F.col("row.text"))
    )
    merged = (
        F.array_union(F.col("own")[name], F.coalesce(name, F.array()))
        for name in _HIT_COLUMNS
    )
    hit_columns = (
        F.array_sort(hits).alias(name) for name, hits in zip(_HIT_COLUMNS, merged)
    )
    return df.select("row.*", "own.n_words", *hit_columns)


def _materialize_hits(documents: DataFrame, ngrams: pa.Table) -> DataFrame:
    """Materialize one n-gram block's hits for each distinct text, keyed by text hash."""
    matcher = WorkerSingleton(documents.sparkSession, _NgramMatcher, ngrams)
    results = with_struct_fields(
        documents.select("text"), make_text_udf(matcher, _RESULT_SCHEMA)(F.col("text"))
    )
    hits = results.filter(F.size("hit_words") > 0).select(text_hash(), *_HIT_COLUMNS)
    materialized_hits = materialize(hits.distinct(), "block_hits")
    matcher.destroy()
    return materialized_hits


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    block_bytes: int = 1 << 25,
) -> DataFrame:
    """Drop documents that contain any benchmark n-gram and return the rest unchanged."""
    nested = documents.select(F.struct("*").alias("document"), "text")
    annotated = find_contamination(nested, benchmark, window_words, block_bytes)
    return annotated.filter(F.size("hit_words") == 0).select("document.*")
