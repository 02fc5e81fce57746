"""Vectorized splitting of UTF-8 text batches into words and pieces."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ludolake.llm.tasks import to_flat_bytes, from_flat_bytes, to_python_list

SPACE = ord(" ")
WHITESPACE = b" \t\n\v\f\r"

# The character SentencePiece uses to represent a space.
WORD_BOUNDARY_MARKER = "▁"

# The second-to-last byte of every multi-byte whitespace character and of the U+2581 marker.
_WHITESPACE_PREFIX_BYTES = (0x80, 0x81, 0x96, 0x9A, 0xA0, 0xC2)


def build_translation_table(separators: Iterable[int]) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps `separators` to spaces."""
    separators = set(separators)
    return bytes(
        SPACE if byte in separators else byte for byte in bytes(range(256)).lower()
    )


def byte_level_char_map() -> dict[int, int]:
    """Map the placeholder code points of a byte-level vocabulary back to their bytes.

    Printable Latin-1 characters represent themselves; other bytes use code points from U+0100.
    """
    unprintable = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == 32
    ]
    return {256 + index: byte for index, byte in enumerate(unprintable)}


def normalize_word_spacing(
    texts: pa.Array, table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as flat bytes and offsets, with exactly one space around every word.

    A text with no words becomes a single space. Consecutive spaces occur only between texts.
    """
    space, empty = (pa.scalar(value, pa.large_binary()) for value in (b" ", b""))
    padded = pc.binary_join_element_wise(
        space, texts.cast(pa.large_binary()), space, empty
    )
    data, offsets = to_flat_bytes(padded)
    data = np.frombuffer(data.tobytes().translate(table), np.uint8)
    is_space = data == SPACE
    is_redundant = np.concatenate([[False], is_space[1:] & is_space[:-1]])
    is_redundant[offsets[:-1]] = False
    return data[~is_redundant], offsets - np.searchsorted(
        np.flatnonzero(is_redundant), offsets
    )


def byte_windows(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte sliding window starting at each position as a little-endian integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def find_whitespace_splits(data: np.ndarray, blanks: bytes) -> np.ndarray:
    """Return the positions of `blanks` that are guaranteed to follow a non-whitespace character."""
    positions = np.flatnonzero(data[1:] <= SPACE) + 1
    prev = data[positions - 1]
    after_whitespace = (prev <= SPACE) | (prev >= 0x80) & np.isin(
        data[positions - 2], _WHITESPACE_PREFIX_BYTES
    )
    return positions[np.isin(data[positions], list(blanks)) & ~after_whitespace]


def _find_punctuation_splits(data: np.ndarray, marks: bytes) -> np.ndarray:
    is_punctuation = np.zeros(len(data), bool)
    for mark in marks:
        is_punctuation |= data == mark
    positions = np.flatnonzero(is_punctuation[1:]) + 1
    prev_lower = data[positions - 1] | 0x20
    return positions[(prev_lower >= ord("a")) & (prev_lower <= ord("z"))]


def merge_positions(size: int, *position_arrays: np.ndarray) -> np.ndarray:
    """Merge arrays of positions from 0 to `size` into one sorted, deduplicated array."""
    mask = np.zeros(size + 1, bool)
    for positions in position_arrays:
        mask[positions] = True
    return np.flatnonzero(mask)


def deduplicate_pieces(
    data: np.ndarray, splits: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode the pieces between `splits`, returning the unique values and indices."""
    encoded = from_flat_bytes(data, splits).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def decode_utf8(pieces: pa.Array) -> list[str]:
    """Decode the pieces, substituting the replacement character for invalid UTF-8."""
    return [piece.decode(errors="replace") for piece in to_python_list(pieces)]


class PieceEncoder:
    """Caching encoder for tokenizers whose tokens never span a word and the whitespace after it.

    Texts are split before whitespace in `blanks` that follows a word, and before punctuation in
    `marks` that follows an ASCII letter. Each distinct piece is encoded once. Results are cached
    across batches in two Arrow arrays; when they exceed `memory_bytes`, the least recently used
    half is evicted.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], Iterable[bytes] | pa.Array],
        memory_bytes: int = 1 << 26,
        blanks: bytes = WHITESPACE,
        marks: bytes = b"",
    ):
        self._encode = encode
        self._memory_bytes = memory_bytes
        self._blanks, self._marks = blanks, marks
        self._pieces = self._ids = pa.array([], pa.large_binary())
        self._last_used = np.zeros(0, np.int32)
        self._batch = 0

    def __call__(self, texts: pa.Array) -> pa.LargeListArray:
        """Return each text's token ids. `encode` must return a piece's ids as native int32 bytes."""
        data, offsets = to_flat_bytes(texts)
        inner_splits = find_whitespace_splits(
            data, self._blanks
        ), _find_punctuation_splits(data, self._marks)
        splits = merge_positions(len(data), offsets, *inner_splits)
        pieces, piece_indices = deduplicate_pieces(data, splits)
        cache_indices = self._remembered(pieces)
        ids, id_offsets = to_flat_bytes(self._ids.take(cache_indices[piece_indices]))
        self._forget_stale(cache_indices)
        starts = id_offsets[np.searchsorted(splits, offsets)] // 4
        return pa.LargeListArray.from_arrays(starts, ids.view(np.int32))

    def _remembered(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct piece, encoding and caching any misses."""
        matches = pc.index_in(self._pieces, pieces).fill_null(-1).to_numpy()
        cache_indices = np.full(len(pieces), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        new_pieces = pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = np.arange(len(new_pieces)) + len(
            self._pieces
        )
        new_ids = pa.array(self._encode(decode_utf8(new_pieces)), pa.large_binary())
        self._pieces = pa.concat_arrays([self._pieces, new_pieces])
        # Release the old pieces array before copying the ids array to limit peak memory.
        pa.default_memory_pool().release_unused()
        self._ids = pa.concat_arrays([self._ids, new_ids])
        self._last_used = np.append(
            self._last_used, np.zeros(len(new_pieces), np.int32)
        )
        return cache_indices

    def _forget_stale(self, used_indices: np.ndarray) -> None:
        self._batch += 1
        self._last_used[used_indices] = self._batch
        if self._pieces.nbytes + self._ids.nbytes > self._memory_bytes:
            pa.default_memory_pool().release_unused()
            most_recent = np.argsort(self._last_used)[(len(self._last_used) + 1) // 2 :]
            self._pieces, self._ids = self._pieces.take(most_recent), self._ids.take(
                most_recent
            )
            self._last_used = self._last_used[most_recent]
