"""Compressed bit-sliced index of key frequencies for each document in a block.

A key's counts are sliced into bit planes: plane k is the bitmap of the documents whose count has
bit k set (O'Neil and Quass, "Improved Query Performance with Variant Indexes", 1997). Only a
bitmap's non-zero bytes are stored, each as a two-byte *cell*: the byte's value followed by its
index.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ludolake.llm.tasks import to_flat_bytes, from_flat_bytes, run_starts

POSITION_BITS = 11
DOCUMENTS_PER_BLOCK = 1 << POSITION_BITS

_BYTE_TO_BITS = np.arange(256)[:, None] >> np.arange(8) & 1


class InvertedIndex(NamedTuple):
    """Keys in ascending order, with the document count, total frequency and bit planes of each."""

    keys: np.ndarray
    documents: np.ndarray
    uses: np.ndarray
    planes: pa.ListArray


def _run_ids(starts: np.ndarray, size: int) -> np.ndarray:
    return np.repeat(
        np.arange(len(starts), dtype=np.int32), np.diff(starts, append=size)
    )


def invert(keys: np.ndarray, positions: np.ndarray) -> InvertedIndex:
    """Build an inverted index from each occurrence's key (below 2**52) and document position."""
    postings = keys << POSITION_BITS | positions
    postings.sort()
    starts = run_starts(postings)
    counts = np.diff(starts, append=len(postings))
    postings = postings[starts]

    # A slot is a byte position that is non-zero in at least one of a key's bit planes.
    starts = run_starts(postings >> 3)
    slot_ids = _run_ids(starts, len(postings))
    slots = postings[starts] >> 3
    bit_masks = (1 << (postings & 7)).astype(np.uint8)
    starts = run_starts(slots >> 8)
    slot_key_ids = _run_ids(starts, len(slots))
    keys = slots[starts] >> 8

    union_bits = np.zeros(len(slots), np.uint8)
    totals, plane_counts = np.zeros((2, len(keys)), np.int64)
    planes = []
    while len(counts):
        bits = np.zeros(len(slots), np.uint8)
        is_set = counts & 1 == 1
        np.add.at(bits, slot_ids[is_set], bit_masks[is_set])
        union_bits |= bits
        nonzero = np.flatnonzero(bits)
        key_ids = slot_key_ids[nonzero]
        bits = bits[nonzero]
        np.add.at(
            totals, key_ids, np.bitwise_count(bits).astype(np.int64) << len(planes)
        )
        planes.append((key_ids, ((slots[nonzero] & 255) << 8 | bits).astype("<u2")))
        plane_counts[key_ids] = len(planes)
        has_more = counts > 1
        counts = counts[has_more] >> 1
        slot_ids = slot_ids[has_more]
        bit_masks = bit_masks[has_more]

    doc_counts = np.zeros(len(keys), np.int64)
    np.add.at(doc_counts, slot_key_ids, np.bitwise_count(union_bits).astype(np.int64))
    return InvertedIndex(
        keys, doc_counts, totals, _build_bit_planes(planes, plane_counts)
    )


def _build_bit_planes(
    planes: list[tuple[np.ndarray, np.ndarray]], plane_counts: np.ndarray
) -> pa.ListArray:
    """Regroup each plane's (key indices, cells) into a list of bitmaps per key."""
    offsets = np.append(0, plane_counts.cumsum())
    bitmap_ids = [
        offsets[key_ids] + plane_id for plane_id, (key_ids, _) in enumerate(planes)
    ]
    bitmap_ids = np.concatenate([offsets[:0], *bitmap_ids])
    cells = np.concatenate([np.zeros(0, "<u2"), *(cells for _, cells in planes)])
    ends = 2 * np.bincount(bitmap_ids, minlength=offsets[-1]).cumsum()
    bitmaps = from_flat_bytes(
        cells[np.argsort(bitmap_ids, kind="stable")], np.append(0, ends)
    )
    return pa.ListArray.from_arrays(offsets.astype(np.int32), bitmaps.cast(pa.binary()))


def weighted_counts(planes: pa.ListArray, weights: np.ndarray) -> np.ndarray:
    """Return the weighted sum of key frequencies for each document position in the block."""
    data, offsets = to_flat_bytes(planes.flatten())
    key_ids = pc.list_parent_indices(planes).to_numpy()
    plane_ids = np.arange(len(key_ids)) - np.searchsorted(key_ids, key_ids)
    cell_sums = np.zeros(1 << 16, np.int64)
    np.add.at(
        cell_sums,
        data.view("<u2"),
        np.repeat(weights[key_ids] << plane_ids, np.diff(offsets) // 2),
    )
    return (cell_sums.reshape(256, 256) @ _BYTE_TO_BITS).ravel()
