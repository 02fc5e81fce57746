"""Pack documents into training sequences using the minimum bin slack heuristic.

Based on Gupta and Ho, "A New Heuristic Algorithm for the One-Dimensional Bin-Packing Problem"
(1999), and Fleszar and Hindi, "New Heuristics for One-Dimensional Bin-Packing" (2002). Each document
is split into full windows and one remainder. The longest unassigned piece starts a window, and a
bitset subset-sum solver selects the lengths that best fill it. The resulting pattern is repeated
as often as the piece counts allow.

The plan is built from a histogram of lengths, so its size depends on the window capacity rather
than the corpus size. Each piece's position is derived from its rank among pieces of equal length.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludolake.llm.encoding import TokenIdSerializer
from ludolake.llm.tables import read_file
from ludolake.llm.tasks import (
    WorkerSingleton,
    arrow_schema,
    from_flat_bytes,
    iter_text_slices,
    build_record_batch,
)
from ludolake.operators.bounded import collect_bounded
from ludolake.operators.columns import create_local_df
from ludolake.sources.storage import materialize

ID_BYTES = 4

_PIECE_SCHEMA = "doc_id long, start long, length int, doc_tokens long, part int, ordinal long, ids binary"
_PLACEMENT_SCHEMA = (
    "length int, first long, end long, copies int, position long, stride int"
)


class Placement(NamedTuple):
    """Placement of the pieces of a given `length` with ranks in [`first`, `end`).

    Positions are global token offsets across all windows. Starting at `position`, a run of `copies`
    consecutive pieces is placed every `stride` tokens.
    """

    length: int
    first: int
    end: int
    copies: int
    position: int
    stride: int


def solve_subset_sum(counts: Mapping[int, int], capacity: int) -> Counter:
    """Return the piece counts by length that best fill `capacity` without exceeding it.

    Bit s of `reachable` is set if a subset of the pieces processed so far sums to s. Longer pieces
    are tried first, reserving short ones for gaps that only they can fill.
    """
    reachable = 1
    mask = (2 << capacity) - 1
    steps = []
    for length in sorted(counts, reverse=True):
        # Binary decomposition: groups of 1, 2, 4, ... can represent any number of copies.
        remaining = min(counts[length], capacity // length)
        group_size = 1
        while remaining:
            copies = min(group_size, remaining)
            steps.append((length, copies, reachable))
            reachable = (reachable | reachable << length * copies) & mask
            remaining = remaining - copies
            group_size = 2 * group_size
        if reachable >> capacity:
            break

    selected = Counter()
    total = reachable.bit_length() - 1
    for length, copies, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] += copies
            total -= length * copies
    return selected


def plan_windows(
    counts: Mapping[int, int], capacity: int, max_slack: int
) -> list[Placement]:
    """Return placements for all pieces, given their counts for each length from 1 to `capacity`.

    A length is deferred if no window containing it can be filled to within `max_slack` tokens.
    Deferred pieces are concatenated after the last window and may cross window boundaries.
    """
    remaining = {
        length: counts[length]
        for length in sorted(counts, reverse=True)
        if counts[length]
    }
    placements, deferred, position = [], {}, 0

    def add_placement(
        length: int,
        num_remaining: int,
        num_pieces: int,
        copies: int,
        start: int,
        stride: int,
    ) -> None:
        first_rank = counts[length] - num_remaining
        placements.append(
            Placement(
                length, first_rank, first_rank + num_pieces, copies, start, stride
            )
        )

    while remaining:
        longest = next(iter(remaining))
        pattern = Counter([longest])
        pattern += solve_subset_sum(
            remaining | {longest: remaining[longest] - 1}, capacity - longest
        )
        if capacity - sum(pattern.elements()) > max_slack:
            deferred[longest] = remaining.pop(longest)
            continue
        num_windows, start = (
            min(remaining[length] // copies for length, copies in pattern.items()),
            position,
        )
        for length, copies in pattern.items():
            add_placement(
                length, remaining[length], num_windows * copies, copies, start, capacity
            )
            start += copies * length
            remaining[length] -= num_windows * copies
            if not remaining[length]:
                del remaining[length]
        position += num_windows * capacity

    for length, num_pieces in deferred.items():
        add_placement(length, num_pieces, num_pieces, 1, position, length)
        position += num_pieces * length
    return placements


def _make_chunker(serializer: WorkerSingleton, capacity: int):
    schema = arrow_schema(_PIECE_SCHEMA)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        length_counts = np.zeros(capacity + 1, np.int64)
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_text_slices(batch["text"])
        ):
            encoded = list(serializer.get()(rows["text"]))
            token_counts = np.array([len(ids) // ID_BYTES for ids in encoded], np.int64)
            row_indices = np.repeat(
                np.arange(len(token_counts)), -(-token_counts // capacity)
            )
            starts = _positions_in_runs(row_indices) * capacity
            lengths = np.minimum(token_counts[row_indices] - starts, capacity)

            length_order = np.argsort(lengths, kind="stable")
            ordinals = length_counts[lengths]
            ordinals[length_order] += _positions_in_runs(lengths[length_order])
            length_counts += np.bincount(lengths, minlength=len(length_counts))

            data = np.frombuffer(b"".join(encoded), np.uint8)
            ids = from_flat_bytes(data, np.append(0, lengths.cumsum()) * ID_BYTES)
            columns = (
                starts,
                lengths,
                token_counts[row_indices],
                np.full(len(row_indices), partition_id),
                ordinals,
                ids,
            )
            yield build_record_batch(
                schema,
                dict(zip(schema.names, (rows["doc_id"].take(row_indices), *columns))),
            )

    return chunk_batches


def _positions_in_runs(sorted_values: np.ndarray) -> np.ndarray:
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)


@dataclass(frozen=True)
class SequencePacker:
    """Packs tokenized documents, each followed by `end_id`, into sequences of `capacity` tokens.

    Each document is split into full windows and one remainder. If no combination of remainders
    fills its window to within `max_slack` tokens, the remainder may be split once more. Every
    sequence except the last therefore has at most `max_slack` unused tokens, for any length
    distribution. With `max_slack` equal to `capacity`, documents that fit a window are never split.
    """

    tokenizer_file: str
    capacity: int = 1024
    end_id: int = 0
    max_slack: int = 8

    def __post_init__(self):
        if self.capacity < 1 or self.max_slack < 0:
            raise ValueError(
                "a sequence needs room for a token, and slack cannot be negative"
            )

    def pieces(self, documents: DataFrame) -> DataFrame:
        """Return one row per piece: doc_id, start, length, doc_tokens, sequence_id, offset and ids.

        `start` is the token offset within the document, and `offset` is the token offset within the
        sequence. Sequence ids are consecutive from 0. `ids` are little-endian unsigned 32-bit
        integers.

        Null or empty text yields only the end id, and text is never truncated. Every row is packed,
        including those with a duplicate or null `doc_id`. Pieces of equal length are placed in input
        partition and row order. Other columns are ignored. Empty input produces empty output.
        """
        spark = documents.sparkSession
        tokenizer_definition = read_file(spark, self.tokenizer_file).decode()
        serializer = WorkerSingleton(
            spark, TokenIdSerializer, tokenizer_definition, self.end_id, ID_BYTES
        )
        texts = documents.select(
            F.col("doc_id").cast("long"), F.col("text").cast("string")
        )
        pieces = materialize(
            texts.mapInArrow(_make_chunker(serializer, self.capacity), _PIECE_SCHEMA),
            "pieces",
        )
        return self._within_windows(self._positioned(pieces))

    def sequences(self, pieces: DataFrame, pad_id: int = 0) -> DataFrame:
        """Return one row per sequence with padded `ids` and its pieces' `doc_ids` and `lengths`."""
        sorted_pieces = F.sort_array(
            F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
        )
        padding = F.lit(pad_id.to_bytes(ID_BYTES, "little"))
        concatenated_ids = F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        )
        return (
            pieces.groupBy("sequence_id")
            .agg(sorted_pieces.alias("pieces"))
            .select(
                "sequence_id",
                F.rpad(concatenated_ids, self.capacity * ID_BYTES, padding).alias(
                    "ids"
                ),
                F.col("pieces.doc_id").alias("doc_ids"),
                F.col("pieces.length").alias("lengths"),
            )
        )

    def _positioned(self, pieces: DataFrame) -> DataFrame:
        """Add `position`, each piece's global token offset across all windows."""
        # At most one row per length and input partition, regardless of the number of pieces.
        counts = pieces.groupBy("length", "part").count()
        window_spec = Window.partitionBy("length").orderBy("part")
        preceding_count = (F.sum("count").over(window_spec) - F.col("count")).alias(
            "before"
        )
        counts = materialize(counts.select("*", preceding_count), "piece_counts")

        histogram = collect_bounded(
            counts.groupBy("length").sum("count"), "lengths", self.capacity
        )
        plan = plan_windows(dict(histogram), self.capacity, self.max_slack)
        placements = create_local_df(
            pieces.sparkSession, [entry._asdict() for entry in plan], _PLACEMENT_SCHEMA
        )

        placement_rank = F.col("before") + F.col("ordinal") - F.col("first")
        assigned = pieces.join(counts, ["length", "part"]).join(
            F.broadcast(placements), "length"
        )
        assigned = assigned.withColumn("turn", placement_rank).filter(
            "turn >= 0 AND turn < end - first"
        )
        position = F.expr(
            "position + turn DIV copies * stride + turn % copies * length"
        )
        return assigned.withColumn("position", position)

    def _within_windows(self, positioned: DataFrame) -> DataFrame:
        """Split pieces that cross a window boundary and assign each piece its `sequence_id`."""
        position = F.col("position")
        length = F.col("length")
        split_offset = F.col("skipped")
        remaining_capacity = self.capacity - position % self.capacity
        no_split = F.array(F.lit(0).cast("long"))
        splits = F.when(
            length > remaining_capacity, F.array_append(no_split, remaining_capacity)
        ).otherwise(no_split)
        offset = (position + split_offset) % self.capacity
        split_length = F.least(length - split_offset, self.capacity - offset)
        ids = F.substr(
            "ids",
            (split_offset * ID_BYTES + 1).cast("int"),
            (split_length * ID_BYTES).cast("int"),
        )
        return positioned.withColumn("skipped", F.explode(splits)).select(
            "doc_id",
            (F.col("start") + split_offset).alias("start"),
            split_length.alias("length"),
            "doc_tokens",
            F.expr(f"(position + skipped) DIV {self.capacity}").alias("sequence_id"),
            offset.alias("offset"),
            ids.alias("ids"),
        )
