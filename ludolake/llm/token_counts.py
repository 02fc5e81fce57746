"""Count SentencePiece BPE tokens with a finite-state transducer.

The last token of a text is the unique token that ends there and is compatible with the preceding
token. The text read so far can therefore be summarized by its candidate token prefixes, the token
preceding each, and the differences between the token counts at those positions. This summary is the
state of a deterministic transducer whose transitions emit the change in token count. States are
compiled lazily, as the corpus reaches them.

Texts are split into fixed-size chunks, each chunk is independently converted to a state map, and a
parallel prefix scan composes the maps. Token ids are never produced.
"""

from collections.abc import Callable, Mapping
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ludolake.llm.expressions import with_struct_fields
from ludolake.llm.tables import read_file
from ludolake.llm.tasks import WorkerSingleton, to_flat_bytes, make_text_udf
from ludolake.llm.words import (
    WORD_BOUNDARY_MARKER,
    decode_utf8,
    find_whitespace_splits,
    deduplicate_pieces,
    merge_positions,
)

START_STATE = 0

_CODE_BITS = 21
_MAX_CACHED_TRANSITIONS = 700_000
_PAIRS_REMEMBERED = 1 << 18
_MAX_CACHED_CHUNKS = 1 << 14


class StateMap(NamedTuple):
    """The transition function of a text span over all transducer states.

    A space after a word has the same effect in every state, so only the `head` before the first
    such space depends on the entry state; the rest emits `emitted` tokens and ends in state `exit`.
    A span with no such space consists only of a head and has no `exit`. The head is stored as
    separate chunks so that each is run only once, however many compositions include it.
    """

    head: tuple[str, ...]
    exit: int | None = None
    emitted: int = 0


class CountingTransducer:
    """Token-counting transducer for BPE that merges by highest score, then leftmost position."""

    def __init__(self, scores: Mapping[str, float]):
        self._scores = dict(scores)
        self._openings = {
            piece[:end] for piece in scores for end in range(1, len(piece))
        }
        self._follows = lru_cache(_PAIRS_REMEMBERED)(self._stay_apart)
        self.reset()

    def reset(self) -> None:
        """Clear all states except START_STATE.

        A state is a tuple of (token prefix, previous token, count delta) entries.
        """
        self._states = [(("", "", 0),)]
        self._numbers = {self._states[START_STATE]: START_STATE}
        self._shared: dict[tuple, tuple] = {}
        self.transitions: dict[int, tuple[int, int]] = {}
        self._run_chunk = lru_cache(_MAX_CACHED_CHUNKS)(self.run)

    def _stay_apart(self, prev: str, token: str) -> bool:
        symbols = list(prev + token)
        get_score = self._scores.get
        while len(symbols) > 1:
            pair_scores = enumerate(
                map(get_score, map(str.__add__, symbols, symbols[1:]))
            )
            best = min(
                ((-score, i) for i, score in pair_scores if score is not None),
                default=None,
            )
            if best is None:
                break
            i = best[1]
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        return symbols == ([prev, token] if prev else [token])

    def _compile(self, state: int, code_point: int) -> tuple[int, int]:
        character = WORD_BOUNDARY_MARKER if code_point == ord(" ") else chr(code_point)
        if character not in self._scores:
            return START_STATE, len(character.encode())
        candidates = self._states[state >> _CODE_BITS]
        extended = [(text + character, prev, delta) for text, prev, delta in candidates]
        last_token, emitted = next(
            (text, delta + 1)
            for text, prev, delta in extended
            if text in self._scores and self._follows(prev, text)
        )
        pending = [
            (text, prev, delta - emitted)
            for text, prev, delta in extended
            if text in self._openings
        ]
        target = tuple(
            self._shared.setdefault(item, item)
            for item in [*pending, ("", last_token, 0)]
        )
        if target not in self._numbers:
            self._numbers[target] = len(self._states) << _CODE_BITS
            self._states.append(target)
        return self._numbers[target], emitted

    def run(self, state: int, text: str) -> tuple[int, int]:
        """Consume the text and return the resulting state and the number of tokens added."""
        transitions, total = self.transitions, 0
        for code_point in map(ord, text):
            transition = transitions.get(state + code_point)
            if transition is None:
                transition = transitions[state + code_point] = self._compile(
                    state, code_point
                )
            state, emitted = transition
            total += emitted
        return state, total

    def compose(self, first: StateMap, second: StateMap) -> StateMap:
        """Compose the state maps of two consecutive spans. This operation is associative."""
        if first.exit is None:
            return StateMap(first.head + second.head, second.exit, second.emitted)
        state = first.exit
        total = first.emitted + second.emitted
        for chunk in second.head:
            state, emitted = self._run_chunk(state, chunk)
            total += emitted
        return StateMap(
            first.head, state if second.exit is None else second.exit, total
        )


def prefix_scan(items: list, compose: Callable) -> list:
    """Compute an inclusive prefix scan in O(log n) rounds of independent steps."""
    if len(items) < 2:
        return items
    scanned_pairs = prefix_scan(list(map(compose, items[0::2], items[1::2])), compose)
    scanned = list(items)
    scanned[1::2] = scanned_pairs
    scanned[2::2] = map(compose, scanned_pairs, items[2::2])
    return scanned


def _piece_scores(model_proto: bytes) -> dict[str, float]:
    processor = SentencePieceProcessor(model_proto=model_proto)
    piece_ids = range(processor.get_piece_size())
    reserved_checks = (processor.is_control, processor.is_unknown, processor.is_byte)
    scores = {
        processor.id_to_piece(id_): processor.get_score(id_)
        for id_ in piece_ids
        if not any(check(id_) for check in reserved_checks)
    }
    probe = " Ａ\t  b "
    if not (
        processor.normalize(probe) == f" {probe}".replace(" ", WORD_BOUNDARY_MARKER)
        and sum(map(processor.is_byte, piece_ids)) == 256
        and all(score.is_integer() for score in scores.values())
        and not any(
            WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
            for piece in scores
        )
        and set("".join(scores)) <= scores.keys()
    ):
        raise ValueError(
            "only BPE models with byte fallback that keep text as it is are supported"
        )
    return scores


class _ChunkCounter:
    def __init__(self, scores: Mapping[str, float], chunk_bytes: int):
        self._transducer = CountingTransducer(scores)
        self._chunk_bytes = chunk_bytes

    def _chunk_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return an offset every `chunk_bytes` of each text, moved back to a character boundary."""
        counts = -(-np.diff(offsets) // self._chunk_bytes)
        chunk_indices = np.arange(counts.sum()) - np.repeat(
            counts.cumsum() - counts, counts
        )
        text_starts = np.repeat(offsets[:-1], counts)
        starts = text_starts + chunk_indices * self._chunk_bytes
        for _ in range(3):
            starts -= (data[starts] >> 6 == 0b10) & (starts > text_starts)
        return starts

    def _state_maps(self, data: np.ndarray, starts: np.ndarray) -> list[StateMap]:
        """Build each chunk's state map. Pieces that start with a space are run once per batch."""
        splits = merge_positions(
            len(data), starts, find_whitespace_splits(data, b" "), [len(data)]
        )
        unique_pieces, indices = deduplicate_pieces(data, splits)
        pieces = decode_utf8(unique_pieces)
        results = [self._transducer.run(START_STATE, piece) for piece in pieces]
        exits, emitted = np.array(results, np.int64).reshape(-1, 2).T
        totals = emitted[indices].cumsum()
        heads = np.searchsorted(splits, starts)
        tails = np.append(heads[1:], len(indices))[: len(heads)] - 1
        columns = (
            indices[heads],
            tails > heads,
            exits[indices[tails]],
            totals[tails] - totals[heads],
        )
        return [
            StateMap((pieces[head],), state if has_exit else None, count)
            for head, has_exit, state, count in zip(
                *(column.tolist() for column in columns)
            )
        ]

    def __call__(self, texts: pa.Array) -> tuple:
        transducer = self._transducer
        if len(transducer.transitions) > _MAX_CACHED_TRANSITIONS:
            transducer.reset()
        data, offsets = to_flat_bytes(texts)
        starts = self._chunk_starts(data, offsets)
        maps = self._state_maps(data, starts)
        boundaries = np.searchsorted(starts, offsets).tolist()
        initial_map = StateMap((), *transducer.run(START_STATE, WORD_BOUNDARY_MARKER))
        counts = [
            [
                prefix.emitted
                for prefix in prefix_scan(
                    [initial_map, *maps[start:end]], transducer.compose
                )[1:]
            ]
            for start, end in zip(boundaries, boundaries[1:])
        ]
        return (
            np.diff(offsets),
            [totals[-1] if totals else 0 for totals in counts],
            counts,
        )


def count_tokens(
    documents: DataFrame, model_file: str, chunk_bytes: int = 1024
) -> DataFrame:
    """Count the SentencePiece BPE tokens in each document's `text`.

    Adds or replaces the columns `n_bytes` (UTF-8), `n_tokens` (excluding BOS and EOS tokens) and
    `running_tokens`: the token count of the text if truncated after each chunk, which shows where
    it exceeds a context window. Null and empty texts have 0 tokens and no chunks. Texts of any
    length are counted in full, and duplicate rows are counted separately. Empty input produces
    empty output, and no shuffle is needed.
    """
    if chunk_bytes < 4:
        raise ValueError("a chunk must be able to hold any character")
    spark = documents.sparkSession
    scores = _piece_scores(read_file(spark, model_file))
    counter = WorkerSingleton(spark, _ChunkCounter, scores, chunk_bytes)
    count_udf = make_text_udf(
        counter, "n_bytes long, n_tokens long, running_tokens array<long>"
    )
    return with_struct_fields(documents, count_udf(F.col("text")))
