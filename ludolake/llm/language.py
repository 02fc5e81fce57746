"""Language identification by cross-parsing.

Based on Ziv and Merhav, "A Measure of Relative Entropy Between Individual Sequences" (1993). A text
is greedily parsed into phrases, each the longest match in a language's reference text. A suffix
automaton built from the reference finds the matches with one transition per byte. Each phrase costs
the logarithm of the reference length, which makes references of different sizes comparable. The
language with the lowest cost in bits is predicted. If that cost exceeds the uncompressed size of
the text, none of the languages is considered a match.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludolake.llm.expressions import with_struct_fields
from ludolake.llm.tasks import WorkerSingleton, make_text_udf
from ludolake.llm.words import build_translation_table, normalize_word_spacing
from ludolake.operators.bounded import collect_bounded

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_RESULT_SCHEMA = (
    "lang_pred string, score double, confidence double, bits_per_byte double"
)
_LETTER_BYTE_TABLE = build_translation_table(
    byte for byte in range(128) if not chr(byte).isalpha()
)
_PASSAGE_PATTERN = r"(?s).{1,200}"
_HASH_RANGE = 1 << 40
_UNSEEN_BYTE_BITS = 24
_PLAIN_BYTE_BITS = 8

# Texts are split into segments so that parsing can be vectorized. Parses that start at different
# offsets converge quickly, so the tail of a segment nearly always predicts the start state of the
# next one.
_SEGMENT_BYTES = 256
_WARMUP_BYTES = 64


class SuffixAutomaton:
    """Minimal automaton that recognizes exactly the substrings of a text (Blumer et al.)."""

    def __init__(self, text: bytes):
        edges = [{}]
        suffix_links = [-1]
        depths = [0]
        last = 0
        for byte in text:
            state, last = last, len(edges)
            edges.append({})
            suffix_links.append(0)
            depths.append(depths[state] + 1)
            while state >= 0 and byte not in edges[state]:
                edges[state][byte] = last
                state = suffix_links[state]
            if state < 0:
                continue
            target = edges[state][byte]
            if depths[target] == depths[state] + 1:
                suffix_links[last] = target
                continue
            clone = len(edges)
            edges.append(dict(edges[target]))
            suffix_links.append(suffix_links[target])
            depths.append(depths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and edges[state].get(byte) == target:
                edges[state][byte] = clone
                state = suffix_links[state]

        # Symbol 0 is reserved for bytes that do not occur in the text.
        self.symbols = np.zeros(256, np.uint8)
        self.symbols[list(edges[0])] = np.arange(1, len(edges[0]) + 1)
        self._shape = len(edges), len(edges[0]) + 1
        triples = [
            (state, *edge) for state, out in enumerate(edges) for edge in out.items()
        ]
        self._edges = np.array(triples, np.int32).T

    def _steps(self) -> np.ndarray:
        """Build the flattened transition table, indexed by state and symbol.

        Each entry is twice the next state's row offset, plus 1 if the transition starts a phrase.
        Only the edges are kept between batches, so at most one dense table is in memory at a time.
        """
        states, edge_bytes, targets = self._edges
        symbols = self.symbols[edge_bytes]
        entries = targets * self._shape[1] * 2
        root_transitions = np.zeros(self._shape[1], np.int32)
        root_transitions[symbols[states == 0]] = entries[states == 0] + 1
        transitions = np.tile(root_transitions, (self._shape[0], 1))
        transitions[states[states > 0], symbols[states > 0]] = entries[states > 0]
        return transitions.ravel()

    def _parse(
        self, transitions: np.ndarray, segments: np.ndarray, states: np.ndarray
    ) -> tuple:
        phrase_counts = np.zeros(len(states), np.int32)
        for row in segments:
            states = transitions.take((states >> 1) + self.symbols.take(row))
            phrase_counts += states & 1
        return states, phrase_counts

    def count_phrases(
        self, segments: np.ndarray, text_starts: np.ndarray
    ) -> np.ndarray:
        """Count the longest-match phrases in each text from `split_segments`.

        Bytes missing from the reference are not part of any phrase. A segment is reparsed if its
        predicted start state differs from the previous segment's end state.
        """
        transitions = self._steps()
        is_continuation = np.ones(segments.shape[1], bool)
        is_continuation[text_starts] = False
        warmup_states, _ = self._parse(
            transitions,
            segments[-_WARMUP_BYTES:],
            np.zeros(len(is_continuation), np.int32),
        )
        start_states = np.roll(warmup_states, 1) * is_continuation
        end_states, phrase_counts = self._parse(transitions, segments, start_states)

        for i in np.flatnonzero(
            start_states != np.roll(end_states, 1) * is_continuation
        ).tolist():
            while (
                i < len(end_states)
                and is_continuation[i]
                and start_states[i] != end_states[i - 1]
            ):
                start_states[i], state, count, table = (
                    end_states[i - 1],
                    int(end_states[i - 1]),
                    0,
                    transitions.data,
                )
                for symbol in self.symbols.take(segments[:, i]).tolist():
                    state = table[(state >> 1) + symbol]
                    count += state & 1
                end_states[i], phrase_counts[i] = state, count
                i += 1
        return np.add.reduceat(phrase_counts, text_starts, dtype=np.int64)


def _normalize_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return normalize_word_spacing(pc.utf8_lower(texts), _LETTER_BYTE_TABLE)


def split_segments(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one zero-padded segment per column, and each text's start column."""
    lengths = np.diff(offsets)
    segment_counts = -(-lengths // _SEGMENT_BYTES)
    segment_lengths = np.full(segment_counts.sum(), _SEGMENT_BYTES)
    segment_lengths[segment_counts.cumsum() - 1] = (
        lengths - (segment_counts - 1) * _SEGMENT_BYTES
    )
    segments = np.zeros((len(segment_lengths), _SEGMENT_BYTES), np.uint8)
    segments[np.arange(_SEGMENT_BYTES) < segment_lengths[:, None]] = data
    return np.ascontiguousarray(segments.T), segment_counts.cumsum() - segment_counts


class _CrossParser:
    def __init__(self, references: Mapping[str, str]):
        self._languages = pa.array(sorted(references))
        texts = [
            _normalize_letters(pa.array([references[lang]]))[0].tobytes()
            for lang in sorted(references)
        ]
        self._automata = [SuffixAutomaton(text) for text in texts]
        self._phrase_bits = [np.log2(len(text) + 1) for text in texts]

    def __call__(self, texts: pa.Array) -> tuple:
        data, offsets = _normalize_letters(texts)
        segments, text_starts = split_segments(data, offsets)
        bits = np.empty((len(self._automata), len(texts)))
        for row, automaton, phrase_bits in zip(bits, self._automata, self._phrase_bits):
            unseen_positions = np.flatnonzero((automaton.symbols == 0)[data])
            row[:] = automaton.count_phrases(segments, text_starts) * phrase_bits
            row += (
                np.diff(np.searchsorted(unseen_positions, offsets)) * _UNSEEN_BYTE_BITS
            )
        sizes = np.diff(offsets)
        margins = bits - bits.min(axis=0)
        entropies = bits.min(axis=0) / sizes
        scores, confidences = (
            (entropies < _PLAIN_BYTE_BITS) / np.exp2(-excess_bits).sum(axis=0)
            for excess_bits in (margins / sizes, margins)
        )
        return self._languages.take(bits.argmin(axis=0)), scores, confidences, entropies


def _has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def build_language_references(
    labeled_df: DataFrame, sample_documents: int = 400, reference_chars: int = 1 << 16
) -> dict[str, str]:
    """Build a reference text for each `lang`, skipping null labels and texts without letters.

    About `sample_documents` texts per language are sampled by hash and split into passages.
    Distinct passages are concatenated up to `reference_chars`. The result is independent of row
    order and partitioning.
    """
    df = labeled_df.select(F.col("lang").cast("string"), F.col("text").cast("string"))
    df = df.filter(F.col("lang").isNotNull() & _has_letter(F.col("text")))
    df = df.withColumn("draw", F.pmod(F.xxhash64("text"), _HASH_RANGE))
    sample_threshold = F.lit(_HASH_RANGE * sample_documents) / F.count("*")
    thresholds = df.groupBy("lang").agg(
        F.greatest(sample_threshold, F.min("draw")).alias("limit")
    )
    thresholds = collect_bounded(thresholds, "languages", MAX_LANGUAGES)
    if not thresholds:
        return {}
    threshold = F.create_map(*(F.lit(value) for row in thresholds for value in row))[
        F.col("lang")
    ]
    passage = F.explode(F.regexp_extract_all("text", F.lit(_PASSAGE_PATTERN), 0)).alias(
        "passage"
    )
    passages = df.filter(F.col("draw") <= threshold).select("lang", passage).distinct()
    lang_window = Window.partitionBy("lang").orderBy(F.xxhash64("passage"), "passage")
    passages = passages.withColumn("end", F.sum(F.length("passage")).over(lang_window))
    within_limit = (F.col("end") <= reference_chars) | (
        F.col("end") == F.length("passage")
    )
    ordered = F.sort_array(F.collect_list(F.struct("end", "passage")))["passage"]
    return dict(
        passages.filter(within_limit)
        .groupBy("lang")
        .agg(F.array_join(ordered, " "))
        .collect()
    )


def identify_languages(
    documents: DataFrame, references: Mapping[str, str]
) -> DataFrame:
    """Predict each document's language from its full `text`, without using other columns.

    Adds or replaces these columns:

    - `lang_pred` and `bits_per_byte`: the predicted language and its cross entropy.
    - `confidence`: its likelihood normalized over all languages, which approaches 1 for long texts.
    - `score`: the normalized per-byte likelihood, which is higher for typical, monolingual text.

    A text that no reference compresses gets the closest language, with `score` and `confidence` 0.
    If the text is null or has no letters, or there are no references, the result is `und` with both
    values 0 and a null entropy. Ties are broken by language name. Duplicate rows get the same
    prediction, and empty input returns an empty DataFrame.
    """
    defaults = {
        "lang_pred": UNDETERMINED,
        "score": 0.0,
        "confidence": 0.0,
        "bits_per_byte": None,
    }
    if references:
        parser = WorkerSingleton(documents.sparkSession, _CrossParser, dict(references))
        parse_udf = make_text_udf(parser, _RESULT_SCHEMA)
        documents = with_struct_fields(documents, parse_udf(F.col("text")))
    else:
        documents = documents.withColumns(
            {name: F.lit(None).cast("double") for name in defaults}
        )
        documents = documents.withColumn("lang_pred", F.lit(None).cast("string"))
    is_valid = _has_letter(F.col("text")) & F.col("lang_pred").isNotNull()
    return documents.withColumns(
        {
            name: F.when(is_valid, F.col(name)).otherwise(value)
            for name, value in defaults.items()
        }
    )


def filter_by_language_confidence(
    documents: DataFrame, references: Mapping[str, str], min_confidence: float = 0.65
) -> DataFrame:
    """Return the documents with language confidence of at least `min_confidence`, unchanged.

    Texts without letters are always dropped. The default threshold also drops gibberish, texts
    unlike any reference language, and texts that match two languages equally well. A language
    closely related to a reference language is accepted as that language. If there are no
    references, all texts that contain a letter are kept.
    """
    if not references:
        return documents.filter(_has_letter(F.col("text")))
    nested_df = documents.select(F.struct("*").alias("document"), "text")
    identified_df = identify_languages(nested_df, references).filter(
        F.col("lang_pred") != UNDETERMINED
    )
    return identified_df.filter(F.col("confidence") >= min_confidence).select(
        "document.*"
    )
