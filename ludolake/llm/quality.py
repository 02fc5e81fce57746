"""Learn and apply document quality rules as a decision list.

Based on Cohen, "Fast Effective Rule Induction" (1995). Rules for the minority class are learned
sequentially. Each rule is grown on two thirds of the uncovered rows by adding the threshold with
the highest information gain, then pruned on the remaining third. The list is fitted to statistics
from a bounded sample of labelled documents and compiled into a single CASE expression that Spark
applies to the full corpus.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolake.llm.expressions import let, index_range, text_or_empty, with_struct_fields

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

FEATURES = (
    "symbols_per_word",
    "repeated_share",
    "dup_line_share",
    "capital_share",
    "digit_share",
    "mean_word_length",
    "n_words",
)

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate trigrams. Sorting makes duplicates adjacent."""

    def count_covered_words(trigrams: Column) -> Column:
        def equals_next(i: Column) -> Column:
            trigram = trigrams[i]
            next_trigram = trigrams[i + 1]
            return reduce(
                and_, (trigram[field] == next_trigram[field] for field in "012")
            )

        def get_word_positions(i: Column) -> Column:
            starts = trigrams[i]["3"], trigrams[i + 1]["3"]
            return F.array(*(start + offset for start in starts for offset in range(3)))

        duplicate_indices = F.filter(index_range(F.size(trigrams) - 1), equals_next)
        return F.size(
            F.array_distinct(
                F.flatten(F.transform(duplicate_indices, get_word_positions))
            )
        )

    num_trigrams = F.size(words) - 2
    shifted = (F.slice(words, start, num_trigrams) for start in (1, 2, 3))
    trigrams = F.sort_array(F.arrays_zip(*shifted, index_range(num_trigrams)))
    return F.when(num_trigrams > 1, let(trigrams, count_covered_words)).otherwise(0)


def _text_statistics(text: Column) -> Column:
    def compute_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_capitals": F.length(F.regexp_replace(text, r"\P{Lu}+", "")),
            "n_digits": F.length(F.regexp_replace(text, "[^0-9]+", "")),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\v\f\r")) != ""
    )
    return let(
        F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0),
        lambda words: let(non_blank_lines, lambda lines: compute_counts(words, lines)),
    )


def with_statistics(documents: DataFrame) -> DataFrame:
    """Add counts and `FEATURES` computed over the full `text`, plus a `base_failed` flag.

    Existing columns with the same names are replaced. Words are delimited by ASCII whitespace; null
    text has no words and all its ratios are 0. Short or highly repetitive texts fail the base filter.
    """

    def ratio(numerator: str, denominator: str) -> Column:
        return F.col(numerator) / F.greatest(denominator, F.lit(1))

    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    return with_struct_fields(documents, _text_statistics(text_or_empty())).withColumns(
        {
            "symbols_per_word": ratio("n_symbols", "n_words"),
            "repeated_share": ratio("n_repeat_words", "n_words"),
            "dup_line_share": ratio("n_dup_lines", "n_lines"),
            "capital_share": ratio("n_capitals", "word_chars"),
            "digit_share": ratio("n_digits", "word_chars"),
            "mean_word_length": ratio("word_chars", "n_words"),
            "base_failed": (F.col("n_words") < MIN_WORDS) | is_repetitive,
        }
    )


class Condition(NamedTuple):
    """A threshold test on a feature: `>` if `above` is true, otherwise `<=`."""

    feature: str
    above: bool
    threshold: float

    def holds(self, values):
        """Evaluate the condition on a Spark column or NumPy array of feature values."""
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules. The first whose conditions all match predicts `not keep_by_default`."""

    rules: Sequence[Rule] = ()
    keep_by_default: bool = True

    def deciding_rule(self) -> Column:
        """Return the first matching rule as a string, or null if the default applies."""
        case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule in self.rules:
            is_match = reduce(
                and_, (condition.holds(F.col(condition.feature)) for condition in rule)
            )
            case_expr = case_expr.when(is_match, " AND ".join(map(str, rule)))
        return case_expr


def _coverage_mask(rule: Rule, rows: np.ndarray) -> np.ndarray:
    return reduce(
        and_,
        (condition.holds(rows[condition.feature]) for condition in rule),
        np.ones(len(rows), bool),
    )


def _best_condition(rows: np.ndarray) -> Condition | None:
    """Return the condition with the highest FOIL gain, keeping the first on ties.

    Thresholds are midpoints between adjacent feature values.
    """
    num_positives = rows["target"].sum()
    best = None
    best_gain = 1e-9
    for feature in FEATURES:
        sorted_rows = np.sort(rows, order=feature)
        values = sorted_rows[feature]
        cumulative_positives = sorted_rows["target"].cumsum()
        splits = np.flatnonzero(values[1:] > values[:-1])
        below = cumulative_positives[splits], splits + 1
        for above, (positives, covered) in enumerate(
            [below, (num_positives - below[0], len(rows) - below[1])]
        ):
            gains = positives * np.log2(
                np.maximum(positives, 1) / covered * len(rows) / num_positives
            )
            if len(splits) and gains.max() > best_gain:
                split = splits[gains.argmax()]
                best_gain = gains.max()
                best = Condition(
                    feature, bool(above), float(values[split : split + 2].mean())
                )
    return best


def _grow_rule(rows: np.ndarray) -> Rule:
    rule = ()
    while rows["target"].any() and (condition := _best_condition(rows)):
        rule += (condition,)
        rows = rows[_coverage_mask(rule, rows)]
    return rule


def _net_gain(rule: Rule, rows: np.ndarray) -> int:
    """Return the rule's true positives minus its false positives."""
    targets = rows["target"][_coverage_mask(rule, rows)]
    return 2 * int(targets.sum()) - len(targets)


def fit_decision_list(
    features: np.ndarray, is_good: np.ndarray, min_gain: int = 2
) -> DecisionList:
    """Fit a decision list by sequential covering on a matrix of `FEATURES` with shuffled rows.

    Stops at the first rule whose net gain is negative on the pruning set or below `min_gain` on all
    remaining rows. If the input is empty or the classes are balanced, the default is to keep.
    """
    keep_by_default = bool(2 * is_good.sum() >= len(is_good))
    rows = np.rec.fromarrays(
        [*features.T, is_good != keep_by_default, np.arange(len(is_good)) % 3 == 2],
        names=[*FEATURES, "target", "pruning"],
    )
    rules = []
    while grown_rule := _grow_rule(rows[~rows["pruning"]]):
        pruning_set = rows[rows["pruning"]]
        prefixes = (grown_rule[:length] for length in range(1, len(grown_rule) + 1))
        rule = max(prefixes, key=lambda rule: _net_gain(rule, pruning_set))
        if _net_gain(rule, pruning_set) < 0 or _net_gain(rule, rows) < min_gain:
            break
        rules.append(rule)
        rows = rows[~_coverage_mask(rule, rows)]
    return DecisionList(tuple(rules), keep_by_default)


def learn_rules(
    documents: DataFrame, labels: DataFrame, max_labelled: int = 20_000
) -> DecisionList:
    """Fit a decision list to at most `max_labelled` documents, sampled by a hash of `doc_id`.

    `labels` contains `doc_id` and `quality` (1 for good, 0 for bad). Multiple labels for a document
    are resolved by majority vote. Null labels, tied votes, labels without a matching document and
    documents that fail the base filter are excluded.
    """
    votes = labels.groupBy("doc_id").agg(
        F.avg(F.col("quality").cast("int")).alias("vote")
    )
    sampled_votes = (
        votes.filter(F.col("vote") != 0.5)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_labelled)
    )
    labelled = documents.select("doc_id", "text").join(
        F.broadcast(sampled_votes), "doc_id"
    )
    labelled_stats = with_statistics(labelled).select(
        "doc_id", "vote", "base_failed", *FEATURES
    )
    sample = (
        labelled_stats.distinct()
        .orderBy(F.xxhash64("doc_id"), *FEATURES)
        .limit(max_labelled)
    )
    rows = [row for row in sample.collect() if not row.base_failed]
    features = np.array([row[-len(FEATURES) :] for row in rows], float).reshape(
        -1, len(FEATURES)
    )
    return fit_decision_list(features, np.array([row.vote > 0.5 for row in rows], bool))


def apply_rules(documents: DataFrame, rules: DecisionList) -> DataFrame:
    """Add the `with_statistics` columns, the first matching `rule` and a `kept` flag.

    Documents that fail the base filter, including null and empty ones, have `kept` false and a null
    rule. A value equal to a threshold does not count as above it. Rows are evaluated independently
    on their full text, so duplicates get the same result and no shuffle is needed. Empty input
    produces empty output.
    """
    passes_base = ~F.col("base_failed")
    evaluated = with_statistics(documents).withColumn(
        "rule", F.when(passes_base, rules.deciding_rule())
    )
    return evaluated.withColumn(
        "kept", passes_base & (F.col("rule").isNull() == rules.keep_by_default)
    )
