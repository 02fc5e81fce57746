"""Exact Jaccard similarity join on word shingles using a token-group matrix.

Based on Li, Yu and Koudas, "LES3: Learning-based Exact Set Similarity Search" (2021). Similar sets
are grouped, and the matrix records which tokens occur in each group. A query's overlap with a
group's union is an upper bound on its overlap with any member, so groups below the threshold are
pruned. Here a token is the 64-bit hash of a shingle, and the matrix is a sparse table.

1. Deduplicate identical sets and prune those with too many singleton tokens (tokens in no other
   set). Counting a fraction of the token space is enough to prune most of a corpus; all tokens are
   counted for the remaining sets.
2. Compare each set with the few leaders that share a MinHash with it. This connects most near
   duplicates, regardless of cluster size, without comparing them pairwise.
3. Use the `token_groups` matrix to find all remaining edges between the resulting components.

Steps 1 and 3 only prune candidates that cannot match, so the clusters are the same as those of an
all-pairs comparison.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolake.llm.expressions import with_struct_fields
from ludolake.llm.tasks import (
    WorkerSingleton,
    from_flat_bytes,
    to_python_list,
    make_text_udf,
)
from ludolake.llm.token_groups import TokenGroups
from ludolake.llm.words import (
    WHITESPACE,
    SPACE,
    build_translation_table,
    normalize_word_spacing,
)
from ludolake.operators.columns import column
from ludolake.operators.components import connected_components
from ludolake.operators.joins import lookup_join
from ludolake.sources.storage import materialize, release_materialized, working_tables

_WORD_BYTE_TABLE = build_translation_table(WHITESPACE)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIN_HASHES = 4
_BROADCAST_IDS = 1_000_000

# Fraction of tokens counted in step 1, as a multiple of the maximum Jaccard distance of a match.
_COUNTED_FRACTION = 1.6


class _Shingler:
    """Computes each shingle set's digest, size and tokens in the lowest `fraction` of hashes."""

    def __init__(self, shingle_words: int, fraction: float):
        self._words = shingle_words
        self._highest = np.uint64(min(fraction * 2**64, 2**64 - 1))

    def __call__(self, texts: pa.Array) -> tuple:
        data, offsets = normalize_word_spacing(texts, _WORD_BYTE_TABLE)
        boundaries = np.append(np.flatnonzero(data == SPACE), len(data))
        encoded_words = from_flat_bytes(data, boundaries).dictionary_encode()
        hashes = map(xxhash.xxh3_64_intdigest, to_python_list(encoded_words.dictionary))
        hashes = np.fromiter(hashes, np.uint64)[encoded_words.indices.to_numpy()]

        # Each text ends with a separator-only piece, which pads the shingle of a short text.
        starts = np.searchsorted(boundaries, offsets)
        ends = np.repeat(starts[1:] - 1, np.diff(starts))
        shingles = np.zeros(len(hashes), np.uint64)
        for step in range(self._words):
            shingles = (
                shingles ^ hashes[np.minimum(np.arange(len(ends)) + step, ends)]
            ) * _HASH_MULTIPLIER
            shingles ^= shingles >> np.uint64(32)

        digests, sizes, samples = [], [], []
        for start, n_words in zip(starts.tolist(), (np.diff(starts) - 1).tolist()):
            tokens = np.sort(
                shingles[
                    start : start + max(n_words - self._words + 1, min(n_words, 1))
                ]
            )
            tokens = np.delete(tokens, np.flatnonzero(tokens[1:] == tokens[:-1]))
            digests.append(xxhash.xxh3_128_digest(tokens))
            sizes.append(len(tokens))
            samples.append(
                tokens[: tokens.searchsorted(self._highest, "right")].view(np.int64)
            )
        return digests, sizes, samples


def _join_on_doc_id(
    rows: DataFrame, lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join a narrow, materialized lookup table on `doc_id`, broadcasting it if small enough."""
    if lookup.count() <= _BROADCAST_IDS:
        return rows.join(F.broadcast(lookup), "doc_id", how)
    return rows.join(lookup, "doc_id", how)


def _count_singleton_tokens(sets: DataFrame, key: str) -> DataFrame:
    """Count each key's `tokens` that appear in no other row, omitting keys that have none."""
    token_counts = sets.select(key, F.explode("tokens").alias("token")).groupBy("token")
    token_counts = token_counts.agg(
        F.min(key).alias(key), F.count("*").alias("holders")
    )
    return token_counts.filter(F.col("holders") == 1).groupBy(key).count()


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose shingle sets have a Jaccard similarity of at least `min_percent`.

    Text is ASCII-lowercased and split on ASCII whitespace. Its shingle set contains the distinct
    runs of `shingle_words` words, or a single shingle of all its words if it has fewer. Text that
    is null or has no words yields an empty set and matches nothing. Texts are never truncated.

    Rows with the same `doc_id` count as one document, represented by their largest set. Rows with a
    null ID and any other columns are ignored, and empty input produces empty output. The threshold
    is inclusive. `tile_tokens` limits how much a task compares at once without changing the result.
    """

    shingle_words: int = 5
    min_percent: int = 80
    tile_tokens: int = TokenGroups.tile_tokens

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "shingles need a word, and the similarity must be in (0, 100]"
            )

    def classes(self, documents: DataFrame) -> DataFrame:
        """Return one row per document: doc_id, n_shingles, component_id, set_id and n_rows.

        `component_id` is the minimum doc_id in the document's connected component, and `set_id` is
        the minimum doc_id with an identical shingle set. Either may be the document's own ID.
        `n_rows` is the number of input rows with the document's ID.
        """
        texts = documents.select(F.col("doc_id").cast("long"), "text").dropna(
            subset="doc_id"
        )
        with working_tables() as retain:
            return retain(materialize(self._classes(texts), "classes"))

    def keep_one_of_each(self, documents: DataFrame) -> DataFrame:
        """Deduplicate documents, keeping one unchanged row for each cluster's minimum doc_id.

        Among rows with the same ID, the longest text is kept, with ties going to the
        lexicographically greatest. All rows with a null ID are kept.
        """
        is_canonical = F.col("doc_id") == F.col("component_id")
        clusters = self.classes(documents)
        duplicates = clusters.filter(~is_canonical | (F.col("n_rows") > 1))
        duplicates = materialize(
            duplicates.select("doc_id", is_canonical.alias("stays")), "surplus"
        )
        release_materialized(clusters)
        unique_rows = _join_on_doc_id(
            documents, duplicates.select("doc_id"), "left_anti"
        )
        repeated_rows = _join_on_doc_id(
            documents, duplicates.filter("stays").select("doc_id"), "left_semi"
        )
        longest_row = F.max_by(F.struct("*"), F.struct(F.length("text"), "text")).alias(
            "row"
        )
        deduplicated = repeated_rows.groupBy("doc_id").agg(longest_row).select("row.*")
        return unique_rows.unionByName(deduplicated).select(
            *map(column, documents.columns)
        )

    def _classes(self, texts: DataFrame) -> DataFrame:
        members = self._members(texts)
        is_candidate = self._may_link(F.col("n_shingles") - F.col("unshared"))
        distinct = members.filter(F.col("n_shingles") > 0).groupBy("digest")
        distinct = distinct.agg(F.min("doc_id"), F.bool_or(is_candidate))
        distinct = materialize(
            distinct.toDF("digest", "set_id", "may_link"), "distinct_sets"
        )
        sets = self._sets(texts, distinct.filter("may_link"))
        edges = materialize(
            self._leader_links(sets), "leader_links", drop_shuffles=True
        )
        components = connected_components(edges, "set_id", "leader")
        components = TokenGroups(self.min_percent, self.tile_tokens).complete(
            sets, components
        )
        labels = distinct.join(
            components.withColumnRenamed("node", "set_id"), "set_id", "left"
        )
        return lookup_join(members, labels.drop("may_link"), ["digest"], "left").select(
            "doc_id",
            "n_shingles",
            F.coalesce("component", "set_id", "doc_id").alias("component_id"),
            F.coalesce("set_id", "doc_id").alias("set_id"),
            "n_rows",
        )

    def _may_link(self, overlap: Column) -> Column:
        return 100 * overlap >= self.min_percent * F.col("n_shingles")

    def _are_similar(self, tokens: str, other_tokens: str) -> Column:
        size, other_size = (
            F.size(name).cast("long") for name in (tokens, other_tokens)
        )
        overlap = F.size(F.array_intersect(tokens, other_tokens)).cast("long")
        return (100 + self.min_percent) * overlap >= self.min_percent * (
            size + other_size
        )

    def _shingled(self, texts: DataFrame, fraction: float) -> DataFrame:
        shingler = WorkerSingleton(
            texts.sparkSession, _Shingler, self.shingle_words, fraction
        )
        shingle_udf = make_text_udf(
            shingler, "digest binary, n_shingles long, tokens array<long>"
        )
        return with_struct_fields(texts, shingle_udf(F.col("text"))).drop("text")

    def _members(self, texts: DataFrame) -> DataFrame:
        """Return each document's set digest, set size and a lower bound on its singleton tokens."""
        fraction = _COUNTED_FRACTION * (100 - self.min_percent) / 100
        sketches = materialize(self._shingled(texts, fraction), "sketches")
        largest_set = F.max(F.struct("n_shingles", "digest")).alias("set")
        members = sketches.groupBy("doc_id").agg(
            largest_set, F.count("*").alias("n_rows")
        )
        min_singletons = F.when(F.col("n_rows") == 1, F.col("count"))
        members = members.join(
            _count_singleton_tokens(sketches, "doc_id"), "doc_id", "left"
        ).select(
            "doc_id",
            "set.*",
            "n_rows",
            F.coalesce(min_singletons, F.lit(0)).alias("unshared"),
        )
        members = materialize(members, "members", drop_shuffles=True)
        release_materialized(sketches)
        return members

    def _sets(self, texts: DataFrame, candidates: DataFrame) -> DataFrame:
        """Recompute the candidates' full token sets and return those that can still match.

        The `oddness` column is the fraction of a set's tokens that appear in no other set.
        """
        candidates = candidates.select(
            F.col("set_id").alias("doc_id"), F.col("digest").alias("wanted")
        )
        full_sets = self._shingled(_join_on_doc_id(texts, candidates), 1).filter(
            F.col("digest") == F.col("wanted")
        )
        full_sets = materialize(
            full_sets.select("doc_id", "n_shingles", "tokens"), "whole_sets"
        )
        counts = full_sets.select("doc_id", "n_shingles").distinct()
        counts = counts.join(
            _count_singleton_tokens(full_sets, "doc_id"), "doc_id", "left"
        ).fillna(0, "count")
        eligible = counts.filter(self._may_link(F.col("n_shingles") - F.col("count")))
        singleton_ratio = (F.col("count") / F.col("n_shingles")).alias("oddness")
        eligible = materialize(
            eligible.select("doc_id", singleton_ratio), "close_sets", drop_shuffles=True
        )
        sets = (
            _join_on_doc_id(full_sets, eligible)
            .dropDuplicates(["doc_id"])
            .withColumnRenamed("doc_id", "set_id")
        )
        sets = materialize(sets, "sets")
        release_materialized(full_sets, eligible)
        return sets

    def _leader_links(self, sets: DataFrame) -> DataFrame:
        """Return the (set_id, leader) edges that meet the similarity threshold.

        A leader is the set with the lowest singleton ratio (`oddness`) in a MinHash bucket.
        """

        def min_hash(seed: Column) -> Column:
            return F.array_min(
                F.transform("tokens", lambda token: F.xxhash64(token, seed))
            )

        signature = F.transform(F.sequence(F.lit(1), F.lit(_MIN_HASHES)), min_hash)
        bucketed = sets.select("set_id", "oddness", F.explode(signature).alias("key"))
        leader = F.min(F.struct("oddness", "set_id"))["set_id"].alias("leader")
        candidates = lookup_join(bucketed, bucketed.groupBy("key").agg(leader), ["key"])
        candidates = (
            candidates.select("set_id", "leader").filter("set_id != leader").distinct()
        )
        leaders = sets.select(
            F.col("set_id").alias("leader"), F.col("tokens").alias("led")
        )
        pairs = candidates.join(sets.select("set_id", "tokens"), "set_id").join(
            leaders, "leader"
        )
        return pairs.filter(self._are_similar("tokens", "led")).select(
            "set_id", "leader"
        )
