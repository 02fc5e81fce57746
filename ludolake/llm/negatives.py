"""Hard negative mining with exact inner products over bit-packed vectors.

Kronecker substitution packs the same component of several candidates into separate bit fields of a
64-bit word, with a bias that keeps them non-negative. Multiplying the word by the anchor's
component multiplies all fields at once, and summing over the components leaves each candidate's
score in its own field.

Anchors are hash-partitioned into blocks and candidates into stripes, both of bounded size. Each
(block, stripe) tile is processed in one task, which keeps only the top k results per query. No
broadcast is required.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolake.llm.tasks import arrow_schema
from ludolake.operators.ranking import first_row_per_group, top_n_per_group
from ludolake.sources.storage import materialize, release_materialized

_WORD_BITS = 64

# The inner product of two vectors with squared norms below this limit fits in a single word.
_MAX_SQUARED_NORM = 2**61

_CANDIDATE_SCHEMA = (
    "anchor_id long, positive_id long, positive_score long, vec_id long, score long"
)
_MAX_TASKS = 100_000


class PackedVectors:
    """Bit-packed integer vectors for exact inner products with anchors of bounded squared norm."""

    def __init__(self, vectors: np.ndarray, max_anchor_squared_norm: int):
        self._count = len(vectors)
        self._bias = -int(vectors.min(initial=0))
        # By Cauchy-Schwarz, a score's magnitude is at most the product of the two norms.
        self._reach = (
            math.isqrt(max_squared_norm(vectors) * max_anchor_squared_norm) + 1
        )
        field_bits = max(
            2 * self._reach, int(vectors.max(initial=0)) + self._bias
        ).bit_length()
        self.fields = _WORD_BITS // field_bits
        self._shifts = np.arange(self.fields, dtype=np.uint64) * np.uint64(field_bits)
        self._mask = np.uint64((1 << field_bits) - 1)
        self._ones = sum(1 << shift for shift in self._shifts.tolist())

        n_words = -(-len(vectors) // self.fields)
        biased = np.full((n_words * self.fields, vectors.shape[1]), self._bias)
        biased[: len(vectors)] += vectors
        biased = biased.view(np.uint64).reshape(n_words, self.fields, vectors.shape[1])
        self._words = np.bitwise_or.reduce(biased << self._shifts[:, None], axis=1)

    def scores(self, anchor: np.ndarray) -> np.ndarray:
        """Return the inner product of the anchor with each vector.

        Sums wrap on overflow, and a negative sum borrows from the next higher field. Removing the
        bias and adding the score bound `_reach` brings every field into range, which corrects both.
        """
        sums = self._words @ anchor.view(np.uint64)
        correction = (self._reach - self._bias * int(anchor.sum())) * self._ones
        sums += np.uint64(correction % 2**_WORD_BITS)
        fields = sums[:, None] >> self._shifts & self._mask
        return fields.view(np.int64).ravel()[: self._count] - self._reach


def max_squared_norm(vectors: np.ndarray) -> int:
    """Return the largest squared L2 norm of any row, or 0 if there are no rows."""
    return int(np.einsum("ij,ij->i", vectors, vectors).max(initial=0))


def _to_padded_matrix(vectors: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Return a matrix with one vector per row, zero-padded on the right to `dimensions`."""
    matrix = np.zeros((len(vectors), dimensions), np.int64)
    has_value = (
        np.arange(dimensions) < pc.list_value_length(vectors).to_numpy()[:, None]
    )
    matrix[has_value] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _top_k_indices(scores: np.ndarray, eligible: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the top `k` eligible scores, breaking ties by lowest index."""
    indices = np.flatnonzero(eligible)
    if len(indices) > k:
        eligible_scores = scores[indices]
        indices = indices[eligible_scores >= np.partition(eligible_scores, -k)[-k]]
    return indices[np.argsort(-scores[indices], kind="stable")[:k]]


def _make_tile_search(same_label: bool, k: int, dimensions: int):
    schema = arrow_schema(_CANDIDATE_SCHEMA)

    def iter_matches(anchors: pa.Table, candidates: pa.Table) -> Iterator[np.ndarray]:
        ids = candidates["vec_id"].to_numpy()
        labels = candidates["label"].to_numpy()
        anchor_vectors = _to_padded_matrix(anchors["vector"], dimensions)
        packed = PackedVectors(
            _to_padded_matrix(candidates["vector"], dimensions),
            max_squared_norm(anchor_vectors),
        )
        for anchor, vector in zip(
            anchors.drop_columns("vector").to_pylist(), anchor_vectors
        ):
            scores = packed.scores(vector)
            eligible = ((labels == anchor["label"]) == same_label) & (
                ids != anchor["vec_id"]
            )
            for band in anchor["bands"]:
                in_band = eligible & (scores >= band["low"]) & (scores <= band["high"])
                top_indices = _top_k_indices(scores, in_band, k)
                query = anchor["vec_id"], band["positive_id"], band["positive_score"]
                yield np.array(
                    np.broadcast_arrays(*query, ids[top_indices], scores[top_indices])
                )

    def search_tile(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        empty = np.zeros((len(schema), 0), np.int64)
        matches = np.concatenate(
            [empty, *iter_matches(anchors, candidates.sort_by("vec_id"))], axis=1
        )
        return pa.table(list(matches), schema)

    return search_tile


def _band(
    positive_id: Column, positive_score: Column, low: Column, high: Column
) -> Column:
    band = F.struct(positive_id, positive_score, low, high)
    return band.cast(
        "struct<positive_id: long, positive_score: long, low: long, high: long>"
    )


@dataclass(frozen=True)
class _TileGrid:
    """Tiled search that pairs each stripe of candidate `rows` with each block of anchors."""

    rows: DataFrame
    dimensions: int
    stripes: int
    blocks: int

    def search(self, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
        """Return the top `k` candidates in each of an anchor's score `bands`, with their `rank`."""

        def hash_bucket(n_buckets: int) -> Column:
            return F.pmod(F.xxhash64("vec_id"), n_buckets)

        def explode_buckets(n_buckets: int) -> Column:
            return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_buckets - 1)))

        def group_by_tile(df: DataFrame, stripe: Column, block: Column):
            tiled_df = df.withColumn("stripe", stripe).withColumn("block", block)
            n_partitions = min(2 * self.stripes * self.blocks - 1, _MAX_TASKS)
            return tiled_df.repartition(n_partitions, "stripe", "block").groupBy(
                "stripe", "block"
            )

        tiles = group_by_tile(
            anchors, explode_buckets(self.stripes), hash_bucket(self.blocks)
        ).cogroup(
            group_by_tile(
                self.rows, hash_bucket(self.stripes), explode_buckets(self.blocks)
            )
        )
        matches = tiles.applyInArrow(
            _make_tile_search(same_label, k, self.dimensions), _CANDIDATE_SCHEMA
        )
        order_by = [F.desc("score"), "vec_id"]
        return top_n_per_group(
            matches, ["anchor_id", "positive_id"], order_by, k, "rank"
        )


@dataclass(frozen=True)
class HardNegativeMiner:
    """Mines hard negatives for (anchor, positive) pairs from labeled embeddings.

    Each component x is quantized to floor(`scale` * x), and rows are scored by inner product with
    the anchor. An anchor's `positives` are the top-scoring other rows with the same label. Each
    positive's `negatives` are the top-scoring rows with a different label that score between
    `min_percent` and `max_percent` of the positive's score, inclusive. The upper bound excludes
    likely false negatives caused by mislabeling.

    Each task holds about `tile_components` vector components for anchors, and the same number for
    candidates.
    """

    positives: int = 5
    negatives: int = 10
    min_percent: int = 30
    max_percent: int = 90
    scale: int = 256
    tile_components: int = 1 << 20

    def __post_init__(self):
        if min(self.positives, self.negatives) < 1:
            raise ValueError("there must be room for a positive and a negative")
        if not 0 <= self.min_percent <= self.max_percent <= 100:
            raise ValueError("the band must lie within 0 to 100 percent")

    def mine(self, embeddings: DataFrame, is_anchor: Column) -> DataFrame:
        """Find hard negatives by exact search.

        `embeddings` must have integer `vec_id` and `label` columns and an `embedding` column.
        Returns (anchor_id, positive_id, rank, negative_id, positive_score, negative_score). Ranks
        start at 1, with ties broken by lowest `vec_id`. Positives scoring below 0 get no negatives.

        A row is dropped if a required column is null, or if a component is null, non-finite or
        large enough to overflow a 64-bit score. Short and empty vectors are zero-padded. Rows are
        deduplicated by `vec_id`, keeping the first when ordered by label, then vector. Other
        columns are ignored, and empty input returns an empty DataFrame.
        """
        quantized_df = materialize(
            self._quantized(embeddings, is_anchor), "quantized_vectors"
        )
        max_dimensions = F.coalesce(F.max(F.size("vector")), F.lit(0))
        stats = quantized_df.agg(F.count("*"), F.count_if("is_anchor"), max_dimensions)
        n_rows, n_anchors, dimensions = stats.first()
        tile_rows = max(1, self.tile_components // max(dimensions, 1))
        n_stripes, n_blocks = (
            max(1, -(-count // tile_rows)) for count in (n_rows, n_anchors)
        )
        grid = _TileGrid(
            quantized_df.drop("is_anchor"), dimensions, n_stripes, n_blocks
        )

        # Re-alias the columns: Spark prunes a cogroup incorrectly if its sides share attributes.
        anchors = (
            quantized_df.filter("is_anchor").drop("is_anchor").toDF(*grid.rows.columns)
        )
        unbounded_band = _band(*map(F.lit, (0, 0, -(2**63), 2**63 - 1)))
        positives = grid.search(
            anchors.withColumn("bands", F.array(unbounded_band)), True, self.positives
        )
        bands = materialize(self._bands(positives), "score_bands")
        negatives = grid.search(
            anchors.join(bands, "vec_id"), False, self.negatives
        ).select(
            "anchor_id",
            "positive_id",
            "rank",
            F.col("vec_id").alias("negative_id"),
            "positive_score",
            F.col("score").alias("negative_score"),
        )
        negatives = materialize(negatives, "hard_negatives")
        release_materialized(quantized_df, bands)
        return negatives

    def _quantized(self, embeddings: DataFrame, is_anchor: Column) -> DataFrame:
        scaled = F.transform(
            "embedding", lambda component: component.cast("double") * self.scale
        )
        df = embeddings.select(
            F.col("vec_id").cast("long"),
            F.col("label").cast("long"),
            scaled.alias("vector"),
            F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
        )
        # The norm check also rejects null and NaN components: nulls propagate through the sum, and
        # Spark orders NaN above every number.
        squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x)
        valid_df = df.dropna().filter(squared_norm < float(_MAX_SQUARED_NORM))
        valid_df = valid_df.withColumn(
            "vector", F.transform("vector", lambda x: F.floor(x))
        )
        return first_row_per_group(
            valid_df, ["vec_id"], ["label", "vector", F.desc("is_anchor")]
        )

    def _bands(self, positives: DataFrame) -> DataFrame:
        """Return each anchor's `vec_id` and the score `bands` to search, one per positive."""
        score = F.col("score").cast("decimal(20, 0)")
        low = F.ceil(score * self.min_percent / 100)
        high = F.floor(score * self.max_percent / 100)
        bands = F.collect_list(_band(F.col("vec_id"), F.col("score"), low, high))
        return positives.groupBy("anchor_id").agg(bands).toDF("vec_id", "bands")
