import math
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ludolake.llm.negatives import HardNegativeMiner, PackedVectors, max_squared_norm

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)


def make_embeddings_df(spark, rows: list[tuple]):
    records = [dict(zip(SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA))


def brute_force_negatives(rows: list[tuple], anchor_stride: int) -> list[tuple]:
    vectors = {
        vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector, _ in rows
    }
    labels = {vec_id: label for vec_id, _, label in rows}
    results = []
    for anchor in (vec_id for vec_id in vectors if vec_id % anchor_stride == 0):
        scores = {
            candidate: sum(x * y for x, y in zip(vectors[anchor], vector))
            for candidate, vector in vectors.items()
        }
        ranked = sorted(scores, key=lambda candidate: (-scores[candidate], candidate))
        positives = [
            candidate
            for candidate in ranked
            if labels[candidate] == labels[anchor] and candidate != anchor
        ]
        for positive in positives[:5]:
            low, high = 30 * scores[positive], 90 * scores[positive]
            negatives = [
                candidate for candidate in ranked if labels[candidate] != labels[anchor]
            ]
            hard_negatives = [
                negative
                for negative in negatives
                if low <= 100 * scores[negative] <= high
            ][:10]
            results += [
                (anchor, positive, rank, negative, scores[positive], scores[negative])
                for rank, negative in enumerate(hard_negatives, 1)
            ]
    return sorted(results)


def collect_mined_negatives(
    miner: HardNegativeMiner, df, anchor_stride: int
) -> list[tuple]:
    return sorted(
        map(tuple, miner.mine(df, F.col("vec_id") % anchor_stride == 0).collect())
    )


@given(st.integers(0, 28), st.integers(0, 9), st.integers(0, 12), st.integers(0, 2**32))
def test_packed_dot_products_are_exact_at_every_bit_width(
    bits, dimensions, count, seed
):
    vectors = np.random.default_rng(seed).integers(
        -(2**bits), 2**bits + 1, (count + 1, dimensions)
    )
    vectors = np.vstack([vectors, -vectors[:1]])
    packed = PackedVectors(vectors, max_squared_norm(vectors))

    for anchor in vectors:
        assert (
            packed.scores(anchor).tolist() == (vectors.astype(object) @ anchor).tolist()
        )


def test_packs_three_unit_vectors_per_word():
    vectors = np.random.default_rng(1).normal(size=(100, 64))
    vectors = np.floor(256 * vectors / np.linalg.norm(vectors, axis=1)[:, None]).astype(
        np.int64
    )

    assert PackedVectors(vectors, max_squared_norm(vectors)).fields == 3


@pytest.mark.parametrize("tile_components", [1 << 20, 100])
def test_negatives_match_brute_force_across_tile_sizes(spark, tile_components):
    rng = random.Random(3)
    # Coarse component values produce many ties, and a third of the rows share one vector and label.
    rows = [
        (
            vec_id,
            [rng.randint(-3, 3) / 4 for _ in range(rng.choice([0, 3, 4, 4]))],
            vec_id % 4,
        )
        for vec_id in range(200)
    ]
    rows += [(vec_id, [0.5, 0.25, 0.0, -0.25], 1) for vec_id in range(200, 300)]
    rows += [(-10, [1e5, -1e5, 3.0, 0.001], 2), (310, [1.0, 1.0, 1.0, 1.0], 99)]
    conflicting_df = make_embeddings_df(spark, rows).withColumns(
        dict.fromkeys(["vector", "score"], F.lit("x"))
    )

    actual = collect_mined_negatives(
        HardNegativeMiner(tile_components=tile_components), conflicting_df, 10
    )

    assert actual == brute_force_negatives(rows, 10)
    assert len(actual) > 1000


def test_score_bounds_are_inclusive_and_invalid_rows_are_ignored(spark):
    def make_row(vec_id: int | None, score: int, label: int | None) -> tuple:
        return vec_id, [score / 256], label

    rows = [make_row(0, 1, 1), make_row(1, 100, 1), make_row(2, -5, 1)]
    rows += [make_row(score, score, 2) for score in (29, 30, 90, 91)] + [
        make_row(-3, -3, 2)
    ]
    rows += [
        make_row(30, 30, 2),
        make_row(30, 60, 3),
        make_row(None, 50, 2),
        make_row(50, 50, None),
    ]
    rows += [
        (vec_id, [0.2, invalid_value], 2)
        for vec_id, invalid_value in enumerate([None, math.nan, math.inf, 1e30], 60)
    ]
    rows += [(70, None, 2)]

    actual = collect_mined_negatives(
        HardNegativeMiner(), make_embeddings_df(spark, rows), 1000
    )

    assert actual == [(0, 1, 1, 90, 100, 90), (0, 1, 2, 30, 100, 30)]


@pytest.mark.parametrize(
    "rows", [[], [(1, [1.0], 1), (2, [1.0], 2)]], ids=["rows", "anchors"]
)
def test_returns_no_negatives_without_rows_or_anchors(spark, rows):
    assert (
        collect_mined_negatives(
            HardNegativeMiner(), make_embeddings_df(spark, rows), 1000
        )
        == []
    )
