import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ludolake.llm import jobs
from ludolake.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_random_text, read_texts


def collect_shards(sharded_df) -> dict[int, list]:
    shards = defaultdict(list)
    for row in sharded_df.orderBy("shard", "slot").collect():
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


def compute_imbalance(
    shards: dict[int, list], size=lambda row: len((row.text or "").encode()) + 1
) -> float:
    sizes = [sum(map(size, rows)) for rows in shards.values()]
    return max(abs(size * len(sizes) / sum(sizes) - 1) for size in sizes)


def test_kd_tree_splits_on_highest_variance_dimension(spark):
    docs_df = documents(spark, [f"{i:09}" for i in range(1600)])
    dimensions = {
        "flat": F.lit(1),
        "x": F.col("doc_id") % 40,
        "y": F.floor(F.col("doc_id") / 40),
    }

    shards = collect_shards(assign_shards(docs_df, dimensions, target_bytes=4000))

    quadrants = [
        {(row.doc_id % 40 // 20, row.doc_id // 800) for row in rows}
        for rows in shards.values()
    ]
    assert quadrants == [{(0, 0)}, {(0, 1)}, {(1, 0)}, {(1, 1)}]


def reference_leaves(
    points: np.ndarray, sizes: np.ndarray, row_ids: np.ndarray, num_shards: int
) -> list[set]:
    """Return the row IDs per k-d tree leaf, splitting each node on its highest-variance dimension."""
    if num_shards == 1:
        return [set(row_ids.tolist())]
    variances = np.cov(points[row_ids].T, aweights=sizes[row_ids], bias=True).diagonal()
    row_ids = row_ids[np.argsort(points[row_ids, variances.argmax()])]
    left_shards = num_shards // 2
    split_idx = (
        np.abs(
            sizes[row_ids].cumsum() - sizes[row_ids].sum() * left_shards / num_shards
        ).argmin()
        + 1
    )
    children = (row_ids[:split_idx], left_shards), (
        row_ids[split_idx:],
        num_shards - left_shards,
    )
    return [
        leaf for child in children for leaf in reference_leaves(points, sizes, *child)
    ]


def test_shards_match_reference_kd_tree(spark):
    rng, ids = random.Random(4), np.arange(211)
    texts = [make_random_text(seed, rng.randint(20, 60)) for seed in range(211)]
    dimensions = {"x": F.pow("doc_id", 2), "y": F.col("doc_id") * 89 % 211}

    shards = collect_shards(
        assign_shards(documents(spark, texts), dimensions, shards=5)
    )

    points = np.column_stack([ids**2 / 210**2, ids * 89 % 211 / 210])
    expected = reference_leaves(
        points, np.array([len(text) + 1 for text in texts]), ids, 5
    )
    assert [{row.doc_id for row in rows} for rows in shards.values()] == expected


def test_colocates_duplicate_groups_that_fit_and_balances_shards(spark):
    group_sizes = [100, 240, 150, 100, 100, *[1] * 310]
    texts = [f"{i:09}" for i, count in enumerate(group_sizes) for _ in range(count)]

    shards = collect_shards(
        assign_shards(documents(spark, texts), {"id": F.col("doc_id")}, shards=4)
    )

    assert len(
        {(row.text, shard) for shard, rows in shards.items() for row in rows}
    ) == len(group_sizes)
    assert list(map(len, shards.values())) == [250] * 4


def test_splits_hot_keys_and_oversized_duplicate_groups_but_not_small_groups(spark):
    texts = [make_random_text(i // 3, 10) for i in range(3000)]
    texts += [make_random_text(5000, 10)] * 1500 + EDGE_CASE_TEXTS[:5]
    source = F.when(F.col("doc_id") % 2 == 0, "hot").when(
        F.col("doc_id") % 3 > 0, "other"
    )
    edge_case_col = F.when(F.col("doc_id") == 7, float("nan")).when(
        F.col("doc_id") == 8, 1e308
    )
    docs_df = documents(spark, texts).withColumns(
        {"slot": F.lit("x"), "group": F.lit("y")}
    )

    shards = collect_shards(
        assign_shards(docs_df, {"source": source, "odd": edge_case_col}, shards=5)
    )

    assignments = {(row.text, shard) for shard, rows in shards.items() for row in rows}
    assert sum(map(len, shards.values())) == len(texts) and list(shards) == list(
        range(5)
    )
    assert compute_imbalance(shards) < 0.1
    assert (
        1
        < len(assignments) - len(set(texts)) + 1
        == sum(text == make_random_text(5000, 10) for text, _ in assignments)
    )


def test_assigns_all_rows_with_duplicates_and_fewer_distinct_rows_than_shards(
    spark, tmp_path
):
    docs_df = documents(spark, ["a", "a", None, "b" * 10**6], ids=[1, 1, None, 2])

    sharded_df = assign_shards(docs_df, {"id": F.col("doc_id")}, shards=4)
    write_shards(sharded_df, str(tmp_path / "shards"))

    assert sum(map(len, collect_shards(sharded_df).values())) == 4
    written_df = spark.read.parquet(str(tmp_path / "shards")).select(
        *sharded_df.columns
    )
    assert Counter(written_df.collect()) == Counter(sharded_df.collect())


def test_requires_shard_count_or_target_bytes(spark):
    with pytest.raises(ValueError):
        assign_shards(documents(spark, ["a"]), {"id": F.col("doc_id")})


def test_shard_job(spark, sample_dir):
    texts = [text.encode() for text in read_texts(sample_dir)]

    shards = collect_shards(jobs.shard_assignments(spark, sample_dir))

    assert (
        list(shards) == list(range(8))
        and compute_imbalance(shards, lambda row: row.size) < 0.1
    )
    assert sorted(tuple(row[:3]) for rows in shards.values() for row in rows) == [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in enumerate(texts)
    ]
