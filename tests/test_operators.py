"""Tests for the generic operators, compared with brute-force results on small random inputs."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ludolake.operators import columns, keys
from ludolake.operators.bounded import TooManyRowsError, collect_bounded
from ludolake.operators.components import connected_components
from ludolake.operators.itemsets import frequent_sets
from ludolake.operators.joins import salted_join, lookup_join
from ludolake.operators.ranking import with_cumulative_weight
from ludolake.operators.sequences import with_previous_value
from ludolake.operators.similarity import find_similar_pairs
from tests.support import at, get_physical_plan, session_settings

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def table(spark, **column_values):
    return spark.createDataFrame(pa.table(column_values))


def collect_sorted_tuples(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def test_prefixes_and_sanitizes_column_names_without_collisions(spark):
    names = ["appid", "appid", "2.5D", "Co-op", "co op", "a`b"]
    df = spark.range(1).select(*map(F.lit, range(len(names)))).toDF(*names)
    sanitized_df = columns.sanitize_columns(
        columns.prefix_columns(df, "tag_", {"appid": "tagged_appid"})
    )

    assert sanitized_df.columns[:3] + sanitized_df.columns[-1:] == [
        "tagged_appid",
        "tag_appid",
        "tag_2_5D",
        "tag_a_b",
    ]
    assert len({name.lower() for name in sanitized_df.columns}) == len(names)
    assert tuple(columns.select_by_prefix(sanitized_df, "tag_").first()) == (
        1,
        2,
        3,
        4,
        5,
    )


def test_deduplicate_names_avoids_suffix_collisions():
    assert columns.deduplicate_names(["a", "A", "a_2", "b"], taken=["B"]) == [
        "a",
        "A_3",
        "a_2",
        "b_2",
    ]


@pytest.mark.parametrize("new", ["a", "c"])
def test_replace_column_puts_new_column_last(spark, new):
    result_df = columns.replace_column(
        table(spark, a=[1], b=[5]), "a", new, F.col("a") + 1
    )
    assert list(result_df.first().asDict().items()) == [("b", 5), (new, 2)]


def test_union_batches_matches_columns_by_name_and_keeps_duplicates(spark):
    first = table(spark, a=[1, 1])
    second = table(spark, b=["x"], a=[2])
    assert collect_sorted_tuples(columns.union_batches(first, second)) == [
        (1, None),
        (1, None),
        (2, "x"),
    ]


def test_describes_schema_and_previews_rows(spark):
    df = table(spark, n=list(range(50, 0, -1)), s=["x"] * 50)

    assert collect_sorted_tuples(columns.describe_schema(df)) == [
        (1, "n", "bigint"),
        (2, "s", "string"),
    ]
    assert [row.n for row in columns.preview(df, order_by=["n"]).collect()] == list(
        range(1, 21)
    )


def test_exclude_keys_keeps_nulls_and_duplicates(spark):
    df = table(spark, appid=[7, None, 1, 1])

    assert collect_sorted_tuples(keys.exclude_keys(df, "appid", [7, 22490])) == [
        (1,),
        (1,),
        (None,),
    ]
    assert keys.exclude_keys(df, "appid", []).count() == 4
    assert keys.drop_null_keys(df, "appid").count() == 3


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), "numbers", limit=3)) == 3
    with pytest.raises(TooManyRowsError):
        collect_bounded(spark.range(4), "numbers", limit=3)


def test_lookup_join_splits_skewed_partition_with_aggregated_lookup(spark):
    skewed_df = spark.range(0, 60_000, numPartitions=12).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 500)
    )
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1kb",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8kb",
    }
    with session_settings(spark, NO_BROADCAST | low_skew_thresholds):
        joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 60_000
        assert "skew=true" in get_physical_plan(joined_df)


def test_salted_join_matches_regular_join(spark):
    left_df = table(spark, key=[0] * 40 + [1, 2], a=list(range(42)))
    right_df = table(spark, key=[0] * 30 + [1, 3], b=list(range(32)))
    assert collect_sorted_tuples(
        salted_join(left_df, right_df, "key", "a", block_rows=8)
    ) == collect_sorted_tuples(left_df.join(right_df, "key"))


def test_cumulative_weight_is_exact(spark):
    rng = random.Random(1)
    values = [*rng.sample(range(-3000, 3000), 400), 2**62, 2**62 + 1]
    rows = [(rng.choice("ab"), value, rng.randrange(5)) for value in values]
    weights_df = table(spark, **dict(zip(["key", "value", "weight"], zip(*rows))))

    expected = [
        (
            key,
            value,
            sum(w for k, v, w in rows if k == key and v < value),
            sum(w for k, _, w in rows if k == key),
        )
        for key, value, _ in rows
    ]
    actual = with_cumulative_weight(weights_df, ["key"], "value", "weight")
    assert collect_sorted_tuples(
        actual.select("key", "value", "weight_below", "weight_total")
    ) == sorted(expected, key=repr)


def test_finds_previous_value_across_second_and_hour_boundaries(spark):
    rng = random.Random(2)
    rows = [
        (
            rng.choice([0, 0, 0, 1, 2]),
            at(0, rng.randrange(-9, 40) / 4 + rng.random() / 2000),
            n,
        )
        for n in range(900)
    ]
    events_df = table(spark, **dict(zip(["key", "time", "n"], zip(*rows))))

    expected = {row[2]: None for row in rows}
    expected |= {
        curr[2]: prev[2] for prev, curr in pairwise(sorted(rows)) if prev[0] == curr[0]
    }
    actual = with_previous_value(events_df, "key", ["time", "n"], "n", "before").select(
        "n", "before"
    )
    assert collect_sorted_tuples(actual) == sorted(expected.items(), key=repr)


def test_connected_components_handles_long_chains_and_stars_across_partitions(spark):
    rng = random.Random(3)
    nodes = [f"{number:04}" for number in rng.sample(range(5000), 1500)]
    chain = nodes[:700]
    star = nodes[700:1200]
    pairs = nodes[1200:]
    edges = [
        *pairwise(chain),
        *((max(star), leaf) for leaf in star),
        *zip(pairs[::2], pairs[1::2]),
    ]
    edges += [(None, "alone"), ("same", "same"), *edges[:50]]

    components = [chain, star, *zip(pairs[::2], pairs[1::2])]
    expected = [
        (node, min(comp)) for comp in components for node in comp if node != min(comp)
    ]
    with session_settings(spark, NO_COALESCING):
        actual = connected_components(
            table(spark, **dict(zip("ab", zip(*edges)))), "a", "b"
        )
    assert collect_sorted_tuples(actual) == sorted(expected, key=repr)


def test_frequent_itemsets_match_brute_force(spark):
    rng = random.Random(5)
    baskets = [sorted(rng.sample("abcdefghij", rng.randrange(7))) for _ in range(150)]
    baskets += [list("bcdfx")] * 60

    subsets_by_size = (
        combinations(basket, size)
        for basket in baskets
        for size in range(1, len(basket) + 1)
    )
    counts = Counter(subset for subsets in subsets_by_size for subset in subsets)
    expected = [
        (list(subset), support) for subset, support in counts.items() if support >= 9
    ]
    assert collect_sorted_tuples(
        frequent_sets(table(spark, items=baskets), "items", 9)
    ) == sorted(expected, key=repr)


@pytest.mark.parametrize(
    ("threshold", "min_size"), [(Fraction(4, 5), 10), (Fraction(1, 2), 1)]
)
def test_similar_pairs_match_brute_force_across_set_sizes(spark, threshold, min_size):
    rng = random.Random(4)
    sets = []
    for size in [
        1,
        2,
        3,
        9,
        10,
        10,
        12,
        18,
        20,
        23,
        24,
        27,
        28,
        35,
        36,
        50,
        52,
        120,
        124,
        300,
    ]:
        base = rng.sample(range(size * 2 + 5), size)
        for _ in range(12):
            subset = rng.sample(base, size - rng.randrange(size // 4 + 1))
            sets.append(
                {
                    *subset,
                    *rng.sample(range(size * 2 + 5), rng.randrange(size // 8 + 2)),
                }
            )
    sets += [sets[60]] * 600

    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(
            [n for n, items in enumerate(sets) if len(items) >= min_size], 2
        )
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]
    sets_df = table(
        spark, n=range(len(sets)), items=[sorted(map(str, items)) for items in sets]
    )
    actual = find_similar_pairs(sets_df, "n", "items", threshold, min_size).toArrow()
    assert sorted(zip(*actual.to_pydict().values())) == expected


def test_similarity_join_does_not_broadcast_small_sets_or_signatures(spark):
    sets = [sorted(map(str, range(start, start + 10))) for start in range(30)]
    actual = find_similar_pairs(
        table(spark, n=range(30), items=sets), "n", "items", Fraction(4, 5), 10
    )

    assert sorted(map(tuple, actual.collect())) == [
        (n, n + 1, 9, 9 / 11) for n in range(29)
    ]
    # Only the size-bounded table of skewed keys is broadcast, in the plan's only outer join.
    assert set(
        re.findall(r"BroadcastHashJoin .*?\], (\w+), Build", get_physical_plan(actual))
    ) == {"LeftOuter"}
