"""Exact Jaccard similarity self-join that avoids comparing all pairs of sets.

Items are sorted in one global order, rarest first. If at most `slack` of a set's items can be
missing from a match, their first k shared items lie within its first `slack + k` items. Each
k-subset of that prefix becomes a signature, and only sets that share a signature are compared. This
extends the prefix filter of Bayardo et al., "Scaling Up All Pairs Similarity Search" (2007): with a
small vocabulary even the rarest single item is common, while combinations of items are selective.
"""

from collections.abc import Callable
from fractions import Fraction
from math import ceil, comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolake.operators.joins import (
    skewed_key_block_counts,
    salted_join,
    lookup_join,
    with_salt,
)
from ludolake.sources.storage import materialize

# Signatures use as many items as possible while keeping the signature count per set within budget.
_MAX_SIGNATURE_ITEMS = 6
_SIGNATURE_BUDGET = 500

# Rows with identical sets are processed together, in groups of about this size.
_GROUP_ROWS = 256


def _ceil_fraction(size: Column, fraction: Fraction) -> Column:
    """Return ceil(size * fraction) as an integer column."""
    return F.floor(
        (size * fraction.numerator + fraction.denominator - 1) / fraction.denominator
    ).cast("int")


def _make_signature_size_fn(
    threshold: Fraction, min_size: int
) -> Callable[[Column], Column]:
    """Return a function that maps the size of a pair's smaller set to its signature size."""

    def max_set_size(signature_size: int) -> int:
        slack = 0
        while comb(slack + 1 + signature_size, signature_size) <= _SIGNATURE_BUDGET:
            slack += 1
        return int(slack * threshold / (1 - threshold))

    max_signature_size = min(_MAX_SIGNATURE_ITEMS, ceil(threshold * min_size))
    limits = [
        max_set_size(signature_size)
        for signature_size in range(2, max_signature_size + 1)
    ]
    return lambda size: sum(((size <= limit).cast("int") for limit in limits), F.lit(1))


def _generate_signatures(
    sets: DataFrame, signature_size: Column, slack: Column
) -> DataFrame:
    """Hash every k-subset of each set's first `slack + k` ordered items, for k = `signature_size`."""
    signatures = sets.select(
        "group",
        "size",
        "ordered",
        signature_size.alias("items"),
        slack.alias("slack"),
        F.lit(0).alias("skipped"),
        F.lit(0).cast("long").alias("signature"),
    )
    skipped = F.col("skipped")
    for step in range(_MAX_SIGNATURE_ITEMS):
        needs_item = F.col("items") > step
        skip_counts = F.sequence(
            skipped, F.when(needs_item, F.col("slack")).otherwise(skipped)
        )
        item = F.when(needs_item, F.get("ordered", skipped + step))
        signatures = signatures.withColumn(
            "skipped", F.explode(skip_counts)
        ).withColumn("signature", F.xxhash64("signature", item))
    return signatures.select("group", "size", "signature")


def _find_candidate_pairs(
    groups: DataFrame, threshold: Fraction, min_size: int
) -> DataFrame:
    """Return (group, partner) candidates covering each similar pair of different groups once."""
    size = F.col("size")
    signature_size_fn = _make_signature_size_fn(threshold, min_size)
    smaller_set_signatures = _generate_signatures(
        groups,
        signature_size_fn(size),
        size - _ceil_fraction(size, 2 * threshold / (1 + threshold)),
    )
    min_partner_size = _ceil_fraction(size, threshold)
    signature_sizes = F.sequence(
        signature_size_fn(size),
        signature_size_fn(F.greatest(min_partner_size, F.lit(min_size))),
    )
    larger_set_signatures = _generate_signatures(
        groups.withColumn("length", F.explode(signature_sizes)),
        F.col("length"),
        size - min_partner_size,
    ).toDF("partner", "partner_size", "signature")

    is_ordered_pair = F.struct("size", "group") < F.struct(
        F.col("partner_size").alias("size"), F.col("partner").alias("group")
    )
    return (
        salted_join(smaller_set_signatures, larger_set_signatures, "signature", "group")
        .filter(
            is_ordered_pair & (size >= _ceil_fraction(F.col("partner_size"), threshold))
        )
        .select("group", "partner")
        .distinct()
    )


def _group_identical_sets(df: DataFrame) -> DataFrame:
    """Collect rows with identical sets into groups of `ids`, sorting each set rarest item first."""
    hashed = df.withColumn("set_hash", F.xxhash64("set"))
    groups = (
        with_salt(
            hashed,
            skewed_key_block_counts(hashed, "set_hash", _GROUP_ROWS),
            "set_hash",
            "id",
        )
        .groupBy("set", "block")
        .agg(F.min("id").alias("group"), F.collect_list("id").alias("ids"))
    )
    item_counts = df.select(F.explode("set").alias("item")).groupBy("item").count()
    items = groups.select("group", F.explode("set").alias("item"))
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "item")))["item"]
    sorted_sets = (
        lookup_join(items, item_counts, ["item"])
        .groupBy("group")
        .agg(rarest_first.alias("set"))
    )
    return sorted_sets.join(
        groups.select("group", "ids").hint("merge"), "group"
    ).withColumns(
        {
            "size": F.size("set"),
            "ordered": F.transform("set", lambda item: F.xxhash64(item)),
        }
    )


def find_similar_pairs(
    df: DataFrame, id_col: str, items_col: str, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Return (id_a, id_b, shared, jaccard) for row pairs with Jaccard similarity >= `threshold`.

    Each pair has id_a < id_b. `items_col` must be a sorted array without duplicates. Sets with
    fewer than `min_size` items are excluded.
    """
    if not 0 < threshold < 1 or min_size < 1:
        raise ValueError(
            "the threshold must lie between 0 and 1, and min_size be at least 1"
        )
    sets = df.select(F.col(id_col).alias("id"), F.col(items_col).alias("set"))
    groups = materialize(
        _group_identical_sets(sets.filter(F.size("set") >= min_size)), "set_groups"
    )

    self_pairs = groups.filter(F.size("ids") > 1).select(
        "group", F.col("group").alias("partner")
    )
    # Force a sort-merge join: materialized sets compress so well that Spark would otherwise
    # broadcast more than fits in driver memory.
    group_sets = groups.select("group", "set", "ids").hint("merge")
    intersection_size = F.col("shared")
    union_size = F.size("set") + F.size("partner_set") - intersection_size
    group_pairs = (
        _find_candidate_pairs(groups, threshold, min_size)
        .union(self_pairs)
        .join(group_sets, "group")
        .join(group_sets.toDF("partner", "partner_set", "partner_ids"), "partner")
        .withColumn("shared", F.size(F.array_intersect("set", "partner_set")))
        .filter(
            intersection_size * threshold.denominator
            >= union_size * threshold.numerator
        )
        .select(
            "ids",
            "partner_ids",
            (F.col("group") == F.col("partner")).alias("is_same"),
            intersection_size,
            (intersection_size / union_size).alias("jaccard"),
        )
    )
    # Repartition first: a group pair can explode into far more row pairs than its size suggests.
    left_id, right_id = F.col("one"), F.col("other")
    return (
        group_pairs.repartition(df.sparkSession.sparkContext.defaultParallelism)
        .withColumn("one", F.explode("ids"))
        .withColumn("other", F.explode("partner_ids"))
        .filter(~F.col("is_same") | (left_id < right_id))
        .select(
            F.least(left_id, right_id).alias("id_a"),
            F.greatest(left_id, right_id).alias("id_b"),
            intersection_size,
            "jaccard",
        )
    )
