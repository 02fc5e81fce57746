"""Level-wise frequent itemset mining using aggregations.

For every frequent itemset, each level keeps the suffixes of the transactions that contain it,
pruned to the items that can still extend it (Zaki, "Scalable Algorithms for Association Mining",
2000). Identical suffixes are merged into one row with a count. Unlike with an FP-tree, no structure
that grows with the row count has to fit in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludolake.operators.columns import union_batches
from ludolake.operators.joins import lookup_join
from ludolake.sources.storage import materialize


def _frequent_extensions(branches: DataFrame, min_support_count: int) -> DataFrame:
    """Return each itemset's frequent one-item extensions and their support as `counts`."""
    return (
        branches.select("set", "rows", F.explode("later").alias("item"))
        .groupBy("set", "item")
        .agg(F.sum("rows").alias("rows"))
        .filter(F.col("rows") >= min_support_count)
        .groupBy("set")
        .agg(F.collect_list(F.struct("item", "rows")).alias("counts"))
    )


def _extend_branches(branches: DataFrame, extensions: DataFrame) -> DataFrame:
    """Build the next level's branches. An itemset needs two extensions to grow by two items."""
    extendable = extensions.filter(F.size("counts") > 1).select(
        "set", F.col("counts.item").alias("viable")
    )
    pruned = lookup_join(branches, extendable, ["set"]).select(
        "set", "rows", F.array_intersect("later", "viable").alias("later")
    )
    all_but_last = F.slice("later", 1, F.greatest(F.size("later") - 1, F.lit(0)))
    return (
        pruned.select("*", F.posexplode(all_but_last))
        .groupBy(
            F.array_append("set", F.col("col")).alias("set"),
            F.slice("later", F.col("pos") + 2, F.size("later")).alias("later"),
        )
        .agg(F.sum("rows").alias("rows"))
    )


def frequent_sets(df: DataFrame, items_col: str, min_support_count: int) -> DataFrame:
    """Return (set, rows) for itemsets of any size found in at least `min_support_count` rows.

    `items_col` must be a sorted array without duplicates, and each itemset keeps that order. `df`
    is scanned twice, so it should be materialized.
    """
    empty_itemset = F.slice(items_col, 1, 0).alias("set")
    branches = df.select(
        empty_itemset, F.col(items_col).alias("later"), F.lit(1).alias("rows")
    )
    levels = []
    while True:
        extensions = materialize(
            _frequent_extensions(branches, min_support_count), "frequent_sets"
        )
        levels.append(extensions)
        if extensions.filter(F.size("counts") > 1).isEmpty():
            break
        branches = materialize(_extend_branches(branches, extensions), "branches")
    support_counts = union_batches(*levels).select("set", F.inline("counts"))
    return support_counts.select(
        F.array_append("set", F.col("item")).alias("set"), "rows"
    )
