"""Joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MAX_SKEWED_KEYS = 10_000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table just aggregated by the join keys.

    Adaptive query execution (AQE) broadcasts `lookup_df` if it is small, and otherwise splits the
    skewed partitions of `df`. Splitting requires both sides to come directly from a shuffle, but
    the join would reuse the aggregate's partitioning instead. Adding a hash of the keys to the join
    condition forces that shuffle on each side.
    """
    key_hash = F.xxhash64(*join_keys)
    joined = df.withColumn("_key_hash", key_hash).join(
        lookup_df.withColumn("_key_hash", key_hash), ["_key_hash", *join_keys], how
    )
    return joined.drop("_key_hash")


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Left semi join `df` to `keys_df` on all columns of `keys_df`."""
    return lookup_join(df, keys_df.distinct(), keys_df.columns, "left_semi").select(
        *df.columns
    )


def skewed_key_block_counts(df: DataFrame, key: str, block_rows: int) -> DataFrame:
    """Return the number of salt `blocks`, of about `block_rows` rows each, for the hottest keys.

    The result is small enough to broadcast. Omitted keys get one block, which does not affect
    correctness. A key dropped by the limit holds at most 1/10,000 of all rows.
    """
    skewed_keys = df.groupBy(key).count().filter(F.col("count") > block_rows)
    top_keys = skewed_keys.orderBy(F.desc("count"), key).limit(_MAX_SKEWED_KEYS)
    return top_keys.select(key, F.ceil(F.col("count") / block_rows).alias("blocks"))


def with_salt(
    df: DataFrame, block_counts: DataFrame, key: str, id_col: str
) -> DataFrame:
    """Add a salt column, `block`, that distributes each key's rows evenly across its blocks."""
    salt = F.pmod(F.xxhash64(id_col), F.coalesce("blocks", F.lit(1)))
    return (
        df.join(F.broadcast(block_counts), key, "left")
        .withColumn("block", salt)
        .drop("blocks")
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    join_key: str,
    left_id_col: str,
    block_rows: int = 256,
) -> DataFrame:
    """Inner join two DataFrames that may both be skewed on the same key.

    AQE detects skew from a join's input size, but here the output is the product of the two sides.
    So a hot key's left rows are salted into blocks, and its right rows are replicated to each
    block. Neither side is broadcast: Spark estimates the size of exploded rows from their source
    table, which may be hundreds of times smaller.
    """
    block_counts = skewed_key_block_counts(left, join_key, block_rows)
    all_salts = F.sequence(F.lit(0).cast("long"), F.coalesce("blocks", F.lit(1)) - 1)
    salted_left = with_salt(left, block_counts, join_key, left_id_col)
    right_with_counts = right.join(F.broadcast(block_counts), join_key, "left")
    replicated_right = right_with_counts.withColumn("block", F.explode(all_salts)).drop(
        "blocks"
    )
    return salted_left.join(replicated_right.hint("merge"), [join_key, "block"]).drop(
        "block"
    )
