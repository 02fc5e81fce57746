"""Compute ranks and running totals without sorting an entire group in one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludolake.functions.expressions import array_sum, collection_literal
from ludolake.operators.bounded import collect_bounded
from ludolake.operators.joins import lookup_join
from ludolake.sources.storage import materialize

# Each log-scale bucket is about 3% wide, so fewer than 3,000 buckets cover all 64-bit integers.
_BUCKETS_PER_LOG_UNIT = 32

# monotonically_increasing_id puts the row index in this many low bits, below the partition id.
_ROW_BITS = 33
_MAX_PARTITIONS = 1_000_000


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    n: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank_col`.

    For `n` up to spark.sql.optimizer.windowGroupLimitThreshold, Spark limits each group to `n` rows
    per task before the shuffle, so a large group costs no more than a small one after the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def first_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the first row of each group, with the same pre-shuffle limit as `top_n_per_group`."""
    return top_n_per_group(df, keys, order_by, 1, "_position").drop("_position")


def with_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> tuple[DataFrame, int]:
    """Return `df` with zero-based row numbers in the given order, and the total row count.

    Each task numbers its own range partition. Only the partition sizes are collected to the driver.
    """
    numbered = df.orderBy(*order_by).withColumn(
        output_col, F.monotonically_increasing_id()
    )
    numbered = materialize(numbered, "numbered")
    partition_id = F.shiftright(output_col, _ROW_BITS).cast("int")
    row_index = F.col(output_col) % (1 << _ROW_BITS)
    sizes = dict(
        collect_bounded(
            numbered.groupBy(partition_id).count(), "partitions", _MAX_PARTITIONS
        )
    )
    offsets = [
        0,
        *accumulate(sizes.get(i, 0) for i in range(max(sizes, default=0) + 1)),
    ]
    return (
        numbered.withColumn(
            output_col,
            collection_literal(offsets, "array<bigint>")[partition_id] + row_index,
        ),
        offsets[-1],
    )


def with_cumulative_weight(
    df: DataFrame, keys: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Add `weight_below` (the summed weight of smaller values in the group) and `weight_total`.

    `df` must have one row per group and distinct numeric value, and no null keys. Values are binned
    into narrow log-scale buckets, and the running total within each bucket is added to the total of
    all lower buckets.
    """
    value = F.col(value_col).cast("double")
    bucket = F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)
    bucketed = df.withColumn("_band", bucket)

    bucket_totals = F.col("_bands")["amount"]
    offsets = (
        bucketed.groupBy(*keys, "_band")
        .agg(F.sum(weight_col).alias("amount"))
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(F.struct("_band", "amount"))).alias("_bands"))
        .select(
            *keys,
            "_bands",
            array_sum(bucket_totals).alias("weight_total"),
            F.posexplode("_bands"),
        )
        .select(
            *keys,
            "weight_total",
            F.col("col._band"),
            array_sum(F.slice(bucket_totals, 1, F.col("pos"))).alias("_offset"),
        )
    )
    bucket_window = Window.partitionBy(*keys, "_band").orderBy(value_col)
    running_totals = bucketed.withColumn(
        "_running", F.sum(weight_col).over(bucket_window) - F.col(weight_col)
    )
    return (
        lookup_join(running_totals, offsets, [*keys, "_band"])
        .withColumn("weight_below", F.col("_offset") + F.col("_running"))
        .drop("_band", "_offset", "_running")
    )
