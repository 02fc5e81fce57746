"""Helpers for operators built entirely from native Spark expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if a lambda in `body` reuses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def index_range(size: Column) -> Column:
    """Return an array of the integers from 0 (inclusive) to `size` (exclusive)."""
    return F.slice(F.sequence(F.lit(0), size), 1, size)


def array_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the prefix scan of an integer array, with the initial value 0 as its first element.

    Appending to an array copies it, so an array of length n is scanned in blocks of about sqrt(n)
    elements.
    """

    def scan_block(block: Column, initial: Column) -> Column:
        def step(acc: Column, value: Column) -> Column:
            return F.array_append(acc, combine(F.element_at(acc, -1), value))

        return F.aggregate(block, F.array(initial).cast("array<int>"), step)

    def scan_in_blocks(values: Column) -> Column:
        block_size = F.sqrt(F.size(values)).cast("int") + 1

        def append_block(blocks: Column, block_index: Column) -> Column:
            carry = F.element_at(F.element_at(blocks, -1), -1)
            scanned = scan_block(
                F.slice(values, block_index * block_size + 1, block_size), carry
            )
            return F.array_append(blocks, F.slice(scanned, 2, block_size))

        n_blocks = F.ceil(F.size(values) / block_size).cast("int")
        initial_blocks = F.array(F.array(F.lit(0))).cast("array<array<int>>")
        return F.flatten(
            F.aggregate(index_range(n_blocks), initial_blocks, append_block)
        )

    return let(values, scan_in_blocks)


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_hash() -> Column:
    """Return the SHA-256 of `text`, used as the key to join per-text results back to their rows."""
    return F.unhex(F.sha2(text_or_empty(), 256)).alias("key")


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing any with the same names."""
    temp_col = "_fields"
    while temp_col in map(str.lower, df.columns):
        temp_col += "_"
    struct_df = df.withColumn(temp_col, struct)
    names = struct_df.schema[temp_col].dataType.names
    return (
        struct_df.drop(*names)
        .withColumns({name: F.col(temp_col)[name] for name in names})
        .drop(temp_col)
    )
