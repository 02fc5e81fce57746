"""General-purpose column expression helpers."""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def collection_literal(value: object, data_type: str) -> Column:
    """Build a single literal from a list or dict. The optimizer constant-folds it at plan time."""
    return F.from_json(F.lit(json.dumps(value, default=str)), data_type)


def map_lookup(
    key: Column, mapping: Mapping[str, object], value_type: str = "string"
) -> Column:
    """Return the value for an exact key match, or null. Avoids a join for small mappings."""
    return F.try_element_at(
        collection_literal(dict(mapping), f"map<string,{value_type}>"), key
    )


def pushdown_barrier(value: Column) -> Column:
    """Wrap a `select` expression to block predicate pushdown through it.

    The optimizer inlines a projected expression into each filter it pushes down, which causes
    parsing to run twice. It cannot inline the output of a generator.
    """
    return F.explode(F.array(value))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator` as a double, or null if `denominator` is 0."""
    return F.try_divide(numerator, denominator).cast("double")


def total(value: Column | str) -> Column:
    """Sum a column, ignoring nulls. Returns 0 for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def array_sum(numbers: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)
