"""Helpers for reshaping and inspecting DataFrame columns. None of them triggers a shuffle."""

import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from ludolake.functions.expressions import collection_literal
from ludolake.functions.tags import DIGEST_DIGITS, UNSAFE_CHARACTER


def quote_identifier(name: str) -> str:
    """Quote a SQL identifier so that it can contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col(quote_identifier(name))


def deduplicate_names(names: Iterable[str], taken: Iterable[str] = ()) -> list[str]:
    """Append '_2', '_3', etc. to names that are duplicates or already `taken`, ignoring case."""
    names = list(names)
    used_names = {name.lower() for name in taken}
    input_names = {name.lower() for name in names}
    unique_names = []
    for name in names:
        candidate, suffix = name, 1
        while candidate.lower() in used_names or (
            suffix > 1 and candidate.lower() in input_names
        ):
            suffix += 1
            candidate = f"{name}_{suffix}"
        used_names.add(candidate.lower())
        unique_names.append(candidate)
    return unique_names


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Drop the given columns, ignoring any that do not exist."""
    return df.drop(*names)


def replace_column(
    df: DataFrame, old_col: str, new_col: str, value: Column
) -> DataFrame:
    """Drop `old_col` and append `new_col`, which may be derived from it."""
    return (
        df.withColumn("_new", value)
        .drop(old_col, new_col)
        .withColumnRenamed("_new", new_col)
    )


def flatten_struct(df: DataFrame, keys: Sequence[str], struct_col: str) -> DataFrame:
    """Select the key columns and one column per struct field."""
    return df.select(*keys, f"{struct_col}.*")


def prefix_columns(
    df: DataFrame, prefix: str, overrides: Mapping[str, str] | None = None
) -> DataFrame:
    """Prefix every column name. An entry in `overrides` renames its first match instead."""
    remaining_overrides = dict(overrides or {})
    return df.toDF(
        *[remaining_overrides.pop(name, prefix + name) for name in df.columns]
    )


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Make column names warehouse-safe by replacing unsafe characters with underscores.

    Names that would collide, ignoring case, are each suffixed with a hash of the original name.
    """
    sanitized = [re.sub(UNSAFE_CHARACTER, "_", name) for name in df.columns]
    name_counts = Counter(name.lower() for name in sanitized)
    digests = [sha256(name.encode()).hexdigest()[:DIGEST_DIGITS] for name in df.columns]
    names = [
        f"{name}_{digest}" if name_counts[name.lower()] > 1 else name
        for name, digest in zip(sanitized, digests, strict=True)
    ]
    return df.toDF(*deduplicate_names(names))


def names_with_prefix(df: DataFrame, prefix: str) -> list[str]:
    """Return the column names that start with `prefix`."""
    return [name for name in df.columns if name.startswith(prefix)]


def select_by_prefix(df: DataFrame, prefix: str, keep: Sequence[str] = ()) -> DataFrame:
    """Select the columns in `keep`, followed by those that start with `prefix`."""
    return df.select(*map(column, keep), df.colRegex(f"`(?s-i){re.escape(prefix)}.*`"))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns by name to match `schema`, filling missing columns with null."""
    source_types = {field.name.lower(): field.dataType for field in df.schema}
    updates = {}
    for field in schema.toNullable():
        if field.name.lower() not in source_types:
            updates[field.name] = F.lit(None)
        elif source_types[field.name.lower()] != field.dataType:
            updates[field.name] = column(field.name).cast(field.dataType)
    return df.withColumns(updates).to(schema.toNullable())


def union_batches(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Register `df` as a session-scoped temporary view and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.range(1).select(F.inline(F.array().cast(ArrayType(schema)))).limit(0)


def create_local_df(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from literals in the query plan, so it needs no Python worker."""
    rows_literal = collection_literal(list(rows), f"array<struct<{schema_ddl}>>")
    return spark.range(1, numPartitions=1).select(F.inline(rows_literal))


def describe_schema(df: DataFrame) -> DataFrame:
    """Return the schema as (position, name, type) rows."""
    fields = [
        {"position": position, "name": name, "type": dtype}
        for position, (name, dtype) in enumerate(df.dtypes, start=1)
    ]
    return create_local_df(
        df.sparkSession, fields, "position int, name string, type string"
    )


def preview(
    df: DataFrame, num_rows: int = 20, order_by: Sequence[str | Column] = ()
) -> DataFrame:
    """Return up to `num_rows` rows. The result is deterministic only if `order_by` has no ties."""
    return (df.orderBy(*order_by) if order_by else df).limit(num_rows)


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return a sorted array of the names whose condition is true for the row."""
    names = [F.when(conditions[name], name) for name in sorted(conditions)]
    return F.array_compact(F.array(*names))
