"""Select and filter the keys to fetch. Duplicate keys are always preserved."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project_keys(records: DataFrame, key: str, *context_cols: str) -> DataFrame:
    """Select `context_cols` followed by the key column."""
    return records.select(*context_cols, key)


def drop_null_keys(records: DataFrame, key: str) -> DataFrame:
    """Drop records with a null key."""
    return records.filter(F.col(key).isNotNull())


def exclude_keys(
    records: DataFrame, key: str, excluded: Collection[object]
) -> DataFrame:
    """Drop records whose key is in `excluded`, keeping those with a null key."""
    return records.filter(F.col(key).isNull() | ~F.col(key).isin(list(excluded)))
