"""Replay of historical data in arrival order."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_into_batches(
    df: DataFrame, arrival_col: Column, num_batches: int
) -> list[DataFrame]:
    """Split rows into roughly equal batches by `arrival_col` (must be non-null), oldest first."""
    sort_key = arrival_col.cast("long")
    quantiles = [i / num_batches for i in range(1, num_batches)]
    boundaries = (
        df.agg(F.percentile_approx(sort_key, quantiles, 1000)).first()[0]
        if quantiles
        else None
    )
    if not boundaries:
        return [df]
    boundaries = sorted(set(boundaries))
    return [
        df.filter(sort_key <= boundaries[0]),
        *[
            df.filter((sort_key > low) & (sort_key <= high))
            for low, high in pairwise(boundaries)
        ],
        df.filter(sort_key > boundaries[-1]),
    ]
