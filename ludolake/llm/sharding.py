"""Partition documents into shards of equal byte size using a k-d tree over their metadata.

Each node is split at the weighted median of the dimension with the highest byte-weighted variance,
until every leaf reaches the target size. This co-locates similar documents, so a query for one
language, source or length range reads only a few shards.

All nodes in a level are split together. Medians are found by iteratively refining histograms
aggregated in Spark. Only the bins and the sizes of the few heavy groups of duplicate texts are
collected to the driver. All transformations use native Spark expressions.
"""

import heapq
import math
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ludolake.functions.expressions import collection_literal
from ludolake.llm.expressions import text_or_empty
from ludolake.operators.bounded import collect_bounded
from ludolake.operators.columns import create_local_df
from ludolake.operators.joins import lookup_join
from ludolake.sources.storage import materialize, release_materialized

MAX_SHARDS = 100_000

# Groups of duplicate texts above this fraction of a shard would skew splits, so they are preassigned.
_HEAVY_GROUP_FRACTION = 0.1
_SPLIT_TOLERANCE = 0.001
_BINS_PER_PASS = 8192
_POSITION_BITS, _TIE_BITS = 20, 40
_ROWS_PER_SORT = 200_000
_NODES_TYPE = (
    "array<struct<shards: int, dimension: int, low: long, high: long, child: int>>"
)


@dataclass
class _SplitNode:
    """A k-d tree node. Keys <= `high` go to `child` in the next level, the rest to its sibling."""

    first_shard: int
    shards: int
    dimension: int = 0
    low: int = 0
    high: int = 1 << (_POSITION_BITS + _TIE_BITS)
    child: int = 0


def document_size() -> Column:
    """Return the UTF-8 byte length of `text` (0 if null) plus one byte for a separator."""
    return F.octet_length(text_or_empty()).cast("long") + 1


def _coordinate(documents: DataFrame, value: Column) -> Column:
    """Use finite numbers directly as coordinates; hash other types to co-locate equal values."""
    if isinstance(documents.select(value).schema[0].dataType, NumericType):
        number = value.cast("double")
        return F.when(F.abs(number) < math.inf, number)
    return F.xxhash64(value).cast("double")


def _lookup_node(nodes: list[_SplitNode]) -> Column:
    return collection_literal([asdict(node) for node in nodes], _NODES_TYPE)[
        F.col("node")
    ]


def _key(node: Column) -> Column:
    """Return a unit's sort key along its node's split dimension, with a hash as the tiebreaker."""
    position = (
        F.col("positions")[node["dimension"]] * ((1 << _POSITION_BITS) - 1)
    ).cast("long")
    return F.shiftleft(position, _TIE_BITS) + F.pmod(
        F.xxhash64("group", "part"), 1 << _TIE_BITS
    )


def _assign_heavy_groups(
    metadata: DataFrame, shards: int, target_size: float
) -> tuple[DataFrame, list[float]]:
    """Return the heavy group assignments and the remaining capacity of each shard.

    Groups are processed largest first. A `group` is assigned to the least-loaded shard (`seat`) if
    it fits there or has a single row. Otherwise, `parts` gives the number of parts to split it into.
    """
    group_sizes = metadata.groupBy("group").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("rows")
    )
    heavy_groups = group_sizes.filter(
        F.col("bytes") > _HEAVY_GROUP_FRACTION * target_size
    ).select("bytes", "rows", "group")
    heavy_groups = collect_bounded(
        heavy_groups, "heavy groups", math.ceil(shards / _HEAVY_GROUP_FRACTION)
    )
    loads = [(0, shard) for shard in range(shards)]
    assignments = []
    for size, row_count, group in sorted(heavy_groups, reverse=True):
        load, shard = loads[0]
        if (
            row_count == 1
            or load + size <= (1 + _HEAVY_GROUP_FRACTION / 2) * target_size
        ):
            heapq.heapreplace(loads, (load + size, shard))
            assignments.append({"group": group, "seat": shard})
        else:
            assignments.append(
                {
                    "group": group,
                    "parts": math.ceil(size / (_HEAVY_GROUP_FRACTION * target_size)),
                }
            )
    capacities = [
        max(target_size - load, 0)
        for load, _ in sorted(loads, key=lambda entry: entry[1])
    ]
    return (
        create_local_df(
            metadata.sparkSession, assignments, "group long, seat int, parts long"
        ),
        capacities,
    )


def _choose_split_dimensions(
    units: DataFrame,
    nodes: list[_SplitNode],
    num_dimensions: int,
    capacities: list[float],
) -> dict[int, float]:
    """Set each node's highest-variance dimension and return the target bytes for its left child."""
    weight = F.col("bytes")
    total_weight = F.sum("bytes")
    variances = [
        F.round(
            F.sum(weight * x * x) / total_weight
            - (F.sum(weight * x) / total_weight) ** 2,
            9,
        )
        for x in (F.col("positions")[dimension] for dimension in range(num_dimensions))
    ]
    left_targets = {}
    for node_id, size, *node_variances in (
        units.groupBy("node").agg(total_weight, *variances).collect()
    ):
        node = nodes[node_id]
        if node.shards > 1:
            node.dimension = node_variances.index(max(node_variances))
            node_capacities = capacities[
                node.first_shard : node.first_shard + node.shards
            ]
            left_targets[node_id] = (
                size
                * sum(node_capacities[: node.shards // 2])
                / (sum(node_capacities) or 1)
            )
    return left_targets


def _find_split_points(
    units: DataFrame,
    nodes: list[_SplitNode],
    left_targets: dict[int, float],
    tolerance: float,
) -> None:
    """Narrow each node's key range to its median bin until it has one key or <= `tolerance` bytes."""
    while left_targets:
        node = _lookup_node(nodes)
        key = _key(node)
        bin_width = (node["high"] - node["low"] + 1) / max(
            16, _BINS_PER_PASS // len(left_targets)
        )
        in_range = F.col("node").isin(*left_targets) & key.between(
            node["low"], node["high"]
        )
        bins = units.filter(in_range).groupBy(
            "node", F.floor((key - node["low"]) / bin_width)
        )
        histograms = defaultdict(list)
        for node_id, _, *bin_stats in bins.agg(
            F.min(key), F.max(key), F.sum("bytes")
        ).collect():
            histograms[node_id].append(bin_stats)
        for node_id, histogram in histograms.items():
            for low, high, size in sorted(histogram):
                if left_targets[node_id] <= size:
                    break
                left_targets[node_id] -= size
            nodes[node_id].low, nodes[node_id].high = low, high
            if low == high or size <= tolerance:
                nodes[node_id].high = (
                    high if 2 * left_targets.pop(node_id) >= size else low - 1
                )


def _assign_leaf_shards(
    units: DataFrame, capacities: list[float], num_dimensions: int, target_size: float
) -> DataFrame:
    """Assign a `shard` to units of (group, part, bytes, positions in [0, 1]), one level at a time."""
    nodes = [_SplitNode(0, len(capacities))]
    units = units.withColumn("node", F.lit(0))
    to_release = []
    while len(nodes) < len(capacities):
        units = materialize(units, "units")
        release_materialized(*to_release)
        left_targets = _choose_split_dimensions(
            units, nodes, num_dimensions, capacities
        )
        _find_split_points(units, nodes, left_targets, _SPLIT_TOLERANCE * target_size)
        children, to_release = [], [units]
        for node in nodes:
            node.child, left_shards = len(children), node.shards // 2
            halves = (node.first_shard, left_shards), (
                node.first_shard + left_shards,
                node.shards - left_shards,
            )
            children += [
                _SplitNode(first_shard, shards)
                for first_shard, shards in halves
                if shards
            ]
        node = _lookup_node(nodes)
        units = units.withColumn(
            "node", node["child"] + (_key(node) > node["high"]).cast("int")
        )
        nodes = children
    leaves = materialize(
        units.select("group", "part", F.col("node").alias("shard")), "leaves"
    )
    release_materialized(*to_release)
    return leaves


def _aggregate_units(
    metadata: DataFrame, num_dimensions: int, bounds: list[float | None]
) -> DataFrame:
    positions = []
    for dimension in range(num_dimensions):
        low, high = (
            value or 0.0 for value in bounds[2 * dimension : 2 * dimension + 2]
        )
        min_coordinate = F.coalesce(F.min(F.col("coordinates")[dimension]), F.lit(low))
        positions.append((min_coordinate / 2 - low / 2) / ((high / 2 - low / 2) or 1))
    return metadata.groupBy("group", "part").agg(
        F.sum("size").alias("bytes"), F.array(*positions).alias("positions")
    )


def assign_shards(
    documents: DataFrame,
    dimensions: Mapping[str, Column],
    target_bytes: int | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Add or replace the `shard` and `slot` (index within the shard) columns.

    Specify either `target_bytes` per shard, measured by `document_size`, or the number of `shards`.
    Slots are consecutive from 0 and ordered by a hash of `doc_id` and text, which gives each shard a
    pseudorandom row order.

    Duplicate texts share a shard unless no shard has capacity for all of them. Null and empty texts
    are treated as equal. Null or infinite numbers map to the minimum of their dimension, and other
    nulls are treated as a distinct value. Ties are broken by hash, so one value may span many
    shards. Duplicate rows share a shard and each get a slot. Shards are empty only if there are too
    few documents to fill them or a single text, which is never split, exceeds the shard size. Empty
    input produces empty output.
    """
    if (target_bytes is None) == (shards is None) or not dimensions:
        raise ValueError("give a dimension, and either target_bytes or shards")
    group_key = F.xxhash64(text_or_empty())
    hash_columns = group_key.alias("group"), F.xxhash64("doc_id", group_key).alias(
        "draw"
    )
    coordinates = F.array(
        *(_coordinate(documents, value) for value in dimensions.values())
    )
    metadata = documents.select(
        *hash_columns, document_size().alias("size"), coordinates.alias("coordinates")
    )
    metadata = materialize(metadata, "metadata")

    axes = (F.col("coordinates")[dimension] for dimension in range(len(dimensions)))
    min_max_aggs = [agg_fn(axis) for axis in axes for agg_fn in (F.min, F.max)]
    row_count, total_bytes, *bounds = metadata.agg(
        F.count("*"), F.sum("size"), *min_max_aggs
    ).first()
    shards = (
        max(1, math.ceil((total_bytes or 0) / target_bytes))
        if shards is None
        else shards
    )
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"there must be 1 to {MAX_SHARDS} shards")
    target_size = (total_bytes or 1) / shards

    # There are at most ten heavy groups per shard, so the table is small enough to broadcast.
    heavy_groups, capacities = _assign_heavy_groups(metadata, shards, target_size)
    salt = F.coalesce(F.pmod("draw", "parts"), F.lit(0))

    def salt_heavy_groups(df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(heavy_groups), "group", "left").withColumn(
            "part", salt
        )

    units = _aggregate_units(
        salt_heavy_groups(metadata).filter(F.col("seat").isNull()),
        len(dimensions),
        bounds,
    )
    leaves = _assign_leaf_shards(units, capacities, len(dimensions), target_size)

    # Number slots within hash-range buckets so that no task has to sort an entire shard.
    bucket_bits = max(6, math.ceil(math.log2(row_count / shards / _ROWS_PER_SORT + 1)))
    bucket = F.shiftright("draw", 64 - bucket_bits)

    def with_shard_and_bucket(df: DataFrame) -> DataFrame:
        joined = lookup_join(salt_heavy_groups(df), leaves, ["group", "part"], "left")
        return joined.withColumns(
            {"shard": F.coalesce("seat", "shard"), "stretch": bucket}
        )

    bucket_counts = with_shard_and_bucket(metadata).groupBy("shard", "stretch").count()
    preceding_count = F.sum("count").over(
        Window.partitionBy("shard").orderBy("stretch")
    ) - F.col("count")
    bucket_offsets = bucket_counts.select(
        "shard", "stretch", preceding_count.alias("first")
    )
    nested = documents.drop("shard", "slot").select(
        F.struct("*").alias("document"), *hash_columns
    )
    bucket_window = Window.partitionBy("shard", "stretch").orderBy("draw", "group")
    slot = F.col("first") + F.row_number().over(bucket_window) - 1
    assigned = with_shard_and_bucket(nested).join(bucket_offsets, ["shard", "stretch"])
    return assigned.select("document.*", "shard", slot.alias("slot"))


def write_shards(assigned: DataFrame, output_dir: str) -> None:
    """Write a new Parquet directory partitioned by shard, with a contiguous slot range per file."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)
