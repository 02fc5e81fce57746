"""Find connected components by contracting each one into a star rooted at its minimum node.

Each iteration runs the small-star and large-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014), so the iteration count grows logarithmically with path length. Each
step is an aggregation and a join, which tolerate skew from high-degree nodes. Each task also
contracts the edges in its own partition, which eliminates most iterations.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludolake.operators.joins import lookup_join
from ludolake.sources.storage import materialize, release_materialized

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_EDGES_IN_MEMORY = 1_000_000


def _build_local_stars(edges: pa.Table) -> pa.RecordBatch:
    nodes = pc.unique(
        pa.chunked_array(edges["node"].chunks + edges["parent"].chunks)
    ).sort()
    endpoints = np.stack(
        [pc.index_in(edges[name], nodes).to_numpy() for name in ("node", "parent")]
    )
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        endpoint_roots = root[endpoints]
        np.minimum.at(root, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    leaves = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.record_batch(
        {"node": nodes.take(leaves), "parent": nodes.take(root[leaves])}
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _MAX_EDGES_IN_MEMORY:
            yield _build_local_stars(pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield _build_local_stars(pa.Table.from_batches(buffer))


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    parent = F.col("parent")
    min_parent = F.col("least")
    child = F.when(parent == min_parent, F.col("node")).otherwise(parent)
    with_min_parent = lookup_join(edges, _min_parents(edges), ["node"])
    return with_min_parent.select(child.alias("node"), min_parent.alias("parent"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    return lookup_join(edges, grandparents, ["parent"], "left").select(
        "node", F.coalesce("least", "parent").alias("parent")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "parent")).alias("end", "node")
    )
    parent_count = F.count_if(F.col("end") == 0)
    has_child = F.max("end")
    role_counts = endpoints.groupBy("node").agg(
        (parent_count + has_child).alias("roles")
    )
    return role_counts.filter(F.col("roles") > 1).isEmpty()


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return (node, component) for each node connected to a smaller one, directly or transitively.

    A component's id is its minimum node, which has no row of its own. Edges with a null endpoint
    are ignored.
    """
    parent_edges = edges.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("parent"),
    )
    parent_edges = parent_edges.filter(F.col("node") != F.col("parent"))
    materialized = []
    while True:
        stars = materialize(
            parent_edges.distinct().mapInArrow(
                _contract_partition, parent_edges.schema
            ),
            "links",
        )
        release_materialized(*materialized)
        if _is_star_forest(stars):
            return stars.withColumnRenamed("parent", "component")
        parent_edges = _large_star(_small_star(stars))
        materialized = [stars]
