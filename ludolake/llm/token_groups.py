"""Find all remaining links between connected components using a token-group matrix.

Sets are grouped by similarity alone, whether or not they link, so a cluster of near-duplicates
forms only a few groups however large or loose it is. The matrix stores the union of each group's
tokens. It gives an upper bound on a set's overlap with each higher-weight group that shares a rare
token with it, and a group is searched only if that bound allows a link.

Groups are searched in tiles of bounded size. Within a tile, two sets are compared only if they
share a rare token and are not yet connected. For a group with many tiles, the diagonal is searched
first, and this repeats while it reduces the remaining work enough, since connected sets never need
to be compared again. The cost remains quadratic for a cluster that spans many tiles and whose
members fall just below the similarity threshold.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolake.llm.expressions import let
from ludolake.llm.tasks import arrow_schema, iter_key_groups
from ludolake.operators.components import connected_components
from ludolake.operators.joins import lookup_join
from ludolake.sources.storage import materialize, release_materialized

log = logging.getLogger(__name__)

# Prefix filtering: a set's rarest tokens form its prefix, and the rarest of those are its probe
# tokens. If two sets link, a probe token of the smaller set is in the prefix of the larger.
_PREFIX, _PROBE = 1, 2

_LINK_SCHEMA = "set_id long, partner long"
_MAX_TASKS = 100_000


def link_tile(tile: pa.Table, percent: int) -> tuple[list[tuple[int, int]], int]:
    """Return enough links to connect all similar sets in a tile, and the number of pairs compared.

    Each row is a set. Rows must be sorted by ascending `n_shingles`, with `tokens` rarest first.
    """
    sizes = tile["n_shingles"].to_numpy()
    ids = tile["set_id"].to_numpy()
    labels = tile["component"].to_numpy().copy()
    token_lists = tile["tokens"].combine_chunks()
    vocabulary, codes = np.unique(token_lists.flatten().to_numpy(), return_inverse=True)
    lengths = token_lists.value_lengths().to_numpy()
    offsets = np.append(0, lengths.cumsum())
    tokens = pa.LargeListArray.from_arrays(offsets, codes)

    row_ids = np.repeat(np.arange(len(tile)), lengths)
    in_prefix = (
        100 * (offsets[row_ids + 1] - np.arange(len(codes))) >= percent * sizes[row_ids]
    )
    order = np.argsort(codes[in_prefix], kind="stable")
    ends = np.bincount(codes[in_prefix], minlength=len(vocabulary)).cumsum()
    inverted_index = pa.LargeListArray.from_arrays(
        np.append(0, ends), row_ids[in_prefix][order]
    )
    probe_counts = lengths + 1 + -2 * percent * sizes // (100 + percent)

    links = []
    n_compared = 0
    in_query = np.zeros(len(vocabulary), bool)
    for row in np.flatnonzero(probe_counts > 0).tolist():
        is_eligible = labels != labels[row]
        is_eligible[:row] = False
        if not is_eligible.any():
            continue
        query = codes[offsets[row] : offsets[row + 1]]
        matches_probe = np.zeros(len(tile), bool)
        matches_probe[
            inverted_index.take(query[: probe_counts[row]]).values.to_numpy()
        ] = True
        candidates = np.flatnonzero(is_eligible & matches_probe)
        batch_size = 4
        in_query[query] = True
        while len(candidates):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            batch_tokens = tokens.take(batch)
            is_shared = in_query[batch_tokens.values.to_numpy()]
            overlaps = np.add.reduceat(
                is_shared, batch_tokens.offsets.to_numpy()[:-1], dtype=np.int64
            )
            for other in batch[
                (100 + percent) * overlaps >= percent * (sizes[row] + sizes[batch])
            ]:
                if labels[other] != labels[row]:
                    links.append((ids[row], ids[other]))
                    labels[labels == labels[other]] = labels[row]
            n_compared += len(batch)
            candidates = candidates[labels[candidates] != labels[row]]
            batch_size = 4 * batch_size
        in_query[query] = False
    return links, n_compared


def _make_linker(percent: int):
    schema = arrow_schema(_LINK_SCHEMA)

    def find_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in iter_key_groups(batches, "tile"):
            # Deduplicate by set_id: a member that also queries its own group appears twice.
            unique_rows = np.sort(
                np.unique(tile["set_id"].to_numpy(), return_index=True)[1]
            )
            links, _ = link_tile(tile.take(unique_rows), percent)
            if links:
                yield pa.record_batch(list(np.array(links).T), schema)

    return find_links


@dataclass(frozen=True)
class TokenGroups:
    """Links sets of at least `percent` similarity, using tiles of about `tile_tokens` per side."""

    percent: int
    tile_tokens: int = 1 << 19

    def complete(self, sets: DataFrame, components: DataFrame) -> DataFrame:
        """Extend partial `components` with all remaining links and return (node, component) rows.

        `sets` has the columns set_id, n_shingles and tokens. If it is a materialized table, it is
        released and cannot be reused.
        """
        prev_off_diagonal, grouped = math.inf, sets
        for iteration in count():
            prev_grouped = grouped
            grouped = self.grouped(grouped, components)
            candidates = materialize(self.qualifying(grouped), "visits")
            sides = self._sides(grouped, candidates)
            shapes = materialize(self._shapes(sides), "tile_counts")
            diagonal = F.greatest("rows", "columns")
            aggregates = F.sum(F.col("rows") * F.col("columns") - diagonal), F.sum(
                diagonal - 1
            )
            off_diagonal, n_full_tiles = (
                value or 0 for value in shapes.agg(*aggregates).first()
            )

            is_last = off_diagonal == 0 or 2 * off_diagonal > prev_off_diagonal
            log.info(
                "Pass %d: %d tiles lie off the diagonals of their groups",
                iteration,
                off_diagonal,
            )
            tiles = self._tiles(sides, shapes, iteration, whole=is_last)
            links = self._links(tiles, n_full_tiles + off_diagonal * is_last)
            links = materialize(
                links.union(components.select("node", "component")), "found_links"
            )
            components = connected_components(links, "set_id", "partner")
            release_materialized(prev_grouped, candidates, shapes, links)
            if is_last:
                return components
            prev_off_diagonal = off_diagonal

    def grouped(self, sets: DataFrame, components: DataFrame) -> DataFrame:
        """Assign a `group` and its `weight` to each set that could link outside its `component`.

        Only `tokens` that also occur in another component are kept, sorted rarest first.
        """
        labelled = sets.select("set_id", "n_shingles", "tokens")
        labelled = labelled.join(
            components.withColumnRenamed("node", "set_id"), "set_id", "left"
        )
        keys = "set_id", "component", "n_shingles"
        token_rows = labelled.withColumn("component", F.coalesce("component", "set_id"))
        token_rows = token_rows.select(*keys, F.explode("tokens").alias("token"))
        token_counts = (
            token_rows.select("token", "component").distinct().groupBy("token").count()
        )
        rarest_first = F.sort_array(F.collect_list(F.struct("count", "token"))).alias(
            "counted"
        )
        candidates = lookup_join(
            token_rows, token_counts.filter(F.col("count") > 1), ["token"]
        )
        candidates = candidates.groupBy(*keys).agg(rarest_first)
        candidates = candidates.withColumn("tokens", F.col("counted.token"))
        candidates = candidates.filter(self._prefix_size() > 0).withColumn(
            "kind", self._kind()
        )
        candidates = materialize(
            candidates.drop("counted"), "open_sets", drop_shuffles=True
        )

        weight = F.sum(F.size("tokens")).alias("weight")
        large_components = (
            candidates.groupBy("component")
            .agg(weight)
            .filter(F.col("weight") > self.tile_tokens)
        )
        # A large component becomes its own group, which its members then do not need to search.
        group = F.when(F.col("weight").isNotNull(), F.col("component")).otherwise(
            F.col("kind")
        )
        assigned = lookup_join(candidates, large_components, ["component"], "left")
        assigned = assigned.select(*keys, "tokens", group.alias("group"))
        grouped = lookup_join(
            assigned, assigned.groupBy("group").agg(weight), ["group"]
        )
        grouped = materialize(grouped, "grouped_sets")
        release_materialized(candidates)
        return grouped

    def neighbours(self, grouped: DataFrame) -> DataFrame:
        """Pair each `set_id` with every `target` group that may contain a link.

        A target is either the set's own group or one with a higher weight.
        """
        position = F.col("place")
        size = F.col("n_shingles")
        is_probe = (100 + self.percent) * (
            F.col("shared") - position
        ) >= 2 * self.percent * size
        prefixes = grouped.select(
            "set_id",
            "component",
            "n_shingles",
            F.struct("weight", "group").alias("home"),
            F.size("tokens").cast("long").alias("shared"),
            F.posexplode(F.slice("tokens", 1, self._prefix_size())).alias(
                "place", "token"
            ),
        ).withColumn("depth", F.when(is_probe, _PROBE).otherwise(_PREFIX))
        prefix_index = prefixes.groupBy("token", F.col("home").alias("target")).agg(
            F.max("depth").alias("deepest"),
            F.when(F.min("component") == F.max("component"), F.min("component")).alias(
                "only"
            ),
        )
        matches = lookup_join(prefixes, prefix_index, ["token"]).filter(
            (F.col("home") <= F.col("target"))
            & (F.greatest("depth", "deepest") == _PROBE)
            & ~F.col("component").eqNullSafe(F.col("only"))
        )
        return matches.select(
            "set_id", F.col("target.group").alias("target")
        ).distinct()

    def qualifying(self, grouped: DataFrame) -> DataFrame:
        """Filter `neighbours` to groups whose token union contains enough of the set's tokens.

        A set's own group always passes this filter.
        """
        neighbours = materialize(self.neighbours(grouped), "neighbours")
        queries = neighbours.join(grouped, "set_id")
        is_own_group = F.col("group") == F.col("target")
        token = F.explode("tokens").alias("token")
        query_tokens = queries.filter(~is_own_group).select(
            "set_id", "n_shingles", "target", token
        )
        matrix = grouped.select(F.col("group").alias("target"), token).distinct()
        matches = query_tokens.join(matrix, ["target", "token"])
        upper_bounds = matches.groupBy("set_id", "n_shingles", "target").count()
        candidates = upper_bounds.filter(
            100 * F.col("count") >= self.percent * F.col("n_shingles")
        )
        return candidates.select(*neighbours.columns).union(
            queries.filter(is_own_group).select(*neighbours.columns)
        )

    def _prefix_size(self) -> Column:
        min_overlap = F.ceil(self.percent * F.col("n_shingles") / 100)
        return (F.size("tokens") - min_overlap + 1).cast("int")

    def _kind(self) -> Column:
        """Return the MinHash of a set's most frequent tokens, a key shared by its near-duplicates.

        Boilerplate tokens are skipped. A token is boilerplate if the sets containing it would fill
        more tiles than this set has candidate matches on the last token of its prefix.
        """
        size = F.col("n_shingles")
        n_candidates = F.element_at("counted", self._prefix_size())["count"]

        def count_tokens_up_to(frequency: Column) -> Column:
            return F.size(
                F.filter("counted", lambda token: token["count"] <= frequency)
            )

        def min_hash(end: Column) -> Column:
            window = F.least(
                F.floor((100 - self.percent) * size / 100).cast("int") + 1, end
            )
            return F.array_min(F.slice("tokens", end - window + 1, window))

        max_frequency = n_candidates * F.greatest(self.tile_tokens / size, F.lit(1))
        return let(let(max_frequency, count_tokens_up_to), min_hash)

    def _sides(self, grouped: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return the member sets and query sets of each `target` group to be searched."""
        members = grouped.withColumn("target", F.col("group"))
        members = members.join(
            candidates.select("target").distinct(), "target", "left_semi"
        )
        queries = candidates.join(grouped, "set_id").withColumn("visits", F.lit(True))
        return queries.unionByName(members.withColumn("visits", F.lit(False)))

    def _shapes(self, sides: DataFrame) -> DataFrame:
        """Size each target's tile grid: `rows` for its query sets, `columns` for its members."""
        size, is_query = F.size("tokens"), F.col("visits")
        tile_counts = (
            F.ceil(F.sum(F.when(side, size)) / self.tile_tokens)
            for side in (is_query, ~is_query)
        )
        return (
            sides.groupBy("target").agg(*tile_counts).toDF("target", "rows", "columns")
        )

    def _tiles(
        self, sides: DataFrame, shapes: DataFrame, iteration: int, whole: bool
    ) -> DataFrame:
        """Assign each set to one diagonal `tile`, or to all in its row or column if `whole`."""
        joined = sides.join(shapes, "target")
        salted_hash = F.xxhash64("set_id", F.lit(iteration))
        if not whole:
            tile_index = F.pmod(salted_hash, F.greatest("rows", "columns"))
            return joined.withColumn("tile", F.xxhash64("target", tile_index))

        def tile_index(axis: str, is_hashed: Column) -> Column:
            all_indices = F.sequence(F.lit(0).cast("long"), F.col(axis) - 1)
            return F.explode(
                F.when(is_hashed, F.array(F.pmod(salted_hash, axis))).otherwise(
                    all_indices
                )
            )

        assigned = joined.withColumn("row", tile_index("rows", F.col("visits")))
        assigned = assigned.withColumn(
            "column", tile_index("columns", ~F.col("visits"))
        )
        return assigned.withColumn("tile", F.xxhash64("target", "row", "column"))

    def _links(self, tiles: DataFrame, n_full_tiles: int) -> DataFrame:
        # Full tiles are small but expensive to process, so AQE must not coalesce their partitions.
        n_partitions = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        rows = tiles.select("tile", "set_id", "component", "n_shingles", "tokens")
        if n_full_tiles:
            rows = rows.repartition(
                max(n_partitions, min(n_full_tiles, _MAX_TASKS)), "tile"
            )
        else:
            rows = rows.repartition("tile")
        sorted_rows = rows.sortWithinPartitions("tile", "n_shingles", "set_id")
        return sorted_rows.mapInArrow(_make_linker(self.percent), _LINK_SCHEMA)
