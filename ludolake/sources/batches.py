"""Parquet tables updated incrementally, one numbered batch at a time.

Each batch writes its own directory and then a commit marker; readers see only committed batches.
A partially written batch is therefore invisible and is overwritten on retry, and a committed batch
is never rewritten. Each batch stores only its changes. The table is periodically compacted into a
full snapshot, after which older directories are no longer read and eventually expire.
"""

from collections.abc import Sequence
from posixpath import basename, join

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ludolake.operators.columns import conform_to_schema, create_empty_df
from ludolake.operators.joins import semi_join
from ludolake.operators.ranking import first_row_per_group
from ludolake.schemas import BOOLEAN, LONG, struct
from ludolake.sources.storage import OwnedDirectories, exists, list_dir, touch

_MARKER_DIR = "_finished"
_BATCH, _WHOLE = "batch", "whole"
_MAX_PUSHDOWN_KEYS = 1_000


class BatchLog:
    """An append-only table. Requires a single writer with increasing batch IDs.

    Files are sorted by the `sort_by` column, so selective reads on it benefit from data skipping.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        compact_after: int | None = 24,
        sort_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.compact_after = compact_after
        self.sort_by = sort_by
        self._own = OwnedDirectories(spark)

    @property
    def _stored_schema(self) -> StructType:
        return self.schema

    @staticmethod
    def _name(batch_id: int, kind: str) -> str:
        return f"{batch_id:012d}-{kind}"

    def _finished(self) -> list[tuple[int, str]]:
        markers = list_dir(self.spark, join(self.path, _MARKER_DIR))
        return [
            (int(batch_id), kind)
            for batch_id, kind in (name.split("-") for name in markers)
        ]

    def _live_folders(
        self, commits: Sequence[tuple[int, str]], before: int | None
    ) -> list[str]:
        active_dirs = []
        for batch_id, kind in commits:
            if before is None or batch_id < before:
                batch_dir = join(self.path, self._name(batch_id, kind))
                active_dirs = (
                    [batch_dir] if kind == _WHOLE else [*active_dirs, batch_dir]
                )
        return active_dirs

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, self._stored_schema)
        return self.spark.read.schema(self._stored_schema).parquet(*paths)

    def _narrowed(self, paths: Sequence[str], only: DataFrame | None) -> DataFrame:
        """Read the rows matching `only`, pushing down small sets of `sort_by` values."""
        df = self._scan(paths)
        if only is None or not paths:
            return df
        if self.sort_by in only.columns:
            values = (
                only.select(self.sort_by)
                .distinct()
                .limit(_MAX_PUSHDOWN_KEYS + 1)
                .collect()
            )
            if len(values) <= _MAX_PUSHDOWN_KEYS:
                df = df.filter(F.col(self.sort_by).isin([value for (value,) in values]))
                if only.columns == [self.sort_by]:
                    return df
        return semi_join(df, only)

    def _store(self, df: DataFrame, name: str) -> None:
        df = conform_to_schema(df, self._stored_schema)
        df = df.sortWithinPartitions(self.sort_by) if self.sort_by else df
        batch_dir = join(self.path, name)
        marker_path = join(self.path, _MARKER_DIR, name)
        df.write.mode("overwrite").parquet(batch_dir)
        touch(self.spark, marker_path)
        self._own.add(batch_dir, marker_path)

    def _whole(self, batch_id: int) -> DataFrame:
        return self.read(before=batch_id + 1)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return exists(
            self.spark, join(self.path, _MARKER_DIR, self._name(batch_id, _BATCH))
        )

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Write and commit a batch. Does nothing if the batch is already committed."""
        commits = self._finished()
        if (batch_id, _BATCH) in commits:
            return
        if commits and commits[-1][0] > batch_id:
            raise ValueError(f"batch {batch_id} comes after batch {commits[-1][0]}")
        self._store(df, self._name(batch_id, _BATCH))
        active_dirs = self._live_folders([*commits, (batch_id, _BATCH)], None)
        if self.compact_after and len(active_dirs) > self.compact_after:
            snapshot = self._whole(batch_id)
            snapshot = (
                snapshot.repartitionByRange(self.sort_by) if self.sort_by else snapshot
            )
            self._store(snapshot, self._name(batch_id, _WHOLE))
            for expired_dir in self.expired_folders():
                self._own.remove(join(self.path, _MARKER_DIR, basename(expired_dir)))
                self._own.remove(expired_dir)

    def last_batch(self) -> int | None:
        """Return the latest committed batch ID, or None if there is none."""
        return max((batch_id for batch_id, _ in self._finished()), default=None)

    def expired_folders(self) -> list[str]:
        """Return the directories older than the second-to-last compaction.

        No reader or retry needs them. A writer deletes only the ones it created, so any left by an
        earlier process remain in this list.
        """
        commits = self._finished()
        snapshot_ids = [batch_id for batch_id, kind in commits if kind == _WHOLE]
        cutoff_id = snapshot_ids[-2] if len(snapshot_ids) > 1 else -1
        return [
            join(self.path, self._name(*commit))
            for commit in commits
            if commit[0] < cutoff_id
        ]

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by a single batch."""
        return self._scan([join(self.path, self._name(batch_id, _BATCH))])

    def read(
        self, before: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state prior to batch `before`.

        If `only` is given, return just the rows that match it.
        """
        return self._narrowed(self._live_folders(self._finished(), before), only)


class MergeTable(BatchLog):
    """A merge-on-read table with one row per key. Each batch stores its upserts and deletes."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        compact_after: int | None = 24,
        sort_by: str | None = None,
    ):
        super().__init__(spark, path, schema, compact_after, sort_by)
        self.keys = list(keys)

    @property
    def _stored_schema(self) -> StructType:
        return StructType(
            [*self.schema, *struct({"_batch": LONG, "_removed": BOOLEAN})]
        )

    def _whole(self, batch_id: int) -> DataFrame:
        return self.read(before=batch_id + 1).withColumns(
            {"_batch": F.lit(batch_id), "_removed": F.lit(False)}
        )

    def read(
        self, before: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state prior to batch `before`.

        If `only` is given, return just the rows that match it. It must use only columns whose
        values never change for a given key.
        """
        active_dirs = self._live_folders(self._finished(), before)
        df = self._narrowed(active_dirs, only)
        if len(active_dirs) > 1:
            df = first_row_per_group(df, self.keys, [F.desc("_batch")])
        return df.filter(~F.col("_removed")).select(*self.schema.names)

    def merge(
        self, batch_id: int, df: DataFrame, removed: Column | None = None
    ) -> None:
        """Upsert rows by key, deleting the keys of rows where `removed` is true."""
        removed = F.lit(False) if removed is None else removed
        self.append(
            batch_id, df.withColumns({"_batch": F.lit(batch_id), "_removed": removed})
        )

    def replace(self, batch_id: int, old_df: DataFrame, new_df: DataFrame) -> None:
        """Replace the stored rows `old_df` with `new_df`, writing only the differences."""
        row = F.struct(*self.schema.names)
        before_df = conform_to_schema(old_df, self.schema).select(
            *self.keys, row.alias("old")
        )
        after_df = conform_to_schema(new_df, self.schema).select(
            *self.keys, row.alias("new")
        )
        joined_df = before_df.join(after_df, self.keys, "full")
        changes_df = joined_df.filter(~F.col("old").eqNullSafe(F.col("new"))).select(
            F.coalesce("new", "old").alias("row"), F.col("new").isNull().alias("gone")
        )
        self.merge(batch_id, changes_df.select("row.*", "gone"), removed=F.col("gone"))
