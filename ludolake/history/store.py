"""Snapshot store for the records of every run, with compaction and retention for fast reads."""

import logging
import math
from collections import defaultdict
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import accumulate
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ludolake.functions.expressions import map_lookup
from ludolake.operators.bounded import MAX_RUN_ROWS, collect_bounded
from ludolake.operators.columns import conform_to_schema, create_empty_df
from ludolake.operators.snapshots import distinct_records
from ludolake.schemas import TABLE_SCHEMAS
from ludolake.sources.arrivals import split_into_batches
from ludolake.sources.runs import get_run_dir
from ludolake.sources.storage import (
    OwnedDirectories,
    get_file_sizes,
    list_dir,
    make_scratch_path,
    staging,
    touch,
)
from ludolake.sources.tables import read_records

log = logging.getLogger(__name__)

_SCHEMA = TABLE_SCHEMAS["game_records"]
_APPEND, _REWRITE = "append", "rewrite"
_EXPIRED = "_EXPIRED"


@dataclass(frozen=True)
class RunSize:
    """Row and file counts for a run."""

    rows: int = 0
    files: int = 0


def find_expired_runs(runs: list[date], keep_days: int) -> set[date]:
    """Return runs at least `keep_days` older than the latest, except the last run of each week."""
    last_of_week = {run - timedelta(run.weekday()): run for run in sorted(runs)}
    return {run for run in runs if (max(runs) - run).days >= keep_days} - {
        *last_of_week.values()
    }


def _repartition_by_output_file(
    records: DataFrame, file_counts: dict[str, int]
) -> DataFrame:
    """Distribute each run's records evenly across its output files, one partition per file.

    Partition ids are explicit because hash partitioning would give some tasks several files and
    others none.
    """
    run = F.col("run_date").cast("string")
    offsets = dict(zip(file_counts, accumulate(file_counts.values(), initial=0)))
    file_index = F.pmod(F.xxhash64("record_id"), map_lookup(run, file_counts, "long"))
    partition_id = map_lookup(run, offsets, "long") + file_index
    return records.repartitionById(
        max(1, sum(file_counts.values())), partition_id.cast("int")
    )


class SnapshotStore:
    """Single-writer record store with one directory per write and run date.

    A write is committed once its marker file exists. An append adds to its runs, while a rewrite
    supersedes all earlier directories for its runs, so an interruption at any point neither loses
    nor duplicates records.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._own = OwnedDirectories(spark)

    def _writes(self) -> list[str]:
        return list_dir(self.spark, join(self.path, "_finished"))

    def _runs_of(self, write_id: str) -> dict[date, str]:
        names = list_dir(self.spark, join(self.path, f"write={write_id}"))
        runs = [
            date.fromisoformat(name[-10:])
            for name in names
            if name.startswith("run_date=")
        ]
        return {
            run: get_run_dir(join(self.path, f"write={write_id}"), run) for run in runs
        }

    def _folders(self) -> tuple[dict[date, list[str]], list[str], set[date]]:
        """Return the active directories by run, superseded directories, and uncompacted runs."""
        active = defaultdict(list)
        superseded = []
        uncompacted = set()
        for write_id in self._writes():
            for run, path in self._runs_of(write_id).items():
                uncompacted.add(run)
                if _REWRITE in write_id:
                    superseded += active.pop(run, [])
                    uncompacted.remove(run)
                if _REWRITE not in write_id or _EXPIRED not in list_dir(
                    self.spark, path
                ):
                    active[run].append(path)
        return active, superseded, uncompacted

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, _SCHEMA)
        file_schema = StructType(
            [field for field in _SCHEMA if field.name != "run_date"]
        )
        reader = self.spark.read.schema(file_schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*_SCHEMA.names)

    def _write(
        self, mode: str, records: DataFrame, expired: set[date] = frozenset()
    ) -> None:
        with staging(
            self.spark, self.path, f"write={len(self._writes()):012d}-{mode}"
        ) as name:
            write_dir = join(self.path, name)
            write_id = name.removeprefix("write=")
            records.write.partitionBy("run_date").parquet(write_dir)
            for run in expired:
                touch(self.spark, join(get_run_dir(write_dir, run), _EXPIRED))
        self._own.add(*self._runs_of(write_id).values())
        touch(self.spark, join(self.path, "_finished", write_id))

    def append(self, records: DataFrame) -> None:
        """Append a batch of records, which may belong to any runs."""
        self._write(_APPEND, conform_to_schema(records, _SCHEMA))

    def read(self) -> DataFrame:
        """Return all records currently in the store."""
        return self._scan(sum(self._folders()[0].values(), []))

    def obsolete_folders(self) -> list[str]:
        """List superseded directories (e.g. left by another process) and uncommitted writes."""
        started = {
            name
            for name in list_dir(self.spark, self.path)
            if name.startswith("write=")
        }
        uncommitted = started - {f"write={write_id}" for write_id in self._writes()}
        return self._folders()[1] + [
            join(self.path, name) for name in sorted(uncommitted)
        ]

    def sizes(self) -> dict[date, RunSize]:
        """Return the row and file counts for each run."""
        active = self._folders()[0]
        counts = self._scan(sum(active.values(), [])).groupBy("run_date").count()
        return {
            run: RunSize(row_count, len(self._file_sizes(active[run])))
            for run, row_count in sorted(collect_bounded(counts, "runs", MAX_RUN_ROWS))
        }

    def _file_sizes(self, paths: list[str]) -> list[int]:
        return [size for path in paths for size in get_file_sizes(self.spark, path)]

    def maintain(
        self, keep_days: int = 14, file_bytes: int = 128 << 20
    ) -> dict[date, tuple[RunSize, RunSize]]:
        """Apply retention and compaction, and return each run's size before and after.

        Old runs are reduced to one per week. Runs with new appends are deduplicated and compacted
        into files of about `file_bytes`. Superseded directories written by this instance are
        deleted; any others remain and are reported by `obsolete_folders`.
        """
        before, (active, _, uncompacted) = self.sizes(), self._folders()
        expired = find_expired_runs(list(active), keep_days)
        file_counts = {
            run.isoformat(): math.ceil(sum(self._file_sizes(active[run])) / file_bytes)
            for run in uncompacted - expired
        }
        if file_counts or expired:
            records = self._scan(
                [path for run in uncompacted - expired for path in active[run]]
            )
            compacted = _repartition_by_output_file(
                distinct_records(records), file_counts
            )
            self._write(
                _REWRITE, compacted.sortWithinPartitions("run_date", "appid"), expired
            )
        self._own.remove(*self.obsolete_folders())
        after = self.sizes()
        return {run: (size, after.get(run, RunSize())) for run, size in before.items()}


def compact_snapshot_history(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Load records into a new store in arrival order, run maintenance, and return its contents."""
    store = SnapshotStore(spark, make_scratch_path(spark, "snapshot_store"))
    for batch in split_into_batches(
        read_records(spark, data_dir), F.col("arrived_at"), batches
    ):
        store.append(batch)
    for run, (before, after) in store.maintain().items():
        log.info("Run %s: %s became %s", run, before, after)
    value_columns = "title", "owners", "ccu", "price", "discount", "languages", "tags"
    return store.read().select("record_id", "run_date", "appid", *value_columns)
