"""A versioned warehouse table with atomic overwrites and time travel.

Each load is written to a staging directory and recorded in a journal as the next version. Only
then is the catalog location updated to that directory, in one atomic operation. Data files are
immutable, so concurrent readers are unaffected.
"""

import logging
from dataclasses import dataclass
from datetime import UTC, datetime
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ludolake.operators.columns import create_local_df
from ludolake.sources.journal import Journal
from ludolake.sources.storage import (
    contains_path,
    exists,
    list_dir,
    make_dir,
    qualify_path,
    staging,
    make_unique_name,
)
from ludolake.sources.warehouse import CatalogTable, align_to_schema, to_sql_literal

log = logging.getLogger(__name__)

_PUBLISHED, _RESTORED = "published", "restored"


class TableLocationMismatchError(ValueError):
    """A table with this name already exists at a different location."""


@dataclass(frozen=True)
class Version:
    """A table version: its number, its directory under `data`, and the version it replaced."""

    number: int
    folder: str
    replaced: int | None


_EMPTY_VERSION = Version(0, "empty", None)


class VersionedTable:
    """The Parquet table `name`, with versions stored in `folder` and numbered from 1.

    A new table starts at the empty version 0. The journal is the source of truth for the current
    version: opening the table registers it in the catalog if missing, and completes any version
    switch interrupted by a crash. Other sessions that have already read the table see their cached
    version until they refresh it.
    """

    def __init__(self, spark: SparkSession, name: str, schema: StructType, folder: str):
        self.spark = spark
        self.name = name
        self._schema = schema
        self._data = join(qualify_path(spark, folder), "data")
        self._journal = Journal(spark, join(folder, "journal"))
        if not spark.catalog.tableExists(name):
            CatalogTable.ensure(spark, name, schema, self._path(self.current))
        elif contains_path(spark, self._data, self._location()):
            self._switch()
        else:
            raise TableLocationMismatchError(f"the files of {name} are not in {folder}")
        make_dir(spark, self._path(_EMPTY_VERSION.number))

    @classmethod
    def new(
        cls, spark: SparkSession, base_name: str, schema: StructType, folder: str
    ) -> "VersionedTable":
        """Create a uniquely named table with its versions in `<folder>/<base_name>`."""
        return cls(spark, make_unique_name(base_name), schema, join(folder, base_name))

    @property
    def versions(self) -> list[Version]:
        """All versions ever published, oldest first."""
        self._journal.refresh()
        entries = self._journal.of_kind(_PUBLISHED)
        return [
            Version(entry["version"], entry["folder"], entry["replaced"])
            for entry in entries
        ]

    @property
    def current(self) -> int:
        """The version number that the table name currently resolves to."""
        self._journal.refresh()
        return (
            self._journal.notes[-1]["version"]
            if self._journal.notes
            else _EMPTY_VERSION.number
        )

    def read(self) -> DataFrame:
        """Read the table from the catalog. The DataFrame stays pinned to the version it read."""
        return self.spark.table(self.name)

    def read_version(self, version: int) -> DataFrame:
        """Read a specific version, even one that was rolled back."""
        return self.spark.read.schema(self._schema).parquet(self._path(version))

    def replace_rows(self, df: DataFrame) -> int:
        """Publish `df` as the next version, matching columns by name, and return its number.

        A failed load raises, creates no version and leaves the table unchanged.
        """
        with staging(self.spark, self._data, "version") as folder:
            align_to_schema(df, self._schema).write.parquet(join(self._data, folder))
        previous_version = self.current
        new_version = len(self._journal.of_kind(_PUBLISHED)) + 1
        self._commit(
            _PUBLISHED, version=new_version, replaced=previous_version, folder=folder
        )
        return new_version

    def restore(self, version: int) -> None:
        """Restore an earlier version without copying data."""
        self._commit(
            _RESTORED, version=self._version(version).number, replaced=self.current
        )

    def roll_back(self) -> int:
        """Roll back to the version that the current one replaced, and return its number."""
        previous_version = self._version(self.current).replaced
        if previous_version is None:
            raise ValueError(f"{self.name} has no publication to undo")
        self.restore(previous_version)
        return previous_version

    def history(self) -> DataFrame:
        """Return each commit in order: its `kind`, time, new `version` and `replaced` version."""
        self._journal.refresh()
        commits = [
            entry | {"step": i} for i, entry in enumerate(self._journal.notes, start=1)
        ]
        schema = (
            "step int, kind string, switched_at timestamp, version int, replaced int"
        )
        return create_local_df(self.spark, commits, schema)

    def obsolete_folders(self, keep: int) -> list[str]:
        """List data directories other than the empty, current and `keep` latest versions.

        Includes directories orphaned by killed loads. Only delete them while no load is running.
        """
        retained = [
            _EMPTY_VERSION,
            self._version(self.current),
            *self.versions[::-1][:keep],
        ]
        names = set(list_dir(self.spark, self._data)) - {
            version.folder for version in retained
        }
        return [join(self._data, name) for name in sorted(names)]

    def _version(self, version: int) -> Version:
        all_versions = [_EMPTY_VERSION, *self.versions]
        if not 0 <= version < len(all_versions):
            raise ValueError(f"{self.name} has no version {version}")
        if version and not exists(
            self.spark, join(self._data, all_versions[version].folder)
        ):
            raise ValueError(f"version {version} of {self.name} has been removed")
        return all_versions[version]

    def _path(self, version: int) -> str:
        return join(self._data, self._version(version).folder)

    def _location(self) -> str:
        metadata = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()
        return next(
            (row.data_type for row in metadata[::-1] if row.col_name == "Location"), "/"
        )

    def _commit(self, kind: str, **metadata) -> None:
        self._journal.add(kind, switched_at=datetime.now(UTC).isoformat(), **metadata)
        self._switch()
        log.info("Version %d of %s was %s", metadata["version"], self.name, kind)

    def _switch(self) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.name} SET LOCATION {to_sql_literal(self._path(self.current))}"
        )
