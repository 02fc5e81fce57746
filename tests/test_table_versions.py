"""Tests for publishing and rolling back versioned tables."""

import threading
import time
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from ludolake.schemas import LONG, struct
from ludolake.sources.versions import TableLocationMismatchError, VersionedTable
from ludolake.sources.warehouse import CatalogTable

SCHEMA = struct({"id": LONG})


@pytest.fixture
def folder(tmp_path) -> Path:
    return tmp_path / "it's 100% here" / "games"


@pytest.fixture
def table(spark, folder) -> VersionedTable:
    return VersionedTable.new(spark, folder.name, SCHEMA, str(folder.parent))


def count_rows_by_table_name(table: VersionedTable) -> int:
    return table.spark.sql(f"SELECT count(*) FROM {table.name}").first()[0]


def test_failed_load_keeps_current_version_and_leaves_no_partial_output(
    spark, table, folder
):
    assert (count_rows_by_table_name(table), table.current) == (0, 0)
    table.replace_rows(spark.range(3))
    failing_expr = F.when(F.col("id") < 900, F.col("id")).otherwise(
        F.raise_error("made-up fault")
    )

    with pytest.raises(Exception, match="made-up fault"):
        table.replace_rows(
            spark.range(1000, numPartitions=1).withColumn("id", failing_expr)
        )

    assert (
        count_rows_by_table_name(table),
        table.current,
        table.obsolete_folders(keep=9),
    ) == (3, 1, [])
    assert table.replace_rows(table.read().union(spark.range(2))) == 2
    assert count_rows_by_table_name(table) == 5


def test_concurrent_readers_always_see_consistent_snapshot(spark, table):
    table.replace_rows(spark.range(100))
    initial_df = table.read()
    read_results = []
    done = threading.Event()

    def poll_row_count() -> None:
        while not done.is_set():
            try:
                read_results.append(count_rows_by_table_name(table))
            except Exception as exc:
                read_results.append(exc)

    reader = threading.Thread(target=poll_row_count)
    reader.start()
    for size in (200, 300, 400):
        table.replace_rows(spark.range(size, numPartitions=8))
        time.sleep(0.3)
    done.set()
    reader.join()

    assert set(read_results) <= {100, 200, 300, 400} and len(set(read_results)) > 1
    assert (initial_df.count(), count_rows_by_table_name(table)) == (100, 400)


def test_rollback_copies_no_data_and_retains_all_versions(spark, table, folder):
    for size in (1, 2):
        table.replace_rows(spark.range(size))
    files = set(folder.rglob("*.parquet"))

    assert (table.roll_back(), count_rows_by_table_name(table)) == (1, 1)
    assert set(folder.rglob("*.parquet")) == files
    assert table.replace_rows(spark.range(3)) == 3
    assert (table.roll_back(), table.roll_back(), count_rows_by_table_name(table)) == (
        1,
        0,
        0,
    )
    with pytest.raises(ValueError, match="no publication to undo"):
        table.roll_back()
    with pytest.raises(ValueError, match="no version 4"):
        table.restore(4)

    table.restore(1)
    assert [table.read_version(version).count() for version in range(4)] == [0, 1, 2, 3]
    assert [step.version for step in table.history().orderBy("step").collect()] == [
        1,
        2,
        1,
        3,
        1,
        0,
        1,
    ]
    (obsolete_folder,) = table.obsolete_folders(keep=1)
    assert obsolete_folder.endswith(table.versions[1].folder)


def test_reopening_completes_interrupted_switch_and_registers_table(
    spark, table, folder
):
    table.replace_rows(spark.range(1))
    with patch.object(VersionedTable, "_switch", side_effect=SystemExit), pytest.raises(
        SystemExit
    ):
        table.replace_rows(spark.range(2))
    assert count_rows_by_table_name(table) == 1

    assert (
        count_rows_by_table_name(VersionedTable(spark, table.name, SCHEMA, str(folder)))
        == 2
    )
    table.roll_back()
    spark.sql(f"DROP TABLE {table.name}")
    assert (
        count_rows_by_table_name(VersionedTable(spark, table.name, SCHEMA, str(folder)))
        == 1
    )


def test_rejects_existing_table_with_different_location(spark, tmp_path):
    existing_table = CatalogTable.new(spark, "other", SCHEMA, str(tmp_path))

    with pytest.raises(TableLocationMismatchError):
        VersionedTable(spark, existing_table.name, SCHEMA, str(tmp_path / "versions"))
