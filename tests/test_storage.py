"""Tests for shared storage, incremental batch tables and warehouse tables."""

import time
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from ludolake.operators.columns import create_local_df
from ludolake.schemas import DOUBLE, LONG, TEXT, struct
from ludolake.sources.batches import BatchLog, MergeTable
from ludolake.sources.storage import (
    exists,
    materialize,
    release_materialized,
    get_shared_dir,
    working_tables,
    write_parquet,
)
from ludolake.sources.warehouse import (
    CatalogTable,
    JdbcTable,
    read_batch,
    refresh_table,
)

SCHEMA = struct({"key": LONG, "value": TEXT})


def pairs(spark, values: dict):
    rows = [{"key": key, "value": value} for key, value in values.items()]
    return create_local_df(spark, rows, "key bigint, value string")


def collect_as_dict(df) -> dict:
    rows = df.select("key", "value").collect()
    assert len(rows) == len(dict(rows))
    return dict(rows)


def test_materialize_writes_to_session_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_only_materialized_tables_are_released(spark, tmp_path):
    materialized_df = materialize(spark.range(3), "numbers")
    external_df = write_parquet(spark.range(3), str(tmp_path))
    file = materialized_df.inputFiles()[0]

    release_materialized(materialized_df, external_df, materialized_df)

    assert not exists(spark, file) and external_df.count() == 3


def test_working_tables_are_deleted_on_context_exit_unless_kept(spark):
    with working_tables():
        with working_tables() as keep:
            temp_df = materialize(spark.range(1), "used")
            result_df = keep(materialize(spark.range(1), "kept"))
            files = [df.inputFiles()[0] for df in (temp_df, result_df)]
        assert [exists(spark, file) for file in files] == [False, True]
    assert not exists(spark, files[1])


def test_drop_shuffles_deletes_shuffle_files_without_changing_session(spark):
    def list_shuffle_files() -> set[Path]:
        folders = (
            spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
        )
        return {
            path for folder in folders for path in Path(folder).rglob("shuffle_*.data")
        }

    initial_conf = spark.conf.getAll
    initial_files = list_shuffle_files()
    df = materialize(spark.range(100).repartition("id"), "numbers", drop_shuffles=True)

    deadline = time.monotonic() + 10
    while list_shuffle_files() - initial_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - initial_files
    assert (df.count(), df.sparkSession, spark.conf.getAll) == (
        100,
        spark,
        initial_conf,
    )


def test_batch_log_deletes_own_expired_batches_and_lists_those_of_other_writers(
    spark, tmp_path
):
    BatchLog(spark, str(tmp_path), SCHEMA).append(0, pairs(spark, {0: "a"}))
    log = BatchLog(spark, str(tmp_path), SCHEMA, compact_after=2, sort_by="key")
    for batch_id in range(1, 7):
        log.append(batch_id, pairs(spark, {batch_id: "a"}))

    assert {int(folder.name[:12]) for folder in tmp_path.glob("0*")} == {0, 4, 5, 6}
    assert log.expired_folders() == [f"{tmp_path}/000000000000-batch"]
    assert [
        len(collect_as_dict(log.read(before=batch_id))) for batch_id in (5, 6, 7)
    ] == [5, 6, 7]


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_merge_table_preserves_history_after_compaction(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), SCHEMA, ["key"], compact_after=2)
    states = [
        {1: "a", 2: "b"},
        {1: "a", 2: None, 3: "c"},
        {3: "c"},
        {1: "again", 3: "c"},
    ]
    for batch_id, state in enumerate(states):
        table.replace(batch_id, table.read(), pairs(spark, state))

    assert [collect_as_dict(table.read(before=batch_id)) for batch_id in range(5)] == [
        {},
        *states,
    ]
    assert collect_as_dict(table.read_batch(1)) == {2: None, 3: "c"}
    assert len({path.rsplit("/", 2)[1] for path in table.read().inputFiles()}) == 2


def test_uncommitted_batch_is_invisible_and_committed_batch_is_immutable(
    spark, tmp_path
):
    log = BatchLog(spark, str(tmp_path), SCHEMA)
    log.append(0, pairs(spark, {1: "a"}))
    with patch("ludolake.sources.batches.touch", side_effect=OSError), pytest.raises(
        OSError
    ):
        log.append(1, pairs(spark, {9: "lost"}))
    assert collect_as_dict(log.read()) == {1: "a"}

    log.append(1, pairs(spark, {2: "b"}))
    log.append(1, pairs(spark, {3: "ignored"}))
    assert collect_as_dict(log.read()) == {1: "a", 2: "b"}


def test_batch_log_rejects_out_of_order_batch_id(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), SCHEMA)
    log.append(5, pairs(spark, {1: "a"}))
    with pytest.raises(ValueError, match="batch 4"):
        log.append(4, pairs(spark, {2: "b"}))


def test_refresh_table_overwrites_by_column_name_and_preserves_schema(spark, tmp_path):
    table = CatalogTable.new(spark, "loaded", SCHEMA, str(tmp_path / "it's here"))
    table.replace_rows(pairs(spark, {1: "a", 2: "b"}))
    reordered_df = pairs(spark, {3: "c"}).select(
        F.lit(0).alias("extra"), "value", F.col("key").cast("int")
    )
    write_parquet(reordered_df, str(tmp_path / "snapshot"))
    for _ in range(2):
        refresh_table(spark, str(tmp_path / "snapshot"), table)

    assert table.read().schema == SCHEMA
    assert collect_as_dict(read_batch(spark, f"default.{table.name}")) == {3: "c"}


def test_strings_are_cast_to_numeric_target_column(spark, tmp_path):
    schema = struct({"KEY": LONG, "value": DOUBLE, "absent": TEXT})
    table = CatalogTable.new(spark, "numbers", schema, str(tmp_path))
    table.replace_rows(pairs(spark, {1: "12.5"}))

    assert tuple(table.read().first()) == (1, 12.5, None)


def test_jdbc_table_is_truncated_and_loaded_in_batches(spark):
    write_args = {}

    def fake_options(writer, **options):
        write_args.update(options)
        return writer

    def fake_save(writer, mode):
        write_args.update(mode=mode, columns=writer._df.columns)

    # The JDBC URL and credentials are placeholders; no database is contacted.
    table = JdbcTable(
        spark, "jdbc:none://host/db", "public.games", {"user": "loader"}, connections=4
    )
    with (
        patch.object(JdbcTable, "read", return_value=pairs(spark, {})),
        patch.multiple(DataFrameWriter, options=fake_options, save=fake_save),
    ):
        table.replace_rows(pairs(spark, {1: "a"}).select("value", "key"))

    assert write_args == {
        "url": "jdbc:none://host/db",
        "dbtable": "public.games",
        "user": "loader",
        "truncate": True,
        "numPartitions": 4,
        "batchsize": 10_000,
        "mode": "overwrite",
        "columns": ["key", "value"],
    }
    assert "loader" not in repr(table)
