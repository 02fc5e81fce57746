"""Tests for the star schema and the snapshot store."""

from math import ceil
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from ludolake.history.star import (
    ReferentialIntegrityError,
    StarSchema,
    load_star_schema,
)
from ludolake.history.store import RunSize, SnapshotStore, find_expired_runs
from ludolake.plain_sql import prepend_shared_views
from ludolake.sources.batches import BatchLog
from tests.support import assert_same_rows, day, make_df, record, collect_rows, run_sql

JOINED_FACTS_SQL = """
    WITH marked AS (
        SELECT *, (title, developer, genre) IS DISTINCT FROM lag((title, developer, genre))
                  OVER (PARTITION BY appid ORDER BY run_date) AS opens
        FROM snapshots)
    SELECT run_date, appid,
           max(run_date) FILTER (opens) OVER (PARTITION BY appid ORDER BY run_date) AS valid_from,
           title, developer, genre, nullif(lower(trim(publisher, ' ')), '') AS publisher,
           bucket_rank, ccu, positive, negative
    FROM marked LEFT JOIN owner_buckets ON owners = label"""


def test_facts_join_to_dimensions_on_unique_surrogate_keys(spark, data_dir):
    joined = load_star_schema(spark, data_dir, loads=3)

    expected = run_sql(data_dir, prepend_shared_views(JOINED_FACTS_SQL))
    assert_same_rows(joined.drop("game_key", "publisher_key"), expected)
    for surrogate_key, natural_key in {
        "game_key": ["appid", "valid_from"],
        "publisher_key": ["publisher"],
    }.items():
        pairs = {
            (row[surrogate_key], *map(row.get, natural_key))
            for row in collect_rows(joined)
        }
        assert (
            len(pairs)
            == len({pair[0] for pair in pairs})
            == len({pair[1:] for pair in pairs})
        )


def test_surrogate_keys_are_stable_across_failed_repeated_and_incremental_loads(
    spark, tmp_path
):
    star = StarSchema(spark, str(tmp_path), {})
    first = make_df(
        spark, "game_records", [record(1, 1, 7, title="a", publisher=" Ab ")]
    )
    later = [
        record(2, 3, 7, title="a", publisher="AB"),
        record(3, 4, 7, title="b", publisher=""),
    ]
    later = make_df(spark, "game_records", later)
    star.load(first)
    (before,) = star.read().collect()

    with patch.object(star.facts, "append", side_effect=OSError), pytest.raises(
        OSError
    ):
        star.load(later)
    for records in (later, first, first.union(later)):
        star.load(records)

    fact1, fact2, fact3 = star.read().orderBy("run_date").collect()
    assert (
        fact1 == before and fact2[2:] == fact1[2:] and fact3.game_key != fact1.game_key
    )
    assert (fact1.publisher, fact3.publisher, fact3.valid_from) == ("ab", None, day(4))
    assert star.games.read().count() == star.publishers.read().count() == 2
    with pytest.raises(ValueError, match="older"):
        star.load(make_df(spark, "game_records", [record(4, 2, 7)]))


def test_load_rejects_facts_with_missing_dimension_rows(spark, tmp_path):
    star = StarSchema(spark, str(tmp_path), {})

    with patch.object(BatchLog, "append"), pytest.raises(ReferentialIntegrityError):
        star.load(make_df(spark, "game_records", [record(1, 0, 7)]))


def test_old_runs_expire_except_the_last_of_each_week():
    runs = list(map(day, [0, 1, 5, 7, 8, 9, 22]))

    assert find_expired_runs(runs, 14) == {day(0), day(1), day(7), day(8)}


def collect_record_ids(store: SnapshotStore) -> list[int]:
    return sorted(row.record_id for row in store.read().collect())


def test_maintenance_recovers_from_failure_and_skips_compacted_runs(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    rows = [record(1, 0, 1), record(2, 6, None), record(3, 20, 1), record(4, 20, 1)]
    for _ in range(2):
        store.append(make_df(spark, "game_records", rows).coalesce(1))
    with patch("ludolake.history.store.touch", side_effect=OSError), pytest.raises(
        OSError
    ):
        store.maintain()
    assert collect_record_ids(store) == [1, 1, 2, 2, 3, 3, 4, 4]

    assert store.maintain() == {
        day(0): (RunSize(2, 2), RunSize()),
        day(6): (RunSize(2, 2), RunSize(1, 1)),
        day(20): (RunSize(4, 2), RunSize(2, 1)),
    }
    assert collect_record_ids(store) == [2, 3, 4] and not list(
        tmp_path.glob("*append*/*/*.parquet")
    )

    files = store.read().inputFiles()
    store.maintain()
    assert store.read().inputFiles() == files


def test_another_process_compacts_by_size_but_deletes_nothing_it_did_not_write(
    spark, tmp_path
):
    df = make_df(
        spark, "game_records", [record(n, 0, n) for n in range(2000)]
    ).coalesce(1)
    SnapshotStore(spark, str(tmp_path)).append(
        df.withColumn("title", F.sha1(F.hex("appid")))
    )
    store = SnapshotStore(spark, str(tmp_path))

    ((_, after),) = store.maintain(file_bytes=10_000).values()

    assert after.rows == 2000 and after.files > 3
    assert (
        len(store.obsolete_folders())
        == len(list(tmp_path.glob("*append*/*/*.parquet")))
        == 1
    )


def test_each_compacted_file_is_written_by_a_separate_task(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    rows = [
        record(run * 1000 + n, run, n)
        for run in range(8)
        for n in range(100 * (run + 1))
    ]
    store.append(make_df(spark, "game_records", rows).coalesce(1))
    appended_files = sorted(tmp_path.glob("*append*/*/*.parquet"))
    expected_file_counts = [ceil(file.stat().st_size / 5000) for file in appended_files]

    report = store.maintain(file_bytes=5000)

    task_ids = {
        file.name.split("-")[1] for file in tmp_path.glob("*rewrite*/*/*.parquet")
    }
    assert [after.files for _, after in report.values()] == expected_file_counts
    assert len(task_ids) == sum(expected_file_counts) > len(expected_file_counts)
    assert collect_record_ids(store) == [row["record_id"] for row in rows]


def test_uncommitted_write_from_killed_process_is_listed_as_obsolete(spark, tmp_path):
    with patch("ludolake.history.store.touch", side_effect=SystemExit), pytest.raises(
        SystemExit
    ):
        SnapshotStore(spark, str(tmp_path)).append(
            make_df(spark, "game_records", [record(1, 0, 1)])
        )

    store, (orphaned_dir,) = SnapshotStore(spark, str(tmp_path)), tmp_path.glob(
        "write=*"
    )

    assert (collect_record_ids(store), store.obsolete_folders()) == (
        [],
        [str(orphaned_dir)],
    )
