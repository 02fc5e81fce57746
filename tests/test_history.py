"""Test that incrementally maintained tables do not depend on how their input is batched."""

import pytest
from pyspark.sql import functions as F

from ludolake.history.backfill import write_curated_runs
from ludolake.history.current import CurrentGames
from ludolake.history.versions import GameDimension
from ludolake.plain_sql import load_job_sql
from ludolake.sources.tables import read_records
from tests.support import assert_same_rows, day, make_df, record, run_sql


@pytest.mark.parametrize(
    ("table_type", "job"),
    [(CurrentGames, "upsert_current_games"), (GameDimension, "scd2_incremental_merge")],
)
def test_merge_is_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path, table_type, job
):
    records_df = read_records(spark, awkward_dir)
    run_date = F.col("run_date")
    is_late = F.col("record_id") % 3 == 0
    batches = [
        records_df.filter((run_date > day(10)) & ~is_late),
        records_df.filter((run_date <= day(10)) & (run_date != day(7))),
        records_df.limit(0),
        records_df.filter((run_date == day(7)) | is_late & (run_date < day(15))),
        records_df.filter(run_date >= day(15)),
        records_df.filter(run_date >= day(12)),
    ]
    for batch_id, batch_df in enumerate(batches):
        table_type(spark, str(tmp_path)).merge(batch_id, batch_df)
    table_type(spark, str(tmp_path)).merge(1, batches[1])

    assert_same_rows(
        table_type(spark, str(tmp_path)).read(), run_sql(awkward_dir, load_job_sql(job))
    )


def test_late_arriving_record_fills_scd2_gap(spark, tmp_path):
    dimension = GameDimension(spark, str(tmp_path), tracked=["title"])

    def merge_and_collect(batch_id: int, *rows: dict) -> list[tuple]:
        dimension.merge(batch_id, make_df(spark, "game_records", list(rows)))
        return sorted(
            tuple(row)[1:4] for row in dimension.read().filter("appid = 1").collect()
        )

    on_time = record(1, 0, 1, title="a"), record(2, 1, 2), record(3, 2, 1, title="a")
    assert merge_and_collect(0, *on_time) == [
        (day(0), day(1), "absent"),
        (day(2), None, None),
    ]
    assert merge_and_collect(1, record(4, 1, 1, title="a")) == [(day(0), None, None)]
    assert merge_and_collect(2, record(5, 3, 2)) == [(day(0), day(3), "absent")]


def test_rerun_overwrites_only_its_own_partition(spark, tmp_path):
    write_curated_runs(
        make_df(spark, "game_records", [record(1, 0, 1), record(2, 1, 1)]),
        str(tmp_path),
    )
    first_run_files = sorted((tmp_path / f"run_date={day(0)}").iterdir())
    history_df = write_curated_runs(
        make_df(spark, "game_records", [record(3, 1, 2)]), str(tmp_path)
    )

    assert sorted(row.record_id for row in history_df.collect()) == [1, 3]
    assert sorted((tmp_path / f"run_date={day(0)}").iterdir()) == first_run_files
    assert {"developer", "fetched_at", "languagesAbbs"} <= set(history_df.columns)
