"""Tests that streaming job results are unaffected by arrival order and restarts."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ludolake.plain_sql import load_job_sql
from ludolake.streaming.games import GameState, PriceAlerts
from ludolake.streaming.landing import LandingCurator
from ludolake.streaming.matching import DetailMatcher
from ludolake.streaming.monitors import FetchHealth, QualityMonitor
from ludolake.streaming.reviews import ReviewScores
from tests.by_hand import read_without_loss
from tests.support import make_arrow_table, assert_same_rows, record, run_sql, read_rows

SQL_NAME_BY_JOB = {
    GameState: "stream_game_state",
    PriceAlerts: "stream_price_alerts",
    QualityMonitor: "stream_quality_monitor",
    FetchHealth: "stream_fetch_health",
    DetailMatcher: "stream_listing_detail_match",
    ReviewScores: "stream_review_scores",
}


def write_input_batch(
    input_dir, batch_name: str, source: str, rows: list[dict]
) -> None:
    input_dir.mkdir(exist_ok=True)
    pq.write_table(make_arrow_table(source, rows), input_dir / f"{batch_name}.parquet")


def run_shuffled_with_restart(spark, job_type, data_dir: str, work_dir):
    """Stream shuffled rows in three batches, crashing and restarting after storing the second."""
    rows = read_rows(data_dir, job_type.source)
    random.Random(5).shuffle(rows)
    for batch_idx in range(3):
        write_input_batch(
            work_dir / "inbox", str(batch_idx), job_type.source, rows[batch_idx::3]
        )

    class CrashingJob(job_type):
        def store(self, batch, batch_id):
            super().store(batch, batch_id)
            if batch_id == 1:
                raise OSError("lost before the batch was committed")

    def run_stream(job):
        job.follow(str(work_dir / "inbox"), maxFilesPerTrigger="1").awaitTermination()
        return job

    with pytest.raises(StreamingQueryException, match="lost before"):
        run_stream(CrashingJob(spark, str(work_dir / "job")))
    return run_stream(job_type(spark, str(work_dir / "job")))


@pytest.mark.parametrize("job_type", SQL_NAME_BY_JOB)
def test_output_is_unaffected_by_arrival_order_and_restart(
    spark, awkward_dir, tmp_path, job_type
):
    job = run_shuffled_with_restart(spark, job_type, awkward_dir, tmp_path)
    assert_same_rows(
        job.read(), run_sql(awkward_dir, load_job_sql(SQL_NAME_BY_JOB[job_type]))
    )


def test_detail_lines_are_written_exactly_once_across_restart(
    spark, awkward_dir, tmp_path
):
    job = run_shuffled_with_restart(spark, LandingCurator, awkward_dir, tmp_path)

    lines = [
        line
        for line in read_rows(awkward_dir, "landing_lines")
        if line["file_kind"] == "details"
    ]
    rejected = {
        line["line_id"]: line["value"]
        for line in lines
        if read_without_loss(line["value"]) is None
    }
    assert sorted(job.rejected.read().select("line_id", "value").collect()) == sorted(
        rejected.items()
    )
    accepted_ids = sorted(
        line["line_id"] for line in lines if line["line_id"] not in rejected
    )
    assert sorted(row.line_id for row in job.read().collect()) == accepted_ids


def test_duplicate_records_are_dropped_before_shuffle(spark, tmp_path):
    rows = [record(1, 0, 1)] * 30_000 + [record(2, 0, 1)]
    write_input_batch(tmp_path / "inbox", "flood", "game_records", rows)
    job = GameState(spark, str(tmp_path / "job"))
    query = job.follow(str(tmp_path / "inbox"))
    query.awaitTermination()

    assert job.read().first().fetches == 2
    dedupe_operator = next(
        op for op in query.lastProgress.stateOperators if op.operatorName == "dedupe"
    )
    assert dedupe_operator.customMetrics["numDroppedDuplicateRows"] < 10


def test_late_arriving_price_recomputes_alerts(spark, tmp_path):
    job = PriceAlerts(spark, str(tmp_path / "job"))

    def ingest_and_get_alerts(batch_name: str, *rows: dict) -> list[tuple]:
        write_input_batch(tmp_path / "inbox", batch_name, "game_records", list(rows))
        job.follow(str(tmp_path / "inbox")).awaitTermination()
        return sorted(
            (row.record_id, row.old_price, row.giveaway) for row in job.read().collect()
        )

    assert ingest_and_get_alerts(
        "on_time", record(1, 0, 1, price="9"), record(3, 2, 1, price="5")
    ) == [(3, 9, False)]
    assert ingest_and_get_alerts("unusable", record(4, 3, 1, price="free")) == [
        (3, 9, False)
    ]
    assert ingest_and_get_alerts("late", record(2, 1, 1, price="0")) == [(2, 9, True)]
