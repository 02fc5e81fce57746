"""Test that batch cost scales with the batch size, not the size of the stored history."""

import re
from unittest.mock import patch

import pytest

from ludolake.history.current import CurrentGames
from ludolake.history.versions import GameDimension
from ludolake.presets import DETAIL_PREFIX
from ludolake.sources.batches import BatchLog
from ludolake.streaming.games import PriceAlerts
from ludolake.streaming.matching import DetailMatcher
from ludolake.streaming.reviews import ReviewScores
from tests.support import at, day, make_df, get_physical_plan, record, session_settings


def fetch(number: int, appid: int) -> dict:
    return record(
        number, number % 3, appid, title=str(number), price=str(1000 - number)
    )


def review(number: int, appid: int) -> dict:
    timestamps = dict.fromkeys(("created_at", "updated_at", "arrived_at"), at(0))
    return {"review_id": number, "appid": appid, "voted_up": True, **timestamps}


def response(number: int, appid: int) -> dict:
    request = {
        "run_date": day(0),
        "url": f"{DETAIL_PREFIX}{appid}",
        "fetched_at": at(0),
    }
    return {"response_id": number, "status": 200, "body": "{}", **request}


@pytest.mark.parametrize(
    ("job_type", "row"),
    [
        (CurrentGames, fetch),
        (GameDimension, fetch),
        (PriceAlerts, fetch),
        (ReviewScores, review),
        (DetailMatcher, response),
    ],
)
def test_single_row_batch_reads_only_history_for_its_key(
    spark, tmp_path, job_type, row
):
    job = job_type(spark, str(tmp_path))
    original_filter = BatchLog._narrowed
    reads = []

    def process_batch(batch_id: int, rows: list[dict]) -> None:
        batch_df = make_df(spark, getattr(job, "source", "game_records"), rows)
        if hasattr(job, "merge"):
            job.merge(batch_id, batch_df)
        else:
            job.store(job.prepare(batch_df.select(*job.columns)), batch_id)

    def spy_filter(log, df, key_filter):
        filtered_df = original_filter(log, df, key_filter)
        if log.schema.names != ["run_date"]:
            reads.append(
                (filtered_df.count(), get_physical_plan(filtered_df), log.sort_by)
            )
        return filtered_df

    process_batch(0, [row(number, number // 3) for number in range(600)])
    untruncated_plans = session_settings(
        spark, {"spark.sql.maxMetadataStringLength": "10000"}
    )
    with patch.object(BatchLog, "_narrowed", spy_filter), untruncated_plans:
        process_batch(1, [row(600, 7)])

    assert reads
    for row_count, plan, key in reads:
        assert row_count <= 4 and re.search(
            rf"PushedFilters: \[.*EqualTo\({key},", plan
        )
        assert "SortMergeJoin" not in plan
