"""Test fetch waves, restarts, throttling and progress tracking against a fake API."""

import json
import time
from dataclasses import replace

import pytest

from ludolake import presets
from ludolake.plans import rehearse
from ludolake.plans.rehearse import fetch_with_retries, resumable_fetch
from tests.scripted_api import calls, make_scripted_transport
from tests.support import at, day, write_tables

FINE, BUSY = (200, "{}"), (429, "")
DETAILS = [f"appdetails{number:02}" for number in range(12)]


@pytest.fixture
def recorded(tmp_path) -> str:
    """Log responses to four requests, with IDs starting at 10, 20, 30 and 40, each written twice."""
    scripts = {
        f"{presets.API_URL}{presets.LISTING_QUERY}0": [
            BUSY,
            (200, '{"1": {}, "2": {}, "n": 2}'),
            FINE,
        ],
        f"{presets.DETAIL_PREFIX}1": [BUSY, (None, None), BUSY, FINE],
        f"{presets.DETAIL_PREFIX}2": [(404, "{}")],
        f"{presets.DETAIL_PREFIX}3": [(200, "[]"), (200, None), (None, None)],
    }
    rows = [
        {
            "response_id": 10 * number + attempt,
            "run_date": day(0),
            "url": url,
            "fetched_at": at(0),
        }
        | {"status": status, "body": body}
        for number, (url, script) in enumerate(scripts.items(), start=1)
        for attempt, (status, body) in enumerate(script)
    ]
    return write_tables(tmp_path / "data", api_responses=rows[::-1] * 2)


def test_fetch_stops_after_three_attempts_and_does_not_refetch_on_reread(
    spark, recorded, tmp_path, monkeypatch
):
    counter = make_scripted_transport(tmp_path / "calls", {})

    class CountingReplay(rehearse.Replay):
        def __call__(self, rows):
            transport = super().__call__(rows)
            return lambda url, timeout: counter(url, timeout) and transport(
                url, timeout
            )

    monkeypatch.setattr(rehearse, "Replay", CountingReplay)
    result = fetch_with_retries(spark, recorded).orderBy("url").drop("run_date", "url")

    assert list(map(tuple, result.collect())) == [
        (2, True, 11, 200, 2),
        (3, False, 22, 429, 0),
        (3, False, None, None, 0),
        (3, False, 42, None, 0),
    ]
    assert result.count() == 4 and sum(calls(tmp_path / "calls").values()) == 11


def test_resumable_fetch_returns_expected_rows(spark, recorded):
    result = resumable_fetch(spark, recorded).orderBy("url").drop("run_date", "url")

    assert list(map(tuple, result.collect())) == [
        (1, 11, 1, 2, 3, False),
        (1, 23, 2, 1, 3, False),
        (2, None, 0, 0, 3, True),
        (2, None, 0, 0, 3, True),
    ]
