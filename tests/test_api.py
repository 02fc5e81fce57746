"""Test API ingestion and the landing zone without network access."""

import json
import time
import urllib.error

import pytest
from ludolake.operators.columns import create_local_df
from ludolake.schemas import get_api_field_types
from ludolake.sources.landing import LandingZone
from tests.support import at, day


def test_landing_zone_passes_options_to_writer(spark, tmp_path):
    row = {"run_date": day(0), "url": "one", "record": '{"appid": 1}'}
    landing = LandingZone(spark, tmp_path.as_uri(), {"compression": "gzip"})
    landing.write(
        create_local_df(spark, [row], "run_date date, url string, record string"),
        [day(0)],
        ["url"],
    )

    assert [path.suffix for path in tmp_path.rglob("part-*")] == [".gz"]
    assert landing.records(get_api_field_types("appid")).first().appid == 1
