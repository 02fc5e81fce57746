"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest

from ludolake.jobs import JOBS
from ludolake.operators.snapshots import daily_snapshots, distinct_records, latest_games
from ludolake.plans.curate import curate
from ludolake.quality.profile import column_profile
from ludolake.quality.rules import run_suite, standard_rules
from ludolake.schemas import API_FIELDS
from ludolake.sources.tables import read_records
from tests.support import day, get_physical_plan, record, session_settings, write_tables


@pytest.fixture
def records(spark, sample_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield read_records(spark, sample_dir)


def get_scanned_columns(df) -> list[set[str]]:
    schemas = re.findall(r"ReadSchema: struct<(.*)>", get_physical_plan(df))
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


def test_curation_avoids_shuffles_and_python_udfs_and_prunes_tags(records):
    curated_df = curate(records)

    assert not re.search("Exchange|Python", get_physical_plan(curated_df))
    assert "tags" not in get_scanned_columns(curated_df)[0]


def test_rule_suite_reads_only_required_columns_in_one_scan(records):
    assert get_scanned_columns(run_suite(records, standard_rules())) == [
        {"appid", "discount", "owners"}
    ]


def test_column_profile_scans_each_column_separately(spark, tmp_path):
    rows = [
        record(n, 0, n, title=title)
        for n, title in enumerate(["b", "ab", "b", "", None])
    ]
    profile_df = column_profile(spark, write_tables(tmp_path, game_records=rows))

    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        assert get_scanned_columns(profile_df) == [
            {"run_date", name} for name in API_FIELDS
        ]
    stats_by_column = {row.column_name: tuple(row) for row in profile_df.collect()}
    assert stats_by_column.keys() == API_FIELDS.keys()
    assert stats_by_column["title"] == (day(0), "title", 5, 1, 1, 3, 0, 2, "b", 2)
    assert stats_by_column["tags"] == (
        day(0),
        "tags",
        5,
        5,
        0,
        0,
        None,
        None,
        None,
        None,
    )


@pytest.mark.parametrize("reduce", [latest_games, daily_snapshots, distinct_records])
def test_duplicate_keys_are_dropped_before_shuffle(records, reduce):
    deduped_df = reduce(records).select("ccu")
    pre_shuffle_plan = get_physical_plan(deduped_df).split("Exchange")[1]

    assert re.search("WindowGroupLimit.*Partial", pre_shuffle_plan)
    assert get_scanned_columns(deduped_df)[0] <= {
        "ccu",
        "appid",
        "run_date",
        "fetched_at",
        "record_id",
    }


@pytest.mark.parametrize(
    "job", ["top_tags_per_game", "tag_popularity", "attach_tag_strings"]
)
def test_tags_are_parsed_in_single_plan_node(spark, sample_dir, job):
    plan_lines = get_physical_plan(JOBS[job](spark, sample_dir)).splitlines()
    assert sum("from_json" in line for line in plan_lines) == 1
