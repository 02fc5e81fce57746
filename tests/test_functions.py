"""Test column functions on edge cases that a naive implementation would get wrong."""

import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ludolake import presets
from ludolake.functions import json_text, numbers, times, tokens
from ludolake.sources.landing import with_record_json
from tests import by_hand
from tests.support import at, day, session_settings, read_rows

batch_test_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def texts(spark, values):
    return spark.createDataFrame(pa.table({"value": pa.array(values, pa.string())}))


def results(spark, column_fn, values) -> list:
    table = texts(spark, list(values)).select(column_fn(F.col("value"))).toArrow()
    return table.column(0).to_pylist()


def assert_cases(spark, column_fn, cases: dict) -> None:
    assert dict(zip(cases, results(spark, column_fn, cases))) == cases


def test_abbreviates_each_language_in_list(spark):
    cases = {
        "English, French": "EN,FR",
        "Spanish - Spain, Spanish - Latin America": "ES,ES",
        "english, Ukrainian": "english,Ukrainian",
        "English,,": "EN",
        ",,": "",
        "English, ": "EN,",
        ",English": ",EN",
        "\tEnglish\r\n": "EN",
        "\x00English\x1f": "EN",
        "\u00a0English": "\u00a0English",
        "": "",
        None: None,
    }
    assert_cases(spark, tokens.abbreviate_languages, cases)


@batch_test_settings
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                [*presets.LANGUAGE_CODES, *[",", ",", " ", "\t", "\u00a0", "x"] * 9]
            )
        ).map("".join),
        min_size=50,
    )
)
def test_abbreviate_languages_matches_reference(spark, language_lists):
    assert results(spark, tokens.abbreviate_languages, language_lists) == list(
        map(by_hand.abbreviate, language_lists)
    )


def test_presets_match_lookup_tables(sample_dir):
    codes = {
        row["language_name"]: row["code"]
        for row in read_rows(sample_dir, "language_codes")
    }
    ranks = {
        row["label"]: row["bucket_rank"]
        for row in read_rows(sample_dir, "owner_buckets")
    }

    assert codes == presets.LANGUAGE_CODES
    assert tuple(sorted(ranks, key=ranks.get)) == presets.OWNER_LABELS


def test_genre_parsing_trims_only_spaces(spark):
    cases = {
        " A , B,,A ": ["A", "B"],
        "\tA,a": ["\tA", "a"],
        " , ": [],
        "": [],
        None: None,
    }
    assert_cases(spark, tokens.genre_set, cases)
    assert_cases(
        spark, tokens.main_genre, {" A , B": "A", " ,B": None, "": None, None: None}
    )


def test_parses_only_plain_decimals(spark):
    invalid = [
        "",
        " 5",
        "5\n",
        "+5",
        "5.",
        ".5",
        "1e3",
        "NaN",
        "Infinity",
        "5d",
        "٥",
        "4,99",
        None,
    ]
    cases = {"5": 5.0, "-0.50": -0.5, "007": 7.0} | dict.fromkeys(invalid)
    assert_cases(spark, numbers.plain_decimal, cases)
    states = {
        "0.0": "regular",
        "100": "sale",
        "100.5": "unknown",
        "-1": "unknown",
        None: "unknown",
    }
    assert_cases(spark, numbers.price_state, states)


def test_is_json_object_requires_strict_json_without_trailing_content(spark):
    valid = ["{}", ' {"a": [1, {"b": null}]}\n', '{"a": "}"}']
    invalid = [
        '{"a": 1} x',
        "{},{}",
        "{}] {}",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
        '{"a": 1',
        "[{}]",
    ]
    cases = dict.fromkeys(valid, True) | dict.fromkeys(
        [*invalid, '"{}"', "null", "", None], False
    )
    assert_cases(spark, json_text.is_json_object, cases)


def test_object_values_skips_non_objects(spark):
    body = '{"a": {"x": 1.0}, "b": "{\\"x\\": 2}", "c": [{"x": 3}], "d": null, "e": 4, "f": {}}'
    cases = {
        body: ['{"x":1.0}', "{}"],
        '{"a": {"x": "y"}, "b": "z"}': ['{"x":"y"}'],
        "{}": [],
    }
    assert_cases(spark, json_text.object_values, cases)


def test_prepend_field_returns_single_line_json(spark):
    records = ["{}", "\r\n {\n }", '{\n "a": "b\\n c"\n}']
    lines = results(
        spark, lambda text: json_text.prepend_field(text, "n", F.lit("1")), records
    )

    assert [json.loads(line) for line in lines] == [
        {"n": 1},
        {"n": 1},
        {"n": 1, "a": "b\n c"},
    ]
    assert not any("\n" in line or "\r" in line for line in lines)


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kathmandu", "America/Los_Angeles"])
def test_utc_date_and_hour_ignore_session_time_zone(spark, zone):
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        timestamp = F.lit(at(0, 23.999))
        row = (
            spark.range(1)
            .select(times.utc_date(timestamp), times.utc_hour(timestamp) == at(0, 23))
            .first()
        )

    assert tuple(row) == (day(0), True)


def converted(spark, lines) -> list:
    records = with_record_json(texts(spark, lines)).toArrow()["record"].to_pylist()
    return [record and json.loads(record) for record in records]


words = st.one_of(
    st.text(),
    st.lists(st.sampled_from(["None", "True", "'", '"', "\\", "x41", ", ", "}"])).map(
        "".join
    ),
)
values = st.recursive(
    st.one_of(st.none(), st.booleans(), st.integers(), st.floats(-1e20, 1e20), words),
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(words, inner, max_size=3),
    max_leaves=6,
)
dict_list_strategy = st.lists(st.dictionaries(words, values, max_size=4), min_size=30)


@batch_test_settings
@given(dict_list_strategy)
def test_dict_reprs_round_trip(spark, records):
    assert converted(spark, [f"{record!r}," for record in records]) == records


@batch_test_settings
@given(dict_list_strategy, st.randoms(use_true_random=False))
def test_corrupt_line_detection_matches_reference(spark, records, rng):
    # Simulate corruption by inserting one token at a random position.
    lines = []
    for record in records:
        line = rng.choice([repr, json.dumps])(record) + ","
        pos = rng.randrange(len(line))
        lines.append(
            line[:pos] + rng.choice([*"'\",{}] 0", "null", "None"]) + line[pos:]
        )

    expected = [by_hand.read_without_loss(line) is not None for line in lines]
    assert [record is not None for record in converted(spark, lines)] == expected


def test_parser_does_not_execute_input(spark, tmp_path):
    # This synthetic line would create a marker file if it were executed.
    marker_path = tmp_path / "witness"
    assert converted(spark, [f"{{'a': open({str(marker_path)!r}, 'w')}},"]) == [None]
    assert not marker_path.exists()


def test_long_lines_are_not_truncated(spark):
    records = [
        {"title": "it's None\n" * 100_000, "a": None},
        {str(key): None for key in range(50_000)},
    ]
    assert converted(spark, [f"{record!r}," for record in records]) == records
