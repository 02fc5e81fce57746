"""Tests for the landing jobs, compared with a line-by-line Python reference implementation."""

import json
import logging
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from ludolake import presets
from ludolake.plans.convert import read_literal_landing, recover_lost_records
from ludolake.plans.curate import curate_files, curate_landing, describe_curation
from ludolake.plans.extract import select_detail_ids
from ludolake.quality.landing import infer_landing_schema, landing_loss_audit
from ludolake.schemas import CURATED_FIELDS, LONG
from ludolake.sources.landing import read_json_lines, read_literal_lines
from ludolake.streaming.landing import stream_curate_landing
from tests.by_hand import (
    abbreviate,
    as_integer,
    as_text,
    read_as_json,
    read_without_loss,
)
from tests.support import assert_same_rows, collect_rows, read_rows


@pytest.fixture
def lines(data_dir) -> list[dict]:
    return read_rows(data_dir, "landing_lines")


def expected_curated_fields(record: dict, field_names) -> dict:
    record = record | {"languagesAbbs": abbreviate(as_text(record.get("languages")))}
    casts = {
        name: as_integer if dtype == LONG else as_text
        for name, dtype in CURATED_FIELDS.items()
    }
    return {name: casts[name](record.get(name)) for name in field_names}


def read_text_lines(folder: Path) -> list[str]:
    return [
        line
        for path in folder.rglob("part-*")
        for line in path.read_text().split("\n")[:-1]
    ]


def write_lines(folder: Path, *lines: str) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    (folder / "lines.json").write_text("\n".join(lines))
    return str(folder)


def test_conversion_is_lossless_and_preserves_rejected_lines(
    spark, data_dir, lines, tmp_path
):
    expected = []
    for line in lines:
        record = read_without_loss(line["value"])
        fields = record or {}
        tags = fields.get("tags")
        expected.append(
            {
                "line_id": line["line_id"],
                "accepted": record is not None,
                "appid": as_integer(fields.get("appid")),
                **{
                    name: as_text(fields.get(name))
                    for name in ("title", "discount", "languages")
                },
                "mature": (
                    fields["mature"] if isinstance(fields.get("mature"), bool) else None
                ),
                "tag_count": (
                    None
                    if record is None
                    else len(tags) if isinstance(tags, dict) else 0
                ),
            }
        )
    assert_same_rows(read_literal_landing(spark, data_dir, str(tmp_path)), expected)

    raw_by_id = {line["line_id"]: line["value"] for line in lines}
    for landed in map(
        json.loads, read_text_lines(tmp_path / "converted" / "outcome=landed")
    ):
        original = read_without_loss(raw_by_id.pop(landed.pop("_origin")["line_id"]))
        assert landed == json.loads(json.dumps(original))
    rejected = map(
        json.loads, read_text_lines(tmp_path / "converted" / "outcome=set_aside")
    )
    assert {line["line_id"]: line["value"] for line in rejected} == raw_by_id


def test_builds_detail_requests_from_listing_ids(spark, data_dir, lines, tmp_path):
    listing = [line for line in lines if line["file_kind"] == "listing"]
    records = [(line["run_date"], read_without_loss(line["value"])) for line in listing]
    appids = [
        (run_date, as_integer(record.get("appid")))
        for run_date, record in records
        if record
    ]
    expected = [
        {"run_date": run_date, "appid": appid, "url": f"{presets.DETAIL_PREFIX}{appid}"}
        for run_date, appid in appids
        if appid not in (None, 22490)
    ]

    assert_same_rows(select_detail_ids(spark, data_dir, str(tmp_path)), expected)
    rejected_df = spark.read.parquet(str(tmp_path / "detail_ids" / "rejected"))
    assert rejected_df.count() == sum(record is None for _, record in records) > 0


def test_excluded_ids_are_configurable(spark, awkward_dir):
    appids = {
        row.appid
        for row in select_detail_ids(spark, awkward_dir, excluded=[1, 2]).collect()
    }
    assert 22490 in appids
    assert not appids & {1, 2}


def test_curation_keeps_lines_that_parse_as_json(spark, data_dir, lines):
    details = [line for line in lines if line["file_kind"] == "details"]
    records = [(line["run_date"], read_as_json(line["value"])) for line in details]
    expected = [
        {"run_date": run_date, **expected_curated_fields(record, CURATED_FIELDS)}
        for run_date, record in records
        if record is not None
    ]
    assert_same_rows(curate_landing(spark, data_dir), expected)


def test_recovers_records_dropped_by_curation(spark, data_dir, lines):
    dropped = [
        (line["run_date"], read_without_loss(line["value"]))
        for line in lines
        if line["file_kind"] == "details" and read_as_json(line["value"]) is None
    ]
    expected = [
        {"run_date": run_date, **expected_curated_fields(record, CURATED_FIELDS)}
        for run_date, record in dropped
        if record is not None
    ]
    assert expected
    assert_same_rows(recover_lost_records(spark, data_dir), expected)


def test_describes_schema_before_and_after_curation(spark, sample_dir):
    lines = read_rows(sample_dir, "landing_lines")
    records = [
        read_as_json(line["value"]) for line in lines if line["file_kind"] == "details"
    ]
    landed_cols = sorted({name for record in records for name in record or ()})
    rows = sorted(describe_curation(spark, sample_dir).collect())

    assert [row.name for row in rows if row.stage == "landed"] == landed_cols
    retained_cols = [name for name in landed_cols if name not in ("languages", "tags")]
    assert [row.name for row in rows if row.stage == "curated"] == [
        *retained_cols,
        "languagesAbbs",
    ]
    assert {row.type for row in rows if row.name == "support"} == {
        "struct<hours:bigint,site:string>"
    }


def test_streaming_curation_keeps_every_record(spark, data_dir, lines):
    names = ["appid", "title", "owners", "discount", "languagesAbbs"]
    expected = [
        {
            "line_id": line["line_id"],
            "run_date": line["run_date"],
            **expected_curated_fields(record, names),
        }
        for line in lines
        if line["file_kind"] == "details"
        and (record := read_without_loss(line["value"])) is not None
    ]
    assert_same_rows(stream_curate_landing(spark, data_dir), expected)


def test_loss_audit_classifies_every_line(spark, data_dir, lines):
    counts_by_file = defaultdict(Counter)
    for line in lines:
        parse_ok = (
            parse(line["value"]) is not None
            for parse in (read_without_loss, read_as_json)
        )
        counts_by_file[line["run_date"], line["file_kind"]][tuple(parse_ok)] += 1
    expected = []
    for (run_date, file_kind), counts in counts_by_file.items():
        kept = counts[True, True]
        lost = counts[True, False]
        expected.append(
            {
                "run_date": run_date,
                "file_kind": file_kind,
                "lines": counts.total(),
                "kept": kept,
                "lost": lost,
                "json_only": counts[False, True],
                "unreadable": counts[False, False],
                "loss_share": lost / (kept + lost) if kept + lost else None,
            }
        )
    assert_same_rows(landing_loss_audit(spark, data_dir), expected)


def test_infers_schema_per_landing_file(spark, data_dir, lines):
    fields_by_file = defaultdict(lambda: defaultdict(set))
    for line in lines:
        fields = fields_by_file[line["file_kind"], line["run_date"]]
        for name, value in (read_as_json(line["value"]) or {}).items():
            fields[name] |= set() if value in (None, "") else {type(value)}

    type_names = {
        int: "long",
        float: "double",
        bool: "boolean",
        dict: "struct",
        list: "array",
    }
    expected, previous_fields = [], {}
    for (file_kind, run_date), fields in sorted(fields_by_file.items()):
        for position, name in enumerate(sorted(fields), start=1):
            types = {float} if fields[name] == {int, float} else fields[name]
            expected.append(
                {
                    "run_date": run_date,
                    "file_kind": file_kind,
                    "field": name,
                    "position": position,
                    "field_type": (
                        type_names.get(*types, "string")
                        if len(types) == 1
                        else "string"
                    ),
                    "is_new": name not in previous_fields.get(file_kind, fields),
                }
            )
        previous_fields[file_kind] = fields
    assert_same_rows(infer_landing_schema(spark, data_dir), expected)


def test_curation_preserves_unknown_fields_and_logs_schemas_and_preview(
    spark, tmp_path, caplog
):
    landing_dir = write_lines(
        tmp_path / "landed",
        "{'appid': 1, 'languages': 'Thai', 'tags': {'Co-op': 1, 'co-op': 2}, 'a.b': {'c': [1]}},",
        "{'appid': 2, 'tags': {'Co op': 1}, 'zone': 1.5, 'Title': 'other', 'title': 'own'},",
    )
    with caplog.at_level(logging.INFO, logger="ludolake"):
        curated_df = curate_files(spark, landing_dir, str(tmp_path / "curated"))

    assert curated_df.columns[-2:] == ["zone", "languagesAbbs"]
    assert not {"tags", "languages"} & set(curated_df.columns)
    first, second = sorted(collect_rows(curated_df), key=lambda row: row["appid"])
    assert (first["a.b"], first["languagesAbbs"]) == ({"c": [1]}, "TH")
    assert (second["zone"], second["title"], second["Title_2"]) == (1.5, "own", "other")
    for heading in ("Landed schema", "Curated schema", "First rows"):
        assert heading in caplog.text


def test_preserves_nested_keys_differing_only_in_case(spark, tmp_path):
    landing_dir = write_lines(
        tmp_path / "landed", "{'appid': 1, 'links': [{'Url': 1, 'url': 2}]},"
    )
    curated_df = curate_files(spark, landing_dir, str(tmp_path / "curated"))
    assert curated_df.first().links == [{"Url": 1, "url": 2}]


def test_curation_rerun_overwrites_output(spark, tmp_path):
    output_dir = str(tmp_path / "curated")
    write_lines(
        tmp_path / "first" / "run_date=2025-01-01", "{'appid': 1},", "{'appid': 2},"
    )
    write_lines(tmp_path / "second" / "run_date=2025-01-02", "{'appid': 3},")
    for name in ("first", "second"):
        curate_files(spark, str(tmp_path / name), output_dir)

    assert [row.appid for row in spark.read.parquet(output_dir).collect()] == [3]


def test_curation_raises_if_output_would_overwrite_input(spark, tmp_path):
    landing_dir = write_lines(tmp_path / "landed", "{'appid': 1},")
    with pytest.raises(ValueError, match="would destroy"):
        curate_files(spark, landing_dir, str(tmp_path))


def test_literal_reader_recovers_records_dropped_by_json_reader(spark, tmp_path):
    lines = [
        "{'id': 1, 'n': 'a'},",
        "{'id': 2, 'n': None},",
        "{'id': 3, 'n': '\\xa0'},",
        "{'id': 4",
        "x",
    ]
    landing_dir = write_lines(tmp_path, *lines)

    assert collect_rows(read_json_lines(spark, landing_dir)) == [{"id": 1, "n": "a"}]
    recovered_df = read_literal_lines(spark, landing_dir, "id long, n string").drop(
        "run_date"
    )
    assert sorted(map(tuple, recovered_df.collect())) == [
        (1, "a"),
        (2, None),
        (3, "\xa0"),
    ]
