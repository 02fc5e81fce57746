"""Tests for data quality rules, the result store and quality gates."""

import re
from collections import Counter

import pytest

from ludolake import presets
from ludolake.operators.columns import register_view, create_local_df
from ludolake.quality.gate import (
    quarantine_invalid_records,
    gated_publish,
    publish_passing_runs,
)
from ludolake.quality.profile import audit_sample
from ludolake.quality.results import ResultStore, summarize_outcomes
from ludolake.quality.rules import (
    check_between,
    check_in_set,
    check_max_length,
    check_not_null,
    evaluate_quality_gate,
    run_suite,
    standard_rules,
)
from ludolake.quality.validation import check_rule_table, validate_warehouse
from ludolake.sources.versions import VersionedTable
from ludolake.sources.warehouse import CatalogTable
from tests.support import (
    assert_same_rows,
    at,
    day,
    make_df,
    record,
    collect_rows,
    read_rows,
    write_tables,
)


def counts(outcomes) -> list[tuple]:
    return [
        (row.evaluated_count, row.unexpected_count, row.success)
        for row in outcomes.collect()
    ]


def test_each_rule_type_reports_expected_counts(spark):
    values = ["0", "100", "100.5", "NaN", None]
    df = create_local_df(
        spark, [{"text": value} for value in values], "text string, absent string"
    )
    rules = [
        check_not_null("text"),
        check_between("text", 0, 100),
        check_between("text", 0, 100, mostly=0.5),
        check_between("text", None, None),
        check_in_set("text", ["0", "nan"]),
        check_max_length("text", 3),
        check_between("absent", 0, 1),
        check_not_null("unknown"),
    ]
    assert counts(run_suite(df, rules)) == [
        (5, 1, False),
        (4, 2, False),
        (4, 2, True),
        (4, 1, False),
        (4, 3, False),
        (4, 1, False),
        (0, 0, True),
        (None, None, False),
    ]


def test_numeric_columns_are_compared_numerically(spark):
    df = spark.sql("SELECT explode(array(1e10d, double('NaN'), -1d)) AS amount")
    assert counts(run_suite(df, [check_between("amount", 0, None)])) == [(3, 2, False)]


def test_empty_table_passes_quality_gate(spark):
    outcomes = run_suite(make_df(spark, "game_records", []), standard_rules())

    assert counts(outcomes) == [(0, 0, True)] * 3
    assert evaluate_quality_gate(outcomes).first().passed


def test_rules_apply_to_named_table_or_query(spark):
    register_view(
        make_df(spark, "game_records", [record(1, 0, 1), record(2, 0, None)]),
        "two_records",
    )
    rule = {"rule_id": 1, "suite": "s", "rule_kind": "not_null", "column_name": "appid"}
    rules_df = make_df(spark, "quality_rules", [rule])

    assert counts(check_rule_table(spark, "two_records", rules_df)) == [(2, 1, False)]
    query = "SELECT * FROM two_records WHERE appid > 0"
    assert counts(check_rule_table(spark, query, rules_df)) == [(1, 0, True)]


def test_validates_every_snapshot_and_retains_result_history(spark, data_dir, tmp_path):
    def is_percentage(text: str) -> bool:
        return (
            bool(re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text)) and 0 <= float(text) <= 100
        )

    rules = {
        ("appid", "not_null"): lambda value: value is not None,
        ("discount", "between"): is_percentage,
        ("owners", "in_set"): lambda value: value in presets.OWNER_LABELS,
    }
    records = read_rows(data_dir, "game_records")
    expected = []
    for run_date in {row["run_date"] for row in records}:
        snapshot, outcomes = [row for row in records if row["run_date"] == run_date], []
        for (name, kind), is_valid in rules.items():
            evaluated = [
                row[name]
                for row in snapshot
                if kind == "not_null" or row[name] is not None
            ]
            unexpected_count = sum(not is_valid(value) for value in evaluated)
            outcomes.append(
                {
                    "run_date": run_date,
                    "column_name": name,
                    "rule_kind": kind,
                    "row_count": len(snapshot),
                }
                | {
                    "evaluated_count": len(evaluated),
                    "unexpected_count": unexpected_count,
                }
                | {"success": not unexpected_count}
            )
        expected += [
            row | {"run_passed": all(outcome["success"] for outcome in outcomes)}
            for row in outcomes
        ]

    validate_warehouse(spark, data_dir, str(tmp_path))
    result_df = validate_warehouse(spark, data_dir, str(tmp_path))

    assert_same_rows(result_df.drop("run_name"), expected)
    run_name_counts = Counter(row.run_name for row in result_df.collect())
    assert set(run_name_counts.values()) == {3}
    assert all(re.match(r"\d{8}-\d{6}", name) for name in run_name_counts)
    assert ResultStore(spark, f"{tmp_path}/results").history().count() == 2 * len(
        expected
    )


def test_report_uses_latest_validation_of_each_run(spark, tmp_path):
    store = ResultStore(spark, str(tmp_path))
    for hours, appid in ((2, 1), (1, None)):
        df = make_df(spark, "game_records", [record(1, 0, appid)])
        stored_df = store.append(
            run_suite(df, standard_rules(), ["run_date"]), at(9, hours)
        )

    assert stored_df.first().run_name == "20250312-010000-run-2025-03-03"
    (report,) = summarize_outcomes(store.history()).collect()
    assert (report.rules, report.success, report.last_success_date) == (3, True, day(0))


def test_quality_gate_publishes_only_passing_daily_runs(spark, tmp_path):
    runs = {
        0: [record(1, 0, None)],
        1: [record(2, 1, 1), record(3, 1, 2)],
        2: [record(4, 2, 1, discount="101")],
        3: [record(5, 3, 1)],
    }
    table = CatalogTable.new(
        spark, "published", make_df(spark, "game_records", []).schema, str(tmp_path)
    )
    outcomes_path = str(tmp_path / "outcomes")
    states = []
    for rows in runs.values():
        gate_result = publish_passing_runs(
            make_df(spark, "game_records", rows), standard_rules(), table, outcomes_path
        )
        (row,) = gate_result.outcomes.collect()
        ids = sorted(published.record_id for published in table.read().collect())
        states.append(
            (gate_result.failed_runs, row.published_run_date, row.published_rows, ids)
        )

    assert states == [
        ((day(0),), None, 0, []),
        ((), day(1), 2, [2, 3]),
        ((day(2),), day(1), 2, [2, 3]),
        ((), day(3), 1, [5]),
    ]
    assert spark.read.parquet(outcomes_path).count() == len(runs)


def test_backlog_is_published_one_run_at_a_time(spark, tmp_path, monkeypatch):
    rows = [record(1, 0, 1), record(2, 1, None), record(3, 2, 1), record(4, 2, 2)]
    original_replace_rows = VersionedTable.replace_rows
    published_ids = []

    def spy_replace_rows(table, new_rows):
        original_replace_rows(table, new_rows)
        published_ids.append(sorted(row.record_id for row in table.read().collect()))

    monkeypatch.setattr(VersionedTable, "replace_rows", spy_replace_rows)
    outcomes = gated_publish(spark, write_tables(tmp_path, game_records=rows))

    assert published_ids == [[1], [3, 4]]
    assert [row.published_rows for row in sorted(outcomes.collect())] == [1, 1, 2]


def test_older_run_replaces_newer_only_with_allow_older(spark, tmp_path):
    old_df, new_df = (make_df(spark, "game_records", [record(n, n, 1)]) for n in (0, 1))
    table = CatalogTable.new(spark, "published", old_df.schema, str(tmp_path))

    def publish(df, **options):
        publish_passing_runs(
            df, standard_rules(), table, f"{tmp_path}/outcomes", **options
        )
        return table.read().first().run_date

    assert [publish(new_df), publish(old_df), publish(old_df, allow_older=True)] == [
        day(1),
        day(1),
        day(0),
    ]


def test_outcome_is_persisted_even_if_publishing_fails(spark, tmp_path):
    df = make_df(spark, "game_records", [record(1, 0, 1)])

    class UnreachableTable:
        def read(self):
            return df.limit(0)

        def replace_rows(self, rows):
            raise ConnectionError

    with pytest.raises(ConnectionError):
        publish_passing_runs(df, standard_rules(), UnreachableTable(), str(tmp_path))
    assert spark.read.parquet(str(tmp_path)).first().passed


def test_quarantine_is_idempotent(spark, tmp_path):
    rows = [record(1, 0, 1), record(1, 0, 1), record(2, 0, None, owners="?", tags="[]")]
    for _ in range(2):
        valid_df, invalid_df = quarantine_invalid_records(
            make_df(spark, "game_records", rows),
            standard_rules(),
            f"{tmp_path}/clean",
            f"{tmp_path}/bad",
        )

    assert [row.record_id for row in valid_df.collect()] == [1]
    assert [(row.tags, row.broken_rules) for row in invalid_df.collect()] == [
        ("[]", ["appid", "owners"])
    ]


def test_audit_sample_draws_up_to_twenty_rows_per_stratum(spark, data_dir):
    records_by_id = {
        row["record_id"]: row for row in read_rows(data_dir, "game_records")
    }
    stratum_sizes = Counter(
        (row["run_date"], row["owners"]) for row in records_by_id.values()
    )
    sample = collect_rows(audit_sample(spark, data_dir))

    sample_sizes = Counter((row["run_date"], row["owners"]) for row in sample)
    assert sample_sizes == {
        stratum: min(size, 20) for stratum, size in stratum_sizes.items()
    }
    assert len({row["record_id"] for row in sample}) == len(sample)
    for row in sample:
        stratum = row["run_date"], row["owners"]
        assert (row.pop("stratum_size"), row.pop("weight")) == (
            stratum_sizes[stratum],
            stratum_sizes[stratum] / sample_sizes[stratum],
        )
        assert row.items() <= records_by_id[row["record_id"]].items()


def test_audit_sample_is_uniform_and_independent_of_row_order(spark, tmp_path):
    rows = [record(number, number // 100, number) for number in range(4000)]
    duplicates = rows[:500]
    forward_df = audit_sample(
        spark, write_tables(tmp_path / "forward", game_records=rows)
    )
    backward_df = audit_sample(
        spark, write_tables(tmp_path / "backward", game_records=rows[::-1] + duplicates)
    )

    assert_same_rows(forward_df, backward_df)
    assert (
        0.45
        < sum(row.record_id % 100 < 50 for row in forward_df.collect()) / (40 * 20)
        < 0.55
    )
