"""Test table discovery and validation across a catalog schema."""

import re

import pytest

from ludolake.cli import main
from ludolake.quality.discovery import SchemaValidator, list_tables
from ludolake.quality.results import ValidationFailedError
from ludolake.quality.rules import Rule
from ludolake.sources.storage import make_unique_name

RULES = [
    Rule("not_null", "appid", rule_id=1),
    Rule("between", "a.b", lo=0, hi=5, mostly=0.5, rule_id=2),
    Rule("unique", "note", rule_id=3),
    Rule("not_null", "nowhere", rule_id=4),
]


@pytest.fixture
def schema(spark, tmp_path) -> str:
    name = make_unique_name("shop")
    spark.sql(f"CREATE SCHEMA {name} LOCATION '{tmp_path}/schema'")
    return name


def create(spark, table: str, query: str) -> None:
    spark.sql(f"CREATE TABLE {table} USING parquet AS {query}")


def test_applies_matching_rules_per_table_and_isolates_failures(
    spark, schema, tmp_path
):
    create(
        spark,
        f"{schema}.good",
        "FROM VALUES (1, '5'), (2, 'x'), (2, NULL) AS t(appid, `a.b`)",
    )
    create(
        spark, f"{schema}.bad", "FROM VALUES (1, 'n'), (NULL, 'n') AS t(appid, note)"
    )
    create(spark, f"{schema}.unruled", "SELECT 1 AS APPID")
    spark.sql(f"CREATE TABLE {schema}.empty (appid int) USING parquet")
    spark.sql(
        f"CREATE VIEW {schema}.lasting AS SELECT appid FROM {schema}.good WHERE appid = 2"
    )
    spark.sql(f"CREATE TABLE {schema}.damaged (appid int) USING parquet")
    (tmp_path / "schema" / "damaged" / "part-0.parquet").write_text(
        "corrupted for the test"
    )
    create(spark, make_unique_name("elsewhere"), "SELECT 1 AS appid")
    spark.range(1).createTempView(make_unique_name("passing"))

    validation = SchemaValidator(spark, str(tmp_path / "results")).validate(
        schema, RULES
    )

    columns = (
        "table_name",
        "rule_id",
        "row_count",
        "evaluated_count",
        "unexpected_count",
        "success",
    )
    assert list(
        map(tuple, validation.outcomes.select(*columns).orderBy(*columns).collect())
    ) == [
        ("bad", 1, 2, 2, 1, False),
        ("bad", 3, 2, None, None, False),
        ("damaged", None, None, None, None, False),
        ("empty", 1, 0, 0, 0, True),
        ("good", 1, 3, 3, 0, True),
        ("good", 2, 3, 2, 1, True),
        ("lasting", 1, 2, 2, 0, True),
        ("unruled", None, 1, None, None, None),
    ]
    assert (
        "part-0.parquet"
        in validation.outcomes.filter("table_name = 'damaged'").first().error
    )
    with pytest.raises(ValidationFailedError, match="bad, damaged$"):
        validation.raise_if_failed()


def test_next_run_discovers_new_table_and_preserves_history(spark, schema, tmp_path):
    command = ["validate-schema", schema, "--results", str(tmp_path / "results")]
    assert list_tables(spark, schema) == []

    create(spark, f"{schema}.first", "SELECT 1 AS appid")
    assert main(command) == 0
    create(spark, f"{schema}.second", "SELECT '101' AS discount")
    assert main(command) == 1

    run_counts = (
        SchemaValidator(spark, command[-1])
        .history()
        .groupBy("run_name")
        .count()
        .collect()
    )
    assert sorted(count for _, count in run_counts) == [1, 2]
    assert all(re.match(r"\d{8}-\d{6}", name) for name, _ in run_counts)


def test_rejects_results_path_inside_validated_schema(spark, schema, tmp_path):
    with pytest.raises(ValueError, match="outside"):
        SchemaValidator(spark, str(tmp_path / "schema" / "results")).validate(
            schema, RULES
        )
