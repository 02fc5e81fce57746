"""Tests for JSON schema inference and table schema evolution."""

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ludolake.functions.numbers import to_plain_decimal
from ludolake.plans.curate import curate_files


def make_bodies_df(spark, records: list, first_id: int = 0):
    bodies = [
        record if isinstance(record, str) else json.dumps(record) for record in records
    ]
    return spark.createDataFrame(
        list(enumerate(bodies, first_id)), "id long, body string"
    )


def test_unknown_field_with_high_cardinality_keys_is_inferred_as_map(spark, tmp_path):
    lines = [
        repr(
            {"appid": n, "extra": {"reviews": {f"user{n}_{k}": k for k in range(500)}}}
        )
        + ","
        for n in range(200)
    ]
    (tmp_path / "landed").write_text("\n".join(lines))

    curated_df = curate_files(
        spark, str(tmp_path / "landed"), str(tmp_path / "curated")
    )

    assert dict(curated_df.dtypes)["extra"] == "struct<reviews:map<string,bigint>>"
    entries_df = curated_df.select(F.explode("extra.reviews"))
    assert tuple(entries_df.agg(F.countDistinct("key"), F.max("value")).first()) == (
        100_000,
        499,
    )


def test_to_plain_decimal_expands_exponents_and_strips_trailing_zeros(spark):
    texts = [
        "8.0",
        "0.0",
        "100",
        "-7.50",
        "1.0E10",
        "1.25E1",
        "-1.5E-3",
        "1E-1",
        "8E+1",
        "4.9E-324",
    ]

    actual = (
        spark.range(1)
        .select(*(to_plain_decimal(F.lit(text)) for text in texts))
        .first()
    )

    assert list(actual) == [format(Decimal(text).normalize(), "f") for text in texts]
