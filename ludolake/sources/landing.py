"""Landing files: text files with one record per line, partitioned by run.

This library writes JSON Lines. Legacy feeds wrote Python dict literals, each followed by a comma.
Those can be parsed as JSON, which is fast but silently drops every record containing None, True,
False or a Python-only escape, or as Python literals, which is lossless.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from ludolake.functions.expressions import pushdown_barrier
from ludolake.functions.json_text import (
    parse_record,
    prepend_field,
    starts_with_json_object,
)
from ludolake.functions.literals import (
    python_literal_to_json,
    is_record_start,
    simple_literal_to_json,
    strip_trailing_comma,
)
from ludolake.operators.columns import flatten_struct, deduplicate_names
from ludolake.schemas import struct
from ludolake.sources.runs import get_outcome_dir, overwrite_run_text_partitions
from ludolake.sources.shapes import infer_fields
from ludolake.sources.storage import make_dir, make_scratch_path
from ludolake.sources.tables import read_table

# The field that holds a landed record's source metadata.
ORIGIN = "_origin"

_LANDED_OUTCOME = "landed"
_REJECTED_OUTCOME = "set_aside"


@dataclass(frozen=True)
class LandingReport:
    """Counts of landed and rejected lines for a single write."""

    landed: int
    set_aside: int


@dataclass(frozen=True)
class LandingZone:
    """A fixed location that stores records as JSON Lines, with rejected rows alongside.

    `path` may be on any Hadoop file system. Use `options` to supply its endpoint or credentials if
    the session does not configure them.
    """

    spark: SparkSession
    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def records_path(self) -> str:
        return get_outcome_dir(self.path, _LANDED_OUTCOME)

    @property
    def set_aside_path(self) -> str:
        return get_outcome_dir(self.path, _REJECTED_OUTCOME)

    def write(
        self,
        rows: DataFrame,
        run_dates: Sequence[date],
        origin: Sequence[str],
        evidence: Sequence[str] = (),
    ) -> LandingReport:
        """Write the JSON strings in the `record` column, overwriting the given runs' partitions.

        The `origin` columns are added to each record as one nested field. A row with a null record
        is rejected and stored as a JSON object of its `origin` and `evidence` columns.
        """
        record = F.col("record")
        json_options = {"ignoreNullFields": "false"}
        landed_json = prepend_field(
            record, ORIGIN, F.to_json(F.struct(*origin), json_options)
        )
        rejected_json = F.to_json(F.struct(*origin, *evidence), json_options)
        lines = rows.select(
            F.when(record.isNotNull(), _LANDED_OUTCOME)
            .otherwise(_REJECTED_OUTCOME)
            .alias("outcome"),
            "run_date",
            F.when(record.isNotNull(), landed_json)
            .otherwise(rejected_json)
            .alias("value"),
        )
        outcomes = [_LANDED_OUTCOME, _REJECTED_OUTCOME]
        for outcome in outcomes:
            make_dir(self.spark, get_outcome_dir(self.path, outcome), self.options)
        counts = overwrite_run_text_partitions(
            lines, self.path, run_dates, outcomes, self.options
        )
        return LandingReport(counts[_LANDED_OUTCOME], counts[_REJECTED_OUTCOME])

    def _read(self, path: str, schema: StructType) -> DataFrame:
        lines = read_lines(self.spark, path, self.options)
        parsed_df = lines.select(
            "run_date", parse_record(F.col("value"), schema).alias("record")
        )
        return flatten_struct(parsed_df, ["run_date"], "record")

    def records(
        self,
        fields: Mapping[str, DataType],
        origin: Mapping[str, DataType] | None = None,
    ) -> DataFrame:
        """Read landed records, returning `run_date` and the given origin columns and fields."""
        origin = origin or {}
        schema = struct({ORIGIN: struct(origin), **fields} if origin else fields)
        origin_cols = [F.col(ORIGIN)[name].alias(name) for name in origin]
        return self._read(self.records_path, schema).select(
            "run_date", *origin_cols, *fields
        )

    def set_aside(self, fields: Mapping[str, DataType]) -> DataFrame:
        """Read rejected rows, returning `run_date` and the given fields."""
        return self._read(self.set_aside_path, struct(fields))


def read_lines(
    spark: SparkSession, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Read text lines as `value`, with the `run_date` partition column (null if absent)."""
    lines = spark.read.options(**(options or {})).text(path)
    if "run_date" in lines.columns:
        return lines
    return lines.withColumn("run_date", F.lit(None).cast("date"))


def filter_record_lines(lines: DataFrame) -> DataFrame:
    """Keep only the lines that start like a record."""
    return lines.filter(is_record_start(F.col("value")))


def with_record_json(lines: DataFrame) -> DataFrame:
    """Add a `record` column with the line's JSON object or Python dict as standard JSON, or null.

    A record must span the whole line from its first character, apart from one trailing comma.
    """
    line = F.col("value")
    text = F.col("_text")
    simple_json = F.col("_plain")
    return (
        lines.withColumn(
            "_text", F.when(is_record_start(line), strip_trailing_comma(line))
        )
        .withColumn("_plain", simple_literal_to_json(text))
        .withColumn(
            "record",
            F.coalesce(
                simple_json, python_literal_to_json(F.when(simple_json.isNull(), text))
            ),
        )
        .drop("_text", "_plain")
    )


def parse_literal_lines(lines: DataFrame, schema: StructType | str) -> DataFrame:
    """Parse record lines losslessly into `run_date` and the schema's fields."""
    record = F.col("record")
    parsed_df = (
        with_record_json(filter_record_lines(lines))
        .select("run_date", pushdown_barrier(record).alias("record"))
        .filter(record.isNotNull())
        .withColumn("record", parse_record(record, schema))
    )
    return flatten_struct(parsed_df, ["run_date"], "record")


def read_literal_lines(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read records losslessly from the Python dict literal files under `path`."""
    return parse_literal_lines(read_lines(spark, path), schema)


def infer_json_schema(
    spark: SparkSession, path: str, exclude: Sequence[str] = ()
) -> StructType:
    """Infer the schema of JSON Lines files, sorting fields by name and omitting `exclude`.

    A nested object with dynamic keys is inferred as a map regardless of its name, so its keys do
    not widen the schema.
    """
    fields = infer_fields(
        spark.read.text(path, recursiveFileLookup=True), "value", exclude
    )
    return struct({name: shape.data_type() for name, shape in fields.items()})


def read_json_lines(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read lines that start with a JSON object, returning its fields, then any partition columns.

    Other lines are dropped. This depends only on a line's syntax, never on the schema or on the
    columns a query selects: a value of the wrong type becomes null. If no schema is given, it is
    inferred at the cost of an extra scan.
    """
    schema = infer_json_schema(spark, path) if schema is None else schema
    lines = spark.read.text(path)
    partition_cols = [name for name in lines.columns if name != "value"]
    parsed_df = lines.filter(starts_with_json_object(F.col("value"))).select(
        parse_record(F.col("value"), schema).alias("record"), *partition_cols
    )
    return parsed_df.select("record.*", *partition_cols).toDF(
        *deduplicate_names(schema.names, partition_cols), *partition_cols
    )


def _restore_lines(lines: DataFrame, *partition_cols: str) -> str:
    path = make_scratch_path(lines.sparkSession, "landing")
    lines.select(*partition_cols, "value").write.partitionBy(*partition_cols).text(path)
    return path


def restore_landing(spark: SparkSession, data_dir: str) -> str:
    """Restore archived landing files, partitioned by kind and run, and return their directory."""
    return _restore_lines(
        read_table(spark, data_dir, "landing_lines"), "file_kind", "run_date"
    )


def restore_files(spark: SparkSession, data_dir: str, file_kind: str) -> str:
    """Restore one kind of archived landing files, partitioned by run; return their directory."""
    lines = read_table(spark, data_dir, "landing_lines")
    return _restore_lines(lines.filter(F.col("file_kind") == file_kind), "run_date")
