"""Streaming curation of raw lines from the landing zone."""

from collections.abc import Mapping
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake import presets
from ludolake.functions.json_text import parse_record
from ludolake.operators.balance import spread
from ludolake.operators.columns import flatten_struct
from ludolake.plans.curate import curate
from ludolake.schemas import (
    API_FIELDS,
    CURATED_FIELDS,
    DATE,
    LONG,
    OPTIONAL_FIELDS,
    TEXT,
    struct,
)
from ludolake.sources.batches import BatchLog
from ludolake.sources.landing import with_record_json
from ludolake.sources.storage import make_scratch_path
from ludolake.sources.tables import read_language_codes
from ludolake.streaming.base import StreamJob

_LINE_FIELDS = {"line_id": LONG, "run_date": DATE}


class LandingCurator(StreamJob):
    """Parses detail lines, appending valid records to `curated` and other lines to `rejected`."""

    source = "landing_lines"
    columns = ("line_id", "run_date", "file_kind", "value")
    arrival = "line_id"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        codes: Mapping[str, str] = presets.LANGUAGE_CODES,
    ):
        super().__init__(spark, path)
        self.codes = codes
        curated_schema = struct(_LINE_FIELDS | OPTIONAL_FIELDS | CURATED_FIELDS)
        rejected_schema = struct(_LINE_FIELDS | {"value": TEXT})
        self.curated = BatchLog(
            spark, join(path, "curated"), curated_schema, compact_after=None
        )
        self.rejected = BatchLog(
            spark, join(path, "rejected"), rejected_schema, compact_after=None
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        return df.filter(F.col("file_kind") == "details")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        record = F.col("record")
        rejected_text = F.when(record.isNull(), F.col("value")).alias("value")
        lines_df = (
            with_record_json(spread(batch_df))
            .select(*_LINE_FIELDS, record, rejected_text)
            .persist()
        )
        try:
            parsed_record = parse_record(record, struct(API_FIELDS | OPTIONAL_FIELDS))
            parsed_df = lines_df.filter(record.isNotNull()).withColumn(
                "record", parsed_record
            )
            records_df = flatten_struct(parsed_df, list(_LINE_FIELDS), "record")
            self.curated.append(batch_id, curate(records_df, self.codes))
            self.rejected.append(batch_id, lines_df.filter(record.isNull()))
        finally:
            lines_df.unpersist()

    def read(self) -> DataFrame:
        return self.curated.read()


def stream_curate_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay archived detail lines through `LandingCurator` and return one row per valid line."""
    job = LandingCurator(
        spark, make_scratch_path(spark, "curator"), read_language_codes(spark, data_dir)
    )
    output_columns = ["appid", "title", "owners", "discount", "languagesAbbs"]
    return job.replay(data_dir).select(*_LINE_FIELDS, *output_columns)
