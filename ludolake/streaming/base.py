"""Base classes for streaming jobs: checkpointing, micro-batch writes and replay.

No job sets a watermark, because records can arrive days late and must not be dropped. Unbounded
state, such as deduplication keys, is therefore never evicted: on a cluster, run the jobs with the
RocksDB state store, as the CLI does.
"""

from abc import ABC, abstractmethod
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ludolake.operators.columns import create_empty_df
from ludolake.schemas import TABLE_SCHEMAS
from ludolake.sources.arrivals import split_into_batches
from ludolake.sources.batches import MergeTable
from ludolake.sources.storage import make_dir, make_scratch_path
from ludolake.sources.tables import read_table


class StreamJob(ABC):
    """A streaming job over the `source` table, with its checkpoint and output under `path`.

    Spark retries an interrupted micro-batch with the same batch ID and rows. `store` keys its
    writes by that ID, making them idempotent and giving exactly-once semantics.
    """

    source: str
    columns: tuple[str, ...]
    arrival = "arrived_at"
    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @abstractmethod
    def prepare(self, df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the output tables with one transformed micro-batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current output."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume, triggering every `interval` (e.g. '1 minute'), or else availableNow."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream_df.select(*self.columns))
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", join(self.path, "checkpoint"))
            .foreachBatch(self.store)
            .trigger(**trigger)
            .start()
        )

    def follow(
        self, input_dir: str, interval: str | None = None, **options: str
    ) -> StreamingQuery:
        """Start or resume the query on Parquet files arriving in `input_dir`."""
        make_dir(self.spark, input_dir)
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[self.source]).options(
            **options
        )
        return self.start(reader.parquet(input_dir), interval)

    def replay(self, data_dir: str, num_batches: int = 2) -> DataFrame:
        """Replay the source table through the job in arrival order, and return the output.

        The query stops after each batch and resumes from its checkpoint for the next.
        """
        input_dir = make_scratch_path(self.spark, "inbox")
        source_df = read_table(self.spark, data_dir, self.source)
        for batch_df in split_into_batches(source_df, F.col(self.arrival), num_batches):
            batch_df.select(*self.columns).write.mode("append").parquet(input_dir)
            self.follow(input_dir).awaitTermination()
        return self.read()


class AggregateJob(StreamJob):
    """A job whose `prepare` ends in an aggregation by `keys`. Each batch upserts updated rows."""

    keys: tuple[str, ...]
    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = self.prepare(
            create_empty_df(spark, TABLE_SCHEMAS[self.source]).select(*self.columns)
        ).schema
        self._table = MergeTable(spark, join(path, "table"), schema, self.keys)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._table.has_batch(batch_id):
            # Consume the retried batch: Spark commits its state only once all rows are read.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            self._table.merge(batch_id, batch_df)

    def read(self) -> DataFrame:
        return self._table.read()
