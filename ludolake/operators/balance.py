"""Evening out the work among tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def spread(rows: DataFrame) -> DataFrame:
    """A scan dealt over all cores, if it has fewer tasks than half of them; otherwise as it is.

    Well-compressed text makes few splits however long it takes to parse. A large input has enough
    and is not shuffled.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores) if rows.rdd.getNumPartitions() * 2 < cores else rows


def deduplicate_stream(stream: DataFrame, row_id: str) -> DataFrame:
    """A stream with each id once, however late a repeat comes. Ids are integers and never null.

    A stream's own de-duplication sends every repeat of an id to one task. Dropping those that
    share an Arrow batch first leaves that task a few rows even of an id that fills the stream.
    """

    def thin_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_places = np.unique(batch[row_id].to_numpy(), return_index=True)
            yield batch.take(first_places)

    return stream.mapInArrow(thin_out, stream.schema).dropDuplicates([row_id])
