"""A skew-tolerant lag for comparing each event with the previous one for its key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludolake.functions.times import utc_hour


def with_previous_value(
    events: DataFrame,
    key: str,
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col` with the value of the key's previous event, or null for its first event.

    `order_by` must start with a timestamp and have no ties. Events are first windowed by second, so
    a hot key is spread across many tasks even during a burst. Only the first and last events of
    each second move on to the hourly window, and only those of each hour to the key-wide window. At
    each level, a bucket's first event takes its value from the preceding bucket.
    """
    event_time = F.col(order_by[0])
    is_first = F.col("_opens")
    is_last = F.col("_closes")
    events = events.withColumns(
        {
            output_col: F.when(F.lit(False), F.col(value_col)),
            "_opens": F.lit(True),
            "_closes": F.lit(True),
            "_settled": F.lit(None).cast("long"),
        }
    )
    for time_bucket in (
        F.unix_seconds(event_time),
        F.unix_seconds(utc_hour(event_time)),
        F.lit(0),
    ):
        # Resolved events stay partitioned by the bucket they were resolved in, to avoid skew.
        window = Window.partitionBy(key, time_bucket, "_settled").orderBy(*order_by)
        events = events.withColumns(
            {
                output_col: F.when(is_first, F.lag(value_col).over(window)).otherwise(
                    F.col(output_col)
                ),
                "_opens": is_first & F.lag(F.lit(False), default=True).over(window),
                "_closes": is_last & F.lead(F.lit(False), default=True).over(window),
            }
        ).withColumn(
            "_settled",
            F.coalesce("_settled", F.when(~is_first & ~is_last, time_bucket)),
        )
    return events.drop("_opens", "_closes", "_settled")
