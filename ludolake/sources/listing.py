"""A Spark data source for querying the API's listing pages without running the daily job.

Every Spark action resends its requests. Use `LiveApi` for fetches that must not be repeated.
"""

import json
import operator
import sys
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, datasource
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, Filter, InputPartition

from ludolake import presets
from ludolake.sources.http import Clock, FetchPolicy, Sender, Transport, http_get
from ludolake.sources.storage import make_unique_name

# Pickle this module's classes by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FILTER_PUSHDOWN = "spark.sql.python.filterPushdown.enabled"

_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.EqualNullSafe: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
}


def _to_page_predicate(condition: Filter) -> Callable[[int], bool] | None:
    """Convert a supported filter on `page` to a page number predicate; otherwise return None."""
    if isinstance(condition, datasource.Not):
        child_predicate = _to_page_predicate(condition.child)
        return child_predicate and (lambda page: not child_predicate(page))
    if condition.attribute != ("page",):
        return None
    if isinstance(condition, datasource.In):
        return set(condition.value).__contains__
    compare = _COMPARISONS.get(type(condition))
    return compare and (lambda page: compare(page, condition.value))


@dataclass
class _PageReader(DataSourceReader):
    prefix: str
    pages: Sequence[int]
    policy: FetchPolicy
    transport: Transport
    clock: Clock
    keep_unanswered: bool

    def partitions(self) -> list[InputPartition]:
        num_partitions = max(1, min(self.policy.parallelism, len(self.pages)))
        return [
            InputPartition(self.pages[i::num_partitions]) for i in range(num_partitions)
        ]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        sender = Sender(self.policy, self.clock)
        for page in partition.value:
            *_, last_attempt = sender.attempts(f"{self.prefix}{page}", self.transport)
            if last_attempt["answer"] is not None:
                for key, record in last_attempt["answer"].items():
                    if isinstance(record, dict):
                        yield page, key, json.dumps(record)
            elif self.keep_unanswered:
                yield page, None, None
            else:
                raise ConnectionError(
                    f"page {page} got no answer: {last_attempt['error'] or last_attempt['status']}"
                )


class _FilteringPageReader(_PageReader):
    def pushFilters(self, filters: list[Filter]) -> list[Filter]:
        for predicate in filter(None, map(_to_page_predicate, filters)):
            self.pages = list(filter(predicate, self.pages))
        # Return all filters so Spark reapplies them with the correct null semantics.
        return filters


def read_listing(
    spark: SparkSession,
    url: str = presets.API_URL,
    pages: Sequence[int] = presets.LISTING_PAGES,
    policy: FetchPolicy = FetchPolicy(),
    transport: Transport = http_get,
    clock: Clock = time,
    keep_unanswered: bool = False,
) -> DataFrame:
    """Return one row per listed record: its `page`, its `key` on that page, and the `record` JSON.

    With FILTER_PUSHDOWN enabled, as it is by `build_session`, pages excluded by a filter on `page`
    are not requested. A page with no usable response fails the query, or yields one row with a null
    record if `keep_unanswered` is set. Spark caches one set of pushed filters per loaded source, so
    a query that scans the listing twice must call this function twice.
    """
    pushdown_enabled = spark.conf.get(FILTER_PUSHDOWN).lower() == "true"
    reader = (_FilteringPageReader if pushdown_enabled else _PageReader)(
        url + presets.LISTING_QUERY, pages, policy, transport, clock, keep_unanswered
    )
    source_name = make_unique_name("catalog_listing")

    class ListingSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return source_name

        def schema(self) -> str:
            return "page bigint, key string, record string"

        def reader(self, schema) -> DataSourceReader:
            return reader

    spark.dataSource.register(ListingSource)
    # Always apply a filter so no query inherits the pages selected by an earlier query's pushdown.
    return spark.read.format(source_name).load().filter(F.col("page").isNotNull())
