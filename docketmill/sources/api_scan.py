"""Spark data source for the docket API, with one partition per court and calendar month.

A scan returns one row per HTTP attempt, like the ``docket_pages`` table. Filters on the pull columns and on
``slice_start`` and ``slice_end`` are pushed down, so pruned months are never requested.
"""

from __future__ import annotations

import json
import operator
import uuid
from calendar import monthrange
from collections.abc import Iterable, Iterator, Sequence
from datetime import date, datetime, timedelta, timezone
from typing import ClassVar, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import datasource as source

from docketmill.operators.pagination import FIRST_PAGE
from docketmill.runtime import PYTHON_PUSHDOWN_CONF, register_pickle_by_value
from docketmill.schemas import PULL, to_ddl
from docketmill.sources.api import ATTEMPT_SCHEMA, ApiClient

_FILTER_OPERATORS = {
    source.EqualTo: operator.eq,
    source.In: lambda value, allowed_values: value in allowed_values,
    source.GreaterThan: operator.gt,
    source.GreaterThanOrEqual: operator.ge,
    source.LessThan: operator.lt,
    source.LessThanOrEqual: operator.le,
}

register_pickle_by_value(__name__)


class MonthRange(NamedTuple):
    """A calendar month clipped to a pull's date range. ``end_date`` is exclusive and ``slice_end`` is inclusive."""

    pull_id: int
    court: str
    start_date: date
    end_date: date
    slice_start: date
    slice_end: date


def split_into_months(
    pull_id: int, court: str, start: date, end_exclusive: date
) -> Iterator[MonthRange]:
    slice_start = start
    while slice_start < end_exclusive:
        slice_end = min(
            slice_start.replace(day=monthrange(slice_start.year, slice_start.month)[1]),
            end_exclusive - timedelta(1),
        )
        yield MonthRange(pull_id, court, start, end_exclusive, slice_start, slice_end)
        slice_start = slice_end + timedelta(1)


class _DocketApiReader(source.DataSourceReader):
    """Docket API reader. Spark serializes it to every task, so month ranges are stored only in the partitions."""

    def __init__(self, client: ApiClient, pulls: str, most_tasks: int):
        self._client = client
        self._pulls = pulls
        self._most_tasks = most_tasks
        self._filters: list[source.Filter] = []

    def _is_wanted(self, month: MonthRange) -> bool:
        return all(
            _FILTER_OPERATORS[type(f)](getattr(month, f.attribute[0]), f.value)
            for f in self._filters
        )

    def partitions(self) -> list[source.InputPartition]:
        pull_ranges = (
            (pull_id, court, *map(date.fromisoformat, dates))
            for pull_id, court, *dates in json.loads(self._pulls)
        )
        months = [
            month
            for pull in pull_ranges
            for month in split_into_months(*pull)
            if self._is_wanted(month)
        ]
        num_partitions = max(min(self._most_tasks or len(months), len(months)), 1)
        return [
            source.InputPartition(months[i::num_partitions])
            for i in range(num_partitions)
        ]

    def read(self, partition: source.InputPartition) -> Iterator[tuple]:
        for month in partition.value:
            first_url = FIRST_PAGE % (
                self._client.root.rstrip("/"),
                month.court,
                month.slice_start,
                month.slice_end,
            )
            for url, response in self._client.walk(first_url):
                yield *month, url, datetime.now(
                    timezone.utc
                ), response.status, response.body, response.wait


class _FilterPushdownReader(_DocketApiReader):
    def pushFilters(self, filters: list[source.Filter]) -> list[source.Filter]:
        """Record supported filters for partition pruning. Spark still applies every filter to the rows."""
        self._filters += [
            f
            for f in filters
            if type(f) in _FILTER_OPERATORS and f.attribute[0] in MonthRange._fields
        ]
        return filters


class DocketApiDataSource(source.DataSource):
    """Docket API data source with the options ``pulls`` (JSON) and ``most_tasks``.

    The client is a class attribute rather than an option so that its token never appears in a query plan.
    """

    client: ClassVar[ApiClient]
    prunes: ClassVar[bool]
    columns: ClassVar[str] = to_ddl(
        PULL | {"slice_start": "date", "slice_end": "date"} | ATTEMPT_SCHEMA
    )

    def schema(self) -> str:
        return self.columns

    def reader(self, schema) -> _DocketApiReader:
        pulls = self.options["pulls"]
        most_tasks = int(self.options["most_tasks"])
        return (_FilterPushdownReader if self.prunes else _DocketApiReader)(
            self.client, pulls, most_tasks
        )


def scan_api(
    spark: SparkSession,
    client: ApiClient,
    pulls: Iterable[Sequence],
    most_tasks: int = 0,
) -> DataFrame:
    """Scan every month of ``pulls`` and return one row per HTTP attempt.

    Each pull is ``(pull_id, court, start_date, end_date)``. ``most_tasks`` caps the partition count to limit
    concurrent requests. Every action calls the API again, and Spark caches the partitions from the last pushed filter,
    so create one scan per query and materialize its result. Partition pruning requires
    ``spark.sql.python.filterPushdown.enabled``, which ``build_session`` sets.
    """
    class_attrs = {
        "client": client,
        "prunes": spark.conf.get(PYTHON_PUSHDOWN_CONF).lower() == "true",
    }
    source_cls = type(
        f"docket_api_{uuid.uuid4().hex}", (DocketApiDataSource,), class_attrs
    )
    spark.dataSource.register(source_cls)
    return spark.read.format(source_cls.name()).load(
        pulls=json.dumps(list(pulls), default=str), most_tasks=most_tasks
    )
