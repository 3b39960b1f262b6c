"""Filter input data by dimension and time range, like a dashboard's variables and time picker."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from functools import reduce, wraps
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from rampline.operators.ranges import LOOKBACK

_SCOPE = {"systems": "system_under_test", "environments": "test_environment"}
_SERVICE = {**_SCOPE, "services": "service"}
_LABELS = {
    "pods": "labels['pod']",
    "levels": "upper(labels['level'])",
    "requests": "labels['request_name']",
}

# For each table, the SQL expression that each slice filter is applied to.
_FILTER_COLUMNS_BY_TABLE = {
    "test_runs": {**_SCOPE, "runs": "run_id"},
    "load_requests": {**_SCOPE, "requests": "coalesce(name, label, '')"},
    "metric_samples": {**_SERVICE, **_LABELS},
    "packed_series": {name: f"nullif({sql}, '')" for name, sql in _SERVICE.items()}
    | _LABELS,
    "agent_points": {**_SCOPE, "services": "tags['service']"},
    "panel_points": _SCOPE,
    "trace_spans": {
        "services": "coalesce(service, '')",
        "runs": "coalesce(attributes['test-run-id'], '')",
        "requests": "coalesce(attributes['request-name'], '')",
    },
    "log_entries": {**_SERVICE, "levels": "coalesce(upper(labels['level']), '')"},
    "profile_samples": _SERVICE,
    "db_statements": _SCOPE,
}


@dataclass(frozen=True)
class Slice:
    """An input directory with filters, accepted by panels and searches in place of a path.

    An empty filter matches all rows. Filters are ignored for telemetry that lacks the dimension:
    cluster metrics have no service, and span metrics have no scope. ``pods`` are pod name
    prefixes, and ``levels`` must be uppercase.
    """

    data_dir: str
    systems: Sequence[str] = ()
    environments: Sequence[str] = ()
    services: Sequence[str] = ()
    since: datetime | None = None
    until: datetime | None = None
    runs: Sequence[str] = ()
    requests: Sequence[str] = ()
    levels: Sequence[str] = ()
    pods: Sequence[str] = ()

    @classmethod
    def of(cls, source: "str | Slice") -> "Slice":
        """Return a slice unchanged, or wrap a directory path in an unfiltered slice."""
        return source if isinstance(source, Slice) else cls(source)

    def admits(self, **values: str) -> Column:
        """Build a predicate applying each named filter to its SQL expression. Nulls always pass."""
        conditions = [lit(True)]
        for name, sql in values.items():
            if allowed := list(getattr(self, name)):
                value = expr(sql)
                matches = (
                    map(value.startswith, allowed)
                    if name == "pods"
                    else [value.isin(allowed)]
                )
                conditions.append(reduce(or_, matches) | value.isNull())
        return reduce(and_, conditions)

    def admits_row_of(self, table_name: str) -> Column:
        """Build the dimension filter predicate for an input table, ignoring the time range."""
        return self.admits(**_FILTER_COLUMNS_BY_TABLE.get(table_name, {}))

    def covers(self, time_col: str) -> Column:
        """Build a predicate checking that ``time_col`` is within ``[since, until)``."""
        since_filter = lit(True) if self.since is None else col(time_col) >= self.since
        return (
            since_filter
            if self.until is None
            else since_filter & (col(time_col) < self.until)
        )

    def widened(self, before: timedelta, after: timedelta = timedelta(0)) -> "Slice":
        """Return a copy with the time range extended by ``before`` and ``after``."""
        since = self.since and self.since - before
        until = self.until and self.until + after
        return replace(self, since=since, until=until)

    def period_only(self) -> "Slice":
        """Return a copy with the same time range and no dimension filters."""
        return Slice(self.data_dir, since=self.since, until=self.until)


def looks_back(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a per-``tick_ts`` job so its results on a slice match those from the full input.

    The first ticks in a time range depend on earlier rows, so the input is extended by ``LOOKBACK``
    and the output is filtered back to the requested range.
    """

    @wraps(job)
    def wrapper(spark: SparkSession, data_dir: str | Slice) -> DataFrame:
        data_slice = Slice.of(data_dir)
        return job(spark, data_slice.widened(LOOKBACK)).where(
            data_slice.covers("tick_ts")
        )

    return wrapper
