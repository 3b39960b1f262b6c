"""Expire telemetry and snapshots that are past their retention period.

Expiration records a cutoff in the table, and later reads exclude rows older than it. Expired day
partitions are also deleted if the same store instance wrote them. Files from an earlier run of the
program are never deleted; their fully expired partitions are reported instead.
"""

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_and, bool_or, col, count_if, lit

from rampline.functions.times import DAY, EPOCH, from_micros, to_micros, to_utc_date
from rampline.operators.frames import literal_rows, union_by_name
from rampline.parallel import run_concurrently
from rampline.scratch import hadoop_path, materialize
from rampline.sources.digests import compute_daily_digests
from rampline.sources.storage import DayTable, RunTable, day_of

_log = logging.getLogger(__name__)


class RetentionPolicy(NamedTuple):
    """A table's retention period, measured from each row's ``time`` column.

    Rows that differ only in ``ts`` and the ``packed`` columns are shuffled together during loads.
    """

    lifetime: timedelta
    time: str = "ts"
    packed: Sequence[str] = ()


RETENTION_POLICIES = {
    "load_requests": RetentionPolicy(30 * DAY),
    "agent_points": RetentionPolicy(30 * DAY),
    "metric_samples": RetentionPolicy(15 * DAY, packed=("value",)),
    "log_entries": RetentionPolicy(7 * DAY),
    "trace_spans": RetentionPolicy(7 * DAY, "start_ts"),
}


class ExpiringTable:
    """A table that returns only rows whose ``time`` is at or after its retention cutoff."""

    def __init__(self, table: DayTable | RunTable, time: str):
        self.table, self.time = table, time
        self._own_days: set[date] = set()

    @contextmanager
    def writing(self) -> Iterator[DayTable | RunTable]:
        """Yield the table for writing. Only partitions created in this context are ever deleted."""
        existing_days = set(self.table.days())
        yield self.table
        self._own_days |= set(self.table.days()) - existing_days

    def limit(self) -> datetime | None:
        """Return the latest recorded retention cutoff, if any."""
        fs, pattern = hadoop_path(
            self.table.spark, f"{self.table.path}/_expired_before/*"
        )
        cutoffs_us = [
            int(status.getPath().getName()) for status in fs.globStatus(pattern) or []
        ]
        return from_micros(max(cutoffs_us)) if cutoffs_us else None

    def is_alive(self, time: Column | None = None) -> Column:
        """Return a predicate for unexpired rows. ``time`` defaults to the table's time column."""
        cutoff = self.limit()
        time = col(self.time) if time is None else time
        return lit(True) if cutoff is None else time >= cutoff

    def read(self) -> DataFrame:
        """Read the unexpired rows, including the ``day`` column."""
        return self.table.read_with_day().where(self.is_alive())

    def dead_days(self) -> list[date]:
        """Return the fully expired day partitions, which can be deleted without affecting reads."""
        retained_days = {
            row.day for row in self.read().select("day").distinct().collect()
        }
        return [day for day in self.table.days() if day not in retained_days]

    def dead_bytes(self) -> dict[date, int]:
        """Return the size in bytes of each fully expired day partition."""
        partitions = {day: self._folder(day) for day in self.dead_days()}
        return {
            day: fs.getContentSummary(path).getLength()
            for day, (fs, path) in partitions.items()
        }

    def digests(self, days: Sequence[date]) -> dict[date, str]:
        """Return a digest of each day's unexpired rows, scanning a day only on a cache miss."""
        markers_by_day = {}
        for day in set(days).intersection(self.table.days()):
            fs, pattern = self._folder(day, f"{self._digest_mark(day)}/*")
            markers_by_day[day] = [
                status.getPath().getName() for status in fs.globStatus(pattern) or []
            ]
        cached_digests = {
            day: markers[0] for day, markers in markers_by_day.items() if markers
        }
        if uncached_days := list(markers_by_day.keys() - cached_digests.keys()):
            df = self.read().where(col("day").isin(uncached_days))
            computed_digests = compute_daily_digests(df.drop("day"), self.time)
            self.note_digests(computed_digests)
            return cached_digests | computed_digests
        return cached_digests

    def note_digests(self, digests: Mapping[date, str]) -> None:
        """Cache each digest inside its day partition, so rewriting the partition invalidates it."""
        for day, digest in digests.items():
            fs, marker_path = self._folder(day, f"{self._digest_mark(day)}/{digest}")
            fs.mkdirs(marker_path)

    def expire(self, cutoff: datetime) -> None:
        """Expire rows older than ``cutoff``. Partitions without such rows are left unchanged."""
        spark, path = self.table.spark, self.table.path
        fs, marker_path = hadoop_path(
            spark, f"{path}/_expired_before/{to_micros(cutoff - EPOCH)}"
        )
        fs.mkdirs(marker_path)
        affected_days = (
            self.table.read_with_day()
            .where(col("day").isin(self._own_days))
            .groupBy("day")
            .agg(
                bool_or(self.is_alive()).alias("some"),
                bool_and(self.is_alive()).alias("all"),
            )
            .where("NOT all")
            .collect()
        )
        if partially_expired_days := [row.day for row in affected_days if row.some]:
            self.table.keep_only(self.is_alive(), partially_expired_days)
        for day in (row.day for row in affected_days if not row.some):
            fs.delete(self._folder(day)[1], True)
            self._own_days.remove(day)
        if set(self.table.days()) - self._own_days and (
            expired_sizes := self.dead_bytes()
        ):
            _log.warning(
                "%s: %d dead days take %d bytes",
                path,
                len(expired_sizes),
                sum(expired_sizes.values()),
            )

    def _folder(self, day: date, subpath: str = ""):
        return hadoop_path(self.table.spark, f"{self.table.path}/day={day}/{subpath}")

    def _digest_mark(self, day: date) -> str:
        """Return the digest marker name. The cutoff day's rows, and so its name, vary by cutoff."""
        cutoff = self.limit()
        return (
            f"_digest_{to_micros(cutoff - EPOCH)}"
            if cutoff and day_of(cutoff) == day
            else "_digest"
        )


class TelemetryStore:
    """Day-partitioned telemetry in ``<parent>/telemetry_store``, with per-table retention."""

    def __init__(
        self,
        spark: SparkSession,
        parent: str,
        policies: Mapping[str, RetentionPolicy] = RETENTION_POLICIES,
    ):
        self.spark = spark
        self.policies = dict(policies)
        self.path = f"{parent}/telemetry_store"
        self.tables = {
            name: ExpiringTable(
                DayTable(spark, f"{self.path}/{name}", policy.time), policy.time
            )
            for name, policy in policies.items()
        }

    def load(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite the day partitions present in ``tables``, leaving other partitions unchanged.

        A partition is skipped if the digest of its unexpired rows matches the stored digest.
        """
        run_concurrently(
            self.spark, *[partial(self._load, *table) for table in tables.items()]
        )

    def read(self, name: str) -> DataFrame:
        """Read the unexpired rows of one table."""
        return self.tables[name].read().drop("day")

    def expire(self, now: datetime) -> DataFrame:
        """Expire rows past their retention period and return daily kept and removed row counts."""
        cutoffs = {
            name: now - policy.lifetime for name, policy in self.policies.items()
        }
        report_df = materialize(
            union_by_name(*[self._census(*item) for item in cutoffs.items()])
        )
        run_concurrently(
            self.spark,
            *[
                partial(self.tables[name].expire, cutoff)
                for name, cutoff in cutoffs.items()
            ],
        )
        return report_df

    def dead_space(self) -> DataFrame:
        """Return the ``path`` and size in ``bytes`` of each fully expired partition."""
        expired_partitions = [
            {
                "table_name": name,
                "path": f"{expiring_table.table.path}/day={day}",
                "bytes": size,
            }
            for name, expiring_table in self.tables.items()
            if not expiring_table.table.is_new()
            for day, size in expiring_table.dead_bytes().items()
        ]
        rows_expr = literal_rows(
            expired_partitions, "table_name string, path string, bytes bigint"
        )
        return self.spark.range(1, numPartitions=1).select(rows_expr)

    def _load(self, name: str, df: DataFrame) -> None:
        target = self.tables[name]
        df = df.where(target.is_alive())
        changed_digests = {}
        if not target.table.is_new():
            new_digests = compute_daily_digests(df, target.time)
            stored_digests = target.digests(list(new_digests))
            changed_digests = {
                day: digest
                for day, digest in new_digests.items()
                if digest != stored_digests.get(day)
            }
            if not changed_digests:
                return
            df = df.where(to_utc_date(target.time).isin(list(changed_digests)))
        with target.writing() as table:
            table.replace_days(df, n_rows=df.count(), packed=self.policies[name].packed)
        target.note_digests(changed_digests)

    def _census(self, name: str, cutoff: datetime) -> DataFrame:
        is_retained = col(self.policies[name].time) >= cutoff
        return (
            self.tables[name]
            .read()
            .groupBy(lit(name).alias("table_name"), "day")
            .agg(
                count_if(is_retained).alias("kept_rows"),
                count_if(~is_retained).alias("removed_rows"),
            )
        )
