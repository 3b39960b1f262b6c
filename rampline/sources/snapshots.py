"""Snapshot store that provides panel points to every job that evaluates runs.

A job captures the panels it needs from raw telemetry and passes them to the store. The store
returns the captured points where the coverage ledger marks the telemetry complete, and the stored
points otherwise. A rerun therefore cannot erase a baseline, and snapshots are shared across jobs.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from rampline.functions.times import DAY, shift_time
from rampline.keys import PANEL_SERIES_KEYS
from rampline.operators.frames import union_by_name
from rampline.operators.runs import get_run_points
from rampline.parallel import run_concurrently, materialize_all
from rampline.scratch import materialize
from rampline.sources.coverage import LEDGER_KEY, CoverageLedger, compute_coverage_stats
from rampline.sources.retention import ExpiringTable
from rampline.sources.storage import RunTable

SNAPSHOT_RETENTION = 90 * DAY

# For a series named after a pod, ``lasting_series`` is a name that is stable across redeploys.
# ``before_start`` flags points that belong to the run only because its ramp-up is negative.
SNAPSHOT_SCHEMA = """
    run_id string, dashboard string, instance string, panel_id bigint, series string,
    ts timestamp, value double, in_ramp_up boolean, expires_ts timestamp,
    raw_table string, unit string, lasting_series string, before_start boolean"""

# Run columns added by ``add_snapshot_metadata`` and propagated to captured points to avoid a join.
METADATA_COLUMNS = ("day", "expires_ts", "run_start_ts")

_PANEL_KEY = [*LEDGER_KEY, "dashboard", "panel_id"]


def add_snapshot_metadata(runs: DataFrame) -> DataFrame:
    """Add ``METADATA_COLUMNS`` to ``runs``."""
    expires_ts = shift_time("end_ts", SNAPSHOT_RETENTION)
    return runs.withColumns(
        dict(zip(METADATA_COLUMNS, [RunTable.run_day(), expires_ts, col("start_ts")]))
    )


@dataclass(frozen=True)
class Capture:
    """Per-run points computed from the current contents of ``raw_tables``.

    ``points`` includes ``raw_table`` and ``METADATA_COLUMNS``. ``covers`` is a predicate that
    matches the points of the panels that were computed.
    """

    points: DataFrame
    raw_tables: dict[str, DataFrame]
    covers: Column

    @classmethod
    def of_panel_points(
        cls,
        panel_points: DataFrame,
        runs: DataFrame,
        panel_filter: Column | None = None,
    ) -> "Capture":
        """Capture the dashboard server's panel points, optionally filtered by ``panel_filter``."""
        panel_filter = lit(True) if panel_filter is None else panel_filter
        points = get_run_points(
            panel_points.where(panel_filter),
            add_snapshot_metadata(runs),
            METADATA_COLUMNS,
        )
        return cls(
            points.withColumn("raw_table", lit("panel_points")),
            {"panel_points": panel_points},
            (col("raw_table") == "panel_points") & panel_filter,
        )

    def __add__(self, other: "Capture") -> "Capture":
        points = union_by_name(self.points, other.points)
        raw_tables = self.raw_tables | other.raw_tables
        return Capture(points, raw_tables, self.covers | other.covers)


class SnapshotStore:
    """Per-run snapshots of panel points in ``<parent>/snapshots``. Each expires as a whole."""

    def __init__(self, spark: SparkSession, parent: str):
        self.table = RunTable(
            spark, f"{parent}/snapshots", SNAPSHOT_SCHEMA, packed=["value"]
        )
        self.expiry = ExpiringTable(self.table, "expires_ts")
        self.ledger = CoverageLedger(spark, parent)

    def read(self) -> DataFrame:
        """Read the points of all unexpired snapshots."""
        return self.expiry.read().drop("day")

    def read_panel_points(self, runs: DataFrame | None = None) -> DataFrame:
        """Read the dashboard server's unexpired panel points, optionally limited to ``runs``."""
        points = self.table.read() if runs is None else self.table.read_runs(runs)
        return points.where(
            self.expiry.is_alive() & (col("raw_table") == "panel_points")
        ).select(
            "run_id", *PANEL_SERIES_KEYS, "ts", "value", "in_ramp_up", "expires_ts"
        )

    def keep(
        self,
        capture: Capture,
        runs: DataFrame,
        retaken: DataFrame | None = None,
        trust_input: bool = False,
    ) -> DataFrame:
        """Snapshot the captured panels of ``runs`` and return the points to use for evaluation.

        The captured panels are overwritten for runs in ``retaken``. For other runs, only missing
        panels are added. Expired telemetry is skipped unless ``trust_input`` is set, in which case
        the remaining data is accepted. Expired snapshots are not recreated.
        """
        spark, captured_points = runs.sparkSession, self._as_stored(capture.points)

        def check_coverage() -> DataFrame:
            return self.ledger.review(
                compute_coverage_stats(runs, capture.raw_tables), trust_input
            )

        if (
            self.table.is_new()
            and self.ledger.table.is_new()
            and self.expiry.limit() is None
        ):
            run_concurrently(
                spark,
                lambda: self._write(captured_points, runs),
                lambda: self.ledger.record(check_coverage(), runs, lit(True)),
            )
            return self.read()

        retaken = runs.where("false") if retaken is None else retaken
        refresh_requests = retaken.selectExpr("run_id", "true AS asked")
        captured_points, coverage = materialize_all(
            captured_points, check_coverage().join(refresh_requests, "run_id", "left")
        )
        should_refresh = expr("asked IS TRUE AND status = 'complete'")
        valid_points = captured_points.join(
            coverage.where("status = 'expired'"), LEDGER_KEY, "left_anti"
        )
        valid_points = valid_points.where(self.expiry.is_alive())
        self._update(valid_points, capture.covers, runs, coverage.where(should_refresh))
        self.ledger.record(coverage, runs, should_refresh)

        complete_entries = coverage.where("status = 'complete'")
        stored_points = self.table.find_runs(runs).where(
            self.expiry.is_alive() & capture.covers
        )
        current_points = captured_points.drop("day").join(
            complete_entries, LEDGER_KEY, "left_semi"
        )
        return current_points.unionByName(
            stored_points.join(complete_entries, LEDGER_KEY, "left_anti")
        ).select(stored_points.columns)

    def expire(self, now: datetime) -> DataFrame:
        """Expire snapshots with ``expires_ts`` before ``now`` and return a per-snapshot report."""
        counts_before = materialize(self.read().groupBy("run_id", "expires_ts").count())
        self.expiry.expire(now)
        counts_after = (
            self.read().groupBy("run_id").agg(count("*").alias("kept_points"))
        )
        return counts_before.join(counts_after, "run_id", "left").selectExpr(
            "run_id",
            "expires_ts",
            "if(kept_points IS NULL, 'removed', 'kept') AS status",
            "coalesce(kept_points, 0) AS kept_points",
            "count - coalesce(kept_points, 0) AS removed_points",
        )

    def _as_stored(self, points: DataFrame) -> DataFrame:
        missing_columns = {
            name for name in ("unit", "lasting_series") if name not in points.columns
        }
        columns = dict.fromkeys(missing_columns, lit(None).cast("string"))
        columns["before_start"] = expr("ts < run_start_ts")
        return self.table.conform(points.withColumns(columns))

    def _update(
        self,
        new_points: DataFrame,
        panel_filter: Column,
        runs: DataFrame,
        replaced_entries: DataFrame,
    ) -> None:
        """Delete points of ``replaced_entries`` that match ``panel_filter``; add missing panels."""
        replaced_keys = replaced_entries.selectExpr(*LEDGER_KEY, "true AS is_replaced")
        should_delete = col("is_replaced") & panel_filter & self.expiry.is_alive()
        retained_points = self.table.find_runs(runs).join(
            replaced_keys, LEDGER_KEY, "left"
        )
        retained_points = retained_points.where(~should_delete.eqNullSafe(True)).drop(
            "is_replaced"
        )
        added_points = new_points.drop("day").join(
            retained_points.select(*_PANEL_KEY).distinct(), _PANEL_KEY, "left_anti"
        )
        changed_runs = (
            added_points.select("run_id")
            .union(replaced_keys.select("run_id"))
            .distinct()
        )
        changed_runs = materialize(runs.join(changed_runs, "run_id", "left_semi"))
        if not changed_runs.isEmpty():
            self._write(retained_points.unionByName(added_points), changed_runs)

    def _write(self, points: DataFrame, runs: DataFrame) -> None:
        with self.expiry.writing() as table:
            table.replace_runs(points, runs)
