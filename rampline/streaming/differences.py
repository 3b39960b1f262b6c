"""Update a ledger of open and resolved differences as runs finish."""

from functools import cached_property

from pyspark.sql import DataFrame

from rampline.keys import PANEL_SERIES_KEYS
from rampline.operators import regressions, statistics
from rampline.operators.ledger import (
    MEASURE_COLUMNS,
    LedgerUpdate,
    get_affected_histories,
    update_ledger,
)
from rampline.operators.runs import control_groups
from rampline.parallel import run_concurrently, materialize_all
from rampline.plans.checks import read_rules
from rampline.plans.regressions import LEDGER_TABLE, RETEST_TABLE, STAGE_TABLES
from rampline.plans.selection import Selection
from rampline.scratch import materialize
from rampline.sources.snapshots import SnapshotStore
from rampline.sources.storage import RunTable
from rampline.streaming.runs import FinishedRunsJob


class DifferenceLedger(FinishedRunsJob):
    """Maintains ``differences`` with their fixed baselines, ``retests`` and run ``statistics``.

    A run's raw points are read once, on arrival. Control groups are pooled from snapshots, and a
    retest needs only the new run's points, so a difference can stay open indefinitely. When a run
    arrives out of order, comparisons are recomputed for the later runs in its history.
    """

    name = "difference_ledger"

    @cached_property
    def differences(self) -> RunTable:
        """Table with one entry per streak, stored under the run in which it opened."""
        return RunTable(self.spark, f"{self.folder}/differences", LEDGER_TABLE)

    @cached_property
    def retests(self) -> RunTable:
        """Table with one row per ledger entry and later run, up to the run that resolved it."""
        return RunTable(self.spark, f"{self.folder}/retests", RETEST_TABLE)

    @cached_property
    def statistics(self) -> RunTable:
        """Table of summary statistics per run and series."""
        return RunTable(
            self.spark, f"{self.folder}/statistics", STAGE_TABLES["metric_statistics"]
        )

    def take_in(
        self, new_runs: DataFrame, runs: DataFrame, replaced_runs: DataFrame
    ) -> None:
        _, rules, affected_histories = run_concurrently(
            self.spark,
            lambda: self._describe(new_runs),
            lambda: read_rules(self.spark, self.data_dir),
            lambda: materialize(
                get_affected_histories(runs, new_runs.unionByName(replaced_runs))
            ),
        )

        def filter_runs(condition: str) -> DataFrame:
            return runs.join(affected_histories.where(condition), "run_id", "left_semi")

        runs_to_recompute = filter_runs("run_no >= from_no")
        test_stats, control_stats, last_retests = run_concurrently(
            self.spark,
            lambda: self.statistics.read_runs(runs_to_recompute),
            lambda: self._describe_controls(filter_runs("true"), runs_to_recompute),
            lambda: self.retests.read_runs(filter_runs("run_no = from_no - 1")),
        )
        comparisons = regressions.comparison_input(
            test_stats, control_stats, runs, rules
        )
        labelled = materialize(regressions.label_differences(comparisons))
        update = update_ledger(
            self.differences.read(), last_retests, labelled, affected_histories
        )
        self._store(LedgerUpdate(*materialize_all(*update)), runs, runs_to_recompute)

    def result(self) -> DataFrame:
        columns = [
            *PANEL_SERIES_KEYS,
            "label",
            "runs",
            *MEASURE_COLUMNS,
            "status",
            "resolved_run_id",
        ]
        return self.differences.read().selectExpr("run_id AS first_run_id", *columns)

    def _describe(self, new_runs: DataFrame) -> None:
        selection = Selection(new_runs, new_runs, is_partial=True)
        points = selection.points(
            selection.capture_panel_points(self.data_dir), self.out_dir
        )
        run_stats = statistics.describe(statistics.stored_steady_values(points))
        self.statistics.replace_runs(run_stats, new_runs)

    def _describe_controls(
        self, histories: DataFrame, runs_to_recompute: DataFrame
    ) -> DataFrame:
        groups = materialize(
            control_groups(histories).join(runs_to_recompute, "run_id", "left_semi")
        )
        control_run_ids = groups.selectExpr("control_run_id AS run_id")
        control_runs = histories.join(control_run_ids, "run_id", "left_semi")
        points = SnapshotStore(self.spark, self.out_dir).read_panel_points(control_runs)
        values = statistics.stored_steady_values(points)
        return materialize(statistics.describe_controls(values, groups))

    def _store(
        self, update: LedgerUpdate, runs: DataFrame, recomputed_runs: DataFrame
    ) -> None:
        unchanged_entries = self.differences.read().join(
            recomputed_runs, "run_id", "left_anti"
        )
        unchanged_entries = unchanged_entries.join(
            update.entries, ["run_id", *PANEL_SERIES_KEYS], "left_anti"
        )
        entries = update.entries.select(unchanged_entries.columns).union(
            unchanged_entries
        )
        affected_run_ids = recomputed_runs.select("run_id").union(
            update.entries.select("run_id")
        )
        run_concurrently(
            self.spark,
            lambda: self.differences.replace_runs(
                entries, runs.join(affected_run_ids, "run_id", "left_semi")
            ),
            lambda: self.retests.replace_runs(update.retests, recomputed_runs),
        )
