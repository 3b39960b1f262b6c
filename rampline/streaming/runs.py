"""Evaluate checks for each run as it finishes."""

from abc import abstractmethod
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame

from rampline.keys import HISTORY_KEYS
from rampline.operators.runs import filter_finished_runs, get_reference_pairs
from rampline.plans.checks import (
    VERDICT_SCHEMA,
    load_checked_points,
    evaluate_runs,
    read_rules,
)
from rampline.plans.selection import Selection
from rampline.scratch import materialize
from rampline.sources.schemas import TEST_RUNS
from rampline.sources.storage import RunTable
from rampline.streaming.job import StreamJob


class FinishedRunsJob(StreamJob):
    """Processes runs as they finish, in any order, and upserts them into the ``runs`` table."""

    source = "test_runs"

    @abstractmethod
    def take_in(
        self, incoming_runs: DataFrame, all_runs: DataFrame, replaced_runs: DataFrame
    ) -> None:
        """Process ``incoming_runs``.

        ``all_runs`` contains every run so far. ``replaced_runs`` contains the previous records of
        any incoming runs that were already ingested.
        """

    @cached_property
    def seen(self) -> RunTable:
        """The runs from all completed batches."""
        return RunTable(self.spark, f"{self.folder}/runs", TEST_RUNS)

    def transform(self, df: DataFrame) -> DataFrame:
        return filter_finished_runs(df)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        existing_runs = self.seen.read()
        all_runs = existing_runs.join(batch_df, "run_id", "left_anti").unionByName(
            batch_df
        )
        self.take_in(
            batch_df,
            materialize(all_runs),
            existing_runs.join(batch_df, "run_id", "left_semi"),
        )
        self.seen.replace_runs(batch_df, batch_df)


class RunChecks(FinishedRunsJob):
    """Evaluates the provisioned checks on incoming runs and keeps ``verdicts`` up to date.

    A long run can finish after a later run and become its previous or baseline run. In that case,
    the later run is re-evaluated.
    """

    name = "run_checks"

    def take_in(
        self, incoming_runs: DataFrame, all_runs: DataFrame, replaced_runs: DataFrame
    ) -> None:
        histories = all_runs.join(
            incoming_runs.select(*HISTORY_KEYS).distinct(),
            list(HISTORY_KEYS),
            "left_semi",
        )
        pairs = materialize(get_reference_pairs(histories))
        reference_links = pairs.select("run_id", "reference_run_id")
        incoming_ids = incoming_runs.select("run_id")
        dependents = reference_links.join(
            incoming_ids.toDF("reference_run_id"), "reference_run_id", "left_semi"
        )
        affected_runs = histories.join(
            incoming_ids.union(dependents.select("run_id")), "run_id", "left_semi"
        )
        # Use the small table of seen runs to find the affected day partitions of the result tables.
        selection = Selection.around(
            materialize(affected_runs), all_runs, reference_links
        )
        selection = replace(
            selection, former_days=self.seen.days_holding(incoming_runs)
        )
        rules = read_rules(self.spark, self.data_dir)
        points = load_checked_points(selection, self.data_dir, rules, self.out_dir)
        evaluate_runs(selection, pairs, points, rules, self.folder)

    def result(self) -> DataFrame:
        return RunTable(self.spark, f"{self.folder}/verdicts", VERDICT_SCHEMA).read()
