"""Evaluate alert rules on a stream of metric samples.

The rules need rates, as-of values and window functions, which streaming DataFrames do not support.
Each batch therefore runs the batch operators on its samples plus a few minutes of history, and
finalizes the ticks that each target's own event-time clock has passed. This keeps streaming and
historical evaluation consistent.
"""

from abc import abstractmethod
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from rampline.functions.labels import label, or_empty
from rampline.functions.times import TICK, ceil_time, shift_time
from rampline.keys import CONTAINER_KEYS, SCOPE_KEYS, SERVICE_KEYS
from rampline.operators import alerts
from rampline.operators.frames import union_by_name
from rampline.operators.intervals import join_within
from rampline.operators.samples import selector
from rampline.panels import alert_rules
from rampline.parallel import run_concurrently
from rampline.scratch import materialize
from rampline.sources.schemas import METRIC_SAMPLES
from rampline.streaming.job import EventTimeClock, FinalizingJob, micros_to_timestamp
from rampline.streaming.tables import BatchStateTable
from rampline.streaming.target_clocks import (
    CLOCK_SCHEMA,
    SAMPLE_RETENTION,
    advance_clocks,
)


class _StepContext(NamedTuple):
    """Inputs for evaluating one batch. ``clocks`` and ``passed`` come from ``advance_clocks``."""

    number: int
    samples: DataFrame
    state: DataFrame
    clocks: DataFrame
    passed: Column


class _StreamingAlertJob(FinalizingJob):
    """Persists recent samples, target clocks, alert state and provisional output across batches."""

    source = "metric_samples"
    time = "ts"
    row_schema = f"{METRIC_SAMPLES}, target bigint"
    rules: tuple
    target: tuple[str, ...]
    state_schema: str

    @abstractmethod
    def groups_by(self, rule) -> tuple[str, ...]:
        """Return the columns of ``target`` that form the rule's grouping key."""

    @abstractmethod
    def evaluate(self, context: _StepContext) -> tuple[DataFrame, DataFrame]:
        """Return each target's output from ``since_ts`` onward and its state at ``until_ts``.

        ``is_closed`` flags output rows before ``until_ts``.
        """

    @cached_property
    def carried(self) -> BatchStateTable:
        struct_schemas = {
            "clock": CLOCK_SCHEMA,
            "state": self.state_schema,
            "tail": self.output_schema,
        }
        schema = "".join(
            f", {name} struct<{fields}>" for name, fields in struct_schemas.items()
        )
        return BatchStateTable(
            self.spark, f"{self.folder}/carried", self.row_schema + schema
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        def hash_target(rule) -> Column:
            key_exprs = {
                n: or_empty(n) if n in SERVICE_KEYS else label(n)
                for n in self.groups_by(rule)
            }
            key_exprs["alert_name"] = lit(rule.name)
            key_columns = [key_exprs.get(name, lit("")) for name in self.target]
            return when(selector(rule.metrics), xxhash64(*key_columns))

        targets = array_compact(array(*map(hash_target, self.rules)))
        samples = df.where(selector(alert_rules.get_required_metrics(self.rules)))
        return samples.withColumn("target", explode(targets))

    def with_clocks(self, df: DataFrame, clocks: DataFrame) -> DataFrame:
        """Add ``since_ts`` and ``until_ts`` to ``df``, which must have the ``target`` columns."""
        keyed_df = df.withColumn("target", xxhash64(*self.target))
        return keyed_df.join(clocks, "target").select(
            *df.columns, "since_ts", "until_ts"
        )

    def advance(
        self, batch_df: DataFrame, previous_clock: EventTimeClock, clock: EventTimeClock
    ) -> None:
        step = clock.step
        saved_state = self.carried.take_over(clock.step)
        saved_clocks = saved_state.where("clock IS NOT NULL").select(
            "target", "clock.*"
        )
        new_samples = batch_df.join(saved_clocks, "target", "left").selectExpr(
            *batch_df.columns, "true AS is_new", "ts < settled_ts AS is_late"
        )
        all_samples = materialize(
            union_by_name(
                saved_state.dropna(subset="ts").select(batch_df.columns), new_samples
            )
        )
        samples = all_samples.where("is_late IS NOT TRUE")
        clocks, watermark_us = advance_clocks(samples, saved_clocks, clock)
        alert_state = saved_state.where("state IS NOT NULL").select("state.*")
        output, next_alert_state = self.evaluate(
            _StepContext(
                step, samples, alert_state, clocks, micros_to_timestamp(watermark_us)
            )
        )

        next_state = union_by_name(
            samples.join(clocks, "target").where(
                col("ts") > shift_time("until_ts", -SAMPLE_RETENTION)
            ),
            clocks.selectExpr(
                "target", "struct(until_ts AS settled_ts, heard) AS clock"
            ),
            next_alert_state.select(struct(*alert_state.columns).alias("state")),
            output.where("NOT is_closed").select(
                struct(*self.output.schema.names).alias("tail")
            ),
        )
        run_concurrently(
            self.spark,
            lambda: self.output.append(output.where("is_closed"), step),
            lambda: self.carried.hand_on(next_state, step),
            lambda: self.set_aside(all_samples.where("is_late"), step),
        )

    def result(self) -> DataFrame:
        return self.output.read()

    def finish(self) -> DataFrame:
        """Catch up, add the ticks after the last samples to the output table, and return that.

        No clock moves for this. Those rows are written ahead as the next step, so if more samples
        do come, they are not late: their step confirms or withdraws each row, and doubles none.
        """
        self.start().awaitTermination()
        next_step = self.clock().step + 1
        provisional_output = (
            self.carried.take_over(next_step).where("tail IS NOT NULL").select("tail.*")
        )
        self.output.append(provisional_output, next_step)
        return self.result()


class AlertStates(_StreamingAlertJob):
    """Appends each container's transitions between ok, pending and alerting to ``changes``.

    For a target that is not ok, the state holds the one or two evaluations that caused its
    transitions. Replaying them before new evaluations restores its state and when it became pending.
    """

    name = "alert_states"
    rules = alert_rules.CONTAINER_RULES
    target = alert_rules.TARGET_KEY
    _TARGET = ", ".join(f"{name} string" for name in target)
    output_name = "changes"
    output_schema = f"""
        {_TARGET}, tick_ts timestamp, old_state string, new_state string, value double"""
    state_schema = f"{_TARGET}, tick_ts timestamp, hold_us bigint"

    def groups_by(self, rule: alert_rules.ContainerRule) -> tuple[str, ...]:
        return CONTAINER_KEYS

    def evaluate(self, context: _StepContext) -> tuple[DataFrame, DataFrame]:
        evaluations = self.with_clocks(
            alert_rules.evaluate_container_rules(context.samples, self.rules),
            context.clocks,
        )
        new_evaluations = evaluations.where("tick_ts >= since_ts").selectExpr(
            "*", "tick_ts < until_ts AS is_closed"
        )
        replayed = context.state.withColumn("breached", lit(True))
        transitions = materialize(
            alerts.get_state_transitions(
                union_by_name(new_evaluations, replayed), self.target
            )
        )
        latest_tick_exprs = [
            expr(f"max(if(new_state = '{name}', tick_ts, NULL)) AS {name}")
            for name in ("ok", "pending", "alerting")
        ]
        unresolved = (
            transitions.where("is_closed IS NOT FALSE")
            .groupBy(*self.target, "hold_us")
            .agg(*latest_tick_exprs)
            .selectExpr(
                "*", "explode(array_compact(array(pending, alerting))) AS tick_ts"
            )
            .where("ok IS NULL OR tick_ts > ok")
        )
        return transitions.dropna(subset="is_closed"), unresolved


class Notifications(_StreamingAlertJob):
    """Appends grouped, throttled notifications to ``outbox`` exactly once.

    The state holds the finalized portions of recent episodes. A notification is emitted as soon as
    any of its members has finalized its tick, so no target is blocked by another target's clock.
    """

    name = "notifications"
    rules = alert_rules.METRIC_RULES
    target = ("alert_name", *SERVICE_KEYS, "pool")
    output_name = "outbox"
    output_schema = """
        alert_name string, tick_ts timestamp, notify_ts timestamp, reason string, members bigint,
        new_members bigint"""
    state_schema = f"""
        {", ".join(f"{name} string" for name in target)},
        start_ts timestamp, end_ts timestamp, peak_value double"""

    def groups_by(self, rule: alert_rules.MetricRule) -> tuple[str, ...]:
        return (*SCOPE_KEYS, *rule.by)

    def evaluate(self, context: _StepContext) -> tuple[DataFrame, DataFrame]:
        bounds = {
            "start_ts": greatest("start_ts", ceil_time("since_ts", TICK)),
            "closed_ts": least("end_ts", ceil_time("until_ts", TICK)),
        }
        new_episodes = self.with_clocks(
            alert_rules.build_metric_episodes(context.samples, self.rules),
            context.clocks,
        )
        new_episodes = materialize(
            new_episodes.withColumns(bounds).where("start_ts < end_ts")
        )

        def merge_with_state(episodes: DataFrame) -> DataFrame:
            return alerts.merge_episodes(
                union_by_name(context.state, episodes.select(context.state.columns))
            )

        notifications = alerts.schedule_notifications(merge_with_state(new_episodes))
        first_tick = new_episodes.agg(F.min("start_ts")).scalar()
        sent = self.output.read(through=context.number - 1).where(
            col("tick_ts") >= first_tick
        )
        unsent = (
            join_within(notifications, new_episodes, ["alert_name"], "tick_ts")
            .groupBy(*notifications.columns)
            .agg(expr("bool_or(tick_ts < closed_ts) AS is_closed"))
            .join(sent, ["alert_name", "tick_ts"], "left_anti")
        )
        closed_episodes = new_episodes.withColumn("end_ts", col("closed_ts")).where(
            "start_ts < end_ts"
        )
        return materialize(unsent), _prune_episodes(
            merge_with_state(closed_episodes), context.passed
        )


def _prune_episodes(episodes: DataFrame, watermark: Column) -> DataFrame:
    """Drop episodes that ended before ``watermark``, except the last to start for each alert.

    That episode is retained because repeat notifications are scheduled from its start.
    """
    has_ended = col("end_ts") < watermark
    latest_episode = F.max(
        struct("start_ts", *episodes.drop("start_ts").columns)
    ).alias("episode")
    retained_episodes = (
        episodes.where(has_ended)
        .groupBy("alert_name")
        .agg(latest_episode)
        .select("episode.*")
    )
    return episodes.where(~has_ended).unionByName(retained_episodes)
