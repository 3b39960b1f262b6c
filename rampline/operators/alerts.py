"""Derive alert episodes, state transitions and notifications from per-tick evaluations."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    lag,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from rampline.functions.times import (
    HOUR,
    SECOND,
    TICK,
    to_micros,
    shift_time,
    to_utc_date,
)
from rampline.keys import SCOPE_KEYS
from rampline.operators.frames import alias_columns, union_by_name
from rampline.operators.intervals import join_overlapping, join_within
from rampline.operators.ordered import (
    group_consecutive_positions,
    running_max,
    aggregate_preceding_rows,
    total,
)

GROUP_WAIT = SECOND
REPEAT_INTERVAL = 3 * HOUR


def build_firing_episodes(firings: DataFrame, step: timedelta = TICK) -> DataFrame:
    """Group firings at consecutive ticks into episodes (``start_ts``, ``end_ts``, ``peak_value``).

    All columns except ``tick_ts`` and ``value`` form the grouping key. An episode ends at the tick
    after its last firing.
    """
    keys = [name for name in firings.columns if name not in ("tick_ts", "value")]
    tick_index = expr(f"unix_micros(tick_ts) div {to_micros(step)}L")
    return group_consecutive_positions(
        firings, keys, tick_index, peak_value=running_max("value")
    ).selectExpr(
        *keys,
        f"timestamp_micros(first_position * {to_micros(step)}L) AS start_ts",
        f"timestamp_micros((last_position + 1) * {to_micros(step)}L) AS end_ts",
        "peak_value",
    )


def merge_episodes(episodes: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent episodes of the same alert and group."""
    keys = episodes.drop("start_ts", "end_ts", "peak_value").columns
    time_window = Window.partitionBy(*keys).orderBy("start_ts", "end_ts")
    prev_max_end = F.max("end_ts").over(
        time_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    bounds = alias_columns(start_ts=F.min("start_ts"), end_ts=F.max("end_ts"))
    return (
        episodes.withColumn(
            "is_new", ~(col("start_ts") <= prev_max_end).eqNullSafe(True)
        )
        .withColumn("episode", count_if("is_new").over(time_window))
        .groupBy(*keys, "episode")
        .agg(*bounds, F.max("peak_value").alias("peak_value"))
        .select(episodes.columns)
    )


def reconcile_episodes(
    stored: DataFrame, recomputed: DataFrame, gaps: DataFrame, lookback: timedelta
) -> DataFrame:
    """Merge ``recomputed`` episodes with the ``stored`` ones whose source samples are missing.

    ``gaps`` holds the intervals (scope, start_ts, end_ts) with missing samples. A partially
    recomputed episode is merged into the stored one, which prevents duplicate notifications.
    """
    source_ranges = stored.select(
        *SCOPE_KEYS,
        *alias_columns(from_ts=shift_time("start_ts", -lookback), to_ts=col("end_ts")),
        struct(*recomputed.columns).alias("episode"),
    )
    retained = join_overlapping(
        source_ranges, gaps, SCOPE_KEYS, ("from_ts", "to_ts")
    ).select("episode.*")
    return merge_episodes(union_by_name(retained.distinct(), recomputed))


def join_alerts_to_runs(episodes: DataFrame, runs: DataFrame) -> DataFrame:
    """Join episodes to overlapping runs in the same scope, adding the duration ``overlap_s``."""
    alerts = episodes.withColumnsRenamed(
        {"start_ts": "alert_start_ts", "end_ts": "alert_end_ts"}
    )
    run_intervals = runs.select("run_id", *SCOPE_KEYS, "start_ts", "end_ts")
    joined = join_overlapping(
        alerts, run_intervals, SCOPE_KEYS, ("alert_start_ts", "alert_end_ts")
    )
    return joined.select("run_id", *alerts.columns, "overlap_s")


def schedule_notifications(
    episodes: DataFrame,
    group_wait: timedelta = GROUP_WAIT,
    repeat: timedelta = REPEAT_INTERVAL,
    step: timedelta = TICK,
) -> DataFrame:
    """Return the notifications due for episodes grouped by ``alert_name``.

    A notification is sent when a group starts firing, when a member joins, and after ``repeat``
    has elapsed since the last one. Members leaving do not trigger one. Only ticks where episodes
    start or end are evaluated; the repeats between them are derived arithmetically.
    """
    repeat_us = f"{-(-repeat // step) * to_micros(step)}L"
    edges = "stack(2, start_ts, 1, 1, end_ts, 0, -1) AS (edge_ts, joins, change)"
    changes = (
        episodes.selectExpr("alert_name", edges)
        .groupBy("alert_name", "edge_ts")
        .agg(F.sum("joins").alias("joins"), F.sum("change").alias("change"))
        .withColumn("at", unix_micros("edge_ts"))
    )
    timeline = aggregate_preceding_rows(
        changes,
        ["alert_name"],
        ["at"],
        to_utc_date("edge_ts"),
        members_before=total("change"),
        previous_edge=running_max("at"),
        last_join=running_max(expr("if(joins > 0, at, NULL)")),
    )
    earliest_due = "greatest(previous_edge, last_join + 1)"
    first_repeat = f"{earliest_due} + pmod(last_join - {earliest_due}, {repeat_us})"
    repeats = f"""if(members_before > 0 AND {first_repeat} < at,
                     sequence({first_repeat}, at - 1, {repeat_us}), array())"""
    reason = """CASE WHEN tick < at THEN 'repeat' WHEN members_before = 0 THEN 'start'
                     ELSE 'new_member' END AS reason"""
    return (
        timeline.selectExpr(
            "*",
            f"explode(concat({repeats}, if(joins > 0, array(at), array()))) AS tick",
        )
        .withColumn("tick_ts", timestamp_micros("tick"))
        .withColumn("notify_ts", shift_time("tick_ts", group_wait))
        .selectExpr(
            "alert_name",
            "tick_ts",
            "notify_ts",
            reason,
            "members_before + if(tick = at, change, 0) AS members",
            "if(tick = at, joins, 0) AS new_members",
        )
    )


def get_notification_members(
    notifications: DataFrame, episodes: DataFrame
) -> DataFrame:
    """Return one row per notification and episode that was firing at its tick."""
    return join_within(
        notifications.select("alert_name", "tick_ts"),
        episodes,
        ["alert_name"],
        "tick_ts",
    )


def _with_alert_states(evaluations: DataFrame, partition_cols: Sequence) -> DataFrame:
    """Add each evaluation's ``new_state`` and the preceding one's, if any, as ``old_state``."""
    time_window = Window.partitionBy(*partition_cols).orderBy("tick_ts")
    running_window = time_window.rowsBetween(Window.unboundedPreceding, 0)
    is_breach_start = col("breached") & ~lag("breached", default=False).over(
        time_window
    )
    state = """CASE WHEN NOT breached THEN 'ok'
                    WHEN unix_micros(tick_ts) - unix_micros(since) >= greatest(hold_us, 1)
                    THEN 'alerting' ELSE 'pending' END"""
    return (
        evaluations.withColumn("since", when(is_breach_start, col("tick_ts")))
        .withColumn("since", F.max("since").over(running_window))
        .withColumn("new_state", expr(state))
        .withColumn("old_state", lag("new_state").over(time_window))
        .drop("since")
    )


def get_state_transitions(
    evaluations: DataFrame, target_keys: Sequence[str]
) -> DataFrame:
    """Return the evaluations at which a target transitions between ok, pending and alerting.

    ``evaluations`` has one row per ``target_keys`` and ``tick_ts``, with ``breached`` and the
    rule's ``hold_us``. A target starts as ok, becomes pending on its first breach, and becomes
    alerting once the breach has lasted for ``hold_us``. State carries over between evaluations.
    Adds ``old_state`` and ``new_state``.
    """
    # Prefilter within daily partitions: most evaluations cannot be transitions, regardless of the
    # previous day's state. Only the remaining candidates are sorted per target.
    candidates = _with_alert_states(
        evaluations, [*target_keys, to_utc_date("tick_ts")]
    ).where("NOT old_state <=> new_state OR new_state = 'pending'")
    return (
        _with_alert_states(candidates, target_keys)
        .withColumn("old_state", coalesce("old_state", lit("ok")))
        .where("old_state != new_state")
    )
