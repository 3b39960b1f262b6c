"""Track a watermark per alert target, because samples are timestamped by their source host.

A target's watermark advances to the latest of:

* Its latest sample that is confirmed by another shortly before it. Outlier timestamps are ignored.
* The majority watermark, which most targets are well past. This finalizes inactive targets.
* The latest heartbeat.
* In a live job, its own event time plus the processing time for which it has been idle.

The last three are capped at the last tick that its samples affect. The majority watermark is
recomputed in every step, so a host with clock skew can only make its own targets' samples late.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, expr, lit, unix_micros, when

from rampline.functions.times import DAY, MINUTE, TICK, floor_time, to_micros
from rampline.operators.frames import full_outer_join_all, alias_columns
from rampline.operators.ranges import LOOKBACK
from rampline.scratch import materialize
from rampline.streaming.job import MIN_TIMESTAMP_US, EventTimeClock

# The maximum rule lookback, plus one tick to determine which alerts were already firing.
SAMPLE_RETENTION = LOOKBACK + TICK

# Pods are ephemeral, so a target's clock is evicted after being idle for this long.
TARGET_TTL = 7 * DAY

CLOCK_SCHEMA = "settled_ts timestamp, heard bigint"


def _get_majority_watermark(targets: DataFrame) -> int:
    minute_expr = f"coalesce(confirmed, latest) div {to_micros(MINUTE)}L"
    median_expr = expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {minute_expr})")
    median_minute, max_confirmed_us = targets.agg(
        median_expr, F.max("confirmed")
    ).first()
    if max_confirmed_us is None:
        return MIN_TIMESTAMP_US
    return min(int(median_minute) * to_micros(MINUTE), max_confirmed_us) - to_micros(
        SAMPLE_RETENTION
    )


def advance_clocks(
    samples: DataFrame, target_clocks: DataFrame, clock: EventTimeClock
) -> tuple[DataFrame, int]:
    """Return each ``target``'s range of ticks to finalize, and the majority watermark.

    The range is given by ``since_ts`` and ``until_ts``. ``samples`` contains all available samples,
    with ``target`` and ``is_new`` columns. ``target_clocks`` has the ``CLOCK_SCHEMA`` columns per
    target. No target has an open tick before the majority watermark.
    """
    latest_us = unix_micros(F.max("ts"))
    window_stats = samples.groupBy(
        "target", floor_time("ts", LOOKBACK).alias("stretch")
    ).agg(
        *alias_columns(
            latest=latest_us,
            confirmed=when(F.min("ts") < F.max("ts"), latest_us),
            heard=when(bool_or("is_new"), lit(clock.heard).cast("long")),
        )
    )
    targets = materialize(
        full_outer_join_all([window_stats.drop("stretch"), target_clocks], ["target"])
    )

    majority_watermark = _get_majority_watermark(targets)
    idle_expr = f"{clock.waited}L - heard"
    watermark_expr = f"""
        if(latest IS NULL, NULL,
           least(latest + {to_micros(SAMPLE_RETENTION)}L,
                 greatest(confirmed, {max(majority_watermark, clock.promised)}L,
                          if({idle_expr} > 0, coalesce(confirmed, latest) + {idle_expr}, NULL))))"""
    is_retained = (
        f"latest IS NOT NULL OR heard > {clock.heard - to_micros(TARGET_TTL)}L"
    )
    updated_clocks = targets.where(is_retained).selectExpr(
        "target",
        f"coalesce(settled_ts, timestamp_micros({MIN_TIMESTAMP_US}L)) AS since_ts",
        f"greatest(settled_ts, timestamp_micros({watermark_expr})) AS until_ts",
        "heard",
    )
    return updated_clocks, majority_watermark
