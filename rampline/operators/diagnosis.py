"""Collect root-cause signals for request latency regressions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    expr,
    sort_array,
    struct,
)

from rampline.scratch import materialize

# Increases, and differences between increases, within this tolerance are rounding error.
_NOISE_THRESHOLD = 1e-6


def _get_largest_increase(
    df: DataFrame, keys: Sequence[str], delta_col: str, **aliases: str
) -> DataFrame:
    """Return the row with the largest ``delta_col`` per key. Ties go to the lowest ``aliases``."""
    alias_exprs = [f"{column} AS {name}" for name, column in aliases.items()]
    increases = materialize(
        df.where(col(delta_col) > _NOISE_THRESHOLD).selectExpr(
            *keys, *alias_exprs, delta_col
        )
    )
    return (
        increases.join(
            increases.groupBy(*keys).agg(F.max(delta_col).alias("greatest")), list(keys)
        )
        .where(col("greatest") - col(delta_col) <= _NOISE_THRESHOLD)
        .groupBy(*keys)
        .agg(F.min(struct(*aliases, delta_col)).alias("first"))
        .select(*keys, "first.*")
    )


def find_top_span_regressions(breakdown: DataFrame) -> DataFrame:
    """Return the span with the largest increase in time per trace for each run and request.

    ``breakdown`` is the output of ``compute_time_breakdown``.
    """
    deltas = breakdown.withColumn(
        "span_rise_us", expr("us_per_trace - baseline_us_per_trace")
    )
    keys = ["run_id", "request_name"]
    return _get_largest_increase(
        deltas, keys, "span_rise_us", span_service="service", span_name="span_name"
    )


def find_top_frame_regressions(diff: DataFrame) -> DataFrame:
    """Return the stack frame with the largest CPU share increase per run in ``profile_diff``."""
    cpu_diff = diff.where("profile_type = 'cpu'")
    deltas = cpu_diff.withColumn("frame_rise", expr("self_share - baseline_share"))
    return _get_largest_increase(
        deltas, ["run_id"], "frame_rise", frame_service="service", frame="frame"
    )


def diagnoses(
    regressions: DataFrame,
    spans: DataFrame,
    frames: DataFrame,
    changes: DataFrame,
    alerts: DataFrame,
) -> DataFrame:
    """Join regressed requests to their root-cause signals. Missing ones are null or empty arrays.

    The signals come from ``find_top_span_regressions``, ``find_top_frame_regressions``,
    ``diff_run_configs`` and ``join_alerts_to_runs``.
    """
    array_sources = {
        "changed_keys": (changes, "config_key"),
        "alert_names": (alerts, "alert_name"),
    }
    joined = regressions.join(spans, ["run_id", "request_name"], "left").join(
        frames, "run_id", "left"
    )
    for name, (df, column) in array_sources.items():
        per_run = df.groupBy("run_id").agg(sort_array(collect_set(column)).alias(name))
        joined = joined.join(per_run, "run_id", "left").withColumn(
            name, coalesce(name, array())
        )
    return joined.select(
        *regressions.columns, *joined.drop(*regressions.columns).columns
    )
