"""Assign telemetry to test runs and select earlier runs for comparison."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    expr,
    greatest,
    lit,
    sort_array,
    struct,
    when,
)

from rampline.functions.labels import or_empty
from rampline.functions.numbers import is_finite
from rampline.functions.times import HOUR, floor_time
from rampline.keys import HISTORY_KEYS, PANEL_SERIES_KEYS, SCOPE_KEYS
from rampline.operators.intervals import join_overlapping, join_within
from rampline.operators.ordered import (
    RunningAggregate,
    running_max,
    lowest,
    aggregate_preceding_rows,
    total,
)
from rampline.operators.packing import (
    repartition_by_row_count,
    pack_by_interval,
    stretch,
    estimate_num_partitions,
    unpack,
)

_RUN_ORDER = ("start_ts", "run_id")
_BOUNDS = ("_start", "_end")

# Salt the join: one run can account for much of the telemetry, and runs are cheap to replicate.
_SALTS = 16


def filter_finished_runs(runs: DataFrame) -> DataFrame:
    """Keep runs that ended after they started. Only these are evaluated or used as references."""
    return runs.where("end_ts > start_ts")


def with_lead_in(runs: DataFrame) -> DataFrame:
    """Convert each negative ramp-up into an earlier ``start_ts`` and a ramp-up of zero."""
    # Cap the lead-in at 1,000 years to avoid overflow; no telemetry is that old.
    lead_in_us = "greatest(least(ramp_up_s, 0), -31557600000) * 1000000"
    start = expr(f"timestamp_micros(unix_micros(start_ts) + {lead_in_us})")
    return runs.withColumns(
        {"start_ts": start, "ramp_up_s": greatest("ramp_up_s", lit(0))}
    )


def in_ramp_up(
    ts_col: str, start_col: str = "start_ts", ramp_up_col: str = "ramp_up_s"
) -> Column:
    """Check whether a timestamp within a run falls in its ramp-up period."""
    elapsed_s = f"(unix_micros({ts_col}) - unix_micros({start_col})) div 1000000"
    return expr(f"{elapsed_s} < coalesce({ramp_up_col}, 0)")


def assign_to_runs(
    df: DataFrame,
    runs: DataFrame,
    ts_col: str = "ts",
    keep: Sequence[Column | str] = (),
    on: Sequence[str] = SCOPE_KEYS,
) -> DataFrame:
    """Join each row to every run with matching ``on`` keys and start_ts <= ``ts_col`` < end_ts.

    Adds ``run_id``, ``in_ramp_up`` and the run columns in ``keep``. Unmatched rows are dropped.
    """
    intervals = _select_run_intervals(runs, keep, on)
    return _with_ramp_up(
        join_within(df, intervals, on, ts_col, _BOUNDS, salts=_SALTS), ts_col
    )


def assign_packs_to_runs(
    packs: DataFrame,
    runs: DataFrame,
    value_cols: Sequence[str] = (),
    keep: Sequence[Column | str] = (),
    on: Sequence[str] = SCOPE_KEYS,
    n_rows: int = 0,
) -> DataFrame:
    """Assign packed rows to runs, as ``assign_to_runs`` does for individual rows.

    Each pack holds up to an hour of ``ts`` and ``value_cols`` as arrays and is unpacked only after
    the join. Pass ``n_rows``, the approximate unpacked row count, to keep task size bounded as the
    input grows.
    """
    end_exclusive = "timestamp_micros(unix_micros(array_max(ts)) + 1)"
    with_bounds = packs.selectExpr(
        "*", "array_min(ts) AS _from", f"{end_exclusive} AS _to"
    )
    joined = join_overlapping(
        with_bounds,
        _select_run_intervals(runs, keep, on),
        on,
        ("_from", "_to"),
        _BOUNDS,
        n_rows,
    )
    unpacked = unpack(joined.drop("_from", "_to", "overlap_s"), "ts", *value_cols)
    return _with_ramp_up(unpacked.where("_start <= ts AND ts < _end"), "ts")


def _select_run_intervals(
    runs: DataFrame, keep: Sequence[Column | str], on: Sequence[str]
) -> DataFrame:
    return runs.select(
        *dict.fromkeys(["run_id", *on]),
        col("start_ts").alias("_start"),
        col("end_ts").alias("_end"),
        col("ramp_up_s").alias("_ramp_up_s"),
        *keep,
    )


def _with_ramp_up(df: DataFrame, ts_col: str) -> DataFrame:
    flagged = df.withColumn("in_ramp_up", in_ramp_up(ts_col, "_start", "_ramp_up_s"))
    return flagged.drop(*_BOUNDS, "_ramp_up_s")


def get_run_points(
    panel_points: DataFrame, runs: DataFrame, keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Assign panel points to runs, keeping the maximum finite value per series and timestamp."""
    finite = panel_points.where(is_finite("value")).select(
        *SCOPE_KEYS, *PANEL_SERIES_KEYS, "ts", "value"
    )
    n_rows = finite.count()
    if estimate_num_partitions(finite, n_rows):
        # Colocate the points of each series so they compress well and can be repacked.
        packs = pack_by_interval(finite, "value")
        points = assign_packs_to_runs(packs, runs, ["value"], keep, n_rows=n_rows).drop(
            *SCOPE_KEYS
        )
        partition_keys = ["run_id", *PANEL_SERIES_KEYS, "_stretch"]
        points = repartition_by_row_count(
            points.withColumn("_stretch", stretch()), n_rows, *partition_keys
        )
    else:
        points = assign_to_runs(finite, runs, keep=keep).drop(*SCOPE_KEYS)
    deduplicated = points.groupBy(*points.drop("value").columns).agg(
        F.max("value").alias("value")
    )
    return deduplicated.drop("_stretch")


def _aggregate_preceding_runs(
    runs: DataFrame, **aggregates: RunningAggregate
) -> DataFrame:
    finished_runs = filter_finished_runs(runs).select(
        *HISTORY_KEYS, *_RUN_ORDER, "is_baseline"
    )
    start_hour = floor_time("start_ts", HOUR)
    return aggregate_preceding_rows(
        finished_runs, HISTORY_KEYS, _RUN_ORDER, start_hour, **aggregates
    )


def get_reference_runs(runs: DataFrame) -> DataFrame:
    """Return ``run_no``, ``previous_run_id`` and ``baseline_run_id`` for each finished run.

    Runs are partitioned by ``HISTORY_KEYS``, which are included in the result. The baseline is the
    latest earlier run flagged ``is_baseline``, falling back to the first run in the history.
    """
    sort_key = struct(*_RUN_ORDER)
    return _aggregate_preceding_runs(
        runs,
        runs_before=total(lit(1)),
        previous_run=running_max(sort_key),
        flagged_run=running_max(when(col("is_baseline"), sort_key)),
        first_run=lowest(sort_key),
    ).selectExpr(
        "run_id",
        *HISTORY_KEYS,
        "runs_before + 1 AS run_no",
        "previous_run.run_id AS previous_run_id",
        "coalesce(flagged_run.run_id, first_run.run_id) AS baseline_run_id",
    )


def get_reference_pairs(runs: DataFrame) -> DataFrame:
    """Unpivot each finished run's previous and baseline ids to ``(against, reference_run_id)``."""
    return get_reference_runs(runs).selectExpr(
        "run_id",
        "stack(2, 'previous', previous_run_id, 'baseline', baseline_run_id)"
        " AS (against, reference_run_id)",
    )


def control_groups(runs: DataFrame, size: int = 3) -> DataFrame:
    """Return the last ``size`` baselines before each run in its history; recency 1 is the latest."""
    numbered = _aggregate_preceding_runs(
        runs, baselines_before=total(col("is_baseline").cast("int"))
    )
    baselines = numbered.where("is_baseline").selectExpr(
        *HISTORY_KEYS, "baselines_before + 1 AS baseline_no", "run_id AS control_run_id"
    )
    return (
        numbered.selectExpr("*", f"explode(sequence(1, {size:d})) AS recency")
        .withColumn("baseline_no", expr("baselines_before - recency + 1"))
        .where("baseline_no > 0")
        .join(baselines, [*HISTORY_KEYS, "baseline_no"])
        .select("run_id", "control_run_id", "recency")
    )


def diff_run_configs(
    run_config: DataFrame, runs: DataFrame, against: str = "previous"
) -> DataFrame:
    """Return settings added, removed or changed since each run's 'previous' or 'baseline' run."""
    setting_keys = ["tag_set", "config_key"]
    reference_col = f"{against}_run_id"
    tag_set = or_empty(array_join(sort_array(array_distinct("tags")), ","))
    with_tag_set = run_config.withColumn("tag_set", tag_set)
    settings = with_tag_set.withColumnRenamed("run_id", "source_run_id")
    source_runs = (
        get_reference_runs(runs)
        .dropna(subset=reference_col)
        .selectExpr(
            "run_id",
            reference_col,
            f"stack(2, true, run_id, false, {reference_col}) AS (is_new, source_run_id)",
        )
    )
    change_sql = """CASE WHEN NOT in_old THEN 'added' WHEN NOT in_new THEN 'removed'
                     WHEN NOT old_value <=> new_value THEN 'changed' END AS change"""
    return (
        source_runs.join(settings, "source_run_id")
        .groupBy("run_id", *setting_keys, reference_col)
        .agg(
            expr("bool_or(NOT is_new) AS in_old"),
            expr("bool_or(is_new) AS in_new"),
            expr("max(config_value) FILTER (WHERE NOT is_new) AS old_value"),
            expr("max(config_value) FILTER (WHERE is_new) AS new_value"),
        )
        .selectExpr(
            "run_id", *setting_keys, reference_col, change_sql, "old_value", "new_value"
        )
        .where("change IS NOT NULL")
    )
