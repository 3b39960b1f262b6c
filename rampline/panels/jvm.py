"""JVM panels: CPU, threads, file descriptors, memory and garbage collection."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, try_divide, when

from rampline.functions.labels import label
from rampline.functions.numbers import clamp_min
from rampline.functions.times import MINUTE, TICK
from rampline.keys import SERVICE_KEYS
from rampline.operators.chunks import Series
from rampline.operators.frames import lookup_literal, union_by_name
from rampline.operators.ranges import align_to_grid, counter_rates
from rampline.operators.samples import Samples, select_series
from rampline.operators.vectors import aggregate_by, when_metric

# Gauge metrics by panel. File descriptor metrics have both legacy and current names.
GAUGE_PANELS = {
    "cpu": ["system_cpu_usage", "process_cpu_usage"],
    "load": ["system_load_average_1m", "system_cpu_count"],
    "threads": [
        "jvm_threads_live_threads",
        "jvm_threads_daemon_threads",
        "jvm_threads_peak_threads",
        "process_threads",
    ],
    "thread_states": ["jvm_threads_states_threads"],
    "descriptors": [
        "process_open_fds",
        "process_max_fds",
        "process_files_open_files",
        "process_files_max_files",
    ],
}

# These gauges are charted per label set instead of being averaged per pod.
UNAVERAGED_GAUGES = ("system_cpu_count", "process_threads")

LOG_EVENTS = "logback_events_total"
GROWTH_COUNTERS = {
    "jvm_gc_memory_allocated_bytes_total": "young",
    "jvm_gc_memory_promoted_bytes_total": "old",
}
GC_PAUSE = "jvm_gc_pause_seconds_"
GC_ACTIONS = {"end of minor GC": "minor", "end of major GC": "major"}
MEMORY_USED = "jvm_memory_used_bytes"
MEMORY_MAX = "jvm_memory_max_bytes"

_PANEL_SERIES = [*SERVICE_KEYS, "panel", "series", "member"]
_GC_SERIES = [*SERVICE_KEYS, "generation", "cause"]


def gauge_panels(samples: Samples, step: timedelta = TICK) -> DataFrame:
    """Average all ``GAUGE_PANELS`` gauges by series and ``member`` (usually a pod) in one scan."""
    panel_by_metric = {
        metric: panel for panel, metrics in GAUGE_PANELS.items() for metric in metrics
    }
    gauges = select_series(
        samples,
        panel_by_metric,
        labels=["state", "kubernetes_pod_name", "kubernetes_name"],
    )
    aligned_df = (
        align_to_grid(gauges, step)
        .withColumn("panel", lookup_literal(panel_by_metric, "metric"))
        .selectExpr(
            "*",
            "if(panel = 'thread_states', state, metric) AS series",
            f"""CASE WHEN metric IN {UNAVERAGED_GAUGES} THEN label_set
                    WHEN panel = 'descriptors' THEN kubernetes_name
                    ELSE kubernetes_pod_name END AS member""",
        )
    )
    return aggregate_by(aligned_df, _PANEL_SERIES, value=avg("value"))


def counter_panels(
    samples: Samples,
    step: timedelta = TICK,
    metrics: Sequence[str] = (LOG_EVENTS, *GROWTH_COUNTERS),
) -> DataFrame:
    """Sum log events per level and bytes added per heap generation over a one-minute window."""
    counters = select_series(samples, metrics, labels=["level"])
    is_log = col("metric") == LOG_EVENTS
    increases_df = counter_rates(counters, MINUTE, step).withColumns(
        {
            "panel": when(is_log, "log_events").otherwise("pool_growth"),
            "series": coalesce(lookup_literal(GROWTH_COUNTERS, "metric"), "level"),
            "member": when(is_log, col("label_set")).otherwise(""),
        }
    )
    return aggregate_by(increases_df, _PANEL_SERIES, value=F.sum("increase"))


def _gc_series(samples: Samples, *suffixes: str) -> Series:
    return select_series(
        samples,
        [GC_PAUSE + suffix for suffix in suffixes],
        label("action").isin(*GC_ACTIONS),
        labels=["action", "cause"],
    )


def _aggregate_by_generation(vector_df: DataFrame, **aggregates: Column) -> DataFrame:
    labeled_df = vector_df.withColumn(
        "generation", lookup_literal(GC_ACTIONS, "action")
    )
    return aggregate_by(labeled_df, _GC_SERIES, **aggregates)


def longest_gc_pauses(samples: Samples, step: timedelta = TICK) -> DataFrame:
    """Compute only the ``max_pause_s`` column of ``gc_pauses``, which needs no counters."""
    max_pauses_df = align_to_grid(_gc_series(samples, "max"), step)
    return _aggregate_by_generation(max_pauses_df, max_pause_s=F.max("value"))


def gc_pauses(samples: Samples, step: timedelta = TICK) -> DataFrame:
    """Compute the collection rate and mean and max pause for minor and major GCs, by cause."""
    pauses = _gc_series(samples, "count", "sum", "max")
    pause_metrics_df = union_by_name(
        counter_rates(_gc_series(pauses, "count", "sum"), MINUTE, step),
        align_to_grid(_gc_series(pauses, "max"), step),
    )
    gc_rate = F.sum(when_metric(GC_PAUSE + "count", "rate"))
    return _aggregate_by_generation(
        pause_metrics_df,
        collections_per_s=gc_rate,
        mean_pause_s=try_divide(F.sum(when_metric(GC_PAUSE + "sum", "rate")), gc_rate),
        max_pause_s=F.max("value"),
    ).dropna(how="all", subset=["collections_per_s", "max_pause_s"])


def memory_usage(samples: Samples, step: timedelta = TICK) -> DataFrame:
    """Compute mean memory used per instance and utilization, by pool, by area and in total.

    A maximum of zero or less means that the pool has no limit.
    """
    gauges = select_series(
        samples, [MEMORY_USED, MEMORY_MAX], labels=["id", "area", "instance"]
    )
    levels_expr = "stack(3, 'pool', id, 'area', area, 'total', '') AS (level, name)"
    group_keys = [*SERVICE_KEYS, "level", "name"]
    # Repartition before stack() triples the rows, so both aggregations reuse one shuffle.
    # Including tick_ts in the key avoids skew from large services.
    aligned_df = align_to_grid(gauges, step).repartition(*SERVICE_KEYS, "tick_ts")
    per_instance_df = aggregate_by(
        aligned_df.selectExpr("*", levels_expr),
        [*group_keys, "instance"],
        used=F.sum(when_metric(MEMORY_USED)),
        available=F.sum(clamp_min(when_metric(MEMORY_MAX), 0.0)),
    )
    return aggregate_by(
        per_instance_df,
        group_keys,
        mean_used_bytes=avg("used"),
        used_share=try_divide(F.sum("used"), F.sum("available")),
    ).dropna(subset=["mean_used_bytes"])
