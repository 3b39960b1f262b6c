"""Panels for Kubernetes pod, container and node metrics."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, regexp_extract, try_divide

from rampline.functions.labels import (
    extract_deployment_name,
    fill_template,
    fill_null_keys,
    label,
    label_join,
)
from rampline.functions.numbers import is_finite, deterministic_mean, rounded_percent
from rampline.functions.times import MINUTE, TICK
from rampline.keys import CONTAINER_KEYS, SCOPE_KEYS, SERVICE_KEYS
from rampline.operators.frames import (
    group_table,
    full_outer_join_all,
    alias_columns,
    union_by_name,
)
from rampline.operators.ranges import align_to_grid, counter_rates, gauge_deltas
from rampline.operators.samples import Samples, select_series
from rampline.operators.vectors import aggregate_by, when_metric

CPU_USAGE = "container_cpu_usage_seconds_total"
CPU_PERIODS = "container_cpu_cfs_periods_total"
THROTTLED_PERIODS = "container_cpu_cfs_throttled_periods_total"
WORKING_SET = "container_memory_working_set_bytes"
LIMITS = "kube_pod_container_resource_limits"
RESTARTS = "kube_pod_container_status_restarts_total"
NODE_CPU = "node_cpu_seconds_total"

CONTAINER_LABELS = ("namespace", "pod", "container")
_POD_LABELS = ("namespace", "pod", "node")


def _has_image() -> Column:
    """Exclude series with no image label: they are pod-level totals and would double count."""
    return label("image") != ""


def _usage_and_limits(
    samples: Samples,
    usage_filter: Column,
    labels: tuple[str, ...],
    window: timedelta,
    step: timedelta,
) -> DataFrame:
    """Union the CPU ``rate`` of series matching ``usage_filter`` with the CPU limit ``value``."""
    cpu_series = select_series(samples, [CPU_USAGE, LIMITS])
    usage = select_series(cpu_series, CPU_USAGE, usage_filter, labels=labels)
    limits = select_series(
        cpu_series, LIMITS, label("resource") == "cpu", labels=labels
    )
    return union_by_name(
        counter_rates(usage, window, step), align_to_grid(limits, step)
    )


def _percent_of_limit(usage_and_limits: DataFrame, by: list[str]) -> DataFrame:
    pct = rounded_percent(F.sum("rate"), avg("value"))
    return aggregate_by(usage_and_limits, by, pct=pct).dropna(subset=["pct"])


def container_cpu_of_limit(samples: Samples, step: timedelta = TICK) -> DataFrame:
    """Compute each container's one-minute CPU usage as a rounded percentage of its limit."""
    usage_and_limits = _usage_and_limits(
        samples, _has_image(), CONTAINER_LABELS, MINUTE, step
    )
    return _percent_of_limit(usage_and_limits, list(CONTAINER_KEYS))


def pod_cpu_of_limit(samples: Samples, step: timedelta = TICK) -> DataFrame:
    """Compute two-minute pod CPU usage as a percentage of the mean container limit.

    The 'pod' panel is grouped by pod and node; the 'average' panel averages pods per namespace.
    """
    is_workload = _has_image() & (label("container") != "POD")
    usage_and_limits = _usage_and_limits(
        samples, is_workload, _POD_LABELS, 2 * MINUTE, step
    )
    both_panels = usage_and_limits.withColumnRenamed("node", "host").selectExpr(
        "*", "stack(2, 'pod', host, 'average', '') AS (panel, node)"
    )
    keys = ["panel", *SCOPE_KEYS, *_POD_LABELS]
    pod_usage = _percent_of_limit(both_panels, keys)
    rekeyed_usage = pod_usage.withColumn("pod", expr("if(panel = 'average', '', pod)"))
    return aggregate_by(rekeyed_usage, keys, pct=avg("pct"))


def cpu_throttling(
    samples: Samples, step: timedelta = TICK, **windows: timedelta
) -> DataFrame:
    """Compute each container's ratio of throttled CPU periods, with one column per named window."""
    windows = windows or {"ratio_1m": MINUTE, "ratio_2m": 2 * MINUTE}
    periods = select_series(
        samples,
        [THROTTLED_PERIODS, CPU_PERIODS],
        _has_image(),
        label("container_name") != "POD",
        labels=CONTAINER_LABELS,
    )
    rates = union_by_name(
        *[
            counter_rates(periods, window, step).withColumnRenamed("rate", name)
            for name, window in windows.items()
        ]
    )
    ratios = {
        name: try_divide(
            F.max(when_metric(THROTTLED_PERIODS, name)),
            F.max(when_metric(CPU_PERIODS, name)),
        )
        for name in windows
    }
    return (
        aggregate_by(rates, [*SERVICE_KEYS, "label_set", *CONTAINER_LABELS], **ratios)
        .dropna(how="all", subset=list(windows))
        .select(*SERVICE_KEYS, "label_set", "tick_ts", *CONTAINER_LABELS, *windows)
    )


def pod_memory(samples: Samples, step: timedelta = TICK) -> DataFrame:
    """Sum working set memory per pod and node."""
    gauges = select_series(samples, WORKING_SET, _has_image(), labels=_POD_LABELS)
    return aggregate_by(
        align_to_grid(gauges, step),
        [*SCOPE_KEYS, *_POD_LABELS],
        legend=fill_template("{{pod}} on {{node}}", col),
        working_set_bytes=F.sum("value"),
    )


def node_cpu(samples: Samples, step: timedelta = TICK) -> DataFrame:
    """Compute node CPU utilization as the percentage of non-idle time over two minutes."""
    idle = select_series(
        samples, NODE_CPU, label("mode") == "idle", labels=["instance"]
    )
    return aggregate_by(
        counter_rates(idle, 2 * MINUTE, step),
        ["instance"],
        cpus=count("*"),
        busy_pct=100 - 100 * avg("rate"),
    )


def extract_node_name(instance_column: str) -> Column:
    """Extract the node name from a scrape address by stripping the domain and port."""
    return regexp_extract(instance_column, r"^[\d.]+(?=:|$)|^[^.:]*", 0)


def restart_counts(
    samples: Samples, window: timedelta, step: timedelta = TICK
) -> DataFrame:
    """Return each container's restart count over ``window`` as ``increase``."""
    return counter_rates(
        select_series(samples, RESTARTS, labels=CONTAINER_LABELS), window, step
    )


def recent_restarts(samples: Samples, step: timedelta = TICK) -> DataFrame:
    """Return the one-minute ``delta`` of each container's restart counter."""
    return gauge_deltas(
        select_series(samples, RESTARTS, labels=CONTAINER_LABELS), MINUTE, step
    )


def container_restarts(samples: Samples, step: timedelta = TICK) -> DataFrame:
    """Compute ten-minute and one-minute restart counts, and flag restarts within two minutes."""
    restarts = select_series(samples, RESTARTS, labels=["pod", "container"])
    join_keys = [*SERVICE_KEYS, "label_set", "tick_ts", "pod", "container"]
    restart_stats = [
        counter_rates(restarts, 10 * MINUTE, step).selectExpr(
            *join_keys, "increase AS increase_10m"
        ),
        gauge_deltas(restarts, MINUTE, step).selectExpr(
            *join_keys, "delta AS delta_1m"
        ),
        counter_rates(restarts, 2 * MINUTE, step).selectExpr(
            *join_keys, "increase > 0 AS restarted"
        ),
    ]
    return full_outer_join_all(restart_stats, join_keys).fillna({"restarted": False})


def restart_annotations(restarts: DataFrame) -> DataFrame:
    """Create a chart annotation for each ``container_restarts`` row flagged as restarted."""
    return restarts.where("restarted").selectExpr(
        *SERVICE_KEYS,
        "label_set",
        "tick_ts",
        "pod",
        "container",
        "'Pod restart' AS title"
    )


def resource_limits(samples: Samples, step: timedelta = TICK) -> DataFrame:
    """Return each pod's distinct mean container CPU and memory limits with first and last ticks."""
    labels = ["namespace", "pod", "resource"]
    limits = select_series(
        samples, LIMITS, label("resource").isin("cpu", "memory"), labels=labels
    )
    keys = [*SCOPE_KEYS, *labels]
    container_counts = aggregate_by(
        align_to_grid(limits, step), [*keys, "value"], containers=count("*")
    )
    mean_limits = aggregate_by(
        container_counts, keys, mean_limit=deterministic_mean("value", "containers")
    )
    periods = group_table(
        mean_limits,
        [*keys, "mean_limit"],
        first_ts=("min", "tick_ts"),
        last_ts=("max", "tick_ts"),
    )
    return periods.select(*keys, "first_ts", "last_ts", "mean_limit")


def pod_workloads(samples: DataFrame) -> DataFrame:
    """Derive deployments from ephemeral pod names and return their pod counts and lifetimes."""
    pods = (
        samples.where(is_finite("value"))
        .select(
            *fill_null_keys(*SCOPE_KEYS),
            *alias_columns(namespace=label("namespace"), pod=label("pod")),
            "ts"
        )
        .where("namespace != '' AND pod != ''")
        .groupBy(*SCOPE_KEYS, "namespace", "pod")
        .agg(*alias_columns(first_ts=F.min("ts"), last_ts=F.max("ts")))
    )
    joined_labels = label_join(
        "labels", "qualified_name", "/", ["namespace", "deployment"]
    )
    return (
        pods.withColumn("deployment", extract_deployment_name("pod"))
        .where("deployment != ''")
        .withColumn(
            "labels", expr("map('namespace', namespace, 'deployment', deployment)")
        )
        .withColumn("qualified_name", joined_labels["qualified_name"])
        .groupBy(*SCOPE_KEYS, "namespace", "deployment", "qualified_name")
        .agg(
            *alias_columns(
                pods=count("*"), first_ts=F.min("first_ts"), last_ts=F.max("last_ts")
            )
        )
    )
