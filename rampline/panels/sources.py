"""Registry of the source tables that ``panel_targets`` rows can query, keyed by job name."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from rampline.functions.labels import extract_label_value
from rampline.keys import CONTAINER_KEYS, SCOPE_KEYS, SERVICE_KEYS, SIMULATION_KEYS
from rampline.operators import logs
from rampline.operators.traces import CALLS_METRIC, LATENCY_METRIC
from rampline.panels import agents, cluster, jvm, load, pools, spans
from rampline.panels.catalog import Telemetry

OF_RUN, OF_SERVICE = ("run_id",), ("service",)


@dataclass(frozen=True)
class Source:
    """A source table for panel queries.

    ``texts`` lists the dimension columns used to filter and name series, and ``values`` maps each
    chartable column to its unit. ``reads`` names the raw ``Telemetry`` input table; for samples,
    only ``metrics`` are read. Rows are joined to runs on their timestamp and the ``owner`` columns.
    """

    table: Callable[[Telemetry], DataFrame]
    texts: Sequence[str]
    values: Mapping[str, str | None]
    metrics: Sequence[str] = ()
    reads: str = "samples"
    owner: Sequence[str] = SCOPE_KEYS


_JVM_SERIES = [*SERVICE_KEYS, "panel", "series", "member"]
_SPAN_LABELS = ["span_name", "request_name"]

SOURCES = {
    "load_response_times": Source(
        lambda data: data.rollup.where("ok"),
        [*SIMULATION_KEYS, "request_name"],
        {"p50_ms": "ms", "p99_ms": "ms", "mean_ms": "ms"},
        reads="records",
    ),
    "load_throughput": Source(
        lambda data: load.throughput(data.requests),
        [*SIMULATION_KEYS, "request_name", "is_total"],
        {"passed_per_s": "per_s", "failed_per_s": "per_s", "failed_pct": "percent"},
        reads="records",
    ),
    "load_errors": Source(
        lambda data: load.errors(data.requests),
        [*SIMULATION_KEYS, "error"],
        {"errors": "count", "errors_per_s": "per_s", "pct_of_requests": "percent"},
        reads="records",
    ),
    "jvm_gauge_panels": Source(
        lambda data: jvm.gauge_panels(data.samples),
        _JVM_SERIES,
        {"value": None},
        [metric for metrics in jvm.GAUGE_PANELS.values() for metric in metrics],
    ),
    "jvm_counter_panels": Source(
        lambda data: jvm.counter_panels(data.samples),
        _JVM_SERIES,
        {"value": None},
        [jvm.LOG_EVENTS, *jvm.GROWTH_COUNTERS],
    ),
    "gc_pauses": Source(
        lambda data: jvm.gc_pauses(data.samples),
        [*SERVICE_KEYS, "generation", "cause"],
        {"collections_per_s": "per_s", "mean_pause_s": "s", "max_pause_s": "s"},
        [jvm.GC_PAUSE + suffix for suffix in ("count", "sum", "max")],
    ),
    "jvm_memory_usage": Source(
        lambda data: jvm.memory_usage(data.samples),
        [*SERVICE_KEYS, "level", "name"],
        {"mean_used_bytes": "bytes", "used_share": "share"},
        [jvm.MEMORY_USED, jvm.MEMORY_MAX],
    ),
    "db_pool_connections": Source(
        lambda data: pools.db_pool_connections(data.samples),
        [*SERVICE_KEYS, "pool", "pod"],
        {"active": "count", "idle": "count", "pending": "count"},
        [pools.DB_POOL + state for state in ("active", "idle", "pending")],
    ),
    "db_pool_timings": Source(
        lambda data: pools.db_pool_timings(data.samples).withColumn(
            "pool", extract_label_value("pool")
        ),
        [*SERVICE_KEYS, "label_set", "pool"],
        {f"{phase}_s": "s" for phase in pools.DB_POOL_PHASES}
        | {"queries_per_s": "per_s", "timeouts_per_s": "per_s"},
        [*pools.DB_POOL_TIMERS, pools.DB_POOL_TIMEOUTS],
    ),
    "http_pool_usage": Source(
        lambda data: pools.http_pool_usage(data.samples),
        [*SERVICE_KEYS, "httpclient"],
        {
            "in_use": "share",
            "total_max": "count",
            "pending": "count",
            "route_max": "count",
        },
        pools.HTTP_POOL_GAUGES,
    ),
    "http_request_panels": Source(
        lambda data: pools.http_requests(data.samples),
        [*SERVICE_KEYS, "side", "uri"],
        {"requests_per_s": "per_s", "errors_per_s": "per_s", "mean_s": "s"},
        pools.HTTP_TIMERS,
    ),
    "container_cpu_of_limit": Source(
        lambda data: cluster.container_cpu_of_limit(data.samples),
        CONTAINER_KEYS,
        {"pct": "percent"},
        [cluster.CPU_USAGE, cluster.LIMITS],
    ),
    "pod_cpu_of_limit": Source(
        lambda data: cluster.pod_cpu_of_limit(data.samples),
        [*SCOPE_KEYS, "panel", "namespace", "pod", "node"],
        {"pct": "percent"},
        [cluster.CPU_USAGE, cluster.LIMITS],
    ),
    "cpu_throttling": Source(
        lambda data: cluster.cpu_throttling(data.samples),
        [*CONTAINER_KEYS, "service", "label_set"],
        {"ratio_1m": "share", "ratio_2m": "share"},
        [cluster.THROTTLED_PERIODS, cluster.CPU_PERIODS],
    ),
    "pod_memory": Source(
        lambda data: cluster.pod_memory(data.samples),
        [*SCOPE_KEYS, "namespace", "pod", "node", "legend"],
        {"working_set_bytes": "bytes"},
        [cluster.WORKING_SET],
    ),
    "container_restarts": Source(
        lambda data: cluster.container_restarts(data.samples),
        [*SERVICE_KEYS, "label_set", "pod", "container", "restarted"],
        {"increase_10m": "count", "delta_1m": "count"},
        [cluster.RESTARTS],
    ),
    "recorder_resources": Source(
        lambda data: agents.recorder_resources(data.points),
        [*SERVICE_KEYS, "measurement", "series"],
        {"value": None},
        reads="points",
    ),
    "recorder_gc": Source(
        lambda data: agents.recorder_gc(data.points),
        [*SERVICE_KEYS, "generation"],
        {"collections": "count", "max_ms": "ms", "total_ms": "ms"},
        reads="points",
    ),
    "container_cpu_memory": Source(
        lambda data: agents.container_usage(data.points, data.runs),
        ["container"],
        {"cpu_pct": "percent", "memory_pct": "percent"},
        reads="points",
        owner=OF_RUN,
    ),
    "container_io_network": Source(
        lambda data: agents.container_io_network(data.points),
        [*SCOPE_KEYS, "container"],
        dict.fromkeys(
            ["read_bytes", "written_bytes", "received_bytes", "sent_bytes"], "bytes"
        ),
        reads="points",
    ),
    "log_rate": Source(
        lambda data: logs.log_rate(logs.with_level_key(data.lines), logs.LEVEL_KEY),
        [*SERVICE_KEYS, "level"],
        {"line_count": "count", "lines_per_s": "per_s"},
        reads="lines",
    ),
    "span_latency_p95": Source(
        lambda data: spans.latency_p95(data.samples, labels=_SPAN_LABELS),
        ["service", *_SPAN_LABELS],
        {"p95_s": "s"},
        [LATENCY_METRIC],
        owner=OF_SERVICE,
    ),
    "span_throughput": Source(
        lambda data: spans.throughput(data.samples, labels=_SPAN_LABELS),
        ["service", *_SPAN_LABELS, "legend"],
        {"spans_per_s": "per_s"},
        [CALLS_METRIC],
        owner=OF_SERVICE,
    ),
}
