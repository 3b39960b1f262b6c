"""Catalog of built-in panels, keyed by dashboard and panel id."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws

from rampline.operators import logs
from rampline.operators.samples import Samples
from rampline.operators.targets import MetricTarget
from rampline.operators.traces import CALLS_METRIC, LATENCY_METRIC
from rampline.panels import agents, cluster, load, spans
from rampline.panels.metric_targets import METRIC_TARGETS

# Maps each raw ``Telemetry`` field to its input table.
RAW_TABLES = {
    "records": "load_requests",
    "samples": "metric_samples",
    "points": "agent_points",
    "lines": "log_entries",
}


@dataclass(frozen=True)
class Telemetry:
    """Input tables for panels. Tables that the selected panels do not need can be omitted.

    ``requests`` and their ``rollup`` are derived from the load tools' ``records``.
    """

    runs: DataFrame
    records: DataFrame | None = None
    requests: DataFrame | None = None
    rollup: DataFrame | None = None
    samples: Samples | None = None
    points: DataFrame | None = None
    lines: DataFrame | None = None


class Panel(NamedTuple):
    """A chart of the source column named by ``value``, filtered by the ``where`` predicate."""

    panel_id: int
    value: str
    unit: str
    where: str = "true"


@dataclass(frozen=True)
class PanelSource:
    """A source table shared by several panels, with its instance and series key columns.

    ``reads`` names its raw ``Telemetry`` table, and ``metrics`` the sample metrics it needs. For
    unscoped rows, ``subject`` is the column used to resolve a scope: service, node or request_name.
    """

    dashboard: str
    table: Callable[[Telemetry], DataFrame]
    instance: Sequence[str]
    series: Sequence[str]
    panels: Sequence[Panel]
    metrics: Sequence[str] = ()
    reads: str = "samples"
    subject: str | None = None


@dataclass(frozen=True)
class Catalog:
    """Panel definitions: ``targets`` for system metric panels and ``sources`` for all others."""

    targets: Sequence[MetricTarget] = ()
    sources: Sequence[PanelSource] = ()

    @property
    def panels(self) -> list[tuple[str, int]]:
        """The dashboard and id of each panel."""
        target_panels = dict.fromkeys(
            (target.dashboard, target.panel_id) for target in self.targets
        )
        source_panels = [
            (source.dashboard, panel.panel_id)
            for source in self.sources
            for panel in source.panels
        ]
        return [*target_panels, *source_panels]

    @property
    def reads(self) -> set[str]:
        """The ``Telemetry`` field names of the raw tables that the panels read."""
        return {source.reads for source in self.sources} | {
            "samples" for _ in self.targets
        }

    def only(self, panel_keys: Iterable[tuple[str, int]]) -> "Catalog":
        """Return a catalog filtered to the given (dashboard, panel id) pairs."""
        selected = set(panel_keys)
        filtered_sources = [
            replace(
                source,
                panels=[
                    p
                    for p in source.panels
                    if (source.dashboard, p.panel_id) in selected
                ],
            )
            for source in self.sources
        ]
        targets = [
            target
            for target in self.targets
            if (target.dashboard, target.panel_id) in selected
        ]
        return Catalog(
            targets, [source for source in filtered_sources if source.panels]
        )


def is_panel_in(panels: Iterable[tuple[str, int]]) -> Column:
    """Return a predicate matching rows whose (dashboard, panel id) pair is in ``panels``."""
    return concat_ws("/", "dashboard", "panel_id").isin(
        [f"{dashboard}/{panel_id}" for dashboard, panel_id in panels]
    )


_SOURCES = (
    PanelSource(
        "load",
        lambda data: data.rollup.where("ok"),
        reads="records",
        instance=["tool", "simulation"],
        series=["request_name"],
        panels=[
            Panel(52, "p50_ms", "ms"),
            Panel(31, "p99_ms", "ms"),
            Panel(66, "mean_ms", "ms"),
        ],
    ),
    PanelSource(
        "load",
        lambda data: load.throughput(data.requests),
        reads="records",
        instance=["tool", "simulation"],
        series=["request_name"],
        panels=[
            Panel(6, "passed_per_s", "per_s", "NOT is_total"),
            Panel(38, "passed_per_s", "per_s", "is_total"),
            Panel(39, "failed_per_s", "per_s", "NOT is_total"),
            Panel(37, "failed_per_s", "per_s", "is_total"),
            Panel(45, "failed_pct", "percent", "is_total"),
        ],
    ),
    PanelSource(
        "load",
        lambda data: load.errors(data.requests),
        reads="records",
        instance=["tool", "simulation"],
        series=["error"],
        panels=[Panel(44, "errors_per_s", "per_s")],
    ),
    PanelSource(
        "pod_metrics",
        lambda data: cluster.node_cpu(data.samples).withColumn(
            "node", cluster.extract_node_name("instance")
        ),
        metrics=[cluster.NODE_CPU],
        instance=[],
        series=["instance"],
        subject="node",
        panels=[Panel(101, "busy_pct", "percent")],
    ),
    PanelSource(
        "logs",
        lambda data: logs.log_rate(logs.with_level_key(data.lines), logs.LEVEL_KEY),
        reads="lines",
        instance=["service"],
        series=["level"],
        panels=[Panel(1, "lines_per_s", "per_s")],
    ),
    PanelSource(
        "load_logs",
        lambda data: logs.compute_response_rate(data.lines),
        reads="lines",
        instance=[],
        series=["request_name"],
        subject="request_name",
        panels=[Panel(64, "lines_per_s", "per_s")],
    ),
    PanelSource(
        "span_latency",
        lambda data: spans.latency_p95(data.samples),
        metrics=[LATENCY_METRIC],
        instance=["service"],
        series=["span_name"],
        subject="service",
        panels=[Panel(64, "p95_s", "s")],
    ),
    PanelSource(
        "span_latency",
        lambda data: spans.throughput(data.samples),
        metrics=[CALLS_METRIC],
        instance=["service"],
        series=["span_name"],
        subject="service",
        panels=[Panel(65, "spans_per_s", "per_s")],
    ),
    PanelSource(
        "recorder",
        lambda data: agents.recorder_resources(data.points, measurements=("jfr_cpu",)),
        reads="points",
        instance=["service"],
        series=["series"],
        panels=[Panel(2, "value", "percent")],
    ),
    PanelSource(
        "recorder",
        lambda data: agents.recorder_resources(
            data.points, measurements=("jfr_heap", "jfr_threads", "jfr_container")
        ),
        reads="points",
        instance=["service"],
        series=["series"],
        panels=[
            Panel(7, "value", "bytes", "measurement = 'jfr_heap'"),
            Panel(6, "value", "count", "measurement = 'jfr_threads'"),
            Panel(
                32,
                "value",
                "ms",
                "measurement = 'jfr_container' AND series ILIKE '%throttle%'",
            ),
            Panel(
                34,
                "value",
                "bytes",
                "measurement = 'jfr_container' AND series ILIKE '%memory%'",
            ),
        ],
    ),
    PanelSource(
        "recorder",
        lambda data: agents.recorder_gc(data.points),
        reads="points",
        instance=["service"],
        series=["generation"],
        panels=[
            Panel(3, "collections", "count", "generation = 'young'"),
            Panel(10, "max_ms", "ms", "generation = 'young'"),
            Panel(24, "total_ms", "ms", "generation = 'young'"),
            Panel(8, "collections", "count", "generation = 'old'"),
            Panel(12, "max_ms", "ms", "generation = 'old'"),
            Panel(22, "total_ms", "ms", "generation = 'old'"),
        ],
    ),
    PanelSource(
        "containers",
        lambda data: agents.container_usage(data.points, data.runs),
        reads="points",
        instance=["container"],
        series=["container"],
        panels=[Panel(1, "cpu_pct", "percent"), Panel(14, "memory_pct", "percent")],
    ),
)

CATALOG = Catalog(METRIC_TARGETS, _SOURCES)
