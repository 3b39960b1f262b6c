"""One job per built-in dashboard panel, or group of panels that share their series."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rampline.operators.frames import union_by_name
from rampline.operators.ranges import LONGEST_WINDOW
from rampline.operators.requests import response_time_rollup, unify_load_tools
from rampline.operators.runs import filter_finished_runs
from rampline.panels import agents, cluster, jvm, pools, spans
from rampline.panels.catalog import CATALOG, RAW_TABLES, Catalog, Telemetry, is_panel_in
from rampline.panels.points import POINT_COLUMNS, evaluate_panels
from rampline.parallel import run_concurrently
from rampline.plans.metrics import read_samples, read_series
from rampline.plans.selection import Selection
from rampline.scratch import materialize, resolve_output_folder
from rampline.sources.inputs import read_table
from rampline.sources.slices import Slice, looks_back
from rampline.sources.snapshots import METADATA_COLUMNS, Capture, add_snapshot_metadata
from rampline.sources.storage import DayTable


def read_telemetry(selection: Selection, data_dir: str, catalog: Catalog) -> Telemetry:
    """Read the telemetry that the panels in ``catalog`` require for the needed runs."""
    table_names = catalog.reads | {
        "records" for source in catalog.sources if source.subject == "request_name"
    }
    return read_raw_tables(selection, data_dir, table_names)


def read_raw_tables(
    selection: Selection, data_dir: str, table_names: Iterable[str]
) -> Telemetry:
    """Read raw tables for the needed runs. ``table_names`` are ``Telemetry`` field names."""
    tables = {
        name: selection.read(data_dir, RAW_TABLES[name], LONGEST_WINDOW)
        for name in table_names
    }
    if "records" in tables:
        requests = unify_load_tools(tables["records"])
        tables |= {"requests": requests, "rollup": response_time_rollup(requests)}
    return Telemetry(add_snapshot_metadata(selection.needed), **tables)


def prepare_panel_snapshots(
    telemetry: Telemetry, catalog: Catalog
) -> tuple[Capture, DataFrame | None]:
    """Return the snapshot capture for the panels in ``catalog`` and any points that match no run."""
    run_points, unattributed = evaluate_panels(
        telemetry, catalog, keep=METADATA_COLUMNS
    )
    raw_tables = {
        RAW_TABLES[name]: getattr(telemetry, name) for name in sorted(catalog.reads)
    }
    is_covered = col("raw_table").isin(*raw_tables) & is_panel_in(catalog.panels)
    return Capture(run_points, raw_tables, is_covered), unattributed


def dashboard_points(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    catalog: Catalog = CATALOG,
) -> DataFrame:
    """Snapshot the points of the catalog's panels per run, in the schema that checks expect.

    Span metrics, node metrics and the load generator's logs have no scope. Any of their points that
    cannot be attributed to a run are written to ``unattributed_points``.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    runs = filter_finished_runs(read_table(spark, data_dir, "test_runs"))
    selection = Selection(runs, runs, is_partial=False)
    telemetry = read_telemetry(selection, data_dir, catalog)
    capture, unattributed = prepare_panel_snapshots(telemetry, catalog)

    def write_unattributed_points() -> None:
        if unattributed is not None:
            table = DayTable(
                spark, f"{out_dir}/unattributed_points", order=["dashboard"]
            )
            timestamps = union_by_name(
                *[df.select("ts") for df in capture.raw_tables.values()]
            )
            table.replace_days(unattributed, covering=timestamps)

    points, _ = run_concurrently(
        spark, lambda: selection.points(capture, out_dir), write_unattributed_points
    )
    return points.where("NOT before_start").select(*POINT_COLUMNS)


@looks_back
def db_pool_connections(spark: SparkSession, data_dir: str | Slice) -> DataFrame:
    """Chart active, idle and pending database connections per pool and pod."""
    return pools.db_pool_connections(read_series(spark, data_dir))


@looks_back
def db_pool_timings(spark: SparkSession, data_dir: str | Slice) -> DataFrame:
    """Chart acquire, usage and creation times, queries and timeouts for each database pool."""
    return pools.db_pool_timings(read_series(spark, data_dir))


@looks_back
def saturated_db_pools(spark: SparkSession, data_dir: str | Slice) -> DataFrame:
    """Find the timestamps at which an instance used over 80% of its database connection pool."""
    return pools.saturated_db_pools(read_series(spark, data_dir))


@looks_back
def http_pool_usage(spark: SparkSession, data_dir: str | Slice) -> DataFrame:
    """Chart connection pool utilization for each HTTP client."""
    return pools.http_pool_usage(read_series(spark, data_dir))


@looks_back
def http_request_panels(spark: SparkSession, data_dir: str | Slice) -> DataFrame:
    """Chart rate, errors and mean duration of each service's inbound and outbound HTTP requests."""
    return pools.http_requests(read_series(spark, data_dir))


@looks_back
def jvm_gauge_panels(spark: SparkSession, data_dir: str | Slice) -> DataFrame:
    """Union the JVM's CPU, load, thread and file-descriptor panels into one table."""
    return jvm.gauge_panels(read_series(spark, data_dir))


@looks_back
def jvm_counter_panels(spark: SparkSession, data_dir: str | Slice) -> DataFrame:
    """Chart log events per level and the growth of the young and old generation."""
    return jvm.counter_panels(read_series(spark, data_dir))


@looks_back
def gc_pauses(spark: SparkSession, data_dir: str | Slice) -> DataFrame:
    """Chart minor and major garbage collections by cause."""
    return jvm.gc_pauses(read_series(spark, data_dir))


@looks_back
def jvm_memory_usage(spark: SparkSession, data_dir: str | Slice) -> DataFrame:
    """Chart JVM memory usage per pool, per area and in total."""
    return jvm.memory_usage(read_series(spark, data_dir))


@looks_back
def pod_cpu_of_limit(spark: SparkSession, data_dir: str | Slice) -> DataFrame:
    """Chart each pod's CPU usage as a percentage of its limit, and the average per namespace."""
    return cluster.pod_cpu_of_limit(read_series(spark, data_dir))


@looks_back
def container_cpu_of_limit(spark: SparkSession, data_dir: str | Slice) -> DataFrame:
    """Chart each container's CPU usage as a percentage of its own limit."""
    return cluster.container_cpu_of_limit(read_series(spark, data_dir))


@looks_back
def cpu_throttling(spark: SparkSession, data_dir: str | Slice) -> DataFrame:
    """Chart the fraction of CPU periods in which each container was throttled."""
    return cluster.cpu_throttling(read_series(spark, data_dir))


@looks_back
def pod_memory(spark: SparkSession, data_dir: str | Slice) -> DataFrame:
    """Chart the working-set memory of each pod on its node."""
    return cluster.pod_memory(read_series(spark, data_dir))


@looks_back
def node_cpu(spark: SparkSession, data_dir: str | Slice) -> DataFrame:
    """Chart CPU utilization for each cluster node."""
    return cluster.node_cpu(read_series(spark, data_dir))


def container_restarts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Chart container restarts, and write ``restart_annotations`` for the moments they happened."""
    samples = read_samples(spark, data_dir)
    restarts = materialize(cluster.container_restarts(samples))
    table = DayTable(
        spark, f"{resolve_output_folder(spark, out_dir)}/restart_annotations", "tick_ts"
    )
    table.replace_days(
        cluster.restart_annotations(restarts), covering=samples.select("ts")
    )
    return restarts


def resource_limits_table(spark: SparkSession, data_dir: str | Slice) -> DataFrame:
    """List the history of each pod's CPU and memory limits."""
    return cluster.resource_limits(read_series(spark, data_dir))


def pod_workloads(spark: SparkSession, data_dir: str | Slice) -> DataFrame:
    """Derive deployment names from ephemeral pod names."""
    return cluster.pod_workloads(read_samples(spark, data_dir))


def container_cpu_memory(spark: SparkSession, data_dir: str | Slice) -> DataFrame:
    """Chart CPU and memory usage of each run's containers, with gaps shown as nulls."""
    points = read_table(spark, data_dir, "agent_points")
    return agents.container_cpu_memory(points, read_table(spark, data_dir, "test_runs"))


def container_io_network(spark: SparkSession, data_dir: str | Slice) -> DataFrame:
    """Chart each container's block I/O and network byte counters."""
    return agents.container_io_network(read_table(spark, data_dir, "agent_points"))


def recorder_gc(spark: SparkSession, data_dir: str | Slice) -> DataFrame:
    """Compute garbage collection counts and durations from flight-recorder events."""
    return agents.recorder_gc(read_table(spark, data_dir, "agent_points"))


def recorder_resources(spark: SparkSession, data_dir: str | Slice) -> DataFrame:
    """Chart peak CPU, heap, thread and container usage from the flight recorder."""
    return agents.recorder_resources(read_table(spark, data_dir, "agent_points"))


@looks_back
def span_latency_p95(spark: SparkSession, data_dir: str | Slice) -> DataFrame:
    """Chart the 95th percentile span duration from stored histograms."""
    return spans.latency_p95(read_series(spark, data_dir))


@looks_back
def span_throughput(spark: SparkSession, data_dir: str | Slice) -> DataFrame:
    """Chart spans per second from stored call counters."""
    return spans.throughput(read_series(spark, data_dir))


def span_percentile_table(spark: SparkSession, data_dir: str | Slice) -> DataFrame:
    """Tabulate the time-averaged median, 95th and 99th percentile span duration."""
    return spans.percentile_table(read_series(spark, data_dir))


def span_count_table(spark: SparkSession, data_dir: str | Slice) -> DataFrame:
    """Tabulate span counts per service, span name and hour."""
    return spans.count_table(read_series(spark, data_dir))
