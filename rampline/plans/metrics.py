"""Jobs that store, select, evaluate and inventory metric series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_distinct,
    lit,
    map_from_entries,
    timestamp_micros,
    when,
)

from rampline.functions.labels import fill_template, label, label_entries
from rampline.keys import METRIC_SERIES_KEYS, SERVICE_KEYS
from rampline.operators import inventory, ranges, vectors
from rampline.operators import samples as ops
from rampline.operators.chunks import Series, unpack_samples
from rampline.operators.runs import assign_to_runs
from rampline.panels import cluster, jvm, pools
from rampline.scratch import hadoop_path, resolve_output_folder
from rampline.sources.inputs import read_table
from rampline.sources.series_store import SeriesStore
from rampline.sources.slices import Slice, looks_back
from rampline.sources.storage import DayTable

GAUGE_LEGEND = "{{__name__}} [{{ pod }}] on {{instance}}"


def read_samples(spark: SparkSession, data_dir: str | Slice) -> DataFrame:
    """Read the raw metric samples."""
    return read_table(spark, data_dir, "metric_samples")


def read_series(spark: SparkSession, data_dir: str | Slice) -> ops.Samples:
    """Read the input for range queries: raw samples if present, otherwise packed series."""
    data_slice = Slice.of(data_dir)
    fs, raw_path = hadoop_path(spark, f"{data_slice.data_dir}/metric_samples.parquet")
    store = SeriesStore(spark, data_slice.data_dir)
    if fs.exists(raw_path) or store.n_buckets() is None:
        return read_samples(spark, data_slice)
    return store.read(data_slice)


def _read_filtered_series(
    spark: SparkSession, data_dir: str | Slice, condition: Column
) -> Series:
    return ops.filter_series(read_series(spark, data_dir), condition)


def pack_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Pack metric samples once, so that rate and panel jobs can read them without a shuffle.

    Pass ``out_dir`` as the input to those jobs. Reloading a day overwrites only that day.
    Returns the number of stored series per day and metric.
    """
    store = SeriesStore(spark, resolve_output_folder(spark, out_dir)).load(
        read_samples(spark, data_dir)
    )
    in_block_chunks = store.read().pieces.where(
        "element_at(samples, -1).at >= block_start"
    )
    return in_block_chunks.groupBy("day", "metric").agg(
        count_distinct(*METRIC_SERIES_KEYS).alias("series_count")
    )


def sample_store(spark: SparkSession, out_dir: str) -> DayTable:
    """Return the daily table of cleaned samples, sorted by metric for row group skipping."""
    return DayTable(
        spark, f"{out_dir}/samples", order=["metric", *SERVICE_KEYS, "label_set"]
    )


def store_samples(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean metric samples, normalize their series keys and write them partitioned by day."""
    store = sample_store(spark, resolve_output_folder(spark, out_dir))
    samples = read_samples(spark, data_dir)
    series = Series.of(samples).deriving(labels=label_entries("labels"))
    hourly_chunks = series.by_hour().withColumns(
        {"labels": map_from_entries("labels"), "ts": timestamp_micros("hour")}
    )
    store.replace_days(
        hourly_chunks.drop("hour"),
        expand=unpack_samples,
        covering=samples.select("ts"),
        n_rows=series.count_samples(),
    )
    return store.read_with_day().select(*METRIC_SERIES_KEYS, "ts", "value", "day")


def select_series(
    spark: SparkSession,
    data_dir: str | Slice,
    *,
    namespaces: str = "acc|perf|staging",
    job_prefixes: Sequence[str] = ("zorvane", "billing", "catalog", "ledger", "depot"),
) -> DataFrame:
    """Select samples for container CPU, leased HTTP connections and warning or error log events."""
    pod_cpu = ops.selector(
        cluster.CPU_USAGE,
        label("container") != "POD",
        label("image") != "",
        ops.label_matches("namespace", namespaces),
    )
    leased = ops.selector(
        pools.HTTP_POOL + "total_connections", label("state") == "leased"
    )
    problem_logs = ops.selector(
        jvm.LOG_EVENTS,
        ops.label_in("level", ["warn", "error"]),
        ops.label_in("job", job_prefixes, by_prefix=True),
    )
    selector = (
        when(pod_cpu, "pod_cpu")
        .when(leased, "busy_clients")
        .when(problem_logs, "problem_logs")
    )
    series = ops.filter_series(
        read_samples(spark, data_dir), pod_cpu | leased | problem_logs
    )
    return (
        series.deriving(selector=selector)
        .samples()
        .where("selector != 'busy_clients' OR value > 0")
        .select("selector", *METRIC_SERIES_KEYS, "ts", "value")
    )


@looks_back
def align_to_grid(spark: SparkSession, data_dir: str | Slice) -> DataFrame:
    """Resample every series to a 15-second grid, forward-filling for up to five minutes."""
    return ranges.align_to_grid(_read_filtered_series(spark, data_dir, lit(True)))


@looks_back
def counter_rates(spark: SparkSession, data_dir: str | Slice) -> DataFrame:
    """Compute each counter's reset-adjusted increase and rate over a one-minute sliding window."""
    return ranges.counter_rates(
        _read_filtered_series(spark, data_dir, ops.is_counter())
    )


@looks_back
def instant_rates(spark: SparkSession, data_dir: str | Slice) -> DataFrame:
    """Compute each counter's instant rate from its last two samples."""
    return ranges.instant_rates(
        _read_filtered_series(spark, data_dir, ops.is_counter())
    )


@looks_back
def gauge_deltas(spark: SparkSession, data_dir: str | Slice) -> DataFrame:
    """Compute each gauge's delta over a one-minute sliding window."""
    return ranges.gauge_deltas(
        _read_filtered_series(spark, data_dir, ~ops.is_counter())
    )


def legend_summaries(spark: SparkSession, data_dir: str | Slice) -> DataFrame:
    """Build each run's legend table: a display name and summary values for every gauge series."""
    gauges = ops.filter_series(
        read_samples(spark, data_dir), ~ops.is_counter(), ["pod", "instance"]
    )
    grid_values = ranges.align_to_grid(gauges)
    run_values = assign_to_runs(
        grid_values, read_table(spark, data_dir, "test_runs"), "tick_ts"
    )

    def resolve_placeholder(name: str) -> Column:
        return col("metric" if name == "__name__" else name)

    with_legend = run_values.withColumn(
        "legend", fill_template(GAUGE_LEGEND, resolve_placeholder)
    )
    return vectors.reduce_series(
        with_legend, ["run_id", "service", "metric", "label_set", "legend"]
    )


def label_values(spark: SparkSession, data_dir: str | Slice) -> DataFrame:
    """List the values of every label and tag per scope, for cascading dashboard variables."""
    return inventory.get_label_values(
        {
            "samples": inventory.extract_label_pairs(read_samples(spark, data_dir)),
            "points": inventory.extract_label_pairs(
                read_table(spark, data_dir, "agent_points"), "tags"
            ),
            "logs": inventory.extract_label_pairs(
                read_table(spark, data_dir, "log_entries")
            ),
        }
    )


def series_cardinality(spark: SparkSession, data_dir: str | Slice) -> DataFrame:
    """Estimate series and label-value cardinality, for monitoring against the store limits."""
    points = read_table(spark, data_dir, "agent_points")
    return inventory.estimate_series_cardinality(read_samples(spark, data_dir), points)
