"""Jobs that process the spans of sampled traces."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from rampline.functions.patterns import is_full_match
from rampline.functions.times import HOUR, SECOND, from_micros
from rampline.operators import traces
from rampline.operators.trace_time import compute_time_breakdown
from rampline.operators.trace_trees import get_requested_traces, build_trace_trees
from rampline.parallel import run_concurrently
from rampline.scratch import materialize, resolve_output_folder
from rampline.sources.inputs import read_table
from rampline.sources.slices import Slice
from rampline.sources.span_store import SpanStore, create_trace_ids_df
from rampline.sources.storage import DayTable


def _read_spans(spark: SparkSession, data_dir: str | Slice) -> DataFrame:
    return read_table(spark, data_dir, "trace_spans")


def _read_spans_for_traces(
    spark: SparkSession, data_dir: str, trace_ids_df: DataFrame
) -> DataFrame:
    """Read all spans of the given traces across days. A span store prunes the day partitions."""
    store = SpanStore(spark, data_dir)
    if store.index.is_new():
        return traces.get_traces(_read_spans(spark, data_dir), trace_ids_df)
    return store.fetch(materialize(trace_ids_df))


def _read_complete_traces(spark: SparkSession, data_dir: str | Slice) -> DataFrame:
    """Read all spans of the traces that have at least one span in the slice."""
    spans = _read_spans(spark, data_dir)
    if not isinstance(data_dir, Slice):
        return spans
    return _read_spans_for_traces(
        spark, data_dir.data_dir, spans.select("trace_id").distinct()
    )


def _load_span_store(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> SpanStore:
    store = SpanStore(spark, f"{resolve_output_folder(spark, out_dir)}/span_store")
    return store.load(_read_spans(spark, data_dir))


def fetch_traces(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load spans into ``span_store``, then fetch the traces referenced by error logs from it."""
    store, error_traces = run_concurrently(
        spark,
        lambda: _load_span_store(spark, data_dir, out_dir),
        lambda: materialize(
            traces.find_traces_with_errors(read_table(spark, data_dir, "log_entries"))
        ),
    )
    return get_requested_traces(store.fetch(error_traces), error_traces)


def open_traces(
    spark: SparkSession, data_dir: str, trace_ids: Sequence[str]
) -> DataFrame:
    """Look up complete traces by ID and report the IDs that were not found.

    If ``data_dir`` is a span store, only those traces are read. Any other input is fully scanned.
    """
    trace_ids_df = create_trace_ids_df(spark, trace_ids)
    return get_requested_traces(
        _read_spans_for_traces(spark, data_dir, trace_ids_df), trace_ids_df
    )


def span_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Derive call counters and latency histograms from spans, stored as ``span_samples``."""
    spans = _read_spans(spark, data_dir)
    counters = materialize(traces.span_counters(spans))
    table = DayTable(
        spark,
        f"{resolve_output_folder(spark, out_dir)}/span_samples",
        order=["service"],
    )
    table.replace_days(
        counters.withColumnRenamed("tick_ts", "ts"),
        expand=traces.counters_as_samples,
        covering=spans.select(traces.span_end()),
        n_rows=counters.count() * traces.SAMPLES_PER_COUNTER,
    )
    return counters.select(
        *traces.SPAN_SERIES, "tick_ts", traces.latency_buckets(), "calls_total"
    )


def search_traces(
    spark: SparkSession,
    data_dir: str | Slice,
    *,
    longer_than_us: int = 100_000,
    shorter_than_us: int = 10_000_000,
    request_pattern: str = "[a-z_]+",
    limit: int = 20,
) -> DataFrame:
    """Find the longest traces with a slow span per run and service, and return the slow spans.

    A slice restricts which spans can match. Trace duration is still computed from all spans.
    """
    data_slice = Slice.of(data_dir)
    duration = col("duration_us")
    span_filter = (
        (duration > longer_than_us)
        & (duration < shorter_than_us)
        & is_full_match(col("request_name"), request_pattern)
        & data_slice.admits(services="service", runs="run_id", requests="request_name")
        & data_slice.covers("start_ts")
    )
    return traces.search_traces(
        _read_complete_traces(spark, data_dir), span_filter, limit
    )


def trace_tree(spark: SparkSession, data_dir: str | Slice) -> DataFrame:
    """Rebuild every trace as a tree, adding each span's topmost ancestor, depth and offset."""
    return build_trace_trees(_read_complete_traces(spark, data_dir))


def slow_trace_trees(
    spark: SparkSession, data_dir: str | Slice, *, limit: int = 20
) -> DataFrame:
    """Build the full span tree of each trace found by ``search_traces``."""
    slow_traces = search_traces(spark, data_dir, limit=limit)
    return build_trace_trees(
        traces.get_traces(_read_complete_traces(spark, data_dir), slow_traces)
    )


def trace_logs(spark: SparkSession, data_dir: str | Slice) -> DataFrame:
    """Join each span to the log lines that reference its trace within an hour of the span.

    A slice filters the spans and the log levels; log lines may come from any service.
    """
    spans = _read_spans(spark, data_dir)
    log_slice = replace(Slice.of(data_dir), services=())
    if log_slice.until:
        max_end_us = spans.agg(unix_micros(F.max(traces.span_end()))).first()[0]
        log_slice = replace(log_slice, until=from_micros(max_end_us or 0) + SECOND)
    logs = read_table(spark, log_slice.widened(HOUR, HOUR), "log_entries")
    return traces.join_spans_to_logs(spans, logs, margin=HOUR)


def service_graph(spark: SparkSession, data_dir: str | Slice) -> DataFrame:
    """Build the service dependency graph, with call counts and mean durations."""
    data_slice = Slice.of(data_dir)
    edges = traces.build_service_graph(_read_complete_traces(spark, data_dir))
    return edges.where(
        data_slice.admits(services="caller") | data_slice.admits(services="callee")
    )


def trace_time_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down span self time per run and request, alongside the baseline run's values."""
    return compute_time_breakdown(
        _read_spans(spark, data_dir), read_table(spark, data_dir, "test_runs")
    )
