"""Operators on sampled traces: search, service graph, log correlation and span metrics."""

from collections.abc import Sequence
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    inline,
    lit,
    min_by,
    pmod,
    regexp_extract_all,
    row_number,
    struct,
    unix_micros,
)

from rampline.functions.labels import fill_null_keys, or_empty, sanitize_label_names
from rampline.functions.times import (
    HOUR,
    MINUTE,
    TICK,
    ceil_time,
    floor_time,
    shift_time,
    to_utc_date,
)
from rampline.keys import SCOPE_KEYS
from rampline.operators.frames import with_columns_evaluated_once, alias_columns
from rampline.operators.ordered import with_running_totals
from rampline.operators.skew import lookup
from rampline.scratch import materialize

# Span attributes that load scripts use to tag their requests.
RUN_ATTRIBUTE = "test-run-id"
REQUEST_ATTRIBUTE = "request-name"

SPAN_SERIES = ("service", "span_name", "request_name")
CALLS_METRIC = "traces_spanmetrics_calls_total"
LATENCY_METRIC = "traces_spanmetrics_latency_bucket"

# Upper bounds of the latency histogram in seconds, as written in the label "le".
LATENCY_BOUNDS = tuple(
    "0.002 0.004 0.008 0.016 0.032 0.064 0.128 0.256 0.512 1.02 2.05 4.1".split()
)
# One sample per bound, plus one for the +Inf bucket and one for the call count.
SAMPLES_PER_COUNTER = len(LATENCY_BOUNDS) + 2

_TRACE_ID_PATTERN = "(?<![0-9a-f])[0-9a-f]{32}(?![0-9a-f])"
_SALTS = 16


def span_run_id() -> Column:
    """Return the run id from the span's attributes, or null if absent."""
    return col("attributes")[RUN_ATTRIBUTE]


def span_request_name() -> Column:
    """Return the request name from the span's attributes, or null if absent."""
    return col("attributes")[REQUEST_ATTRIBUTE]


def span_end() -> Column:
    """Return the span's end timestamp, treating a null or negative duration as zero."""
    return expr("timestamp_micros(unix_micros(start_ts) + greatest(duration_us, 0))")


def deduplicate_spans(spans: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate resent spans, keeping the ids and ``columns`` of the earliest arrival."""
    return (
        spans.groupBy("trace_id", "span_id")
        .agg(min_by(struct(*columns), "arrival_ts").alias("span"))
        .select("trace_id", "span_id", "span.*")
    )


def get_traces(spans: DataFrame, trace_ids: DataFrame | Sequence[str]) -> DataFrame:
    """Filter spans by ``trace_ids``, given as a list or a DataFrame with a ``trace_id`` column."""
    if isinstance(trace_ids, DataFrame):
        return spans.join(trace_ids, "trace_id", "left_semi")
    return spans.where(col("trace_id").isin(list(trace_ids)))


def _top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: list, limit: int, rank_column: str
) -> DataFrame:
    """Keep the top rows per group. Spark limits each task pre-shuffle, so large groups are safe."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, rank).where(col(rank_column) <= limit)


def search_traces(
    spans: DataFrame, condition: Column, trace_limit: int = 20, span_limit: int = 3
) -> DataFrame:
    """Find the longest traces per run and service in which a single span satisfies ``condition``.

    The condition can use service, span_name, duration_us, run_id and request_name. Each trace's
    longest matching spans are returned, but its duration is computed over all of its spans.
    """
    unique_spans = deduplicate_spans(
        spans,
        "service",
        "span_name",
        "start_ts",
        "duration_us",
        *alias_columns(run_id=span_run_id(), request_name=span_request_name()),
    )
    trace_durations = unique_spans.groupBy("trace_id").agg(
        (unix_micros(F.max(span_end())) - unix_micros(F.min("start_ts"))).alias(
            "trace_duration_us"
        )
    )
    group_key = ["run_id", "service"]
    trace_key = ["run_id", "service", "trace_id"]
    span_columns = ["span_id", "span_name", "duration_us"]
    matching = unique_spans.where(condition).dropna(subset=group_key)
    traces = (
        _top_n_per_group(
            matching,
            trace_key,
            [desc("duration_us"), "span_id"],
            span_limit,
            "span_rank",
        )
        .groupBy(*trace_key)
        .agg(collect_list(struct("span_rank", *span_columns)).alias("top_spans"))
        .join(trace_durations, "trace_id")
    )
    return (
        _top_n_per_group(
            traces,
            group_key,
            [desc("trace_duration_us"), "trace_id"],
            trace_limit,
            "trace_rank",
        )
        .select("*", inline("top_spans"))
        .select(
            *group_key,
            "trace_rank",
            "span_rank",
            "trace_id",
            "trace_duration_us",
            *span_columns,
        )
    )


def build_service_graph(spans: DataFrame) -> DataFrame:
    """Build caller-to-callee edges from spans whose parent belongs to a different service."""
    unique_spans = deduplicate_spans(spans, "parent_span_id", "service", "duration_us")
    parents = unique_spans.selectExpr(
        "trace_id", "span_id AS parent_span_id", "service AS caller"
    )
    return (
        unique_spans.withColumnRenamed("service", "callee")
        .join(parents, ["trace_id", "parent_span_id"])
        .where("caller != callee AND span_id IS NOT NULL")
        .groupBy("caller", "callee")
        .agg(
            count("*").alias("calls"),
            count_distinct("trace_id").alias("traces"),
            expr("avg(if(duration_us >= 0, duration_us, NULL)) AS mean_duration_us"),
        )
    )


def _extract_trace_ids() -> Column:
    """Explode a log line into one row per distinct trace id."""
    trace_ids = array_distinct(regexp_extract_all("line", lit(_TRACE_ID_PATTERN), 0))
    return explode(trace_ids).alias("trace_id")


def find_traces_with_errors(logs: DataFrame) -> DataFrame:
    """Return the trace ids referenced in ERROR logs, each with its count of ``error_lines``."""
    trace_refs = logs.where(col("labels")["level"] == "ERROR").select(
        _extract_trace_ids()
    )
    return trace_refs.groupBy("trace_id").agg(count("*").alias("error_lines"))


def join_spans_to_logs(
    spans: DataFrame, logs: DataFrame, margin: timedelta = HOUR
) -> DataFrame:
    """Join each span to log lines that contain its trace id and fall within ``margin`` of the span.

    Log lines are bucketed by time and a salt to spread hot traces across tasks. Spans look up
    their trace's buckets with a salted join and are replicated only to those in their time range.
    """

    def floor_to_period(timestamp: Column | str) -> Column:
        return floor_time(timestamp, 4 * margin + MINUTE)

    bucket = struct(
        floor_to_period("ts").alias("period"), pmod(F.hash("ts", "line"), lit(_SALTS))
    )
    trace_logs = materialize(
        logs.select(
            _extract_trace_ids(),
            *alias_columns(cell=bucket, log_ts=col("ts"), log_service=col("service")),
            "line",
        )
    )
    trace_buckets = trace_logs.groupBy("trace_id").agg(
        collect_set("cell").alias("cells")
    )
    range_start = shift_time("start_ts", -margin)
    range_end = shift_time(span_end(), margin)
    buckets_in_range = F.filter(
        "cells", lambda b: b.period.between(floor_to_period(range_start), range_end)
    )
    matched_spans = lookup(
        spans, trace_buckets, ["trace_id"], spread_by="span_id"
    ).dropna(subset="cells")
    span_ranges = deduplicate_spans(
        matched_spans,
        *alias_columns(first=range_start, last=range_end, near=buckets_in_range),
    )
    return (
        span_ranges.withColumn("cell", explode("near"))
        .join(trace_logs, ["trace_id", "cell"])
        .where("log_ts BETWEEN first AND last")
        .select("trace_id", "span_id", "log_ts", "log_service", "line")
    )


def span_series_columns() -> list[Column]:
    """Return the ``SPAN_SERIES`` columns with nulls filled."""
    return [
        *fill_null_keys("service", "span_name"),
        or_empty(span_request_name()).alias("request_name"),
    ]


def latency_counts(bounds: Sequence[str] = LATENCY_BOUNDS) -> dict[str, Column]:
    """Return aggregates counting all spans (``calls``) and spans per bound (``within_<i>``)."""
    bucket_counts = {
        f"within_{i}": expr(f"count_if(duration_us <= {int(Decimal(bound) * 10**6)})")
        for i, bound in enumerate(bounds)
    }
    return {"calls": count("*"), **bucket_counts}


def latency_buckets(bounds: Sequence[str] = LATENCY_BOUNDS) -> Column:
    """Unpivot the ``<count>_total`` columns into rows of ``le`` and ``bucket_count``."""
    finite_buckets = ", ".join(
        f"'{bound}', within_{i}_total" for i, bound in enumerate(bounds)
    )
    return expr(
        f"stack({len(bounds) + 1}, {finite_buckets}, '+Inf', calls_total) AS (le, bucket_count)"
    )


def span_counters(
    spans: DataFrame, bounds: Sequence[str] = LATENCY_BOUNDS, step: timedelta = TICK
) -> DataFrame:
    """Compute cumulative ``latency_counts`` (``<count>_total``) per series and tick with spans."""
    counts = latency_counts(bounds)
    per_tick = (
        deduplicate_spans(spans, *span_series_columns(), "start_ts", "duration_us")
        .where("duration_us >= 0")
        .groupBy(*SPAN_SERIES, ceil_time(span_end(), step).alias("tick_ts"))
        .agg(*alias_columns(**counts))
    )
    totals = {f"{name}_total": name for name in counts}
    counters = with_running_totals(
        per_tick, SPAN_SERIES, "tick_ts", to_utc_date("tick_ts"), **totals
    )
    return counters.drop(*counts)


def counters_as_samples(
    counters: DataFrame, bounds: Sequence[str] = LATENCY_BOUNDS
) -> DataFrame:
    """Convert counters per series and ``ts`` to the scraped sample schema for the span panels."""
    samples_sql = f"""stack(2, '{LATENCY_METRIC}', le, bucket_count,
                           '{CALLS_METRIC}', NULL, if(le = '+Inf', calls_total, NULL))
                  AS (metric, bound, value)"""
    dimensions = expr(
        f"map('span_name', span_name, '{REQUEST_ATTRIBUTE}', request_name)"
    )
    labels = expr(
        "if(bound IS NULL, dimensions, map_concat(dimensions, map('le', bound)))"
    )
    passthrough_columns = [
        c for c in counters.columns if c not in SPAN_SERIES and not c.endswith("_total")
    ]
    return (
        with_columns_evaluated_once(
            counters, dimensions=sanitize_label_names(dimensions)
        )
        .select("*", latency_buckets(bounds))
        .selectExpr("*", samples_sql)
        .where("value IS NOT NULL")
        .select(
            *passthrough_columns,
            *[lit(None).cast("string").alias(name) for name in SCOPE_KEYS],
            "service",
            "metric",
            labels.alias("labels"),
            col("value").cast("double"),
        )
    )
