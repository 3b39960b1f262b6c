"""Break down request latency for each run by span self time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, min_by, struct, unix_micros

from rampline.functions.labels import fill_null_keys, or_empty
from rampline.functions.times import SECOND, to_micros
from rampline.operators.frames import alias_columns, union_by_name
from rampline.operators.ordered import running_max, aggregate_preceding_rows
from rampline.operators.runs import get_reference_runs
from rampline.operators.skew import lookup
from rampline.operators.traces import (
    deduplicate_spans,
    span_request_name,
    span_run_id,
    span_end,
)
from rampline.parallel import materialize_all
from rampline.scratch import materialize

_REQUEST_KEY = ["run_id", "request_name"]
_OPERATION_KEY = ["service", "span_name"]


def _compute_self_times(spans: DataFrame) -> DataFrame:
    """Return the span count and self time (excluding child spans) per trace and operation."""
    children = spans.where("parent_span_id != span_id").selectExpr(
        "trace_id",
        "parent_span_id AS span_id",
        "span_id AS child_id",
        "start AS child_start",
        "end AS child_end",
    )
    with_parent = lookup(children, spans, ["trace_id", "span_id"], spread_by="child_id")
    clipped_children = with_parent.dropna(subset="start").selectExpr(
        "trace_id",
        "span_id",
        "child_id",
        *_OPERATION_KEY,
        "greatest(start, child_start) AS start",
        "least(end, child_end) AS end",
    )
    # Order children by start and track the latest preceding end, so overlaps are counted once.
    with_preceding_end = aggregate_preceding_rows(
        clipped_children.where("start < end"),
        ["trace_id", "span_id"],
        ["start", "child_id"],
        floor(col("start") / to_micros(SECOND)),
        reached=running_max("end"),
    )
    child_time_sql = "greatest(end - greatest(start, reached), 0)"
    return (
        union_by_name(
            spans.selectExpr(
                "trace_id", *_OPERATION_KEY, "1 AS spans", "end - start AS self_us"
            ),
            with_preceding_end.selectExpr(
                "trace_id", *_OPERATION_KEY, f"-{child_time_sql} AS self_us"
            ),
        )
        .groupBy("trace_id", *_OPERATION_KEY)
        .agg(*alias_columns(spans=F.sum("spans"), self_us=F.sum("self_us")))
    )


def compute_time_breakdown(spans: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute mean self time per trace, and its baseline, by run, request, service and span name.

    Each trace takes its run and request from its earliest span that has a run id. The baseline
    value is null if the baseline run has no traces for the request, and 0 if they lack the span.
    """
    request = struct(
        *alias_columns(run_id=span_run_id(), request_name=or_empty(span_request_name()))
    )
    time_columns = alias_columns(
        start=unix_micros("start_ts"), end=unix_micros(span_end())
    )
    columns = [
        "parent_span_id",
        *fill_null_keys(*_OPERATION_KEY),
        *time_columns,
        request.alias("request"),
    ]
    unique_spans = materialize(deduplicate_spans(spans, *columns))
    trace_requests = (
        unique_spans.where("request.run_id IS NOT NULL")
        .groupBy("trace_id")
        .agg(min_by("request", struct("start", "span_id")).alias("request"))
        .select("trace_id", "request.*")
    )
    totals, trace_counts = materialize_all(
        _compute_self_times(unique_spans)
        .join(trace_requests, "trace_id")
        .groupBy(*_REQUEST_KEY, *_OPERATION_KEY)
        .agg(*alias_columns(spans=F.sum("spans"), self_us=F.sum("self_us"))),
        trace_requests.groupBy(*_REQUEST_KEY).agg(count("*").alias("traces")),
    )
    baseline_names = {
        name: f"baseline_{name}" for name in ("run_id", "traces", "spans", "self_us")
    }
    baseline_key = ["baseline_run_id", "request_name"]
    return (
        totals.join(trace_counts, _REQUEST_KEY)
        .join(
            get_reference_runs(runs).select("run_id", "baseline_run_id"),
            "run_id",
            "left",
        )
        .join(trace_counts.withColumnsRenamed(baseline_names), baseline_key, "left")
        .join(
            totals.withColumnsRenamed(baseline_names),
            [*baseline_key, *_OPERATION_KEY],
            "left",
        )
        .selectExpr(
            *_REQUEST_KEY,
            *_OPERATION_KEY,
            "spans",
            "self_us",
            "self_us / traces AS us_per_trace",
            "coalesce(baseline_self_us, 0) / baseline_traces AS baseline_us_per_trace",
        )
    )
