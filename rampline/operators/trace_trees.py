"""Reconstruct trace trees, handling missing parents, cycles and arbitrarily large traces.

Depths are computed by pointer jumping: every span points to an ancestor, and each iteration moves
the pointer to that ancestor's ancestor, so a trace of depth d takes about log2(d) iterations.
Regular traces are processed as arrays in a single row. Oversized traces use distributed joins,
salted to avoid skew because most spans in a wide trace point to the same ancestor.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    log2,
    size,
    struct,
    transform,
    unix_micros,
)

from rampline.operators.frames import (
    with_columns_evaluated_once,
    alias_columns,
    union_by_name,
)
from rampline.operators.skew import lookup, split_oversized
from rampline.operators.traces import deduplicate_spans
from rampline.scratch import materialize, materialize_to_table


def build_trace_trees(spans: DataFrame, max_spans_in_row: int = 2048) -> DataFrame:
    """Return each span's top-level ancestor, depth, child count and offset from the trace start.

    A top-level span has no parent in its trace. A span is ``orphaned`` unless its top-level
    ancestor is a true root. Spans in or below a cycle have a null ``top_span_id`` and ``depth``.
    """
    unique_spans = materialize(
        deduplicate_spans(
            spans, "parent_span_id", unix_micros("start_ts").alias("start_us")
        )
    )
    regular, oversized = split_oversized(unique_spans, ["trace_id"], max_spans_in_row)
    trees = _build_trees_with_arrays(regular)
    return (
        trees
        if oversized is None
        else trees.unionByName(_build_trees_with_joins(oversized))
    )


def _build_trees_with_arrays(spans: DataFrame) -> DataFrame:
    traces = (
        spans.groupBy("trace_id")
        .agg(
            collect_list(struct("span_id", "parent_span_id", "start_us")).alias("spans")
        )
        .selectExpr("trace_id", "spans", "spans.span_id AS ids")
    )
    # Spans are referenced by array index; a top-level span is its own parent.
    parent_indices = expr("""transform(spans, (span, at) -> transform(
               array(int(array_position(ids, span.parent_span_id))),
               found -> if(found > 0, found - 1, at))[0])""")
    traces = with_columns_evaluated_once(
        traces, parents=parent_indices, first_us=array_min("spans.start_us")
    )

    def make_pointer(ancestor_index: Column, steps: Column) -> Column:
        return struct(*alias_columns(up=ancestor_index, steps=steps))

    def advance_pointers(pointers: Column, _: Column) -> Column:
        return transform(
            pointers,
            lambda p: make_pointer(pointers[p.up].up, p.steps + pointers[p.up].steps),
        )

    initial = transform(
        "parents", lambda parent, i: make_pointer(parent, (parent != i).cast("int"))
    )
    iterations = array_repeat(lit(0), ceil(log2(size("spans"))).cast("int"))
    traces = with_columns_evaluated_once(
        traces,
        pointers=aggregate(
            iterations,
            initial.cast("array<struct<up int, steps int>>"),
            advance_pointers,
        ),
    )
    rows_sql = """transform(pointers, (own, at) -> struct(
        ids[at] AS span_id,
        if(parents[own.up] = own.up, ids[own.up], NULL) AS top_span_id,
        if(parents[own.up] = own.up, own.steps, NULL) AS depth,
        spans[own.up].parent_span_id IS NOT NULL AS orphaned,
        bigint(size(parents) - size(array_remove(parents, at)) - int(parents[at] = at)) AS children,
        spans[at].start_us - first_us AS offset_us))"""
    return traces.selectExpr("trace_id", f"inline({rows_sql})")


def _build_trees_with_joins(spans: DataFrame) -> DataFrame:
    span_key = ["trace_id", "span_id"]
    with_parent = spans.where("parent_span_id != span_id")
    known_ids = spans.selectExpr("trace_id", "span_id AS up", "true AS is_known")
    parent_pointers = spans.withColumn("up", coalesce("parent_span_id", "span_id"))
    pointers = materialize_to_table(
        lookup(parent_pointers, known_ids, ["trace_id", "up"], spread_by="span_id")
        .withColumn("at_top", expr("is_known IS NULL OR up = span_id"))
        .selectExpr(
            *span_key,
            "if(at_top, span_id, up) AS up",
            "if(at_top, 0L, 1L) AS steps",
            "at_top",
            "parent_span_id IS NOT NULL AS orphaned",
        )
    )
    unresolved_count = pointers.where("NOT at_top").count()
    previous_count = None
    # Stop when an iteration resolves no spans: the rest can never reach a top-level span.
    while unresolved_count and unresolved_count != previous_count:
        ancestors = pointers.selectExpr(
            "trace_id", "span_id AS up", "struct(*) AS ancestor"
        )
        unresolved = pointers.where("NOT at_top")
        advanced = lookup(
            unresolved, ancestors, ["trace_id", "up"], spread_by="span_id"
        ).selectExpr(
            *span_key,
            "ancestor.up",
            "steps + ancestor.steps AS steps",
            "ancestor.at_top",
            "ancestor.orphaned",
        )
        pointers = materialize_to_table(pointers.where("at_top").unionByName(advanced))
        unresolved_count, previous_count = (
            pointers.where("NOT at_top").count(),
            unresolved_count,
        )

    child_counts = with_parent.groupBy(
        "trace_id", col("parent_span_id").alias("span_id")
    ).count()
    trace_starts = spans.groupBy("trace_id").agg(F.min("start_us").alias("first_us"))
    return (
        lookup(spans, trace_starts, ["trace_id"], spread_by="span_id")
        .join(pointers, span_key)
        .join(child_counts, span_key, "left")
        .selectExpr(
            *span_key,
            "if(at_top, up, NULL) AS top_span_id",
            "int(if(at_top, steps, NULL)) AS depth",
            "orphaned",
            "coalesce(count, 0) AS children",
            "start_us - first_us AS offset_us",
        )
    )


def get_requested_traces(spans: DataFrame, requested: DataFrame) -> DataFrame:
    """Return the spans of the ``requested`` traces with their depth, offset and a ``found`` flag.

    ``requested`` has one row per trace_id; its other columns are passed through. A trace with no
    spans gets one placeholder row with an empty span_id and ``found`` set to false.
    """
    span_key = ["trace_id", "span_id"]
    span_columns = ["parent_span_id", "service", "span_name", "start_ts", "duration_us"]
    unique_spans = materialize(deduplicate_spans(spans, *span_columns, "arrival_ts"))
    found_spans = lookup(unique_spans, requested, ["trace_id"], spread_by="span_id")
    missing_traces = requested.join(
        unique_spans.select("trace_id").distinct(), "trace_id", "left_anti"
    )
    return union_by_name(
        found_spans.join(build_trace_trees(unique_spans), span_key).withColumn(
            "found", lit(True)
        ),
        missing_traces.selectExpr("*", "'' AS span_id", "false AS found"),
    ).select(
        *span_key,
        "found",
        *requested.drop("trace_id").columns,
        *span_columns,
        "depth",
        "offset_us",
    )
