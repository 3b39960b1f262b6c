"""Tests for in-row and join-based trace tree construction, and for trace lookup."""

import re

from rampline.operators.trace_trees import build_trace_trees
from rampline.operators.traces import get_traces
from rampline.plans.traces_sql import TRACE_TREES
from rampline.sources.inputs import read_table
from tests.support.sql import assert_same_rows, run_sql
from tests.support.tables import frame, rows, span


def test_join_fallback_for_oversized_traces_matches_reference_sql(spark, data_dir):
    trees_df = build_trace_trees(
        read_table(spark, data_dir, "trace_spans"), max_spans_in_row=3
    )
    assert_same_rows(trees_df.toArrow(), run_sql(TRACE_TREES, data_dir))


def test_deep_span_chains_resolve_to_root(spark):
    chain_lengths = {"fits in a row": 2048, "does not": 2049}
    spans = [
        span(str(n), str(n - 1) if n else None, trace_id=trace_id)
        for trace_id, length in chain_lengths.items()
        for n in range(length)
    ]
    trees_df = build_trace_trees(frame(spark, "trace_spans", spans))
    assert trees_df.where("top_span_id = '0' AND depth = int(span_id)").count() == len(
        spans
    )


def test_high_fanout_trace_is_not_shuffled_by_trace_id_alone(cluster_like):
    spans = [
        span("root"),
        span("hub", "root"),
        *[span(str(n), "hub") for n in range(300)],
    ]
    trees_df = build_trace_trees(
        frame(cluster_like, "trace_spans", spans), max_spans_in_row=10
    )
    plan = cluster_like._jvm.PythonSQLUtils.explainString(
        trees_df._jdf.queryExecution(), "formatted"
    )
    shuffles = re.findall(r"\) Exchange\nInput.*\bspan_id#.*\nArguments: (.*)", plan)
    assert shuffles and all("span_id" in keys or "_salt" in keys for keys in shuffles)
    depth_counts_df = trees_df.groupBy("top_span_id", "depth", "children").count()
    assert sorted(map(tuple, depth_counts_df.collect())) == [
        ("root", 0, 1, 1),
        ("root", 1, 300, 1),
        ("root", 2, 0, 300),
    ]


def test_get_traces_accepts_list_or_dataframe_of_ids(spark):
    spans_df = frame(
        spark, "trace_spans", [span("1", trace_id="a"), span("2", trace_id="b")]
    )
    trace_ids_df = frame(spark, "trace_id string", [("b",), ("b",)])
    assert rows(get_traces(spans_df, ["a"]), "span_id") == [("1",)]
    assert rows(get_traces(spans_df, trace_ids_df), "span_id") == [("2",)]
