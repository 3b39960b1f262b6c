"""Running a job on an input slice is equivalent to filtering its result on the full input."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, upper

from rampline.plans import dashboards, logs, metrics, traces
from rampline.sources.slices import Slice
from tests.support.sql import assert_same_rows
from tests.support.tables import collect_dicts

# Each case is (job, Slice field to filter on, corresponding output column).
CASES = {
    "rates": (metrics.counter_rates, "since", "tick_ts"),
    "gauges": (dashboards.pod_memory, "since", "tick_ts"),
    "log rate": (logs.log_rate, "since", "tick_ts"),
    "traces by service": (traces.search_traces, "services", "service"),
    "traces by run": (traces.search_traces, "runs", "run_id"),
    "pods": (dashboards.cpu_throttling, "pods", "pod"),
    "levels": (logs.log_rate, "levels", "level"),
    "replies": (logs.request_log_rate, "requests", "request_name"),
}


@pytest.mark.parametrize("case", CASES)
def test_sliced_result_matches_filtered_full_result(spark, sample_dir, case):
    job, slice_field, column = CASES[case]
    full_result = job(spark, sample_dir)
    values = sorted(row[column] for row in collect_dicts(full_result.select(column)))
    median = values[len(values) // 2]
    if slice_field == "since":
        input_slice = Slice(sample_dir, since=median)
        predicate = col(column) >= median
    else:
        input_slice = Slice(sample_dir, **{slice_field: [median]})
        predicate = upper(column) == median.upper()
    assert_same_rows(
        job(spark, input_slice).toArrow(), full_result.where(predicate).toArrow()
    )


def test_slicing_by_callee_service_returns_complete_traces(spark, sample_dir):
    spans = spark.read.parquet(f"{sample_dir}/trace_spans.parquet")
    service = (
        traces.service_graph(spark, sample_dir).orderBy(desc("calls")).first().callee
    )
    service_spans = spans.where(col("service") == service)
    expected = traces.trace_tree(spark, sample_dir).join(
        service_spans, "trace_id", "left_semi"
    )
    sliced = traces.trace_tree(spark, Slice(sample_dir, services=[service]))
    assert_same_rows(sliced.toArrow(), expected.toArrow())


def test_search_traces_respects_limit(spark, sample_dir):
    assert (
        traces.search_traces(spark, sample_dir, limit=2)
        .agg(F.max("trace_rank"))
        .first()[0]
        == 2
    )
