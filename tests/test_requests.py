"""Test load tool normalization, rank percentiles and approximate percentile error bounds."""

import math
from collections import defaultdict

from rampline.operators import requests as ops
from rampline.plans import requests
from rampline.plans.requests_sql import UNIFIED_REQUESTS
from tests.support.sql import run_sql
from tests.support.tables import frame, request, rows, write_tables


def test_percentiles_are_not_interpolated(spark):
    records = frame(
        spark, "load_requests", [request(n, n) for n in range(1, 7)] + [request(10, 9)]
    )
    rollup = ops.response_time_rollup(ops.unify_load_tools(records))
    assert rows(
        rollup, "n", "p50_ms", "p90_ms", "p95_ms", "p99_ms", "mean_ms", "stddev_ms"
    ) == [
        (1, 9, 9, 9, 9, 9.0, None),
        (6, 3, 5, 6, 6, 3.5, math.sqrt(3.5)),
    ]


def test_invalid_records_are_quarantined_with_a_reason(spark, tmp_path):
    records = [
        request(0, 1),
        request(1, 1, tool="Gatling"),
        request(2, 1, outcome="ok"),
        request(3, 1, tool="jmeter"),
        request(4, None),
        request(5, -1),
    ]
    source = write_tables(tmp_path / "in", load_requests=records)
    assert requests.unify_load_tools(spark, source, str(tmp_path)).count() == 1
    rejected = rows(spark.read.parquet(f"{tmp_path}/unusable_requests"), "ts", "reason")
    assert [reason for _, reason in rejected] == [
        "unknown tool",
        "unknown outcome",
        "unknown outcome",
        "no duration",
        "negative duration",
    ]


def test_new_tool_requires_only_a_column_mapping(spark):
    tools = {"k6": ops.ToolColumns("label", "success", passed="1", failed="0")}
    records = frame(
        spark, "load_requests", [request(0, 5, tool="k6", label="pay", success="0")]
    )
    unified = ops.unify_load_tools(records, tools)
    assert rows(unified, "simulation", "request_name", "ok", "error") == [
        ("", "pay", False, "")
    ]
    assert ops.get_rejected_records(records, tools).isEmpty()


def test_approx_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    durations = defaultdict(list)
    for row in run_sql(UNIFIED_REQUESTS, data_dir).to_pylist():
        system = row["system_under_test"]
        name = (row["test_environment"], row["request_name"])
        for group in [
            ("request", system, *name),
            ("system", system, "", ""),
            ("all", "", "", ""),
        ]:
            durations[group].append(row["duration_ms"])
    actual = rows(requests.approx_request_percentiles(spark, data_dir))
    assert [row[:4] for row in actual] == sorted(durations)
    for row in actual:
        values, (n, *estimates) = sorted(durations[row[:4]]), row[4:]
        assert n == len(values) and estimates == sorted(estimates)
        for p, estimate in zip(ops.REPORT_PERCENTILES, estimates):
            min_rank = max(1, math.floor(n * (p - 0.5) / 100))
            max_rank = min(n, math.ceil(n * (p + 0.5) / 100) + 1)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]
