"""Check query plans for predicate pushdown, column pruning and joins without broadcasts."""

import re

import pyarrow.parquet as pq
import pytest

from rampline.operators import checks as check_ops
from rampline.operators.chunks import Series
from rampline.operators.ranges import counter_rates
from rampline.plans import checks, gates, logs, requests, traces
from rampline.sources.inputs import read_table
from rampline.sources.slices import Slice
from tests.support.tables import (
    DAY,
    make_arrow_table,
    at,
    frame,
    panel_point,
    request,
    rows,
    run,
    sample,
    write_tables,
)


def get_plan(df) -> str:
    execution = df._jdf.queryExecution()
    return df.sparkSession._jvm.PythonSQLUtils.explainString(execution, "formatted")


def get_scan_details(df, field: str) -> str:
    return " ".join(re.findall(rf"^{field}: .*$", get_plan(df), re.MULTILINE))


@pytest.fixture(scope="module")
def by_day(tmp_path_factory) -> str:
    """Write day-partitioned tables whose second partition is corrupt, so any read of it fails."""
    base_dir = tmp_path_factory.mktemp("by_day")
    other_system = {"system_under_test": "other"}
    tables = {
        "load_requests": [request(100, 5), request(100, 5, **other_system)],
        "metric_samples": [sample(100, 1)],
        "agent_points": [],
        "panel_points": [panel_point(100, 1)],
    }
    for name, records in tables.items():
        valid_dir, corrupt_dir = (
            base_dir / f"{name}.parquet/day={at(day).date()}" for day in (0, DAY)
        )
        valid_dir.mkdir(parents=True)
        corrupt_dir.mkdir()
        pq.write_table(make_arrow_table(name, records), valid_dir / "sound.parquet")
        (corrupt_dir / "broken.parquet").write_text(
            "deliberately not Parquet, made up for the test"
        )
    runs = [
        run("first", 0, 200, tags=["gatling", "spring"]),
        run("second", DAY, DAY + 200),
    ]
    return write_tables(base_dir, test_runs=runs, rule_documents=[])


def test_metric_system_and_time_filters_are_pushed_down(cluster_like, by_day):
    input_slice = Slice(by_day, systems=["shop"], since=at(0), until=at(DAY))
    samples = read_table(cluster_like, input_slice, "metric_samples").where(
        "metric = 'hits_total'"
    )
    pushed_filters = get_scan_details(samples, "PushedFilters")
    assert "EqualTo(metric,hits_total)" in pushed_filters
    assert "EqualTo(system_under_test,shop)" in pushed_filters
    assert "GreaterThanOrEqual(ts," in pushed_filters
    assert "<= 2025-04-07" in get_scan_details(samples, "PartitionFilters")
    assert samples.count() == 1


@pytest.mark.parametrize(
    "job",
    [
        gates.load_test_gate,
        gates.resource_gate,
        checks.run_verdicts,
    ],
)
def test_evaluating_one_run_prunes_other_day_partitions(spark, by_day, job):
    assert set(rows(job(spark, by_day, run_ids=["first"]), "run_id")) == {("first",)}


@pytest.mark.parametrize(("max_listed", "expected"), [(2, 2), (1, 3)])
def test_checked_panel_filter_applies_only_within_max_listed(
    spark, max_listed, expected
):
    points = frame(
        spark, "panel_points", [panel_point(0, 1, panel_id=n) for n in (1, 2, 3)]
    )
    assert (
        points.where(check_ops.is_checked_panel(points.limit(2), max_listed)).count()
        == expected
    )


@pytest.mark.parametrize(
    ("job", "unused"),
    [
        (logs.log_rate, "line:"),
        (traces.service_graph, "attributes:"),
        (requests.load_response_times, "error:"),
    ],
)
def test_unused_columns_are_pruned(cluster_like, sample_dir, job, unused):
    read_schema = get_scan_details(job(cluster_like, sample_dir), "ReadSchema")
    assert read_schema and unused not in read_schema


@pytest.mark.parametrize(
    "job",
    [checks.check_requirements, traces.trace_logs],
)
def test_joins_remain_equi_joins_when_broadcast_is_disabled(
    cluster_like, sample_dir, job
):
    plan = get_plan(job(cluster_like, sample_dir))
    assert "SortMergeJoin" in plan
    assert "Broadcast" not in plan and "CartesianProduct" not in plan


@pytest.mark.parametrize("job", [logs.tail_app_logs, traces.search_traces])
def test_top_n_limit_is_applied_before_the_shuffle(cluster_like, sample_dir, job):
    assert re.search(
        r"row_number\(\), \d+, Partial", get_plan(job(cluster_like, sample_dir))
    )


def test_span_log_join_never_shuffles_on_trace_id_alone(cluster_like, sample_dir):
    plan = get_plan(traces.trace_logs(cluster_like, sample_dir))
    shuffles = re.findall(
        r"\) Exchange\nInput.*\b(?:span_id|line)#.*\nArguments: (.*)", plan
    )
    assert shuffles and all(re.search("span_id|_salt|cell", keys) for keys in shuffles)
