"""Jobs process packed rows instead of individual rows and size write tasks by row count."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rampline.operators import chunks, distributions, packing
from rampline.panels.cluster import WORKING_SET
from rampline.plans import metrics, traces
from rampline.sources.coverage import compute_coverage_stats
from rampline.sources.retention import TelemetryStore
from tests.support.tables import (
    HOUR,
    at,
    frame,
    request,
    rows,
    run,
    sample,
    span,
    write_tables,
)
from tests.test_packing import POINTS_SCHEMA, make_point
from tests.test_plans import get_plan


def spy_on_checkpoints(monkeypatch, module) -> list:
    checkpoints, materialize = [], module.materialize
    monkeypatch.setattr(
        module, "materialize", lambda df: checkpoints.append(df) or materialize(df)
    )
    return checkpoints


def test_distribution_points_are_packed_before_checkpointing(spark, monkeypatch):
    checkpoints = spy_on_checkpoints(monkeypatch, distributions)
    points = frame(
        spark, POINTS_SCHEMA, [make_point(n % 3, n, "web") for n in range(90)]
    ).coalesce(1)
    result = distributions.Distributions.of_points(points, ["series"])
    assert [df.count() for df in checkpoints] == [1]
    assert rows(result.packed) == [("web", [87, 88, 89])]


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(packing, "ROWS_PER_TASK", 100)


def assert_balanced_files(table_dir: Path, n_rows: int) -> None:
    row_counts = [
        pq.read_metadata(file).num_rows for file in table_dir.glob("day=*/*.parquet")
    ]
    assert sum(row_counts) == n_rows and max(row_counts) <= 2 * packing.ROWS_PER_TASK


def test_large_span_sample_partition_is_written_by_multiple_tasks(
    spark, tmp_path, small_tasks
):
    spans = [span(f"{n:x}", start_ts=at(15 * n)) for n in range(60)]
    traces.span_metrics(spark, write_tables(tmp_path, trace_spans=spans), tmp_path)
    assert_balanced_files(tmp_path / "span_samples", 60 * 14)


def make_high_volume_samples() -> list[dict]:
    return [sample(15 * n, n, pod=str(pod)) for n in range(20) for pod in range(40)]


def test_large_sample_partition_is_written_by_multiple_tasks(
    spark, tmp_path, small_tasks
):
    metrics.store_samples(
        spark,
        write_tables(tmp_path, metric_samples=make_high_volume_samples()),
        tmp_path,
    )
    assert_balanced_files(tmp_path / "samples", 800)


def test_coverage_stats_join_packed_timestamps(cluster_like):
    samples = [sample(t, 1) for t in (-601, -600, 0, 0, 649, 650)]
    runs = frame(
        cluster_like, "test_runs", [run("busy", 0, 650), run("idle", HOUR, 2 * HOUR)]
    )
    coverage = compute_coverage_stats(
        runs, {"metric_samples": frame(cluster_like, "metric_samples", samples)}
    )
    assert "arrays_zip(ts" in get_plan(coverage)
    assert rows(coverage, "run_id", "n_rows", "first_ts", "last_ts") == [
        ("busy", 4, at(-600), at(649)),
        ("idle", 0, None, None),
    ]


def test_raw_samples_are_packed_without_a_sort_or_a_shuffle(spark, monkeypatch):
    checkpoints = spy_on_checkpoints(monkeypatch, chunks)
    series = chunks.Series.of(
        frame(spark, "metric_samples", make_high_volume_samples())
    )
    assert not re.search("Exchange|Sort|ObjectHashAggregate", get_plan(checkpoints[0]))
    assert series.count_samples() == 800


def test_large_telemetry_partition_is_written_by_multiple_tasks(
    spark, tmp_path, small_tasks
):
    inputs = {
        "metric_samples": make_high_volume_samples(),
        "load_requests": [request(0, n) for n in range(800)],
    }
    tables = {name: frame(spark, name, records) for name, records in inputs.items()}
    store = TelemetryStore(spark, str(tmp_path))
    store.load(tables)
    for name, df in tables.items():
        assert_balanced_files(Path(store.path, name), 800)
        assert sorted(store.read(name).toJSON().collect()) == sorted(
            df.toJSON().collect()
        )
