"""Test that large-input plans return the same rows with fewer shuffles and balanced partitions."""

import re

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from rampline.keys import SERVICE_KEYS
from rampline.operators import packing, ranges, vectors
from rampline.operators import requests as request_ops
from rampline.operators.chunks import Series
from rampline.operators.distributions import rank_whole_numbers
from rampline.operators.runs import get_run_points
from rampline.panels.cluster import WORKING_SET
from rampline.sources.coverage import compute_coverage_stats
from rampline.sources.series_store import SeriesStore
from tests.support.tables import HOUR, frame, panel_point, request, rows, run, sample
from tests.test_packing import get_shuffles


def set_small_task_size(monkeypatch) -> None:
    monkeypatch.setattr(packing, "ROWS_PER_TASK", 100)


def make_system_samples(
    system: str, n_pods: int, metric: str = "hits_total"
) -> list[dict]:
    times = range(HOUR - 150, HOUR + 150, 15)
    pods = [str(pod) for pod in range(n_pods)]
    samples = [
        sample(t, t + int(pod), metric, pod=pod, image="web")
        for t in times
        for pod in pods
    ]
    return [row | {"system_under_test": system} for row in samples]


def test_series_merge_colocates_related_series(spark, monkeypatch):
    def align_samples(samples: list[dict]):
        return ranges.align_to_grid(Series.of(frame(spark, "metric_samples", samples)))

    low_volume = make_system_samples("a", 4) + make_system_samples("b", 4)
    high_volume = make_system_samples("c", 20)
    expected = [
        rows(align_samples(samples))
        for samples in (low_volume, low_volume + high_volume)
    ]
    set_small_task_size(monkeypatch)
    by_scope_df = align_samples(low_volume)
    by_range_df = align_samples(low_volume + high_volume)
    assert (
        len(
            get_shuffles(
                vectors.aggregate_by(by_scope_df, SERVICE_KEYS, total=F.sum("value"))
            )
        )
        == 1
    )
    assert ["rangepartitioning" in keys for _, keys in get_shuffles(by_range_df)] == [
        True
    ]
    assert [rows(by_scope_df), rows(by_range_df)] == expected


def test_packed_series_write_partitions_scale_with_sample_count(
    spark, tmp_path, monkeypatch
):
    samples_df = frame(spark, "metric_samples", make_system_samples("a", 100))
    expected = rows(ranges.align_to_grid(Series.of(samples_df)))
    set_small_task_size(monkeypatch)
    written_dfs = []
    insert_into = DataFrameWriter.insertInto
    monkeypatch.setattr(
        DataFrameWriter,
        "insertInto",
        lambda writer, *args, **kwargs: written_dfs.append(writer._df)
        or insert_into(writer, *args, **kwargs),
    )
    store = SeriesStore(spark, str(tmp_path)).load(samples_df)
    assert (
        get_shuffle_partition_counts(written_dfs[0])
        == [expected_partition_count(spark, 2000)] * 2
    )
    assert rows(ranges.align_to_grid(store.read())) == expected


def get_shuffle_partition_counts(df) -> list[int]:
    """Return the partition count of each shuffle that sets one explicitly."""
    matches = [
        re.search(r"(\d+)\), REPARTITION_BY_NUM", keys) for _, keys in get_shuffles(df)
    ]
    return [int(match[1]) for match in matches if match]


def expected_partition_count(spark, n_rows: int) -> int:
    return max(n_rows // packing.ROWS_PER_TASK, spark.sparkContext.defaultParallelism)


def test_coverage_join_partitions_scale_with_row_count(cluster_like, monkeypatch):
    tables = {
        "metric_samples": frame(
            cluster_like, "metric_samples", make_system_samples("a", 100)
        )
    }
    short_runs = [
        run("late", HOUR, 2 * HOUR),
        run("early", 0, HOUR),
        run("idle", 0, 60),
    ]
    run_sets = [short_runs, [*short_runs, run("long", 0, 100 * HOUR)]]
    run_sets = [[row | {"system_under_test": "a"} for row in runs] for runs in run_sets]
    run_sets = [frame(cluster_like, "test_runs", runs) for runs in run_sets]
    expected = [rows(compute_coverage_stats(runs_df, tables)) for runs_df in run_sets]
    set_small_task_size(monkeypatch)
    for runs_df, expected_rows in zip(run_sets, expected):
        coverage_df = compute_coverage_stats(runs_df, tables)
        assert (
            get_shuffle_partition_counts(coverage_df)
            == [expected_partition_count(cluster_like, 2000)] * 2
        )
        assert (
            len(get_shuffles(coverage_df)) == 3 and rows(coverage_df) == expected_rows
        )


def test_request_rollup_shuffles_packed_rows_once(spark, monkeypatch):
    def build_rollup():
        bucketed_df = request_ops.with_time_bucket(
            request_ops.unify_load_tools(requests_df)
        )
        is_slow = when(col("duration_ms") > 0, col("duration_ms") > 3)
        rollup_df = request_ops.roll_up_buckets(bucketed_df, slow=is_slow)
        return rollup_df.withColumn("stddev_ms", F.round("stddev_ms", 9))

    requests_df = frame(
        spark, "load_requests", [request(n % 9 * 100, n % 7) for n in range(900)]
    )
    with monkeypatch.context() as no_packing:
        no_packing.setattr(
            request_ops,
            "rank_whole_numbers",
            lambda *args: rank_whole_numbers(*args[:5]),
        )
        expected = rows(build_rollup())
    set_small_task_size(monkeypatch)
    assert ["bucket_ts#" in keys for _, keys in get_shuffles(build_rollup())] == [False]
    assert rows(build_rollup()) == expected


def test_run_points_are_not_shuffled_by_timestamp(cluster_like, monkeypatch):
    points = [panel_point(n % 90 * 15, n) for n in range(300)]
    points_df = frame(cluster_like, "panel_points", points)
    runs = [run("first", 30, 700, ramp_up_s=60), run("second", 600, HOUR)]
    runs = frame(cluster_like, "test_runs", runs * 2)
    expected_df = get_run_points(points_df, runs, ["end_ts"])
    set_small_task_size(monkeypatch)
    actual_df = get_run_points(points_df, runs, ["end_ts"])
    assert not any(re.search(r"\bts#", keys) for _, keys in get_shuffles(actual_df))
    assert rows(expected_df) and rows(actual_df, *expected_df.columns) == rows(
        expected_df
    )
