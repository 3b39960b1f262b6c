"""Packed series produce the same results as raw samples, without a shuffle."""

import pytest

from rampline.operators.chunks import Series
from rampline.operators.ranges import counter_rates
from rampline.plans import dashboards, metrics
from rampline.sources.series_store import SeriesStore
from rampline.sources.slices import Slice
from tests.support.sql import assert_same_rows
from tests.support.tables import DAY, HOUR, at, frame, sample
from tests.test_plans import get_plan, get_scan_details

RANGE_QUERIES = [
    metrics.align_to_grid,
    metrics.counter_rates,
    metrics.instant_rates,
    metrics.gauge_deltas,
]
PANEL_QUERIES = [
    dashboards.pod_cpu_of_limit,
    dashboards.db_pool_timings,
    dashboards.span_count_table,
]


@pytest.fixture(scope="module")
def packed(spark, data_dir, tmp_path_factory) -> str:
    store_dir = str(tmp_path_factory.mktemp("packed"))
    metrics.pack_series(spark, data_dir, store_dir)
    return store_dir


@pytest.mark.parametrize("job", RANGE_QUERIES, ids=lambda job: job.__name__)
def test_range_queries_need_no_shuffle_or_checkpoint(cluster_like, packed, job):
    plan = get_plan(job(cluster_like, packed))
    assert (
        "Scan parquet" in plan and "Exchange" not in plan and "ExistingRDD" not in plan
    )


def test_per_series_aggregation_uses_bucketing_to_avoid_a_shuffle(cluster_like, packed):
    rates = metrics.counter_rates(cluster_like, packed)
    assert "Exchange" not in get_plan(
        rates.groupBy("service", "label_set").sum("increase")
    )


def test_slice_and_metric_filters_are_pushed_down(cluster_like, packed):
    memory = dashboards.pod_memory(
        cluster_like, Slice(packed, since=at(HOUR), until=at(2 * HOUR))
    )
    assert "2025-04-07" in get_scan_details(memory, "PartitionFilters")
    assert "EqualTo(metric,container_memory" in get_scan_details(
        memory, "PushedFilters"
    )


@pytest.mark.parametrize("max_packed", [3, 1000], ids=["thinned", "whole"])
def test_day_partitions_can_be_loaded_out_of_order_and_overwritten(
    spark, tmp_path, max_packed
):
    def make_counter(start: int, slope: int) -> list[dict]:
        return [
            sample(DAY + second, slope * (second % 50))
            for second in range(start, start + 90)
        ]

    store = SeriesStore(spark, str(tmp_path))
    for samples in (make_counter(0, 2), make_counter(-90, 7), make_counter(-90, 1)):
        store.load(frame(spark, "metric_samples", samples), max_packed)
    raw = Series.of(
        frame(spark, "metric_samples", make_counter(-90, 1) + make_counter(0, 2))
    )
    assert_same_rows(
        counter_rates(store.read()).toArrow(), counter_rates(raw).toArrow()
    )
