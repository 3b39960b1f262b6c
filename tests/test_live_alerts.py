"""Streaming alerts tolerate bad timestamps, flush their final ticks and never send duplicates."""

import time
from datetime import timedelta

import pytest

from rampline.panels import cluster
from rampline.streaming.alerts import AlertStates, Notifications
from tests.support.tables import DAY, HOUR, at, rows, sample, seconds, write_tables

YEAR = 365 * DAY


def pool(name: str, active: int, *times: float) -> list[dict]:
    gauges = {"hikaricp_connections_active": active, "hikaricp_connections_max": 10}
    return [
        sample(t, value, metric, pool=name)
        for t in times
        for metric, value in gauges.items()
    ]


def make_throttling_samples(pod: str, *times: float) -> list[dict]:
    metrics = (cluster.CPU_PERIODS, cluster.THROTTLED_PERIODS)
    return [
        sample(t, t, metric, image="web", pod=pod) for t in times for metric in metrics
    ]


def after(job_class: type, spark, base_dir, samples: list[dict]):
    """Append samples to the input and return a new job instance using the same directories."""
    return job_class(
        spark, write_tables(base_dir / "in", metric_samples=samples), str(base_dir)
    )


def collect_notifications(outbox) -> list[tuple]:
    return [
        (seconds(tick), *rest)
        for tick, *rest in rows(outbox, "tick_ts", "reason", "members")
    ]


@pytest.mark.parametrize(
    "ahead",
    [pool("other", 1, YEAR, YEAR + 15, YEAR + 30), pool("main", 1, YEAR)],
    ids=["another host", "one sample of its own"],
)
def test_future_dated_samples_do_not_suppress_notifications(spark, tmp_path, ahead):
    for samples in (pool("main", 1, 0, 15), ahead):
        after(Notifications, spark, tmp_path, samples).catch_up()
    job = after(Notifications, spark, tmp_path, pool("main", 9, 30, 45))
    assert collect_notifications(job.catch_up()) == [(30, "start", 1)]
    assert job.late_rows.read().isEmpty()


def test_pending_state_survives_restarts_when_another_target_is_future_dated(
    spark, tmp_path
):
    for samples in (
        make_throttling_samples("good", 30, 45, 75),
        make_throttling_samples("wrong", YEAR + 30, YEAR + 45),
    ):
        after(AlertStates, spark, tmp_path, samples).catch_up()
    transitions = after(
        AlertStates, spark, tmp_path, make_throttling_samples("good", 105, 135)
    ).catch_up()
    assert rows(transitions, "pod", "tick_ts", "new_state") == [
        ("good", at(60), "pending"),
        ("good", at(120), "alerting"),
    ]


def test_late_samples_are_detected_per_target(spark, tmp_path):
    after(Notifications, spark, tmp_path, pool("fast", 9, 0, 60, 120)).catch_up()
    job = after(
        Notifications, spark, tmp_path, pool("slow", 9, 30, 45) + pool("fast", 1, 30)
    )
    assert collect_notifications(job.catch_up()) == [
        (0, "start", 1),
        (30, "new_member", 2),
    ]
    assert rows(job.late_rows.read(), "ts") == [(at(30),)] * 2


def test_finish_result_matches_outbox_and_later_samples_are_processed(spark, tmp_path):
    def ingest_and_finish(samples: list[dict]) -> list[tuple]:
        job = after(Notifications, spark, tmp_path, samples)
        notifications = collect_notifications(job.finish())
        assert notifications == collect_notifications(
            spark.read.parquet(job.output.path)
        )
        return notifications

    first = (15, "start", 1)
    assert ingest_and_finish(pool("a", 9, 1, 2)) == [first], "due after the last sample"
    assert ingest_and_finish(pool("a", 9, 16) + pool("b", 9, 17)) == [
        first,
        (30, "new_member", 2),
    ]
    assert ingest_and_finish(pool("b", 1, 29)) == [first], "b recovered before its tick"


def test_streaming_job_flushes_final_tick_when_input_is_idle(spark, tmp_path):
    job = after(Notifications, spark, tmp_path, pool("main", 9, 14, 14.99))
    job.patience = timedelta(milliseconds=10)
    query = job.start("1 second")
    deadline = time.monotonic() + 600
    try:
        while len(query.recentProgress) < 2 and time.monotonic() < deadline:
            query.awaitTermination(1)
    finally:
        query.stop()
    assert collect_notifications(job.output.read(through=0)) == []
    assert collect_notifications(job.result()) == [(15, "start", 1)]


def test_samples_of_stale_targets_are_evicted_from_state(spark, tmp_path):
    pools = [pool(str(hour), 9, hour * HOUR, hour * HOUR + 15) for hour in range(9)]
    job = after(Notifications, spark, tmp_path, sum(pools, []))
    assert len(collect_notifications(job.catch_up())) == 9
    retained_pools = (
        job.carried.take_over(1)
        .dropna(subset="ts")
        .selectExpr("labels.pool")
        .distinct()
    )
    assert rows(retained_pools) == [(str(hour),) for hour in range(4, 9)]
