"""Test the output and idempotency of jobs that persist tables."""

from pathlib import Path

import pytest

from rampline.operators.ranges import counter_rates
from rampline.operators.samples import is_counter, filter_series
from rampline.plans import (
    alerts,
    checks,
    dashboards,
    metrics,
    requests,
    snapshots,
)
from rampline.plans.metrics_sql import COUNTER_RATES
from tests.support.sql import assert_same_rows, run_sql
from tests.support.tables import HOUR, at, panel_point, rows, run, write_tables

CHECK_TABLES = ["comparison_results", "requirement_results", "verdicts"]


def read_stored_tables(spark, output_dir: Path) -> dict:
    return {
        path.name: spark.read.parquet(str(path)).toArrow()
        for path in sorted(output_dir.iterdir())
    }


def assert_unchanged(spark, output_dir: Path, before: dict) -> None:
    after = read_stored_tables(spark, output_dir)
    assert list(after) == list(before)
    for name, table in before.items():
        assert table.num_rows > 0, name
        assert_same_rows(after[name], table)


@pytest.mark.parametrize(
    "job",
    [
        alerts.alert_notifications,
        checks.bind_dashboards,
        requests.upsert_throughput_rollup,
    ],
    ids=lambda job: job.__name__,
)
def test_job_is_idempotent(spark, data_dir, tmp_path, job):
    output_dir = tmp_path / job.__name__
    job(spark, data_dir, str(output_dir))
    before = read_stored_tables(spark, output_dir)
    job(spark, data_dir, str(output_dir))
    assert_unchanged(spark, output_dir, before)


def test_rule_provisioning_is_idempotent(spark, data_dir, tmp_path):
    checks.provision_rules(spark, data_dir, str(tmp_path))
    before = read_stored_tables(spark, tmp_path / "rules")
    assert " ".join(before) == "binding check classification compare profile rejected"
    assert "invalid workload_regex" in before["rejected"]["reason"].to_pylist()
    checks.provision_rules(spark, data_dir, str(tmp_path))
    assert_unchanged(spark, tmp_path / "rules", before)


def test_snapshot_retains_deleted_source_rows_until_explicitly_refreshed(
    spark, tmp_path
):
    def take_snapshot(source: str, points: list[dict], **options) -> list[tuple]:
        runs = [run("old", 0, 60), run("new", HOUR, HOUR + 60)]
        input_dir = write_tables(tmp_path / source, test_runs=runs, panel_points=points)
        snapshots.snapshot_runs(spark, input_dir, str(tmp_path), **options)
        return rows(spark.read.parquet(f"{tmp_path}/snapshots"), "run_id", "value")

    assert take_snapshot("first", [panel_point(1, 1), panel_point(2, 2)]) == [
        ("old", 1),
        ("old", 2),
    ]
    trimmed = [panel_point(2, 2), panel_point(HOUR, 3)]
    assert take_snapshot("second", trimmed) == [("new", 3), ("old", 1), ("old", 2)]
    assert take_snapshot("third", trimmed, run_ids=["old"]) == [("new", 3), ("old", 2)]


def test_recomputing_a_rollup_period_preserves_other_periods(spark, data_dir, tmp_path):
    requests.response_time_rollup(spark, data_dir, str(tmp_path))
    before = read_stored_tables(spark, tmp_path)
    requests.response_time_rollup(
        spark, data_dir, str(tmp_path), period=(at(-33), at(HOUR + 13))
    )
    assert_unchanged(spark, tmp_path, before)


def test_every_notification_lists_its_members(spark, data_dir, tmp_path):
    notifications = alerts.alert_notifications(spark, data_dir, str(tmp_path))
    members = spark.read.parquet(f"{tmp_path}/outbox_members").groupBy(
        "alert_name", "tick_ts"
    )
    assert rows(members.count()) == rows(
        notifications, "alert_name", "tick_ts", "members"
    )
    assert {reason for (reason,) in rows(notifications, "reason")} == {
        "start",
        "new_member",
        "repeat",
    }


def test_every_restart_is_annotated(spark, data_dir, tmp_path):
    restarted = dashboards.container_restarts(spark, data_dir, str(tmp_path)).where(
        "restarted"
    )
    annotations = spark.read.parquet(f"{tmp_path}/restart_annotations")
    expected = [
        (*row, "Pod restart") for row in rows(restarted, "label_set", "tick_ts")
    ]
    assert rows(annotations, "label_set", "tick_ts", "title") == expected != []


def test_stored_samples_can_be_queried_like_raw_samples(spark, data_dir, tmp_path):
    metrics.store_samples(spark, data_dir, str(tmp_path))
    stored = metrics.sample_store(spark, str(tmp_path)).read()
    rates = counter_rates(filter_series(stored, is_counter()))
    assert_same_rows(rates.toArrow(), run_sql(COUNTER_RATES, data_dir))
