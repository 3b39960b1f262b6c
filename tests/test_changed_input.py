"""Rerun stateful jobs after their input has been appended to, corrected or expired."""

from datetime import timedelta
from itertools import count

import pytest

from rampline.panels import jvm
from rampline.plans import (
    alerts,
    checks,
    gates,
    logs,
    metrics,
    requests,
    snapshots,
)
from rampline.sources.retention import TelemetryStore
from rampline.sources.schemas import BY_TABLE
from rampline.sources.snapshots import SnapshotStore
from tests.support.tables import (
    DAY,
    HOUR,
    at,
    frame,
    panel_point,
    request,
    rows,
    run,
    sample,
    write_tables,
)
from tests.test_judging import LOWER_IS_BETTER, make_points_with_median

TAGS = ["gatling", "spring"]
RUNS = [
    run("base", 0, 60, tags=TAGS, is_baseline=True),
    run("new", DAY, DAY + 60, tags=TAGS),
]
LOW_N_THRESHOLD_CONFIG = {
    "kind": "compare",
    "doc_id": "gc",
    "dashboard": "gc",
    "compare": {"n_threshold": 4},
}
INCREASE_CHECK = {"evaluate": "avg", "comparison": {"op": "pst", "allowed": 0.1}}
DOCUMENTS = [
    *[
        {"kind": "profile", "doc_id": tag, "profile": tag, "tags": [tag]}
        for tag in TAGS
    ],
    *LOWER_IS_BETTER,
    LOW_N_THRESHOLD_CONFIG,
    {
        "kind": "binding",
        "doc_id": "jvm",
        "profile": "spring",
        "binding": {"split_variable": "service"},
    },
    *[
        {
            "kind": "check",
            "doc_id": name,
            "profile": "spring",
            **panel,
            "check_rule": INCREASE_CHECK,
        }
        for name, panel in {
            "pause": {"dashboard": "gc", "panel_id": 178},
            "time": {"dashboard": "gateway", "panel_id": 2},
        }.items()
    ],
]


class JobRunner:
    """Runs jobs against a shared output folder, using a new input folder for each call."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.out = folder / "out"
        self._numbers = count()

    def __call__(self, job, tables: dict, **options):
        documents = [{"doc_no": n, **document} for n, document in enumerate(DOCUMENTS)]
        inputs = {"test_runs": RUNS, "rule_documents": documents, **tables}
        input_dir = self.folder / f"in-{next(self._numbers)}"
        source = write_tables(
            input_dir, **{name: inputs.get(name, []) for name in BY_TABLE}
        )
        return job(self.spark, source, str(self.out), **options)

    def files(self) -> set:
        return set(self.out.rglob("*.parquet"))


def make_telemetry(**scale_by_run: int) -> dict[str, list[dict]]:
    """Build requests, pool usage, GC pauses and panel points, scaled by each run's factor."""
    tables = {"load_requests": [], "metric_samples": [], "panel_points": []}
    pool_prefix = "httpcomponents_httpclient_pool_total_"
    for run_id, scale in scale_by_run.items():
        start = DAY * (run_id == "new")
        tables["load_requests"].append(request(start + 1, 100 * scale))
        tables["metric_samples"] += [
            sample(start, scale, pool_prefix + "connections", state="leased"),
            sample(start, 10, pool_prefix + "max"),
            sample(start, scale / 10, jvm.GC_PAUSE + "max", action="end of major GC"),
        ]
        tables["panel_points"] += map(
            panel_point, count(start), make_points_with_median(scale * 100)
        )
    return tables


def with_strays(tables: dict[str, list[dict]]) -> dict[str, list[dict]]:
    """Return each table with an extra row from another system that predates every run."""
    overrides = {"ts": at(-5 * DAY), "system_under_test": "other"}
    return {
        name: [*records, records[0] | overrides] for name, records in tables.items()
    }


def test_coverage_distinguishes_expired_rows_from_corrections(spark, tmp_path):
    run_job = JobRunner(spark, tmp_path)
    points = make_telemetry(base=1, new=1)["panel_points"]
    run_job(snapshots.snapshot_runs, {"panel_points": points})
    # Drop the baseline's first two points and one point from the middle of the other run.
    coverage_df = run_job(
        snapshots.snapshot_coverage, {"panel_points": points[2:7] + points[8:]}
    )
    assert rows(
        coverage_df.where("status != 'empty'"), "run_id", "status", "n_rows"
    ) == [
        ("base", "expired", 3),
        ("new", "complete", 4),
    ]


def test_snapshots_run_added_after_initial_load(spark, tmp_path):
    run_job = JobRunner(spark, tmp_path)
    as_of_times = [at(30 * DAY)]
    run_job(snapshots.snapshot_runs, {**make_telemetry(base=1), "test_runs": RUNS[:1]})
    verdicts_df = run_job(
        snapshots.judge_from_snapshots, make_telemetry(new=5), moments=as_of_times
    )
    assert rows(verdicts_df.where("run_id = 'new'"), "source", "failed") == [
        ("snapshot", 2)
    ]


@pytest.mark.parametrize("run_ids", [None, ["base"]])
def test_gate_reports_no_data_when_requests_become_invalid(spark, tmp_path, run_ids):
    run_job = JobRunner(spark, tmp_path)

    def get_verdict(duration_ms: int | None) -> list[tuple]:
        tables = {"load_requests": [request(1, duration_ms)]}
        verdicts_df = run_job(gates.load_test_gate, tables, run_ids=run_ids)
        return rows(verdicts_df.where("run_id = 'base'"), "verdict")

    assert get_verdict(100) == [("passed",)]
    assert get_verdict(None) == [("no_data",)]


def statement(second: int, seconds: float) -> dict:
    return {"ts": at(second), "sql_text": "SELECT 1", "query_time_s": seconds}


@pytest.mark.parametrize(
    ("job", "table", "record", "good", "void"),
    [
        (metrics.store_samples, "metric_samples", sample, 1.0, float("nan")),
        (logs.slow_queries, "db_statements", statement, 5.0, 0.0),
        (requests.response_time_rollup, "load_requests", request, 5, None),
    ],
)
def test_rerun_clears_only_day_partitions_that_become_empty(
    spark, tmp_path, job, table, record, good, void
):
    run_job = JobRunner(spark, tmp_path)
    assert run_job(job, {table: [record(0, good), record(DAY, good)]}).count() == 2
    assert run_job(job, {table: [record(DAY, void)]}).count() == 1


def test_dashboard_bindings_persist_after_samples_expire(spark, tmp_path):
    run_job = JobRunner(spark, tmp_path)
    run_job(checks.bind_dashboards, make_telemetry(base=1))
    instances_df = run_job(checks.bind_dashboards, make_telemetry(new=1))
    assert rows(instances_df, "run_id", "instance") == [("base", "web"), ("new", "web")]


@pytest.mark.parametrize(
    "add", [dict, with_strays], ids=["alone", "with a stray old sample"]
)
def test_alert_episode_notifies_once_even_if_first_day_expires(spark, tmp_path, add):
    run_job = JobRunner(spark, tmp_path)

    def get_notifications(start: int, end: int) -> list[tuple]:
        gauges = [f"hikaricp_connections_{name}" for name in ("active", "max")]
        saturated = [
            sample(s, 10, name, pool="p")
            for s in range(start, end, 15)
            for name in gauges
        ]
        notifications_df = run_job(
            alerts.alert_notifications, add({"metric_samples": saturated})
        )
        return rows(notifications_df, "tick_ts", "reason", "members")

    assert (
        get_notifications(-120, 120)
        == get_notifications(0, 600)
        == [(at(-120), "start", 1)]
    )
    episodes_df = run_job.spark.read.parquet(f"{run_job.out}/alert_episodes")
    assert rows(episodes_df, "start_ts", "end_ts") == [(at(-120), at(885))]


def test_store_rewrites_only_changed_day_partitions(spark, tmp_path):
    def load_and_count_written_days(samples: list[dict]) -> int:
        existing_files = set(tmp_path.rglob("*.parquet"))
        store = TelemetryStore(spark, str(tmp_path))
        store.load({"metric_samples": frame(spark, "metric_samples", samples)})
        expected = sorted((row["ts"], row["value"]) for row in samples)
        assert rows(store.read("metric_samples"), "ts", "value") == expected
        return len(
            {file.parent for file in set(tmp_path.rglob("*.parquet")) - existing_files}
        )

    assert (
        load_and_count_written_days(
            [sample(0, 1, a="x", b="y"), sample(DAY, 2), sample(DAY + 1, 3)]
        )
        == 2
    )
    unchanged = sample(0, 1, b="y", a="x")
    assert (
        load_and_count_written_days([sample(DAY + 1, 3), sample(DAY, 2), unchanged])
        == 0
    ), "in another order"
    assert (
        load_and_count_written_days([unchanged, sample(DAY, 3), sample(DAY + 1, 2)])
        == 1
    ), "as many rows"
    assert (
        load_and_count_written_days([unchanged, sample(DAY + 5, 9)]) == 1
    ), "fewer rows"

    store = TelemetryStore(spark, str(tmp_path))
    store.tables["metric_samples"].expire(at(DAY))
    ((_, path, size),) = rows(store.dead_space())
    assert path.endswith(f"day={at(0).date()}") and size > 0


def test_expired_snapshot_is_not_returned_or_recreated(spark, tmp_path):
    run_job = JobRunner(spark, tmp_path)
    tables = make_telemetry(base=1, new=1)
    now = at(DAY + 60) + timedelta(days=90)
    run_job(snapshots.snapshot_runs, tables)
    existing_files = run_job.files()
    columns = ("run_id", "status", "kept_points", "removed_points")
    assert rows(run_job(snapshots.expire_snapshots, {}, now=now), *columns) == [
        ("base", "removed", 0, 5),
        ("new", "kept", 5, 0),
    ]
    assert rows(run_job(snapshots.expire_snapshots, {}, now=now), *columns) == [
        ("new", "kept", 5, 0)
    ]
    assert rows(run_job(snapshots.snapshot_runs, tables), "run_id") == [("new",)] * 5
    assert run_job.files() == existing_files
    assert SnapshotStore(run_job.spark, str(run_job.out)).expiry.dead_days() == [
        at(0).date()
    ]


def test_evaluation_falls_back_to_snapshots_until_they_expire(spark, tmp_path):
    run_job = JobRunner(spark, tmp_path)
    run_job(snapshots.snapshot_runs, make_telemetry(base=1, new=5))
    as_of_times = [at(16 * DAY), at(30 * DAY), at(90 * DAY + HOUR)]
    verdicts_df = run_job(
        snapshots.judge_from_snapshots, make_telemetry(new=5), moments=as_of_times
    )
    columns = ("as_of", "source", "baseline_source", "failed", "lost")
    assert rows(verdicts_df.where("run_id = 'new'"), *columns) == [
        (as_of_times[0], "raw", "snapshot", 2, 0),
        (as_of_times[1], "snapshot", "snapshot", 2, 0),
        (as_of_times[2], "snapshot", "expired", 0, 2),
    ]
