"""Test checks and gates against hand-computed results and faults injected into raw telemetry."""

import pytest
from rampline.plans import checks, gates
from tests.support.tables import (
    HOUR,
    panel_point,
    request,
    rows,
    run,
    sample,
    write_tables,
)

PANEL = {"dashboard": "gateway", "panel_id": 2}
PROFILE = {"kind": "profile", "doc_id": "web", "profile": "web", "tags": ["web"]}
SETTINGS = {
    "statistic": "median",
    "iqr_threshold": 2,
    "pct_threshold": 0.15,
    "n_threshold": 5,
}
LOWER_IS_BETTER = [
    {"kind": "compare", "doc_id": "default", "compare": SETTINGS},
    {
        "kind": "classification",
        "doc_id": "time",
        **PANEL,
        "classification": {"higher_is_better": False},
    },
]


def write_run_history(
    tmp_path, documents: list[dict], values: list[list[float]], baselines=(0,)
) -> str:
    """Write one run per list in ``values``, using its index as the run ID."""
    return write_tables(
        tmp_path,
        rule_documents=[
            {"doc_no": n, **doc} for n, doc in enumerate([PROFILE, *documents])
        ],
        test_runs=[
            run(
                f"{n:02}",
                n * HOUR,
                n * HOUR + 60,
                tags=["web"],
                is_baseline=n in baselines,
            )
            for n in range(len(values))
        ],
        panel_points=[
            panel_point(n * HOUR + second, value)
            for n, points in enumerate(values)
            for second, value in enumerate(points)
        ],
    )


def check(**rule) -> dict:
    document = {"kind": "check", "doc_id": "c", "profile": "web", **PANEL}
    return {**document, "check_rule": {"evaluate": "avg", **rule}}


def make_points_with_median(median: float) -> list[float]:
    """Return five points with the given median and an interquartile range of 10."""
    return [median + offset for offset in (-10, -5, 0, 5, 10)]


def test_value_at_threshold_fails_and_missing_data_uses_default(spark, tmp_path):
    rule = check(requirement={"op": "lt", "threshold": 0.1}, no_data_value=0.0)
    source = write_run_history(tmp_path, [rule], [[0.099], [0.1] * 10, []])
    assert rows(
        checks.check_requirements(spark, source), "run_id", "n", "value", "status"
    ) == [
        ("00", 1, 0.099, "passed"),
        ("01", 10, 0.1, "failed"),
        ("02", 0, 0.0, "passed"),
    ]


def test_increase_fails_only_above_both_relative_and_absolute_thresholds(
    spark, tmp_path
):
    rule = check(comparison={"op": "pst-pct", "allowed": 20.0, "abs_threshold": 100.0})
    source = write_run_history(
        tmp_path, [rule], [[200], [260], [500], [650], [1000], [1150]]
    )
    comparisons_df = checks.check_comparisons(spark, source).where(
        "against = 'previous'"
    )
    statuses = [status for _, status in rows(comparisons_df, "run_id", "status")]
    assert statuses == ["skipped", "passed", "failed", "failed", "failed", "passed"]


@pytest.fixture(scope="module")
def planted_faults(spark, tmp_path_factory) -> str:
    """Write three baselines, a run with a slow request and one with an exhausted connection pool."""
    run_ids = ["base-1", "base-2", "base-3", "slow", "starved"]
    runs, records, samples = [], [], []
    for index, run_id in enumerate(run_ids):
        start = index * HOUR
        run_fields = {"is_baseline": index < 3, "tags": ["gatling", "spring"]}
        runs.append(run(run_id, start, start + 150, ramp_up_s=30, **run_fields))
        for second in range(0, 150, 5):
            delay_ms = 5000 if second < 30 else second % 7
            records.append(request(start + second, 200 + delay_ms))
            records.append(
                request(
                    start + second,
                    300 + delay_ms + 900 * (run_id == "slow"),
                    name="pay",
                )
            )
            pending = 12 if run_id == "starved" else 0
            samples.append(
                sample(
                    start + second, pending, "hikaricp_connections_pending", pool="p"
                )
            )
    return write_tables(
        tmp_path_factory.mktemp("faults"),
        test_runs=runs,
        load_requests=records,
        metric_samples=samples,
        agent_points=[],
        rule_documents=[],
    )


def test_gates_fail_only_faulty_runs(spark, planted_faults):
    latency_df = gates.load_test_gate(spark, planted_faults).where(
        "verdict != 'passed'"
    )
    assert rows(
        latency_df, "run_id", "series_count", "slow_series", "degraded_series"
    ) == [("slow", 2, 1, 1)]
    resources_df = gates.resource_gate(spark, planted_faults).where("status = 'failed'")
    assert rows(resources_df) == [("starved", "db_pending", 12.0, "failed")]


def test_negative_ramp_up_extends_check_window_before_run_start(spark, tmp_path):
    pending = [
        sample(s, n, "hikaricp_connections_pending") for s, n in [(-30, 12), (-15, 0)]
    ]
    ramp_ups = {"early": -30, "usual": None}
    runs = [
        run(run_id, 0, 60, ramp_up_s=s, tags=["spring"])
        for run_id, s in ramp_ups.items()
    ]
    source = write_tables(
        tmp_path, test_runs=runs, metric_samples=pending, agent_points=[]
    )
    checks_df = gates.resource_gate(spark, source).where("check_name = 'db_pending'")
    assert rows(checks_df, "run_id", "status") == [
        ("early", "failed"),
        ("usual", "passed"),
    ]


def test_rule_document_overrides_default_check_with_same_id(spark, tmp_path):
    overrides = {"doc_id": "major_gc", "dashboard": "gc", "panel_id": 178}
    stricter_check = (
        check(evaluate="max", requirement={"op": "lt", "threshold": 0.2}) | overrides
    )
    source = write_tables(
        tmp_path,
        rule_documents=[{"doc_no": -50, **PROFILE}, {"doc_no": -49, **stricter_check}],
        test_runs=[
            run("paused", 0, 60, tags=["web"]),
            run("smooth", HOUR, 2 * HOUR, tags=["web"]),
        ],
        metric_samples=[
            sample(second, pause, "jvm_gc_pause_seconds_max", action="end of major GC")
            for second, pause in [(0, 0.3), (HOUR, 0.1)]
        ],
        **dict.fromkeys(["load_requests", "agent_points", "panel_points"], ()),
    )
    assert rows(gates.telemetry_verdicts(spark, source)) == [
        ("paused", "major_gc", 1, 1, 0.3, "failed", "failed"),
        ("smooth", "major_gc", 1, 0, 0.1, "passed", "passed"),
    ]
