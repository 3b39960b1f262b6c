"""Test the built-in panels in the common schema and the standard rules that reference them."""

import pytest
from rampline.panels.catalog import CATALOG
from rampline.plans import dashboards, logs_sql, requests_sql
from rampline.plans import dashboards_sql as sql
from rampline.plans.common_sql import join_to_runs
from tests.support.sql import assert_same_rows, run_sql
from tests.support.tables import at, rows, run, sample

PANELS = CATALOG.panels

# Maps each panel to its source query, that query's time column, and the value expression.
PANEL_SOURCES = {
    ("load", 31): (
        requests_sql.RESPONSE_TIME_ROLLUP,
        "bucket_ts",
        "if(ok, p99_ms, NULL)",
    ),
    ("load", 38): (
        requests_sql.LOAD_THROUGHPUT,
        "bucket_ts",
        "if(is_total, passed_per_s, NULL)",
    ),
    ("load", 44): (requests_sql.LOAD_ERRORS, "bucket_ts", "errors_per_s"),
    ("db_pool", 18): (sql.DB_POOL_CONNECTIONS, "tick_ts", "idle"),
    ("db_pool", 16): (sql.DB_POOL_TIMINGS, "tick_ts", "acquire_s"),
    ("http_pool", 106): (sql.HTTP_POOL_USAGE, "tick_ts", "in_use"),
    ("pod_metrics", 99): (
        sql.POD_CPU_OF_LIMIT,
        "tick_ts",
        "if(panel = 'average', pct, NULL)",
    ),
    ("namespace_resources", 24): (sql.CONTAINER_RESTARTS, "tick_ts", "delta_1m"),
    ("db_pool", 24): (sql.DB_POOL_TIMINGS, "tick_ts", "timeouts_per_s"),
    ("http_pool", 110): (sql.HTTP_POOL_USAGE, "tick_ts", "pending"),
    ("jvm", 61): (sql.JVM_GAUGES, "tick_ts", "if(panel = 'descriptors', value, NULL)"),
    ("jvm", 91): (sql.JVM_COUNTERS, "tick_ts", "if(panel = 'log_events', value, NULL)"),
    ("gc", 179): (sql.JVM_COUNTERS, "tick_ts", "if(series = 'old', value, NULL)"),
    ("gc", 177): (
        sql.GC_PAUSES,
        "tick_ts",
        "if(generation = 'major', mean_pause_s, NULL)",
    ),
    ("gc", 175): (
        sql.JVM_MEMORY_USAGE,
        "tick_ts",
        "if(name = 'G1 Old Gen', mean_used_bytes, NULL)",
    ),
    ("namespace_resources", 16): (sql.CONTAINER_CPU_OF_LIMIT, "tick_ts", "pct"),
    ("pod_metrics", 36): (sql.POD_MEMORY, "tick_ts", "working_set_bytes"),
    ("namespace_resources", 20): (sql.POD_MEMORY, "tick_ts", "working_set_bytes"),
    ("pod_metrics", 97): (sql.CPU_THROTTLING, "tick_ts", "ratio_2m"),
    ("pod_metrics", 32): (sql.CONTAINER_RESTARTS, "tick_ts", "increase_10m"),
    ("logs", 1): (logs_sql.LOG_RATE, "tick_ts", "lines_per_s"),
    ("recorder", 22): (
        sql.RECORDER_GC,
        "bucket_ts",
        "if(generation = 'old', total_ms, NULL)",
    ),
}


@pytest.fixture(scope="module")
def points(spark, data_dir):
    return dashboards.dashboard_points(spark, data_dir)


def test_every_source_yields_points(points):
    panel_keys = set(rows(points.select("dashboard", "panel_id").distinct()))
    assert {target.dashboard for target in CATALOG.targets} <= {
        name for name, _ in panel_keys
    }
    for source in CATALOG.sources:
        assert any(
            (source.dashboard, panel.panel_id) in panel_keys for panel in source.panels
        ), source


def test_points_are_unique_per_series_run_and_timestamp(points):
    assert (
        points.drop("value", "unit", "in_ramp_up").distinct().count() == points.count()
    )


@pytest.mark.parametrize(("dashboard", "panel_id"), PANEL_SOURCES)
def test_panel_values_match_source_query(points, data_dir, dashboard, panel_id):
    query, time_column, value_expr = PANEL_SOURCES[dashboard, panel_id]
    expected = run_sql(
        f"""SELECT run_id, {time_column} AS ts, in_ramp_up, ({value_expr})::double AS charted
            FROM ({join_to_runs(query, time_column)}) WHERE charted IS NOT NULL""",
        data_dir,
    )
    assert expected.num_rows > 0
    panel_points = points.where(f"dashboard = '{dashboard}' AND panel_id = {panel_id}")
    actual = panel_points.selectExpr("run_id", "ts", "in_ramp_up", "value AS charted")
    assert_same_rows(actual.toArrow(), expected)
