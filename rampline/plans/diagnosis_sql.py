"""DuckDB SQL equivalent of the regression diagnosis job."""

from rampline.plans.alerts_sql import RUN_ALERTS
from rampline.plans.common_sql import REFERENCE_RUNS
from rampline.plans.regressions_sql import REQUEST_REGRESSIONS
from rampline.plans.runs_sql import PROFILE_DIFF, config_changes_since
from rampline.plans.traces_sql import TIME_BREAKDOWN


def _largest_increase(
    query: str, increase_expr: str, partition_keys: str, name_column: str
) -> str:
    return f"""
    SELECT * FROM (FROM (SELECT {partition_keys}, service, {name_column}, {increase_expr} AS rise FROM ({query}))
                   WHERE rise > 1e-6 QUALIFY max(rise) OVER (PARTITION BY {partition_keys}) - rise <= 1e-6)
    QUALIFY row_number() OVER (PARTITION BY {partition_keys} ORDER BY service, {name_column}) = 1"""


def _collect_distinct_per_run(query: str, column: str) -> str:
    return f"SELECT run_id, list_sort(list(DISTINCT {column})) AS items FROM ({query}) GROUP BY ALL"


_CPU_DIFF = f"SELECT * FROM ({PROFILE_DIFF}) WHERE profile_type = 'cpu'"
_SPAN_TIME_INCREASE = "us_per_trace - baseline_us_per_trace"

DIAGNOSES = f"""
SELECT r.*, s.service AS span_service, span_name, s.rise AS span_rise_us,
       f.service AS frame_service, frame, f.rise AS frame_rise,
       coalesce(c.items, []) AS changed_keys, coalesce(a.items, []) AS alert_names
FROM (SELECT run_id, tool, simulation, request_name, baseline_run_id, test_median, control_median
      FROM ({REQUEST_REGRESSIONS}) JOIN ({REFERENCE_RUNS}) USING (run_id)
      WHERE label = 'regression') r
LEFT JOIN ({_largest_increase(_CPU_DIFF, "self_share - baseline_share", "run_id", "frame")}) f
       ON f.run_id = r.run_id
LEFT JOIN ({_collect_distinct_per_run(config_changes_since("baseline_run_id"), "config_key")}) c ON c.run_id = r.run_id
LEFT JOIN ({_collect_distinct_per_run(RUN_ALERTS, "alert_name")}) a ON a.run_id = r.run_id
LEFT JOIN ({_largest_increase(TIME_BREAKDOWN, _SPAN_TIME_INCREASE, "run_id, request_name", "span_name")}) s
       ON s.run_id = r.run_id AND s.request_name = r.request_name"""
