"""DuckDB SQL queries for the expected output of the snapshot jobs."""

from rampline.plans.checks_sql import COMPARISON_RESULTS, REQUIREMENT_RESULTS
from rampline.plans.common_sql import (
    FILLED_SCOPE,
    FINISHED_RUNS,
    REFERENCE_RUNS,
    RUN_POINTS,
)

SNAPSHOTS = f"""
SELECT run_id, dashboard, instance, panel_id, series, ts, value, in_ramp_up,
       run_end_ts + to_hours(90 * 24) AS expires_ts
FROM ({RUN_POINTS})"""


def _census(table: str, before_s: int, after_s: int) -> str:
    return f"""
    SELECT run_id, '{table}' AS raw_table, if(count(ts) > 0, 'complete', 'empty') AS status,
           count(ts) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts,
           NULL::bigint AS snapshot_rows
    FROM ({FINISHED_RUNS}) r LEFT JOIN (SELECT {FILLED_SCOPE}, ts FROM {table}) t
      ON t.system_under_test = r.system_under_test AND t.test_environment = r.test_environment
     AND (epoch_us(ts) - epoch_us(start_ts)) / 1e6 + {before_s} >= least(ramp_up_s, 0)
     AND epoch_us(ts) < epoch_us(end_ts) + {after_s} * 1000000
    GROUP BY run_id"""


# Expected coverage before any snapshot has been taken.
COVERAGE = " UNION ALL ".join(
    [
        _census("panel_points", 0, 0),
        _census("load_requests", 0, 10),
        _census("agent_points", 0, 10),
        _census("metric_samples", 600, 0),
        _census("log_entries", 600, 0),
    ]
)

EXPIRY_REPORT = f"""
SELECT run_id, expires_ts, if(is_over, 'removed', 'kept') AS status,
       count(*) FILTER (NOT is_over) AS kept_points, count(*) FILTER (is_over) AS removed_points
FROM (SELECT *, expires_ts < timestamptz '2025-06-22 06:00:00+00' AS is_over FROM ({SNAPSHOTS}))
GROUP BY ALL"""

VERDICTS_BY_SOURCE = f"""
WITH sources AS (
    SELECT as_of, run_id,
           CASE WHEN start_ts >= as_of - to_hours(15 * 24) THEN 'raw'
                WHEN end_ts + to_hours(90 * 24) < as_of THEN 'expired' ELSE 'snapshot' END AS source
    FROM (SELECT *, unnest([timestamptz '2025-04-14 06:00:00+00',
                            timestamptz '2025-06-22 06:00:00+00']) AS as_of
          FROM ({FINISHED_RUNS}))),
runs AS (
    SELECT s.*, p.source AS previous_source, b.source AS baseline_source
    FROM sources s JOIN ({REFERENCE_RUNS}) r USING (run_id)
    LEFT JOIN sources p ON p.as_of = s.as_of AND p.run_id = r.previous_run_id
    LEFT JOIN sources b ON b.as_of = s.as_of AND b.run_id = r.baseline_run_id
    WHERE s.source <> 'expired'),
outcomes AS (
    SELECT runs.*, if(if(against = 'previous', previous_source, baseline_source) = 'expired'
                      AND status IS NOT NULL, 'lost', status) AS outcome
    FROM runs LEFT JOIN ({COMPARISON_RESULTS}) USING (run_id))
SELECT *, if(failed > 0 OR run_id IN (SELECT run_id FROM ({REQUIREMENT_RESULTS})
                                      WHERE status IN ('failed', 'no_data')),
             'failed', 'passed') AS verdict
FROM (SELECT * EXCLUDE (outcome), count(*) FILTER (outcome = 'passed') AS passed,
             count(*) FILTER (outcome = 'failed') AS failed,
             count(*) FILTER (outcome = 'skipped') AS skipped,
             count(*) FILTER (outcome = 'lost') AS lost
      FROM outcomes GROUP BY ALL)"""
