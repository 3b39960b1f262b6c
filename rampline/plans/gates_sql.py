"""DuckDB SQL equivalents of the build gates."""

from rampline.plans import dashboards_sql as panels
from rampline.plans.checks_sql import (
    COMPARISON_RESULTS,
    REQUIREMENT_RESULTS,
    RUN_PROFILES,
)
from rampline.plans.common_sql import FINISHED_RUNS, REFERENCE_RUNS, SCOPE
from rampline.plans.requests_sql import LOAD_RESPONSE_TIMES

LATENCY_VERDICTS = f"""
WITH averages AS (
    SELECT run_id, [tool, simulation, request_name] AS series, avg(p99_ms) AS p99,
           avg(p50_ms) AS p50
    FROM ({LOAD_RESPONSE_TIMES}) WHERE NOT in_ramp_up GROUP BY ALL),
judged AS (
    SELECT run_id, p99, EXISTS (
               FROM averages e
               WHERE e.series = a.series AND e.run_id IN (previous_run_id, baseline_run_id)
                 AND 100 * (a.p50 - e.p50) > 20 * e.p50 AND a.p50 - e.p50 > 100) AS degraded
    FROM averages a JOIN ({REFERENCE_RUNS}) USING (run_id))
SELECT run_id, count(p99) AS series_count, count(*) FILTER (p99 >= 1000) AS slow_series,
       count(*) FILTER (degraded) AS degraded_series, max(p99) AS worst_p99_ms,
       CASE WHEN count(p99) = 0 THEN 'no_data' WHEN bool_or(p99 >= 1000 OR degraded) THEN 'failed'
            ELSE 'passed' END AS verdict
FROM ({FINISHED_RUNS}) LEFT JOIN judged USING (run_id)
WHERE contains(workload, 'load') AND list_has_any(tags, ['gatling', 'jmeter'])
GROUP BY run_id"""

_RESOURCE_POINTS = f"""
SELECT generation || '_gc' AS check_name, {SCOPE}, [service, cause] AS series, tick_ts AS ts,
       max_pause_s AS value
FROM ({panels.GC_PAUSES})
UNION ALL SELECT 'http_pool', {SCOPE}, [service, httpclient], tick_ts, in_use
FROM ({panels.HTTP_POOL_USAGE})
UNION ALL SELECT 'db_pending', {SCOPE}, [service, pool, pod], tick_ts, pending
FROM ({panels.DB_POOL_CONNECTIONS})
UNION ALL SELECT 'throttling', {SCOPE}, [service, label_set], tick_ts, ratio_1m
FROM ({panels.CPU_THROTTLING})
UNION ALL SELECT 'pod_cpu', {SCOPE}, [namespace], tick_ts, pct
FROM ({panels.POD_CPU_OF_LIMIT}) WHERE panel = 'average'
UNION ALL SELECT 'recorder_cpu', {SCOPE}, [service, series], bucket_ts, value
FROM ({panels.RECORDER_RESOURCES}) WHERE measurement = 'jfr_cpu' AND series <> 'max_machineTotal'"""

_RESOURCE_CHECKS = """
checks (check_name, tag, reduction, upper_limit, allowed_rise, no_data_value) AS (
    VALUES ('major_gc', 'spring', 'max', 0.6, NULL, 0),
           ('minor_gc', 'spring', 'max', 0.1, NULL, 0),
           ('http_pool', 'spring', 'max', 0.9, 0.2, NULL),
           ('db_pending', 'spring', 'max', 10, NULL, NULL),
           ('throttling', 'kubernetes', 'max', 0.5, NULL, NULL),
           ('pod_cpu', 'kubernetes', 'mean', 70, 10, NULL),
           ('recorder_cpu', 'jfr', 'mean', 70, 10, NULL),
           ('container_cpu', 'docker', 'mean', 70, 10, NULL))"""

_POINTS_AFTER_RAMP_UP = f"""
SELECT run_id, check_name, series, value, ts >= start_ts AS is_in_run
FROM (FROM ({_RESOURCE_POINTS}) JOIN test_runs USING ({SCOPE})
      UNION ALL BY NAME
      SELECT *, 'container_cpu' AS check_name, [container] AS series, bucket_ts AS ts,
             cpu_pct AS value
      FROM ({panels.CONTAINER_CPU_MEMORY}) JOIN test_runs USING (run_id))
WHERE ts >= start_ts + to_seconds(coalesce(ramp_up_s, 0)) AND ts < end_ts"""

RESOURCE_STATUSES = f"""
WITH {_RESOURCE_CHECKS},
points AS ({_POINTS_AFTER_RAMP_UP}),
reduced AS (
    SELECT run_id, check_name, series,
           if(any_value(reduction) = 'max', max(value), avg(value)) AS result
    FROM points JOIN checks USING (check_name) WHERE value IS NOT NULL GROUP BY ALL),
judged AS (
    SELECT s.*, (SELECT max(s.result - e.result) FROM reduced e
                 WHERE e.check_name = s.check_name AND e.series = s.series
                   AND e.run_id IN (previous_run_id, baseline_run_id)) AS rise
    FROM reduced s JOIN ({REFERENCE_RUNS}) USING (run_id))
SELECT run_id, check_name, coalesce(max(result), max(no_data_value)) AS worst_value,
       CASE WHEN coalesce(max(result), max(no_data_value)) IS NULL THEN 'no_data'
            WHEN bool_or(result >= upper_limit OR rise > allowed_rise) THEN 'failed'
            ELSE 'passed' END AS status
FROM ({FINISHED_RUNS}) JOIN checks ON list_contains(tags, tag)
LEFT JOIN judged USING (run_id, check_name)
WHERE contains(workload, 'load') GROUP BY ALL"""

# Assumes that no rule document overrides a standard check or targets a built-in panel.
CHECK_SUMMARIES = f"""
WITH {_RESOURCE_CHECKS},
standard AS (
    SELECT *, NULL AS allowed_pct FROM checks
    UNION ALL VALUES ('gatling_p99', 'gatling', 'mean', 1000, NULL, NULL, NULL),
                     ('jmeter_p99', 'jmeter', 'mean', 1000, NULL, NULL, NULL),
                     ('gatling_p50', 'gatling', 'mean', NULL, 100, NULL, 20),
                     ('jmeter_p50', 'jmeter', 'mean', NULL, 100, NULL, 20)),
points AS (
    SELECT run_id, check_name, series, value FROM ({_POINTS_AFTER_RAMP_UP})
    WHERE is_in_run AND value IS NOT NULL
    UNION ALL
    SELECT run_id, tool || unnest(['_p99', '_p50']), [simulation, request_name],
           unnest([p99_ms, p50_ms])
    FROM ({LOAD_RESPONSE_TIMES}) WHERE NOT in_ramp_up),
reduced AS MATERIALIZED (
    SELECT run_id, check_name, series, upper_limit, allowed_rise, allowed_pct, count(value) AS n,
           coalesce(if(any_value(reduction) = 'max', max(value), avg(value)), max(no_data_value))
               AS result
    FROM ({FINISHED_RUNS}) JOIN ({RUN_PROFILES}) USING (run_id) JOIN standard ON profile = tag
    LEFT JOIN points USING (run_id, check_name)
    WHERE contains(workload, 'load') GROUP BY ALL),
results AS (
    SELECT run_id, check_name AS check_id, n, result AS value,
           result >= upper_limit OR EXISTS (
               FROM reduced e
               WHERE e.check_name = s.check_name AND e.series = s.series
                 AND e.run_id IN (previous_run_id, baseline_run_id)
                 AND s.result - e.result > s.allowed_rise
                 AND 100 * (s.result - e.result) > coalesce(s.allowed_pct * abs(e.result), 0))
               AS fails
    FROM reduced s JOIN ({REFERENCE_RUNS}) USING (run_id)
    UNION ALL
    SELECT run_id, check_id, max(n), max(value), bool_or(status = 'failed')
    FROM (FROM ({REQUIREMENT_RESULTS}) UNION ALL BY NAME FROM ({COMPARISON_RESULTS}))
    GROUP BY run_id, check_id, instance, series)
SELECT *, if(bool_and(status = 'passed') OVER (PARTITION BY run_id), 'passed', 'failed') AS verdict
FROM (SELECT run_id, check_id, count(*) FILTER (n > 0) AS series_count,
             count(*) FILTER (n > 0 AND fails) AS failed_series, max(value) AS max_value,
             CASE WHEN bool_or(fails) THEN 'failed' WHEN max(value) IS NULL THEN 'no_data'
                  ELSE 'passed' END AS status
      FROM results GROUP BY ALL)"""
