"""DuckDB reference queries for the load-tool request jobs."""

from rampline.plans.common_sql import FILLED_SCOPE, SCOPE, floor_time, join_to_runs

SIMULATION_KEY = f"{SCOPE}, tool, simulation"

UNIFIED_REQUESTS = f"""
SELECT ts, arrival_ts, {FILLED_SCOPE}, tool,
       if(tool = 'gatling', coalesce(simulation, ''), '') AS simulation,
       coalesce(if(tool = 'gatling', name, label), '') AS request_name,
       if(tool = 'gatling', outcome = 'OK', success = 'true') AS ok,
       duration_ms, if(ok, NULL, coalesce(error, '')) AS error
FROM load_requests
WHERE duration_ms >= 0 AND (tool = 'gatling' AND outcome IN ('OK', 'KO')
                            OR tool = 'jmeter' AND success IN ('true', 'false'))"""

BUCKETED_REQUESTS = f"""
SELECT *, {floor_time("ts", 10)} AS bucket_ts, arrival_ts > bucket_ts + INTERVAL 10 SECOND AS late
FROM ({UNIFIED_REQUESTS})"""


def _percentiles(*percentiles: int) -> str:
    return ", ".join(
        f"list_sort(list(duration_ms))[(count(*) * {p} + 50) // 100] AS p{p}_ms"
        for p in percentiles
    )


def rollup_query(condition: str, extra_columns: str = "") -> str:
    """Build SQL for the response-time rollup of the requests matching ``condition``."""
    return f"""
    SELECT {SIMULATION_KEY}, request_name, ok, bucket_ts, count(*) AS n, {_percentiles(50, 90, 95, 99)},
           min(duration_ms) AS min_ms, max(duration_ms) AS max_ms, avg(duration_ms) AS mean_ms,
           stddev_samp(duration_ms) AS stddev_ms, {extra_columns}
    FROM ({BUCKETED_REQUESTS}) WHERE {condition} GROUP BY ALL"""


def throughput_query(condition: str) -> str:
    """Build SQL for the counts and running totals of the requests matching ``condition``."""
    return f"""
    SELECT *, (sum(total) OVER w)::bigint AS running_total,
           (sum(failed) OVER w)::bigint AS running_failed
    FROM (SELECT {SIMULATION_KEY}, bucket_ts, count(*) AS total, count(*) FILTER (NOT ok) AS failed
          FROM ({BUCKETED_REQUESTS}) WHERE {condition} GROUP BY ALL)
    WINDOW w AS (PARTITION BY {SIMULATION_KEY} ORDER BY bucket_ts)"""


RESPONSE_TIME_ROLLUP = rollup_query("true")
CUMULATIVE_THROUGHPUT = throughput_query("true")

MERGED_THROUGHPUT = f"""
SELECT {SIMULATION_KEY}, bucket_ts, count(*) AS total, nullif(count(*) FILTER (NOT ok), 0) AS failed,
       if(bool_or(late), 2, 1) AS last_load
FROM ({BUCKETED_REQUESTS}) GROUP BY ALL"""

LOAD_RESPONSE_TIMES = f"""
SELECT run_id, tool, simulation, request_name, bucket_ts, in_ramp_up, p50_ms, p99_ms, mean_ms
FROM ({join_to_runs(RESPONSE_TIME_ROLLUP, "bucket_ts")}) WHERE ok"""

LOAD_THROUGHPUT = f"""
SELECT {SIMULATION_KEY}, bucket_ts, is_total, if(is_total, '', request_name) AS request_name,
       count(*) FILTER (ok) / 10 AS passed_per_s, count(*) FILTER (NOT ok) / 10 AS failed_per_s,
       100 * count(*) FILTER (NOT ok) / count(*) AS failed_pct
FROM (SELECT *, unnest([false, true]) AS is_total FROM ({BUCKETED_REQUESTS})) GROUP BY ALL"""

LOAD_ERRORS = f"""
SELECT {SIMULATION_KEY}, bucket_ts, error, count(*) AS errors, count(*) / 10 AS errors_per_s,
       100 * count(*) / max(requests) AS pct_of_requests
FROM (SELECT *, count(*) OVER (PARTITION BY {SIMULATION_KEY}, bucket_ts) AS requests
      FROM ({BUCKETED_REQUESTS}))
WHERE NOT ok GROUP BY ALL"""

REQUEST_SUMMARY = f"""
SELECT run_id, is_total, if(is_total, '', request_name) AS request_name, count(*) AS n,
       {_percentiles(50, 75, 95, 99)},
       count(*) FILTER (ok AND duration_ms < 800) AS fast,
       count(*) FILTER (ok AND duration_ms BETWEEN 800 AND 1200) AS medium,
       count(*) FILTER (ok AND duration_ms > 1200) AS slow, count(*) FILTER (NOT ok) AS failed
FROM (SELECT *, unnest([false, true]) AS is_total FROM ({join_to_runs(UNIFIED_REQUESTS)}))
GROUP BY ALL"""
