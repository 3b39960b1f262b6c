"""DuckDB SQL equivalents of the log jobs that do not parse lines."""

from rampline.plans.common_sql import (
    COALESCED_SERVICE_KEY,
    REFERENCE_RUNS,
    SCOPE,
    join_to_runs,
    label_columns,
    explode_window_ticks,
)


def log_rate_query(condition: str) -> str:
    """Build a query for the sliding-window rate of log lines that match ``condition``."""
    return f"""
    SELECT *, count(*) AS line_count, count(*) / 60 AS lines_per_s
    FROM (SELECT {COALESCED_SERVICE_KEY}, {label_columns("level")}, {explode_window_ticks("ts", 60)} AS tick_ts
          FROM log_entries WHERE {condition})
    GROUP BY ALL"""


LOG_RATE = log_rate_query("true")

SLOW_QUERIES = f"""
SELECT ts, {SCOPE}, sql_text, query_time_s, rows_examined,
       CASE WHEN slow AND unindexed THEN 'both' WHEN slow THEN 'slow' ELSE 'no_index' END AS reason
FROM (SELECT *, query_time_s > 0.1 AND NOT isnan(query_time_s) AS slow,
             used_index IS FALSE AS unindexed
      FROM db_statements)
WHERE slow OR unindexed"""

SLOW_QUERY_DIGEST = rf"""
WITH shapes AS (
    SELECT run_id, shape, count(*) AS statements, sum(query_time_s) AS total_s,
           max(query_time_s) AS max_s
    FROM (SELECT *, regexp_replace(sql_text, '(\x27[^\x27]*\x27)+', '?', 'g') AS unquoted,
                 regexp_replace(unquoted, '\b[0-9]+(\.[0-9]+)?', '?', 'g') AS bare,
                 translate(bare, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS low,
                 trim(regexp_replace(low, '[\x20\x09-\x0D]+', ' ', 'g'), ' ') AS spaced,
                 regexp_replace(spaced, '\?( *, *\?)+', '?', 'g') AS shape
          FROM ({join_to_runs(SLOW_QUERIES)}) WHERE isfinite(query_time_s))
    GROUP BY ALL)
SELECT s.*, if(baseline_run_id IS NULL, NULL, coalesce(b.statements, 0)) AS baseline_statements,
       if(baseline_run_id IS NULL, NULL, coalesce(b.total_s, 0)) AS baseline_total_s
FROM shapes s JOIN ({REFERENCE_RUNS}) r ON r.run_id = s.run_id
LEFT JOIN shapes b ON b.run_id = baseline_run_id AND b.shape = s.shape"""
