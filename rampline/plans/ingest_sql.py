"""DuckDB SQL equivalent of the retention job's report."""

RETENTION_REPORT = """
SELECT table_name, timezone('UTC', ts)::date AS day, count(*) FILTER (kept) AS kept_rows,
       count(*) FILTER (NOT kept) AS removed_rows
FROM (SELECT *, ts >= TIMESTAMPTZ '2025-04-14 06:00:00+00' - to_hours(24 * lifetime) AS kept
      FROM (SELECT 'load_requests' AS table_name, ts, 30 AS lifetime FROM load_requests
            UNION ALL SELECT 'agent_points', ts, 30 FROM agent_points
            UNION ALL SELECT 'metric_samples', ts, 15 FROM metric_samples
            UNION ALL SELECT 'log_entries', ts, 7 FROM log_entries
            UNION ALL SELECT 'trace_spans', start_ts, 7 FROM trace_spans))
GROUP BY ALL"""
