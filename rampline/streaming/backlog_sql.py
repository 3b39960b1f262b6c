"""DuckDB SQL for the final results of streaming jobs whose output differs from a batch job's."""

from rampline.plans.common_sql import COALESCED_SERVICE_KEY
from rampline.plans.logs_sql import log_rate_query
from rampline.plans.requests_sql import rollup_query, throughput_query
from rampline.plans.traces_sql import SPANS_BY_BOUND

_IS_RECENT = "arrival_ts <= ts + to_hours(168)"

CLOSED_ROLLUP = rollup_query("NOT late")
REVISED_ROLLUP = rollup_query(
    "arrival_ts <= bucket_ts + INTERVAL 30 SECOND",
    "count(*) FILTER (late) AS late_requests",
)
CLOSED_THROUGHPUT = throughput_query("NOT late")
RECENT_LOG_RATE = log_rate_query(_IS_RECENT)

LOG_ADMISSIONS = f"""
SELECT {COALESCED_SERVICE_KEY}, timezone('UTC', arrival_ts)::date AS arrival_day,
       count(*) FILTER ({_IS_RECENT}) AS accepted, count(*) FILTER (NOT {_IS_RECENT}) AS rejected
FROM log_entries GROUP BY ALL"""

TRACE_FRAGMENTS = """
WITH marked AS (
    SELECT *, arrival_ts > lag(arrival_ts) OVER (PARTITION BY trace_id ORDER BY arrival_ts)
                           + INTERVAL 10 SECOND AS after_pause
    FROM trace_spans)
SELECT trace_id, min(arrival_ts) AS first_arrival_ts, max(arrival_ts) AS last_arrival_ts,
       count(DISTINCT span_id) AS span_count, min(start_ts) AS start_ts,
       max(epoch_us(start_ts) + greatest(duration_us, 0)) - epoch_us(min(start_ts)) AS duration_us,
       bool_or(parent_span_id IS NULL) AS has_root
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY trace_id ORDER BY arrival_ts)
                AS piece
      FROM marked)
GROUP BY trace_id, piece"""

SPAN_COUNTERS = f"""
SELECT service, span_name, request_name, le, count(*) FILTER (inside) AS bucket_count,
       count(*) AS calls_total, sum(duration_us)::bigint AS duration_sum_us
FROM ({SPANS_BY_BOUND}) GROUP BY ALL"""
