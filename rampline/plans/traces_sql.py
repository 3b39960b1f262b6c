"""DuckDB SQL equivalents of the trace jobs."""

from rampline.plans.common_sql import REFERENCE_RUNS, ceil_time, label

_SPANS = """
SELECT *, start_ts + to_microseconds(greatest(duration_us, 0)) AS end_ts FROM trace_spans
QUALIFY row_number() OVER (PARTITION BY trace_id, span_id ORDER BY arrival_ts) = 1"""

# One row per valid span and histogram bound, flagging whether the duration is within the bound.
SPANS_BY_BOUND = f"""
SELECT *, le = '+Inf' OR duration_us <= try_cast(le AS decimal(9, 3)) * 1000000 AS inside
FROM (SELECT coalesce(service, '') AS service, coalesce(span_name, '') AS span_name,
             {label("request-name", "attributes")} AS request_name,
             {ceil_time("end_ts", 15)} AS tick_ts, duration_us,
             unnest(['0.002', '0.004', '0.008', '0.016', '0.032', '0.064', '0.128', '0.256',
                     '0.512', '1.02', '2.05', '4.1', '+Inf']) AS le
      FROM ({_SPANS}) WHERE duration_us >= 0)"""

SPAN_METRICS = f"""
SELECT service, span_name, request_name, tick_ts, le,
       (sum(count(*) FILTER (inside)) OVER w)::bigint AS bucket_count,
       (sum(count(*)) OVER w)::bigint AS calls_total
FROM ({SPANS_BY_BOUND}) GROUP BY service, span_name, request_name, tick_ts, le
WINDOW w AS (PARTITION BY service, span_name, request_name, le ORDER BY tick_ts)"""

LONGEST_TRACES = f"""
SELECT run_id, service,
       (dense_rank() OVER (PARTITION BY run_id, service
                           ORDER BY trace_duration_us DESC, trace_id))::int AS trace_rank,
       (row_number() OVER (PARTITION BY run_id, service, trace_id
                           ORDER BY duration_us DESC, span_id))::int AS span_rank,
       trace_id, trace_duration_us, span_id, span_name, duration_us
FROM (SELECT *, attributes['test-run-id'] AS run_id,
             epoch_us(max(end_ts) OVER t) - epoch_us(min(start_ts) OVER t) AS trace_duration_us
      FROM ({_SPANS}) WINDOW t AS (PARTITION BY trace_id))
WHERE service IS NOT NULL AND run_id IS NOT NULL AND duration_us > 100000 AND duration_us < 10000000
  AND regexp_full_match(attributes['request-name'], '[a-z_]+')
QUALIFY trace_rank <= 20 AND span_rank <= 3"""

TRACE_TREES = f"""
WITH RECURSIVE spans AS ({_SPANS}),
below AS (
    SELECT trace_id, span_id, span_id AS top_span_id, 0 AS depth,
           parent_span_id IS NOT NULL AS orphaned
    FROM spans s
    WHERE parent_span_id = span_id
       OR NOT EXISTS (FROM spans p WHERE p.trace_id = s.trace_id AND p.span_id = s.parent_span_id)
    UNION ALL
    SELECT s.trace_id, s.span_id, top_span_id, depth + 1, orphaned
    FROM below b JOIN spans s ON s.trace_id = b.trace_id AND s.parent_span_id = b.span_id
    WHERE s.span_id <> b.span_id)
SELECT trace_id, span_id, top_span_id, depth, coalesce(orphaned, true) AS orphaned,
       (SELECT count(*) FROM spans c
        WHERE c.trace_id = s.trace_id AND c.parent_span_id = s.span_id AND c.span_id <> s.span_id)
           AS children,
       epoch_us(start_ts) - min(epoch_us(start_ts)) OVER (PARTITION BY trace_id) AS offset_us
FROM spans s LEFT JOIN below USING (trace_id, span_id)"""

SLOW_TRACE_TREES = f"""
SELECT * FROM ({TRACE_TREES}) WHERE trace_id IN (SELECT trace_id FROM ({LONGEST_TRACES}))"""

TRACES_WITH_ERRORS = f"""
SELECT trace_id, coalesce(span_id, '') AS span_id, s.span_id IS NOT NULL AS found, error_lines,
       parent_span_id, service, span_name, start_ts, duration_us, depth, offset_us
FROM (SELECT trace_id, count(*) AS error_lines
      FROM (SELECT unnest(list_distinct(regexp_extract_all(line, '[0-9a-f]{{32,}}'))) AS trace_id
            FROM log_entries WHERE labels['level'] = 'ERROR')
      WHERE length(trace_id) = 32 GROUP BY ALL)
LEFT JOIN (FROM ({_SPANS}) JOIN ({TRACE_TREES}) USING (trace_id, span_id)) s USING (trace_id)"""

TRACE_LOGS = f"""
SELECT trace_id, span_id, ts AS log_ts, l.service AS log_service, line
FROM (SELECT *, unnest(list_distinct(regexp_extract_all(line, '[0-9a-f]{{32,}}'))) AS trace_id
      FROM log_entries) l
JOIN ({_SPANS}) USING (trace_id)
WHERE length(trace_id) = 32
  AND ts BETWEEN start_ts - INTERVAL 1 HOUR AND end_ts + INTERVAL 1 HOUR"""

SERVICE_GRAPH = f"""
WITH spans AS ({_SPANS})
SELECT p.service AS caller, c.service AS callee, count(*) AS calls,
       count(DISTINCT c.trace_id) AS traces,
       avg(c.duration_us) FILTER (c.duration_us >= 0) AS mean_duration_us
FROM spans c JOIN spans p ON p.trace_id = c.trace_id AND p.span_id = c.parent_span_id
WHERE p.service <> c.service GROUP BY ALL"""

# Self time: split each span at every child start and end, then sum the intervals no child covers.
TIME_BREAKDOWN = f"""
WITH spans AS MATERIALIZED ({_SPANS}),
children AS MATERIALIZED (
    SELECT trace_id, parent_span_id AS span_id, start_ts AS child_start, end_ts AS child_end
    FROM spans WHERE parent_span_id <> spans.span_id),
stretches AS (
    SELECT trace_id, span_id, cut,
           lead(cut) OVER (PARTITION BY trace_id, span_id ORDER BY cut) AS stop
    FROM (SELECT *, unnest([start_ts, end_ts, child_start, child_end]) AS cut
          FROM spans LEFT JOIN children USING (trace_id, span_id))
    WHERE cut BETWEEN start_ts AND end_ts),
own AS (
    SELECT trace_id, span_id, sum(epoch_us(stop) - epoch_us(cut)) AS own_us FROM stretches s
    WHERE NOT EXISTS (FROM children c WHERE c.trace_id = s.trace_id AND c.span_id = s.span_id
                                        AND child_start <= cut AND stop <= child_end)
    GROUP BY ALL),
owners AS (
    SELECT trace_id, attributes['test-run-id'] AS run_id,
           {label("request-name", "attributes")} AS request_name
    FROM spans WHERE run_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trace_id ORDER BY start_ts, span_id) = 1),
figures AS (
    SELECT run_id, request_name, coalesce(service, '') AS service,
           coalesce(span_name, '') AS span_name, count(*) AS spans,
           coalesce(sum(own_us), 0)::bigint AS self_us, self_us / any_value(traces) AS us_per_trace
    FROM spans LEFT JOIN own USING (trace_id, span_id)
    JOIN (SELECT *, count(*) OVER (PARTITION BY run_id, request_name) AS traces FROM owners)
    USING (trace_id)
    GROUP BY 1, 2, 3, 4)
SELECT f.*, (SELECT sum(if(b.service = f.service AND b.span_name = f.span_name, b.us_per_trace, 0))
             FROM figures b WHERE b.run_id = baseline_run_id AND b.request_name = f.request_name)
            AS baseline_us_per_trace
FROM figures f LEFT JOIN ({REFERENCE_RUNS}) USING (run_id)"""
