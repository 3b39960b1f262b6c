"""DuckDB reference queries for the metric series jobs."""

from rampline.plans.common_sql import (
    FILLED_SCOPE,
    COALESCED_SERVICE_KEY,
    SCOPE,
    SERVICE,
    join_to_runs,
    label,
    label_set,
    explode_window_ticks,
)

SERIES = f"{SERVICE}, metric, label_set"
IS_COUNTER = "regexp_matches(metric, '_(total|count|sum|bucket)$')"


def clean_samples(condition: str) -> str:
    """Build SQL for the finite samples matching ``condition``, deduplicated by series and time."""
    return f"""
    SELECT {SERIES}, ts, max(value) AS value, any_value(labels) AS labels
    FROM (SELECT {COALESCED_SERVICE_KEY}, metric, {label_set("labels")} AS label_set, labels, ts, value
          FROM metric_samples WHERE isfinite(value) AND ({condition}))
    GROUP BY ALL"""


def _ranges(condition: str, window_s: int, step_s: int) -> str:
    """Build SQL for each window's sample times (in microseconds) and values, per series and tick."""
    return f"""
    SELECT {SERIES}, tick_ts, any_value(labels) AS labels, count(*) AS n,
           list(epoch_us(ts) ORDER BY ts) AS times, list(value ORDER BY ts) AS v
    FROM (SELECT *, {explode_window_ticks("ts", window_s, step_s)} AS tick_ts FROM ({clean_samples(condition)}))
    GROUP BY ALL HAVING count(*) >= 2"""


def align_to_ticks(condition: str) -> str:
    """Build SQL for each series' latest value at every tick, with a five-minute lookback."""
    return f"""
    SELECT {SERIES}, tick_ts, max(ts) AS sample_ts, arg_max(value, ts) AS value,
           any_value(labels) AS labels
    FROM (SELECT *, {explode_window_ticks("ts", 300)} AS tick_ts FROM ({clean_samples(condition)}))
    GROUP BY ALL"""


def _window_extents(condition: str, window_s: int, step_s: int) -> str:
    return f"""
    SELECT *, (times[-1] - times[1]) / 1e6 AS span, span / (n - 1) AS gap,
           (times[1] - epoch_us(tick_ts) + {window_s}000000) / 1e6 AS lead_in,
           (epoch_us(tick_ts) - times[-1]) / 1e6 AS lead_out,
           if(lead_in >= 1.1 * gap - 1e-10, gap / 2, lead_in) AS head,
           if(lead_out >= 1.1 * gap - 1e-10, gap / 2, lead_out) AS tail
    FROM ({_ranges(condition, window_s, step_s)})"""


def rates(condition: str, window_s: int = 60) -> str:
    """Build SQL for each counter's extrapolated increase and rate."""
    return f"""
    SELECT {SERIES}, tick_ts, n,
           growth * (span + if(growth > 0 AND v[1] >= 0, least(head, span * v[1] / growth), head)
                     + tail) / span AS increase,
           increase / {window_s} AS rate, labels
    FROM (SELECT *, v[-1] - v[1] + list_sum([if(v[i + 1] < v[i], v[i], 0) FOR i IN range(1, n)])
                    AS growth
          FROM ({_window_extents(condition, window_s, 15)}))"""


def deltas(condition: str, step_s: int = 15) -> str:
    """Build SQL for each gauge's extrapolated delta over a one-minute window."""
    return f"""
    SELECT {SERIES}, tick_ts, (v[-1] - v[1]) * (span + head + tail) / span AS delta, labels
    FROM ({_window_extents(condition, 60, step_s)})"""


def instant_rates(condition: str) -> str:
    """Build SQL for each counter's rate between its last two samples in a two-minute window."""
    return f"""
    SELECT {SERIES}, tick_ts,
           if(v[-1] < v[-2], v[-1], v[-1] - v[-2]) / ((times[-1] - times[-2]) / 1e6) AS rate, labels
    FROM ({_ranges(condition, 120, 15)})"""


STORED_SAMPLES = f"""
SELECT * EXCLUDE (labels), timezone('UTC', ts)::date AS day FROM ({clean_samples("true")})"""
GRID_VALUES = f"SELECT * EXCLUDE (labels) FROM ({align_to_ticks('true')})"
COUNTER_RATES = f"SELECT * EXCLUDE (labels) FROM ({rates(IS_COUNTER)})"
INSTANT_RATES = f"SELECT * EXCLUDE (labels) FROM ({instant_rates(IS_COUNTER)})"
GAUGE_DELTAS = f"SELECT * EXCLUDE (labels) FROM ({deltas(f'NOT {IS_COUNTER}')})"

SELECTED_SERIES = f"""
SELECT CASE WHEN metric = 'container_cpu_usage_seconds_total' AND {label("container")} <> 'POD'
                 AND labels['image'] <> '' AND labels['namespace'] IN ('acc', 'perf', 'staging')
            THEN 'pod_cpu'
            WHEN metric = 'httpcomponents_httpclient_pool_total_connections'
                 AND labels['state'] = 'leased' AND value > 0
            THEN 'busy_clients'
            WHEN metric = 'logback_events_total' AND labels['level'] IN ('warn', 'error')
                 AND regexp_matches(labels['job'], '^(zorvane|billing|catalog|ledger|depot)')
            THEN 'problem_logs' END AS selector,
       * EXCLUDE (labels)
FROM ({clean_samples("true")}) WHERE selector IS NOT NULL"""

LEGEND_SUMMARIES = f"""
SELECT run_id, service, metric, label_set,
       metric || ' [' || {label("pod")} || '] on ' || {label("instance")} AS legend,
       min(value) AS min_value, avg(value) AS mean_value, max(value) AS max_value,
       sum(value) AS sum_value, arg_max(value, tick_ts) AS last_value
FROM ({join_to_runs(align_to_ticks(f"NOT {IS_COUNTER}"), "tick_ts")}) GROUP BY ALL"""


def _label_rows(source: str, table: str, labels_col: str) -> str:
    return f"""
    SELECT '{source}' AS source, {FILLED_SCOPE}, unnest(map_keys({labels_col})) AS label_name,
           unnest(map_values({labels_col})) AS label_value
    FROM {table}"""


LABEL_VALUES = f"""
SELECT *, row_number() OVER (PARTITION BY source, {SCOPE}, label_name ORDER BY label_value)
          AS position
FROM ({_label_rows("samples", "metric_samples", "labels")}
      UNION {_label_rows("points", "agent_points", "tags")}
      UNION {_label_rows("logs", "log_entries", "labels")}
      UNION SELECT 'samples', {FILLED_SCOPE}, 'service', service FROM metric_samples
      UNION SELECT 'logs', {FILLED_SCOPE}, 'service', service FROM log_entries)
WHERE label_value <> ''"""

PACKED_SERIES = f"""
SELECT day, metric, count(DISTINCT ({SERIES})) AS series_count
FROM ({STORED_SAMPLES}) GROUP BY ALL"""
