"""DuckDB SQL equivalents of the dashboard jobs."""

from rampline.plans.common_sql import (
    FILLED_SCOPE,
    SCOPE,
    SERVICE,
    ceil_time,
    regex_matches,
    floor_time,
    join_to_runs,
    label,
    label_columns,
    label_set,
)
from rampline.plans.metrics_sql import align_to_ticks, deltas, instant_rates, rates


def _named(pattern: str) -> str:
    return f"regexp_full_match(metric, '{pattern}')"


def _agg_by_suffix(aggregate: str, suffix: str) -> str:
    return f"{aggregate} FILTER (ends_with(metric, '{suffix}'))"


def _mean_time(phase: str) -> str:
    total, count = (
        _agg_by_suffix("max(rate)", f"{phase}_seconds_{suffix}")
        for suffix in ("sum", "count")
    )
    return f"{total} / nullif({count}, 0) AS {phase}_s"


DB_POOL_CONNECTIONS = f"""
SELECT {SERVICE}, {label_columns("pool", "pod")}, tick_ts, {_agg_by_suffix("avg(value)", "active")} AS active,
       {_agg_by_suffix("avg(value)", "idle")} AS idle, {_agg_by_suffix("avg(value)", "pending")} AS pending
FROM ({align_to_ticks(_named("hikaricp_connections_(active|idle|pending)"))}) GROUP BY ALL"""

DB_POOL_TIMINGS = f"""
SELECT {SERVICE}, label_set, tick_ts,
       {_mean_time("acquire")}, {_mean_time("usage")}, {_mean_time("creation")},
       {_agg_by_suffix("max(rate)", "usage_seconds_count")} AS queries_per_s,
       {_agg_by_suffix("max(rate)", "timeout_total")} AS timeouts_per_s
FROM ({instant_rates(_named("hikaricp_connections_(acquire|usage|creation)_seconds_(sum|count)"))}
      UNION ALL BY NAME {rates(_named("hikaricp_connections_timeout_total"), 120)})
GROUP BY ALL
HAVING coalesce(acquire_s, usage_s, creation_s, queries_per_s, timeouts_per_s) IS NOT NULL"""

SATURATED_DB_POOLS = f"""
SELECT {SERVICE}, label_set, tick_ts, used.value / nullif(size.value, 0) AS in_use
FROM ({align_to_ticks(_named("hikaricp_connections_active"))}) used
JOIN ({align_to_ticks(_named("hikaricp_connections_max"))}) size USING ({SERVICE}, label_set, tick_ts)
WHERE in_use > 0.8"""

_HTTP_POOL = (
    "httpcomponents_httpclient_pool_(total_(connections|max|pending)|route_max_default)"
)
HTTP_POOL_USAGE = f"""
SELECT {SERVICE}, {label_columns("httpclient")}, tick_ts,
       avg(value) FILTER (ends_with(metric, 'connections') AND labels['state'] = 'leased')
           / {_agg_by_suffix("avg(greatest(value, 1))", "total_max")} AS in_use,
       {_agg_by_suffix("avg(value)", "total_max")} AS total_max, {_agg_by_suffix("avg(value)", "pending")} AS pending,
       {_agg_by_suffix("avg(value)", "default")} AS route_max
FROM ({align_to_ticks(_named(_HTTP_POOL))})
GROUP BY ALL HAVING coalesce(in_use, total_max, pending, route_max) IS NOT NULL"""

HTTP_REQUESTS = f"""
SELECT {SERVICE}, metric[6:11] AS side, {label_columns("uri")}, tick_ts,
       {_agg_by_suffix("sum(rate)", "count")} AS requests_per_s,
       {_agg_by_suffix("sum(if(labels['status'] LIKE '5%', rate, 0))", "count")} AS errors_per_s,
       {_agg_by_suffix("sum(rate)", "sum")} / nullif({_agg_by_suffix("sum(rate)", "count")}, 0) AS mean_s
FROM ({rates(_named("http_(server|client)_requests_seconds_(count|sum)"))})
GROUP BY ALL HAVING requests_per_s IS NOT NULL"""

JVM_GAUGES = f"""
SELECT {SERVICE}, panel, if(panel = 'thread_states', {label("state")}, metric) AS series,
       CASE WHEN metric IN ('system_cpu_count', 'process_threads') THEN label_set
            WHEN panel = 'descriptors' THEN {label("kubernetes_name")}
            ELSE {label("kubernetes_pod_name")} END AS member,
       tick_ts, avg(value) AS value
FROM (SELECT *, CASE
          WHEN {_named("(system|process)_cpu_usage")} THEN 'cpu'
          WHEN {_named("system_(load_average_1m|cpu_count)")} THEN 'load'
          WHEN {_named("jvm_threads_(live|daemon|peak)_threads|process_threads")} THEN 'threads'
          WHEN {_named("jvm_threads_states_threads")} THEN 'thread_states'
          WHEN {_named("process_((open|max)_fds|files_(open|max)_files)")} THEN 'descriptors'
          END AS panel
      FROM ({align_to_ticks(_named("(system|process|jvm_threads)_.*"))}))
WHERE panel IS NOT NULL GROUP BY ALL"""

JVM_COUNTERS = f"""
SELECT {SERVICE}, 'log_events' AS panel, {label("level")} AS series, label_set AS member, tick_ts,
       increase AS value
FROM ({rates(_named("logback_events_total"))})
UNION ALL
SELECT {SERVICE}, 'pool_growth', if(metric LIKE '%allocated%', 'young', 'old'), '', tick_ts,
       sum(increase)
FROM ({rates(_named("jvm_gc_memory_(allocated|promoted)_bytes_total"))}) GROUP BY ALL"""

GC_PAUSES = f"""
SELECT {SERVICE}, labels['action'][8:12] AS generation, {label_columns("cause")}, tick_ts,
       {_agg_by_suffix("sum(rate)", "count")} AS collections_per_s,
       {_agg_by_suffix("sum(rate)", "sum")} / nullif({_agg_by_suffix("sum(rate)", "count")}, 0) AS mean_pause_s,
       max(value) AS max_pause_s
FROM ({rates(_named("jvm_gc_pause_seconds_(count|sum)"))}
      UNION ALL BY NAME {align_to_ticks(_named("jvm_gc_pause_seconds_max"))})
WHERE labels['action'] IN ('end of minor GC', 'end of major GC')
GROUP BY ALL HAVING coalesce(collections_per_s, mean_pause_s, max_pause_s) IS NOT NULL"""

JVM_MEMORY_USAGE = f"""
SELECT {SERVICE}, level, name, tick_ts,
       {_agg_by_suffix("sum(value)", "used_bytes")}
           / {_agg_by_suffix(f"count(DISTINCT {label('instance')})", "used_bytes")} AS mean_used_bytes,
       {_agg_by_suffix("sum(value)", "used_bytes")}
           / sum(value) FILTER (metric = 'jvm_memory_max_bytes' AND value > 0) AS used_share
FROM (SELECT *, unnest(['pool', 'area', 'total']) AS level,
             unnest([{label("id")}, {label("area")}, '']) AS name
      FROM ({align_to_ticks(_named("jvm_memory_(used|max)_bytes"))}))
GROUP BY ALL HAVING mean_used_bytes IS NOT NULL"""

_CPU_USAGE = "metric = 'container_cpu_usage_seconds_total' AND labels['image'] <> ''"
_LIMITS = "metric = 'kube_pod_container_resource_limits'"
_CPU_LIMITS = f"{_LIMITS} AND labels['resource'] = 'cpu'"


def _percent_of_limit(usage_query: str, *labels: str) -> str:
    join_keys = f"{SCOPE}, {', '.join(labels)}, tick_ts"
    columns = f"{SCOPE}, {label_columns(*labels)}, tick_ts"
    return f"""
    SELECT {join_keys}, floor(100 * used / allowed + 0.5) AS pct
    FROM (SELECT {columns}, sum(rate) AS used FROM ({usage_query}) GROUP BY ALL)
    JOIN (SELECT {columns}, avg(value) AS allowed FROM ({align_to_ticks(_CPU_LIMITS)}) GROUP BY ALL)
    USING ({join_keys}) WHERE allowed <> 0"""


CONTAINER_CPU_OF_LIMIT = _percent_of_limit(
    rates(_CPU_USAGE), "namespace", "pod", "container"
)

_POD_USAGE = rates(f"{_CPU_USAGE} AND {label('container')} <> 'POD'", 120)
POD_CPU_OF_LIMIT = f"""
SELECT 'pod' AS panel, * FROM ({_percent_of_limit(_POD_USAGE, "namespace", "pod", "node")})
UNION ALL
SELECT 'average', {SCOPE}, namespace, '', '', tick_ts, avg(pct)
FROM ({_percent_of_limit(_POD_USAGE, "namespace", "pod")}) GROUP BY ALL"""


def _throttled_ratio(window_s: int, alias: str) -> str:
    periods_filter = _named("container_cpu_cfs_(throttled_)?periods_total")
    return f"""
    SELECT {SERVICE}, label_set, tick_ts, {label_columns("namespace", "pod", "container")},
           {_agg_by_suffix("max(rate)", "throttled_periods_total")}
               / nullif({_agg_by_suffix("max(rate)", "cfs_periods_total")}, 0) AS {alias}
    FROM ({rates(periods_filter, window_s)})
    WHERE labels['image'] <> '' AND {label("container_name")} <> 'POD'
    GROUP BY ALL HAVING {alias} IS NOT NULL"""


CPU_THROTTLING = f"""
SELECT * FROM ({_throttled_ratio(60, "ratio_1m")})
FULL JOIN ({_throttled_ratio(120, "ratio_2m")})
USING ({SERVICE}, label_set, tick_ts, namespace, pod, container)"""

POD_MEMORY = f"""
SELECT {SCOPE}, {label_columns("namespace", "pod", "node")}, tick_ts,
       {label("pod")} || ' on ' || {label("node")} AS legend, sum(value) AS working_set_bytes
FROM ({align_to_ticks(_named("container_memory_working_set_bytes"))})
WHERE labels['image'] <> '' GROUP BY ALL"""

NODE_CPU = f"""
SELECT {label_columns("instance")}, tick_ts, count(*) AS cpus, 100 - 100 * avg(rate) AS busy_pct
FROM ({rates(_named("node_cpu_seconds_total"), 120)}) WHERE labels['mode'] = 'idle' GROUP BY ALL"""

RESTARTS_FILTER = _named("kube_pod_container_status_restarts_total")
CONTAINER_RESTARTS = f"""
SELECT {SERVICE}, label_set, tick_ts, {label("pod", "ten.labels")} AS pod,
       {label("container", "ten.labels")} AS container, ten.increase AS increase_10m,
       one.delta AS delta_1m, coalesce(two.increase > 0, false) AS restarted
FROM ({rates(RESTARTS_FILTER, 600)}) ten
LEFT JOIN ({deltas(RESTARTS_FILTER)}) one USING ({SERVICE}, label_set, tick_ts)
LEFT JOIN ({rates(RESTARTS_FILTER, 120)}) two USING ({SERVICE}, label_set, tick_ts)"""

RESOURCE_LIMITS = f"""
SELECT {SCOPE}, namespace, pod, resource, min(tick_ts) AS first_ts, max(tick_ts) AS last_ts,
       mean_limit
FROM (SELECT {SCOPE}, {label_columns("namespace", "pod", "resource")}, tick_ts,
             round(avg(value), 10) AS mean_limit
      FROM ({align_to_ticks(_LIMITS)}) GROUP BY ALL)
WHERE resource IN ('cpu', 'memory') GROUP BY ALL"""

POD_WORKLOADS = f"""
SELECT {SCOPE}, namespace, deployment, namespace || '/' || deployment AS qualified_name,
       count(DISTINCT pod) AS pods, min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT {FILLED_SCOPE}, {label_columns("namespace", "pod")}, ts,
             array_to_string(string_split(labels['pod'], '-')[:-3], '-') AS deployment
      FROM metric_samples WHERE isfinite(value))
WHERE namespace <> '' AND deployment <> '' GROUP BY ALL"""

_AGENT_FIELD_VALUES = f"""
SELECT {SCOPE}, measurement, field, ts, {floor_time("ts", 10)} AS bucket_ts, max(value) AS value,
       any_value({label("container_name", "tags")}) AS container,
       any_value({label("service", "tags")}) AS service,
       any_value({label("generation", "tags")}) AS generation
FROM (SELECT {FILLED_SCOPE}, measurement, tags, {label_set("tags")} AS tag_set, ts,
             unnest(map_keys(field_values)) AS field, unnest(map_values(field_values)) AS value
      FROM agent_points)
WHERE isfinite(value) GROUP BY {SCOPE}, measurement, tag_set, field, ts"""

CONTAINER_CPU_MEMORY = f"""
WITH measured AS (
    SELECT run_id, container, bucket_ts,
           avg(value) FILTER (measurement = 'docker_container_cpu') AS cpu_pct,
           avg(value) FILTER (measurement = 'docker_container_mem') AS memory_pct
    FROM ({join_to_runs(_AGENT_FIELD_VALUES)})
    WHERE field = 'usage_percent'
      AND measurement IN ('docker_container_cpu', 'docker_container_mem')
      AND {regex_matches("container", "(coalesce(variables['container-filter'], ''))")}
    GROUP BY ALL)
SELECT * FROM (
    SELECT run_id, container,
           unnest(generate_series(min(bucket_ts), max(bucket_ts), INTERVAL 10 SECOND)) AS bucket_ts
    FROM measured GROUP BY run_id, container)
LEFT JOIN measured USING (run_id, container, bucket_ts)"""

CONTAINER_IO_NETWORK = f"""
SELECT {SCOPE}, container, bucket_ts,
       avg(value) FILTER (field LIKE '%read') AS read_bytes,
       last(value ORDER BY ts, value) FILTER (field LIKE '%write') AS written_bytes,
       avg(value) FILTER (field = 'rx_bytes') AS received_bytes,
       last(value ORDER BY ts, value) FILTER (field = 'tx_bytes') AS sent_bytes
FROM ({_AGENT_FIELD_VALUES})
WHERE measurement = 'docker_container_net' AND field IN ('rx_bytes', 'tx_bytes')
   OR measurement = 'docker_container_blkio'
      AND field IN ('io_service_bytes_recursive_read', 'io_service_bytes_recursive_write')
GROUP BY ALL"""

RECORDER_GC = f"""
SELECT {SERVICE}, generation, bucket_ts, count(*) AS collections, max(value) AS max_ms,
       sum(value) AS total_ms
FROM ({_AGENT_FIELD_VALUES})
WHERE measurement = 'jfr_gc' AND field = 'duration_ms' AND generation IN ('young', 'old')
GROUP BY ALL"""

RECORDER_RESOURCES = f"""
SELECT {SERVICE}, measurement, 'max_' || field AS series, bucket_ts, max(value) AS value
FROM ({_AGENT_FIELD_VALUES})
WHERE measurement IN ('jfr_cpu', 'jfr_heap', 'jfr_threads', 'jfr_container') GROUP BY ALL"""

_SPAN_LABELS = ("span_name",)


def _latency_quantiles(
    agg_func: str, quantiles: list[float], labels: tuple = _SPAN_LABELS
) -> str:
    """Build a query for the latency ``estimate`` per service, ``labels``, tick and quantile ``q``."""
    group_keys = ", ".join(["service", *labels, "tick_ts"])
    return rf"""
    WITH buckets AS (
        SELECT {group_keys}, le, {agg_func}(increase) AS seen
        FROM (SELECT service, {label_columns(*labels)}, tick_ts, increase,
                     try_cast(labels['le'] AS double) AS le
              FROM ({rates(_named("traces_spanmetrics_latency_bucket"))})
              WHERE regexp_full_match(labels['le'], '\d+\.?\d*|\.\d+|\+Inf'))
        WHERE le > 0 GROUP BY {group_keys}, le),
    histograms AS (
        SELECT {group_keys}, [0::double] || list(le ORDER BY le) AS bounds,
               [0::double] || list(raised ORDER BY le) AS counts
        FROM (SELECT *, max(seen) OVER (PARTITION BY {group_keys} ORDER BY le)
                        AS raised
              FROM buckets)
        GROUP BY ALL)
    SELECT {group_keys}, q,
           CASE WHEN isfinite(bounds[-1]) OR len(bounds) < 3 OR counts[-1] <= 0 THEN NULL
                WHEN i = len(bounds) THEN bounds[-2]
                ELSE bounds[i - 1] + (bounds[i] - bounds[i - 1]) * (q * counts[-1] - counts[i - 1])
                                     / (counts[i] - counts[i - 1]) END AS estimate
    FROM (SELECT *, list_position([c >= q * counts[-1] * (1 - 1e-9) FOR c IN counts], true) AS i
          FROM (SELECT *, unnest({quantiles}::double[]) AS q FROM histograms))"""


def span_latency_p95(labels: tuple) -> str:
    """Build a query for the 95th percentile span duration by service and ``labels``."""
    quantiles_query = _latency_quantiles("avg", [0.95], labels)
    return f"SELECT * EXCLUDE (q, estimate), estimate AS p95_s FROM ({quantiles_query})"


SPAN_LATENCY_P95 = span_latency_p95(_SPAN_LABELS)

SPAN_PERCENTILES = f"""
SELECT service, span_name, count(estimate) FILTER (q = 0.5) AS ticks,
       avg(estimate) FILTER (q = 0.5) AS p50_s, avg(estimate) FILTER (q = 0.95) AS p95_s,
       avg(estimate) FILTER (q = 0.99) AS p99_s
FROM ({_latency_quantiles("max", [0.5, 0.95, 0.99])}) GROUP BY ALL"""


def _span_call_counts(window_s: int, labels: tuple = _SPAN_LABELS) -> str:
    return f"""
    SELECT service, {label_columns(*labels)}, tick_ts, sum(increase) AS increase
    FROM ({rates(_named("traces_spanmetrics_calls_total"), window_s)}) GROUP BY ALL"""


def span_throughput(labels: tuple) -> str:
    """Build a query for spans per second by service and ``labels``."""
    return f"""
    SELECT * EXCLUDE (increase), service || ' | ' || span_name AS legend,
           increase / 60 AS spans_per_s
    FROM ({_span_call_counts(60, labels)})"""


SPAN_THROUGHPUT = span_throughput(_SPAN_LABELS)

SPAN_COUNTS = f"""
SELECT service, span_name, hour_end - INTERVAL 1 HOUR AS hour_ts,
       max(increase) FILTER (tick_ts = hour_end) AS calls,
       if(max(increase) - min(increase) < 1e-6, 0, max(increase) - min(increase)) AS spread
FROM (SELECT *, {ceil_time("tick_ts", 3600)} AS hour_end FROM ({_span_call_counts(3600)})) GROUP BY ALL"""
