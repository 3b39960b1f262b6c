"""DuckDB SQL equivalents of the jobs in ``targets``."""

from rampline.plans import dashboards_sql as panels
from rampline.plans import logs_sql, requests_sql
from rampline.plans.common_sql import SCOPE, SERVICE, join_to_runs

_BY_REQUEST = ("span_name", "request_name")


def _with_workload(query: str) -> str:
    deployment = "regexp_extract(pod, '(?s)^(.*)-[^-]*-[^-]*$', 1)"
    return (
        f"SELECT *, coalesce(nullif({deployment}, ''), pod) AS workload FROM ({query})"
    )


def _rows_as_json(sources: dict[str, str], time_col: str, key_cols: str) -> str:
    """Union all sources, serializing each row to JSON in the ``cells`` column."""
    return " UNION ALL ".join(
        f"SELECT '{name}' AS source, {key_cols}, {time_col} AS ts, to_json(s) AS cells FROM ({query}) s"
        for name, query in sources.items()
    )


_TICK_SOURCES = {
    "jvm_gauge_panels": panels.JVM_GAUGES,
    "jvm_counter_panels": panels.JVM_COUNTERS,
    "gc_pauses": panels.GC_PAUSES,
    "jvm_memory_usage": panels.JVM_MEMORY_USAGE,
    "db_pool_connections": _with_workload(panels.DB_POOL_CONNECTIONS),
    "db_pool_timings": f"""
        SELECT *, regexp_extract(label_set, '(?:^|,)pool=([^,]*)', 1) AS pool
        FROM ({panels.DB_POOL_TIMINGS})""",
    "http_pool_usage": panels.HTTP_POOL_USAGE,
    "http_request_panels": panels.HTTP_REQUESTS,
    "container_cpu_of_limit": _with_workload(panels.CONTAINER_CPU_OF_LIMIT),
    "pod_cpu_of_limit": _with_workload(panels.POD_CPU_OF_LIMIT),
    "cpu_throttling": _with_workload(panels.CPU_THROTTLING),
    "pod_memory": _with_workload(panels.POD_MEMORY),
    "container_restarts": _with_workload(panels.CONTAINER_RESTARTS),
    "log_rate": logs_sql.LOG_RATE,
}
_BUCKET_SOURCES = {
    "load_response_times": f"FROM ({requests_sql.RESPONSE_TIME_ROLLUP}) WHERE ok",
    "load_throughput": requests_sql.LOAD_THROUGHPUT,
    "load_errors": requests_sql.LOAD_ERRORS,
    "recorder_resources": panels.RECORDER_RESOURCES,
    "recorder_gc": panels.RECORDER_GC,
    "container_io_network": panels.CONTAINER_IO_NETWORK,
}
_RUN_SOURCES = {"container_cpu_memory": panels.CONTAINER_CPU_MEMORY}
_SERVICE_SOURCES = {
    "span_latency_p95": panels.span_latency_p95(_BY_REQUEST),
    "span_throughput": panels.span_throughput(_BY_REQUEST),
}

_SCOPE_ROWS = f"""
    {_rows_as_json(_TICK_SOURCES, "tick_ts", SCOPE)} UNION ALL {_rows_as_json(_BUCKET_SOURCES, "bucket_ts", SCOPE)}"""
_RUN_ROWS = f"""
    SELECT c.*, {SCOPE} FROM ({_rows_as_json(_RUN_SOURCES, "bucket_ts", "run_id AS own_run")}) c
    JOIN test_runs ON own_run = run_id"""
_SERVICE_ROWS = f"""
    SELECT * FROM ({_rows_as_json(_SERVICE_SOURCES, "tick_ts", "service")})
    JOIN (SELECT DISTINCT {SERVICE} FROM metric_samples WHERE service <> '') USING (service)"""

_ROW_COLUMNS = "source, run_id, ts, in_ramp_up, cells"
_SOURCE_ROWS = f"""
    SELECT {_ROW_COLUMNS} FROM ({join_to_runs(_SCOPE_ROWS)})
    UNION ALL SELECT {_ROW_COLUMNS} FROM ({join_to_runs(_RUN_ROWS)}) WHERE run_id = own_run
    UNION ALL (SELECT {_ROW_COLUMNS} FROM ({join_to_runs(_SERVICE_ROWS)})
               QUALIFY count(DISTINCT ({SCOPE})) OVER (PARTITION BY source, cells::text) = 1)"""


def _format_name(parts_col: str, pod_col: str) -> str:
    placeholder_value = (
        f"json_extract_string(cells, if(piece = '{{pod}}', '{pod_col}', piece[2:-2]))"
    )
    substituted = (
        rf"if(regexp_full_match(piece, '\{{\w+\}}'), {placeholder_value}, piece)"
    )
    tokens = rf"[{substituted} FOR piece IN regexp_extract_all(part, '\{{\w+\}}|[^{{]+|\{{')]"
    text = f"coalesce(array_to_string({tokens}, ''), '')"
    escaped = rf"replace(replace({text}, '\', '\\'), '|', '\|')"
    return f"coalesce(array_to_string([{escaped} FOR part IN {parts_col}], ' | '), '')"


TARGET_POINTS = rf"""
WITH targets AS (
    SELECT *, map_keys(filters) || [coalesce(instance_column, value_column)] || regexp_extract_all(
                  array_to_string(series_parts || pooled_parts || [''], ' '), '\{{(\w+)\}}', 1)
              AS named
    FROM panel_targets),
drawn AS (
    SELECT run_id, dashboard, coalesce(json_extract_string(cells, instance_column), '') AS instance,
           panel_id, {_format_name("series_parts", "pod")} AS series,
           {_format_name("pooled_parts", "workload")} AS pooled_series, ts,
           try_cast(json_extract_string(cells, value_column) AS double) AS value, in_ramp_up
    FROM ({_SOURCE_ROWS}) JOIN targets USING (source)
    WHERE list_has_all(json_keys(cells), named) AND NOT list_contains(
        [coalesce(json_extract_string(cells, f.key), '') = coalesce(f.value, '')
         FOR f IN map_entries(filters)], false))
SELECT run_id, dashboard, instance, panel_id, series, min(pooled_series) AS pooled_series, ts,
       avg(value) AS value, in_ramp_up
FROM drawn WHERE isfinite(value) GROUP BY ALL"""
