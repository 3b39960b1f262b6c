"""Declared schemas of the input tables. Timestamps are instants with microsecond precision."""

_SCOPE = "system_under_test string, test_environment string"

TEST_RUNS = f"""
    run_id string, {_SCOPE}, workload string, version string, team string,
    start_ts timestamp, end_ts timestamp, ramp_up_s bigint, is_baseline boolean,
    tags array<string>, variables map<string,string>, annotations string"""

RUN_CONFIG = "run_id string, config_key string, config_value string, tags array<string>"

RULE_DOCUMENTS = """
    doc_no bigint, kind string, doc_id string, profile string, dashboard string, panel_id bigint,
    tags array<string>,
    binding struct<split_variable string, fixed_values array<string>, value_regex string>,
    check_rule struct<
        label string, workload_regex string, series_regex string, evaluate string,
        exclude_ramp_up boolean, no_data_value double,
        requirement struct<op string, threshold double>,
        comparison struct<op string, allowed double, abs_threshold double>>,
    classification struct<
        metric_class string, higher_is_better boolean, abs_threshold double, ignored boolean,
        min_mean_diff double>,
    compare struct<
        system_under_test string, test_environment string, workload string, instance string,
        series string, statistic string, iqr_threshold double, pct_threshold double,
        abs_threshold double, n_threshold bigint, ignored boolean>"""

LOAD_REQUESTS = f"""
    ts timestamp, arrival_ts timestamp, {_SCOPE}, tool string, simulation string, name string,
    outcome string, label string, success string, duration_ms bigint, error string"""

METRIC_SAMPLES = f"""
    ts timestamp, {_SCOPE}, service string, metric string, labels map<string,string>,
    value double"""

AGENT_POINTS = f"""
    ts timestamp, {_SCOPE}, measurement string, tags map<string,string>,
    field_values map<string,double>"""

PANEL_POINTS = f"""
    ts timestamp, {_SCOPE}, dashboard string, instance string, panel_id bigint, series string,
    unit string, value double"""

TRACE_SPANS = """
    trace_id string, span_id string, parent_span_id string, service string, span_name string,
    start_ts timestamp, duration_us bigint, arrival_ts timestamp, attributes map<string,string>"""

LOG_ENTRIES = f"""
    ts timestamp, arrival_ts timestamp, {_SCOPE}, service string, labels map<string,string>,
    line string"""

PROFILE_SAMPLES = f"""
    ts timestamp, {_SCOPE}, service string, profile_type string, frames array<string>,
    weight bigint"""

DB_STATEMENTS = f"""
    ts timestamp, {_SCOPE}, sql_text string, query_time_s double, used_index boolean,
    rows_examined bigint"""

RAW_PAYLOADS = f"""
    payload_id bigint, received_ts timestamp, wire_format string, {_SCOPE}, job string,
    instance string, body string"""

PANEL_TARGETS = """
    target_no bigint, dashboard string, panel_id bigint, source string, value_column string,
    filters map<string,string>, instance_column string, series_parts array<string>,
    pooled_parts array<string>,
    classification struct<
        metric_class string, higher_is_better boolean, abs_threshold double, ignored boolean,
        min_mean_diff double>"""

BY_TABLE = {
    "test_runs": TEST_RUNS,
    "run_config": RUN_CONFIG,
    "rule_documents": RULE_DOCUMENTS,
    "load_requests": LOAD_REQUESTS,
    "metric_samples": METRIC_SAMPLES,
    "agent_points": AGENT_POINTS,
    "panel_points": PANEL_POINTS,
    "trace_spans": TRACE_SPANS,
    "log_entries": LOG_ENTRIES,
    "profile_samples": PROFILE_SAMPLES,
    "db_statements": DB_STATEMENTS,
    "raw_payloads": RAW_PAYLOADS,
    "panel_targets": PANEL_TARGETS,
}
