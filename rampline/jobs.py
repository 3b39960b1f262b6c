"""Registry of the jobs exposed by the CLI, keyed by name."""

from rampline.plans import (
    alerts,
    checks,
    dashboards,
    diagnosis,
    gates,
    ingest,
    logs,
    metrics,
    regressions,
    requests,
    runs,
    snapshots,
    targets,
    traces,
)
from rampline.streaming import backlog
from rampline.streaming.alerts import AlertStates, Notifications
from rampline.streaming.differences import DifferenceLedger
from rampline.streaming.logs import LogAdmission, LogRate
from rampline.streaming.requests import ResponseRollup, RevisedRollup, Throughput
from rampline.streaming.runs import RunChecks
from rampline.streaming.traces import SpanCounters, TraceAssembly

BATCH_JOBS = {
    job.__name__: job
    for job in (
        gates.load_test_gate,
        gates.resource_gate,
        gates.telemetry_verdicts,
        checks.provision_rules,
        checks.bind_dashboards,
        checks.run_profiles,
        checks.applicable_checks,
        checks.check_requirements,
        checks.check_comparisons,
        checks.run_verdicts,
        checks.check_results_over_time,
        checks.check_dimensions,
        regressions.metric_statistics,
        regressions.control_groups,
        regressions.control_group_statistics,
        regressions.resolve_compare_config,
        regressions.compare_results,
        regressions.detect_regressions,
        regressions.tracked_differences,
        regressions.tracked_results,
        regressions.request_regressions,
        regressions.fit_series_trends,
        regressions.telemetry_regressions,
        diagnosis.diagnose_regressions,
        runs.pick_reference_runs,
        runs.run_config_diff,
        snapshots.snapshot_runs,
        snapshots.snapshot_coverage,
        snapshots.expire_snapshots,
        snapshots.judge_from_snapshots,
        runs.assign_samples_to_runs,
        runs.run_overview,
        runs.profile_hotspots,
        runs.profile_diff,
        runs.flame_graph,
        requests.unify_load_tools,
        requests.response_time_rollup,
        requests.upsert_throughput_rollup,
        requests.cumulative_throughput,
        requests.load_response_times,
        requests.load_throughput,
        requests.load_errors,
        requests.request_summary,
        requests.approx_request_percentiles,
        metrics.store_samples,
        metrics.pack_series,
        metrics.select_series,
        metrics.align_to_grid,
        metrics.counter_rates,
        metrics.instant_rates,
        metrics.gauge_deltas,
        metrics.legend_summaries,
        metrics.label_values,
        metrics.series_cardinality,
        dashboards.dashboard_points,
        targets.chart_panel_targets,
        targets.panel_target_coverage,
        targets.panel_target_regressions,
        dashboards.db_pool_connections,
        dashboards.db_pool_timings,
        dashboards.saturated_db_pools,
        dashboards.http_pool_usage,
        dashboards.http_request_panels,
        dashboards.jvm_gauge_panels,
        dashboards.jvm_counter_panels,
        dashboards.gc_pauses,
        dashboards.jvm_memory_usage,
        dashboards.pod_cpu_of_limit,
        dashboards.container_cpu_of_limit,
        dashboards.cpu_throttling,
        dashboards.pod_memory,
        dashboards.node_cpu,
        dashboards.container_restarts,
        dashboards.resource_limits_table,
        dashboards.pod_workloads,
        dashboards.container_cpu_memory,
        dashboards.container_io_network,
        dashboards.recorder_gc,
        dashboards.recorder_resources,
        dashboards.span_latency_p95,
        dashboards.span_throughput,
        dashboards.span_percentile_table,
        dashboards.span_count_table,
        alerts.metric_alert_episodes,
        alerts.panel_alert_states,
        alerts.alerts_for_runs,
        alerts.alert_notifications,
        traces.span_metrics,
        traces.search_traces,
        traces.trace_tree,
        traces.slow_trace_trees,
        traces.fetch_traces,
        traces.trace_logs,
        traces.service_graph,
        traces.trace_time_breakdown,
        logs.log_rate,
        logs.log_json_fields,
        logs.log_unpack,
        logs.tail_app_logs,
        logs.request_log_lines,
        logs.request_log_rate,
        logs.slow_queries,
        logs.slow_query_digest,
        ingest.ingest_request_logs,
        ingest.ingest_metric_scrapes,
        ingest.ingest_agent_lines,
        ingest.ingest_graphite_lines,
        ingest.ingest_log_pushes,
        ingest.ingest_zipkin_spans,
        ingest.ingest_otlp_spans,
        ingest.ingest_check_feed,
        ingest.build_input_tables,
        ingest.apply_retention,
        backlog.stream_response_rollup,
        backlog.stream_rollup_late,
        backlog.stream_throughput,
        backlog.stream_log_rate,
        backlog.stream_reject_old_logs,
        backlog.stream_trace_assembly,
        backlog.stream_span_metrics,
        backlog.stream_alert_states,
        backlog.stream_notifications,
        backlog.stream_run_checks,
        backlog.stream_difference_ledger,
    )
}

# Lookup jobs require the ids to fetch as an argument.
LOOKUPS = {"open_traces": traces.open_traces}

STREAM_JOBS = {
    job.name: job
    for job in (
        ResponseRollup,
        RevisedRollup,
        Throughput,
        LogRate,
        LogAdmission,
        TraceAssembly,
        SpanCounters,
        AlertStates,
        Notifications,
        RunChecks,
        DifferenceLedger,
    )
}
