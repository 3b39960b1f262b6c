"""Identify the likely causes of performance regressions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64

from rampline.functions.labels import or_empty
from rampline.functions.times import TICK, shift_time
from rampline.keys import REQUEST_SERIES_KEYS, SCOPE_KEYS
from rampline.operators import diagnosis, traces
from rampline.operators.alerts import join_alerts_to_runs
from rampline.operators.intervals import prefilter_by_intervals
from rampline.operators.profiles import profile_diff
from rampline.operators.ranges import LOOKBACK
from rampline.operators.runs import diff_run_configs, get_reference_runs
from rampline.operators.trace_time import compute_time_breakdown
from rampline.panels.alert_rules import build_metric_episodes
from rampline.parallel import run_concurrently
from rampline.plans.regressions import request_regressions
from rampline.plans.selection import Selection
from rampline.scratch import materialize
from rampline.sources.inputs import read_table


def _find_span_regressions(selection: Selection, data_dir: str) -> DataFrame:
    spans = read_table(selection.needed.sparkSession, data_dir, "trace_spans")
    trace_runs = spans.select("trace_id", traces.span_run_id().alias("run_id"))
    trace_ids = (
        trace_runs.join(selection.needed, "run_id", "left_semi")
        .select("trace_id")
        .distinct()
    )
    return diagnosis.find_top_span_regressions(
        compute_time_breakdown(traces.get_traces(spans, trace_ids), selection.needed)
    )


def _find_frame_regressions(selection: Selection, data_dir: str) -> DataFrame:
    samples = selection.read(data_dir, "profile_samples").where("profile_type = 'cpu'")
    return diagnosis.find_top_frame_regressions(profile_diff(samples, selection.needed))


def _get_run_alerts(selection: Selection, data_dir: str) -> DataFrame:
    lookback = LOOKBACK + TICK
    padded_runs = selection.judged.withColumn(
        "start_ts", shift_time("start_ts", -lookback)
    )
    samples = selection.read(data_dir, "metric_samples", lookback)
    scope_hash = xxhash64(*map(or_empty, SCOPE_KEYS))
    filtered_samples = prefilter_by_intervals(
        samples, padded_runs, scope_hash, "ts", exempt=lit(False)
    )
    return materialize(
        join_alerts_to_runs(build_metric_episodes(filtered_samples), selection.judged)
    )


def diagnose_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the span, frame, config changes and alerts to investigate for each regressed request.

    Each run is compared with its baseline. Only the telemetry of those two runs is shuffled.
    """
    runs, run_configs = (
        read_table(spark, data_dir, name) for name in ("test_runs", "run_config")
    )
    regressions = materialize(
        request_regressions(spark, data_dir)
        .where("label = 'regression'")
        .join(get_reference_runs(runs), "run_id")
        .select(
            "run_id",
            *REQUEST_SERIES_KEYS,
            "baseline_run_id",
            "test_median",
            "control_median"
        )
    )
    baseline_pairs = regressions.select("run_id", "baseline_run_id")
    selection = Selection.around(
        runs.join(regressions, "run_id", "left_semi"), runs, baseline_pairs
    )
    candidate_causes = run_concurrently(
        spark,
        lambda: _find_span_regressions(selection, data_dir),
        lambda: _find_frame_regressions(selection, data_dir),
        lambda: diff_run_configs(run_configs, selection.needed, "baseline"),
        lambda: _get_run_alerts(selection, data_dir),
    )
    return diagnosis.diagnoses(regressions, *candidate_causes)
