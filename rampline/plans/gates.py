"""Quality gates that pass or fail a build based on raw telemetry."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_micros

from rampline.functions.times import from_micros
from rampline.keys import SCOPE_KEYS
from rampline.operators import checks, gates
from rampline.operators.requests import get_rejected_records
from rampline.operators.rules import Rules
from rampline.operators.runs import get_reference_pairs
from rampline.panels import standard_rules
from rampline.panels.catalog import CATALOG, Catalog, is_panel_in
from rampline.panels.standard_rules import LOAD_CHECKS, RESOURCE_CHECKS, TOOL_PANELS
from rampline.parallel import run_concurrently
from rampline.plans.checks import evaluate_runs
from rampline.plans.dashboards import prepare_panel_snapshots, read_telemetry
from rampline.plans.requests import (
    rollup_table,
    quarantine_invalid_records,
    quarantine_table,
)
from rampline.plans.selection import Selection
from rampline.scratch import materialize, resolve_output_folder
from rampline.sources.coverage import CoverageLedger, compute_coverage_stats
from rampline.sources.inputs import read_table


def _select_runs(
    spark: SparkSession, data_dir: str, run_ids: Sequence[str] | None
) -> tuple[Selection, DataFrame]:
    """Return the runs to process and the (run, reference run) pairs."""
    runs = read_table(spark, data_dir, "test_runs")
    reference_pairs = get_reference_pairs(runs)
    return (
        Selection.of(
            runs, reference_pairs.select("run_id", "reference_run_id"), run_ids
        ),
        reference_pairs,
    )


def _get_checked_panels(gate_checks: Sequence[gates.GateCheck]) -> Catalog:
    return CATALOG.only((check.dashboard, check.panel_id) for check in gate_checks)


def _write_rollup(
    selection: Selection, records: DataFrame, rollup: DataFrame, out_dir: str
) -> DataFrame:
    """Write the rollup and quarantine invalid requests.

    A partial selection only overwrites the periods of evaluated runs whose data is complete.
    """
    spark = records.sparkSession
    table = rollup_table(spark, out_dir)
    if not selection.is_partial:
        run_concurrently(
            spark,
            lambda: table.replace_days(rollup, covering=records.select("ts")),
            lambda: quarantine_invalid_records(records, out_dir),
        )
        return table.read()
    rollup, rejected_records = materialize(rollup), get_rejected_records(records)
    coverage_stats = compute_coverage_stats(
        selection.judged, {"load_requests": records}
    )
    complete_coverage = (
        CoverageLedger(spark, out_dir)
        .review(coverage_stats)
        .where("status = 'complete'")
    )
    covered_runs = selection.judged.join(complete_coverage, "run_id", "left_semi")
    periods = covered_runs.select(
        *SCOPE_KEYS, unix_micros("start_ts"), unix_micros("end_ts")
    )
    for *scope_values, start, end in periods.collect():
        period = (from_micros(start), from_micros(end))
        scope = dict(zip(SCOPE_KEYS, scope_values))
        table.replace_period(rollup, *period, **scope)
        quarantine_table(spark, out_dir).replace_period(
            rejected_records, *period, **scope
        )
    return rollup


def load_test_gate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Pass or fail each load test based on its tail latency and the increase in median latency.

    Writes ``unusable_requests``, ``response_time_rollup``, ``snapshots`` (the checked panels),
    ``latency_results`` (per request series) and, last, ``latency_verdicts`` for the calling build.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    checked_catalog = _get_checked_panels(LOAD_CHECKS)
    selection, reference_pairs = _select_runs(spark, data_dir, run_ids)
    telemetry = read_telemetry(selection, data_dir, checked_catalog)
    telemetry = replace(
        telemetry,
        rollup=_write_rollup(selection, telemetry.records, telemetry.rollup, out_dir),
    )
    points = selection.points(
        prepare_panel_snapshots(telemetry, checked_catalog)[0], out_dir
    )
    results = gates.evaluate_gates(
        points.where("NOT before_start"), telemetry.runs, reference_pairs, LOAD_CHECKS
    )
    results = selection.store(results, f"{out_dir}/latency_results")
    verdicts = gates.latency_verdicts(results, tail_check="tail_latency")
    return selection.store(verdicts, f"{out_dir}/latency_verdicts")


def resource_gate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Check garbage collection, connection pools and CPU usage for each load test.

    The checked period begins when ramp-up ends, so a negative ramp-up makes it start before the run.
    Writes ``snapshots`` (the checked panels) and ``resource_results`` (per series).
    """
    out_dir = resolve_output_folder(spark, out_dir)
    checked_catalog = _get_checked_panels(RESOURCE_CHECKS)
    selection, reference_pairs = _select_runs(spark, data_dir, run_ids)
    telemetry = read_telemetry(selection, data_dir, checked_catalog)
    points = selection.points(
        prepare_panel_snapshots(telemetry, checked_catalog)[0], out_dir
    )
    results = gates.evaluate_gates(
        points, telemetry.runs, reference_pairs, RESOURCE_CHECKS
    )
    return gates.summarize_gate_results(
        selection.store(results, f"{out_dir}/resource_results")
    )


def _load_checked_points(
    selection: Selection, data_dir: str, rules: Rules, catalog: Catalog, out_dir: str
) -> DataFrame:
    """Load the checked panels' points: from telemetry for built-in panels, otherwise from storage."""
    is_built_in = is_panel_in([*catalog.panels, *TOOL_PANELS])
    panel_keys = (
        rules.checks.where(is_built_in).select("dashboard", "panel_id").distinct()
    )
    checked_catalog = catalog.only(
        TOOL_PANELS.get(tuple(row), tuple(row)) for row in panel_keys.collect()
    )
    is_stored_panel = checks.is_checked_panel(rules.checks) & ~is_built_in
    capture = selection.capture_panel_points(data_dir, is_stored_panel)
    if checked_catalog.panels:
        capture += prepare_panel_snapshots(
            read_telemetry(selection, data_dir, checked_catalog), checked_catalog
        )[0]
    return standard_rules.as_checked(
        selection.points(capture, out_dir).where("NOT before_start")
    )


def telemetry_verdicts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_ids: Sequence[str] | None = None,
    catalog: Catalog = CATALOG,
    standard_checks: Sequence[dict] = standard_rules.CHECKS,
) -> DataFrame:
    """Evaluate the standard and provisioned checks on both built-in and stored panels.

    Returns one row per run and check. A rule document overrides a standard check with the same id.
    Writes the same tables as ``run_verdicts``.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    selection, reference_pairs = _select_runs(spark, data_dir, run_ids)
    documents = read_table(spark, data_dir, "rule_documents")
    rules = Rules.from_documents(
        standard_rules.loaded_before(documents, standard_checks)
    )
    points = _load_checked_points(selection, data_dir, rules, catalog, out_dir)
    return checks.summarize_checks(
        *evaluate_runs(selection, reference_pairs, points, rules, out_dir)
    )
