"""Jobs that load provisioned rules, bind them to runs and evaluate their checks."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from rampline.operators import bindings, checks
from rampline.operators.rules import (
    FLAT_COLUMNS,
    Rules,
    get_current_rules,
    validate_documents,
)
from rampline.operators.runs import (
    filter_finished_runs,
    get_reference_pairs,
    get_run_points,
)
from rampline.parallel import run_concurrently, materialize_all
from rampline.plans.selection import Selection
from rampline.scratch import materialize, resolve_output_folder
from rampline.sources.inputs import read_table
from rampline.sources.storage import ConfigTable, RunTable

VERDICT_SCHEMA = """
    run_id string, passed bigint, failed bigint, no_data bigint, failed_checks array<string>,
    verdict string"""


class Evaluation(NamedTuple):
    """Requirement results, comparison results and verdicts for the evaluated runs."""

    requirements: DataFrame
    comparisons: DataFrame
    verdicts: DataFrame


def read_rules(spark: SparkSession, data_dir: str) -> Rules:
    """Read the valid, current rules from ``rule_documents``."""
    return Rules.from_documents(read_table(spark, data_dir, "rule_documents"))


def provision_rules(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the rule documents and upsert them by id into one flat table per kind.

    Rejected documents go to ``rules/rejected`` with their reason. Returns each document's status.
    """
    rules_dir = f"{resolve_output_folder(spark, out_dir)}/rules"
    validated_df = materialize(
        validate_documents(read_table(spark, data_dir, "rule_documents"))
    )

    def upsert_rules(kind: str) -> None:
        rules_df = get_current_rules(validated_df, kind).selectExpr(
            "*", f"'{kind}' AS kind"
        )
        ConfigTable(spark, f"{rules_dir}/{kind}", "kind").upsert(rules_df, ["doc_id"])

    rejected_table = ConfigTable(spark, f"{rules_dir}/rejected", "status")
    run_concurrently(
        spark,
        lambda: rejected_table.upsert(
            validated_df.where("status = 'rejected'"), ["doc_no"]
        ),
        *[partial(upsert_rules, kind) for kind in FLAT_COLUMNS],
    )
    return validated_df.selectExpr(
        "doc_no",
        "kind",
        "doc_id",
        "status",
        "check_rule.evaluate",
        "check_rule.requirement.op AS requirement_op",
        "check_rule.requirement.threshold AS requirement_threshold",
        "check_rule.comparison.op AS comparison_op",
        "check_rule.comparison.allowed AS comparison_allowed",
    )


def bind_dashboards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Bind dashboards to each run, one per discovered service, simulation, container or request.

    Instances are upserted, so a run keeps its dashboards after its telemetry expires.
    """
    runs_df = read_table(spark, data_dir, "test_runs")
    tables = ("metric_samples", "load_requests", "agent_points", "trace_spans")
    values_df = bindings.discover_variable_values(
        runs_df, *[read_table(spark, data_dir, t) for t in tables]
    )
    instances_df = bindings.dashboard_instances(
        runs_df, read_rules(spark, data_dir), values_df
    )
    output_table = RunTable(
        spark, f"{resolve_output_folder(spark, out_dir)}/dashboard_instances"
    )
    return output_table.upsert(
        instances_df, runs_df, ["run_id", "binding_id", "instance"]
    ).read()


def run_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the profiles that match each run's tags."""
    runs_df = read_table(spark, data_dir, "test_runs").select("run_id", "tags")
    return bindings.match_profiles(runs_df, read_rules(spark, data_dir).profiles).drop(
        "tags"
    )


def applicable_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the checks that apply to each run based on its tags and workload."""
    runs_df = read_table(spark, data_dir, "test_runs")
    checks_df = bindings.get_applicable_checks(runs_df, read_rules(spark, data_dir))
    return checks_df.select(
        "run_id", "check_id", "profile", "dashboard", "panel_id", "label"
    )


def load_checked_points(
    selection: Selection, data_dir: str, rules: Rules, out_dir: str
) -> DataFrame:
    """Load the required runs' points via their snapshots, for panels that a check may reference."""
    capture = selection.capture_panel_points(
        data_dir, checks.is_checked_panel(rules.checks)
    )
    return selection.points(capture, out_dir)


def _evaluate_all_requirements(spark: SparkSession, data_dir: str) -> DataFrame:
    runs_df = filter_finished_runs(read_table(spark, data_dir, "test_runs"))
    rules = read_rules(spark, data_dir)
    raw_points_df = read_table(spark, data_dir, "panel_points")
    points_df = get_run_points(
        raw_points_df.where(checks.is_checked_panel(rules.checks)), runs_df
    )
    return checks.check_requirements(
        points_df, bindings.get_applicable_checks(runs_df, rules)
    )


def check_requirements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each checked series to one value per run and compare it with its threshold."""
    return _evaluate_all_requirements(spark, data_dir).select(
        *checks.REQUIREMENT_COLUMNS
    )


def check_comparisons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each checked value for an increase over the previous run and the baseline run."""
    pairs_df = get_reference_pairs(read_table(spark, data_dir, "test_runs"))
    return checks.check_comparisons(
        materialize(_evaluate_all_requirements(spark, data_dir)), pairs_df
    )


def evaluate_runs(
    selection: Selection,
    pairs_df: DataFrame,
    points_df: DataFrame,
    rules: Rules,
    out_dir: str,
) -> Evaluation:
    """Overwrite the evaluated runs' requirement and comparison results, then their verdicts."""
    spark = pairs_df.sparkSession
    checks_df = bindings.get_applicable_checks(selection.needed, rules)
    requirements_df, pairs_df = materialize_all(
        checks.check_requirements(points_df, checks_df), pairs_df
    )
    result_dfs = run_concurrently(
        spark,
        lambda: selection.store(
            requirements_df.select(*checks.REQUIREMENT_COLUMNS),
            f"{out_dir}/requirement_results",
        ),
        lambda: selection.store(
            checks.check_comparisons(requirements_df, pairs_df),
            f"{out_dir}/comparison_results",
        ),
    )
    verdicts_df = checks.run_verdicts(selection.judged, *result_dfs)
    return Evaluation(
        *result_dfs, selection.store(verdicts_df, f"{out_dir}/verdicts", VERDICT_SCHEMA)
    )


def run_verdicts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Evaluate every provisioned check on every finished run and return one verdict per run.

    Writes ``snapshots``, ``requirement_results``, ``comparison_results`` and finally ``verdicts``.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    rules = read_rules(spark, data_dir)
    runs_df = read_table(spark, data_dir, "test_runs")
    pairs_df = get_reference_pairs(runs_df)
    selection = Selection.of(
        runs_df, pairs_df.select("run_id", "reference_run_id"), run_ids
    )
    points_df = load_checked_points(selection, data_dir, rules, out_dir)
    return evaluate_runs(selection, pairs_df, points_df, rules, out_dir).verdicts


def check_results_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passed and failed requirements per day: overall, per team and per system."""
    runs_df = read_table(spark, data_dir, "test_runs")
    return checks.aggregate_daily_results(
        _evaluate_all_requirements(spark, data_dir), runs_df
    )


def check_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the labels, teams and systems that have check results, per profile and month."""
    runs_df = read_table(spark, data_dir, "test_runs")
    return checks.get_result_dimensions(
        _evaluate_all_requirements(spark, data_dir), runs_df
    )
