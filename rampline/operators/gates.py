"""Build gates: predefined checks applied to a load test based on its tags."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_overlap, col, count, count_if, expr, when

from rampline.operators.checks import RESULT_KEY, check_comparisons, check_requirements
from rampline.operators.frames import literal_rows
from rampline.operators.runs import filter_finished_runs
from rampline.parallel import materialize_all

_CHECK_COLUMNS = """
    check_id string, check_tags array<string>, dashboard string, panel_id bigint, evaluate string,
    series_regex string, exclude_ramp_up boolean, no_data_value double,
    requirement_op string, requirement_threshold double,
    comparison_op string, comparison_allowed double, comparison_abs_threshold double"""


@dataclass(frozen=True)
class GateCheck:
    """Threshold and regression check applied to every series of a panel, excluding ramp-up.

    Values must be less than ``below``. An increase fails only if it exceeds every configured
    tolerance (``max_rise`` and ``max_rise_pct``).
    """

    check_id: str
    tags: tuple[str, ...]
    dashboard: str
    panel_id: int
    evaluate: str
    below: float | None = None
    max_rise: float | None = None
    max_rise_pct: float | None = None
    no_data_value: float | None = None
    series_regex: str | None = None

    def as_rule(self) -> dict:
        """Convert the check to a dict with the columns of a provisioned check."""
        rule = {**vars(self), "check_tags": self.tags, "exclude_ramp_up": True}
        if self.below is not None:
            rule.update(requirement_op="lt", requirement_threshold=self.below)
        if self.max_rise_pct is not None:
            rule.update(
                comparison_op="pst-pct",
                comparison_allowed=self.max_rise_pct,
                comparison_abs_threshold=self.max_rise,
            )
        elif self.max_rise is not None:
            rule.update(comparison_op="pst", comparison_allowed=self.max_rise)
        return rule

    def as_document(self, doc_id: str, profile: str, dashboard: str) -> dict:
        """Convert the check to a rule document for the load tests of one profile."""
        flat_rule = self.as_rule()

        def build_clause(prefix: str) -> dict | None:
            fields = {
                key.partition("_")[2]: flat_rule[key]
                for key in flat_rule
                if key.startswith(prefix)
            }
            return fields or None

        clauses = {name: build_clause(name) for name in ("requirement", "comparison")}
        target = {"profile": profile, "dashboard": dashboard, "panel_id": self.panel_id}
        rule = {**flat_rule, **clauses, "label": doc_id, "workload_regex": "load.*"}
        return {"kind": "check", "doc_id": doc_id, **target, "check_rule": rule}


def evaluate_gates(
    points: DataFrame,
    runs: DataFrame,
    run_pairs: DataFrame,
    checks: Sequence[GateCheck],
    workload: str = "load",
) -> DataFrame:
    """Return the ``value`` and the ``too_high`` and ``rose`` flags per gated run, check and series.

    A check applies to runs that have one of its tags and whose workload name contains ``workload``.
    Other runs are also aggregated, since a gated run may be compared with any of them.
    """
    is_gated = col("workload").contains(workload) & arrays_overlap("tags", "check_tags")
    candidates = (
        filter_finished_runs(runs)
        .select("run_id", "workload", "tags")
        .select(
            "*", literal_rows([check.as_rule() for check in checks], _CHECK_COLUMNS)
        )
        .withColumn("is_gated", is_gated)
        .drop("workload", "tags", "check_tags")
    )
    requirements, run_pairs = materialize_all(
        check_requirements(points, candidates), run_pairs
    )
    gated = requirements.where("is_gated")
    comparisons = (
        check_comparisons(gated, run_pairs, earlier=requirements)
        .groupBy(*RESULT_KEY)
        .agg(
            expr(
                "max(if(against = 'previous', reference_value, NULL)) AS previous_value"
            ),
            expr(
                "max(if(against = 'baseline', reference_value, NULL)) AS baseline_value"
            ),
            expr("bool_or(status = 'failed') AS rose"),
        )
    )
    return gated.join(comparisons, list(RESULT_KEY), "left").selectExpr(
        *RESULT_KEY,
        "n",
        "value",
        "previous_value",
        "baseline_value",
        "status = 'failed' AS too_high",
        "rose IS TRUE AS rose",
    )


def summarize_gate_results(results: DataFrame) -> DataFrame:
    """Aggregate ``evaluate_gates`` output to the worst value and overall status per run and check."""
    status = """CASE WHEN max(value) IS NULL THEN 'no_data'
                     WHEN bool_or(too_high OR rose) THEN 'failed' ELSE 'passed' END AS status"""
    return results.groupBy("run_id", col("check_id").alias("check_name")).agg(
        F.max("value").alias("worst_value"), expr(status)
    )


def latency_verdicts(results: DataFrame, tail_check: str) -> DataFrame:
    """Count slow and degraded request series per run in ``evaluate_gates`` output and add a verdict."""
    tail_latency = when(col("check_id") == tail_check, col("value"))
    verdict = """CASE WHEN series_count = 0 THEN 'no_data'
                      WHEN slow_series + degraded_series > 0 THEN 'failed' ELSE 'passed' END"""
    return (
        results.groupBy("run_id")
        .agg(
            count(tail_latency).alias("series_count"),
            count_if("too_high").alias("slow_series"),
            count_if("rose").alias("degraded_series"),
            F.max(tail_latency).alias("worst_p99_ms"),
        )
        .withColumn("verdict", expr(verdict))
    )
