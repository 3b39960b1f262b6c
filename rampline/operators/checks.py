"""Pass/fail checks on run panels. Checks are rows, so a single query plan evaluates all runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from rampline.functions.labels import fill_null_keys
from rampline.functions.numbers import bounded_mean, finite_or_null
from rampline.functions.patterns import passes_filter
from rampline.functions.times import to_utc_date
from rampline.keys import PANEL_SERIES_KEYS
from rampline.operators.frames import alias_columns, union_by_name
from rampline.operators.runs import filter_finished_runs

RESULT_KEY = ("run_id", "check_id", "instance", "series")
REQUIREMENT_COLUMNS = (*RESULT_KEY, "n", "value", "status")

_REQUIREMENT_STATUS = """
    CASE WHEN value IS NULL THEN 'no_data'
         WHEN requirement_op IS NULL THEN 'unchecked'
         WHEN requirement_op = 'lt' AND value < requirement_threshold THEN 'passed'
         WHEN requirement_op = 'gt' AND value > requirement_threshold THEN 'passed'
         ELSE 'failed' END AS status"""

# The allowed increase is in the panel's unit for 'pst' and a percentage of the reference value
# for 'pst-pct'.
_COMPARISON_STATUS = """
    CASE WHEN reference_value IS NULL THEN 'skipped'
         WHEN comparison_op = 'pst' AND rise > comparison_allowed THEN 'failed'
         WHEN comparison_op = 'pst-pct' AND 100 * rise > comparison_allowed * abs(reference_value)
              AND coalesce(rise > comparison_abs_threshold, true) THEN 'failed'
         ELSE 'passed' END AS status"""

_CHECK_OUTCOME = """
    CASE WHEN bool_or(status = 'failed') THEN 'failed'
         WHEN bool_or(status = 'no_data') THEN 'no_data' ELSE 'passed' END"""


def is_checked_panel(checks: DataFrame, max_in_list_size: int = 1000) -> Column:
    """Build a pushdown predicate that skips dashboards and panel ids not used by any check.

    This is only an optimization, so it matches all points if there are too many checks to list.
    """
    panels = checks.select("dashboard", "panel_id").dropna().take(max_in_list_size + 1)
    if len(panels) > max_in_list_size:
        return lit(True)
    dashboards, panel_ids = ({panel[i] for panel in panels} for i in (0, 1))
    return col("dashboard").isin(dashboards) & col("panel_id").isin(panel_ids)


def aggregate_panels(points: DataFrame) -> DataFrame:
    """Compute each series' count, mean and peak over the ``whole`` run and its ``steady`` state."""

    def build_stats(value):
        return struct(
            *alias_columns(n=count(value), mean=bounded_mean(value), peak=F.max(value))
        )

    value = col("value")
    return points.groupBy("run_id", *PANEL_SERIES_KEYS).agg(
        build_stats(value).alias("whole"),
        build_stats(when(~col("in_ramp_up"), value)).alias("steady"),
    )


def check_requirements(points: DataFrame, applicable_checks: DataFrame) -> DataFrame:
    """Aggregate each checked series of a run to one ``value`` and compare it to the threshold.

    A check without any points yields one row with its ``no_data_value``. The result has
    ``REQUIREMENT_COLUMNS``, followed by the remaining columns of ``applicable_checks``.
    """
    panel_stats = aggregate_panels(points).withColumnsRenamed(
        {"run_id": "_run_id", "dashboard": "_dashboard", "panel_id": "_panel_id"}
    )
    stats = expr("if(exclude_ramp_up, steady, whole)")
    join_condition = (
        expr("run_id = _run_id AND dashboard = _dashboard AND panel_id = _panel_id")
        & (stats.n > 0)
        & passes_filter("series", "series_regex")
    )
    value = (
        when(col("_run_id").isNull(), finite_or_null(col("no_data_value")))
        .when(col("evaluate") == "avg", stats.mean)
        .otherwise(stats.peak)
    )
    setting_cols = [
        name for name in applicable_checks.columns if name not in RESULT_KEY
    ]
    return (
        applicable_checks.join(panel_stats, join_condition, "left")
        .select(
            *applicable_checks.columns,
            *fill_null_keys("instance", "series"),
            *alias_columns(n=coalesce(stats.n, lit(0)), value=value),
        )
        .selectExpr(*RESULT_KEY, "n", "value", _REQUIREMENT_STATUS, *setting_cols)
    )


def check_comparisons(
    requirements: DataFrame, run_pairs: DataFrame, earlier: DataFrame | None = None
) -> DataFrame:
    """Check each value for an increase over the same series in the reference runs.

    ``run_pairs`` maps runs to their reference runs. Reference values are looked up in ``earlier``,
    which defaults to ``requirements``.
    """
    series_keys = ["check_id", "instance", "series"]
    references = (requirements if earlier is None else earlier).selectExpr(
        "run_id AS reference_run_id", *series_keys, "value AS reference_value"
    )
    return (
        requirements.where("value IS NOT NULL AND comparison_op IS NOT NULL")
        .join(run_pairs, "run_id")
        .join(references, ["reference_run_id", *series_keys], "left")
        .withColumn("rise", expr("value - reference_value"))
        .selectExpr(
            *RESULT_KEY,
            *run_pairs.drop("run_id").columns,
            "value",
            "reference_value",
            _COMPARISON_STATUS,
        )
    )


def run_verdicts(
    runs: DataFrame, requirements: DataFrame, comparisons: DataFrame
) -> DataFrame:
    """Return one verdict per finished run. A run passes if no check failed or lacked data."""
    result_cols = ["run_id", "check_id", "status"]
    outcomes = (
        union_by_name(
            requirements.select(*result_cols), comparisons.select(*result_cols)
        )
        .groupBy("run_id", "check_id")
        .agg(expr(_CHECK_OUTCOME).alias("outcome"))
    )
    failed_check = expr("if(outcome = 'failed', check_id, NULL)")
    return (
        union_by_name(outcomes, filter_finished_runs(runs).select("run_id"))
        .groupBy("run_id")
        .agg(
            *[
                count_if(col("outcome") == o).alias(o)
                for o in ("passed", "failed", "no_data")
            ],
            sort_array(collect_list(failed_check)).alias("failed_checks"),
        )
        .withColumn("verdict", expr("if(failed + no_data = 0, 'passed', 'failed')"))
    )


def summarize_checks(
    requirements: DataFrame, comparisons: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Count non-empty and failed series per run and check, adding the status and run verdict."""
    per_series = (
        union_by_name(requirements, comparisons.select(*RESULT_KEY, "status"))
        .groupBy(*RESULT_KEY)
        .agg(
            *alias_columns(
                n=F.max("n"), value=F.max("value"), status=expr(_CHECK_OUTCOME)
            )
        )
    )
    per_check = per_series.groupBy("run_id", "check_id").agg(
        expr("count_if(n > 0) AS series_count"),
        expr("count_if(n > 0 AND status = 'failed') AS failed_series"),
        *alias_columns(max_value=F.max("value"), status=expr(_CHECK_OUTCOME)),
    )
    return per_check.join(verdicts.select("run_id", "verdict"), "run_id")


def _get_conclusive_checks(requirements: DataFrame, runs: DataFrame) -> DataFrame:
    """Return one row per run and check whose requirement passed or failed, with run details."""
    details = runs.select(
        "run_id", to_utc_date("end_ts").alias("day"), "team", "system_under_test"
    )
    return (
        requirements.where("status IN ('passed', 'failed')")
        .groupBy("run_id", "check_id", "profile", "label")
        .agg(expr("bool_or(status = 'failed') AS missed"))
        .join(details, "run_id")
    )


def aggregate_daily_results(requirements: DataFrame, runs: DataFrame) -> DataFrame:
    """Count passed and failed requirements per day, profile and label.

    Counts are rolled up overall, per team and per system.
    """
    levels = """stack(3, 'all', '', 'team', coalesce(team, ''), 'system', system_under_test)
                AS (level, member)"""
    return (
        _get_conclusive_checks(requirements, runs)
        .selectExpr("day", "profile", "coalesce(label, '') AS label", levels, "missed")
        .groupBy("day", "profile", "label", "level", "member")
        .agg(
            count_if(~col("missed")).alias("passed"), count_if("missed").alias("failed")
        )
    )


def get_result_dimensions(requirements: DataFrame, runs: DataFrame) -> DataFrame:
    """Count runs with results for each label, team and system, per month and profile."""
    members = """stack(3, 'label', label, 'team', team, 'system', system_under_test)
                 AS (dimension, member)"""
    return (
        _get_conclusive_checks(requirements, runs)
        .selectExpr("trunc(day, 'month') AS month", "profile", members, "run_id")
        .where("member != ''")
        .groupBy("month", "profile", "dimension", "member")
        .agg(count_distinct("run_id").alias("runs"))
    )
