"""Analyze SQL statements logged by the database of a system under test."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regexp_replace, translate, trim, when

from rampline.functions.numbers import compare, is_finite
from rampline.operators.frames import alias_columns
from rampline.operators.runs import assign_to_runs, get_reference_runs
from rampline.scratch import materialize

# Possessive quantifiers match iteratively, so long lists cannot cause a stack overflow.
_STRING_LITERAL_PATTERN = "(?:'[^']*+')++"
_NUMBER_LITERAL_PATTERN = r"(?<![A-Za-z0-9_])[0-9]+(?:\.[0-9]+)?"
_PLACEHOLDER_LIST_PATTERN = r"\?(?: ?, ?\?)++"


def slow_statements(statements: DataFrame, threshold_s: float = 0.1) -> DataFrame:
    """Return statements slower than ``threshold_s`` or known to use no index, with a ``reason``."""
    slow = compare(col("query_time_s"), ">", threshold_s)
    unindexed = ~col("used_index")
    reason = when(slow & unindexed, "both").when(slow, "slow").otherwise("no_index")
    return (
        statements.where(slow | unindexed)
        .withColumn("reason", reason)
        .drop("used_index")
    )


def normalize_statement(text: Column | str) -> Column:
    """Lowercase a statement, collapse whitespace and replace each literal or literal list with ?."""
    masked = regexp_replace(
        regexp_replace(text, _STRING_LITERAL_PATTERN, "?"), _NUMBER_LITERAL_PATTERN, "?"
    )
    collapsed = trim(regexp_replace(masked, r"\s+", " "))
    return translate(
        regexp_replace(collapsed, _PLACEHOLDER_LIST_PATTERN, "?"),
        ascii_uppercase,
        ascii_lowercase,
    )


def summarize_statements(statements: DataFrame, runs: DataFrame) -> DataFrame:
    """Aggregate counts and query times per run and normalized statement, with baseline values.

    Baseline values are 0 if the statement's ``shape`` is absent from the baseline run, and null if
    the run has no baseline.
    """
    duration = col("query_time_s")
    stats = materialize(
        assign_to_runs(statements.where(is_finite("query_time_s")), runs)
        .groupBy("run_id", normalize_statement("sql_text").alias("shape"))
        .agg(
            *alias_columns(
                statements=count("*"), total_s=F.sum(duration), max_s=F.max(duration)
            )
        )
    )
    baseline_stats = stats.selectExpr(
        "run_id AS baseline_run_id", "shape", "struct(*) AS baseline"
    )
    baseline_cols = [
        f"if(baseline_run_id IS NULL, NULL, coalesce(baseline.{name}, 0)) AS baseline_{name}"
        for name in ("statements", "total_s")
    ]
    return (
        stats.join(get_reference_runs(runs), "run_id")
        .join(baseline_stats, ["baseline_run_id", "shape"], "left")
        .selectExpr(*stats.columns, *baseline_cols)
    )
