"""Validate rule documents, select the current version of each, and flatten them by kind."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from rampline.functions.numbers import is_finite
from rampline.functions.patterns import valid_pattern_or_null
from rampline.scratch import materialize

# Columns of the flattened table for each kind, following doc_id and doc_no.
FLAT_COLUMNS = {
    "profile": ["profile", "tags"],
    "binding": ["profile", "dashboard", "binding.*"],
    "check": [
        "profile",
        "dashboard",
        "panel_id",
        "check_rule.label",
        "check_rule.workload_regex",
        "check_rule.series_regex",
        "check_rule.evaluate",
        "check_rule.exclude_ramp_up",
        "check_rule.no_data_value",
        "check_rule.requirement.op AS requirement_op",
        "check_rule.requirement.threshold AS requirement_threshold",
        "check_rule.comparison.op AS comparison_op",
        "check_rule.comparison.allowed AS comparison_allowed",
        "check_rule.comparison.abs_threshold AS comparison_abs_threshold",
    ],
    "classification": ["dashboard", "panel_id", "classification.*"],
    "compare": ["dashboard", "panel_id", "compare.*"],
}


def _rejection_reason() -> Column:
    def is_invalid_regex(column: str) -> Column:
        return col(column).isNotNull() & valid_pattern_or_null(col(column)).isNull()

    def is_false_or_null(condition: Column) -> Column:
        return ~condition.eqNullSafe(True)

    def is_invalid_clause(
        name: str, operators: list[str], numeric_field: str
    ) -> Column:
        clause = col(f"check_rule.{name}")
        return clause.isNotNull() & is_false_or_null(
            clause.op.isin(operators) & is_finite(clause[numeric_field])
        )

    kind, check = col("kind"), col("check_rule")
    return (
        when(col("doc_id").isNull(), "no doc_id")
        .when(is_false_or_null(kind.isin(*FLAT_COLUMNS)), "unknown kind")
        .when(
            (kind == "binding") & is_invalid_regex("binding.value_regex"),
            "invalid value_regex",
        )
        .when(kind != "check", None)
        .when(is_invalid_regex("check_rule.workload_regex"), "invalid workload_regex")
        .when(is_invalid_regex("check_rule.series_regex"), "invalid series_regex")
        .when(is_false_or_null(check.evaluate.isin("avg", "max")), "unknown evaluate")
        .when(
            check.requirement.isNull() & check.comparison.isNull(), "nothing to check"
        )
        .when(
            is_invalid_clause("requirement", ["lt", "gt"], "threshold"),
            "invalid requirement",
        )
        .when(
            is_invalid_clause("comparison", ["pst", "pst-pct"], "allowed"),
            "invalid comparison",
        )
    )


def validate_documents(documents: DataFrame) -> DataFrame:
    """Add ``status`` (current, replaced or rejected) and, for rejected documents, a ``reason``.

    The most recently loaded valid document per kind and id is current. Rejected documents never
    replace an earlier version, so a typo in an update leaves the previous rule active.
    """
    doc_window = Window.partitionBy("kind", "doc_id")
    latest_valid_doc_no = F.max(when(col("reason").isNull(), col("doc_no"))).over(
        doc_window
    )
    status = (
        when(col("reason").isNotNull(), "rejected")
        .when(col("doc_no") == latest_valid_doc_no, "current")
        .otherwise("replaced")
    )
    return documents.withColumn("reason", _rejection_reason()).withColumn(
        "status", status
    )


def get_current_rules(validated: DataFrame, kind: str) -> DataFrame:
    """Return the current documents of the given kind as a flattened table."""
    current_docs = validated.where((col("kind") == kind) & (col("status") == "current"))
    return current_docs.selectExpr("doc_id", "doc_no", *FLAT_COLUMNS[kind])


@dataclass(frozen=True)
class Rules:
    """The current rules, as one flattened table per kind.

    Joins use no broadcast hint; Spark broadcasts tables below its auto-broadcast threshold.
    """

    profiles: DataFrame
    bindings: DataFrame
    checks: DataFrame
    classifications: DataFrame
    compare_settings: DataFrame

    @classmethod
    def from_validated(cls, validated: DataFrame) -> "Rules":
        """Build the current rules from the output of ``validate_documents``."""
        return cls(*[get_current_rules(validated, kind) for kind in FLAT_COLUMNS])

    @classmethod
    def from_documents(cls, documents: DataFrame) -> "Rules":
        """Validate nested rule documents once and keep the current versions."""
        return cls.from_validated(materialize(validate_documents(documents)))
