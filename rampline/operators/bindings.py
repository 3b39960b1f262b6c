"""Match runs to profiles by tag, and resolve the checks and dashboards of those profiles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    lit,
)

from rampline.functions.patterns import passes_filter, valid_pattern_or_null
from rampline.keys import SCOPE_KEYS
from rampline.operators.frames import union_by_name
from rampline.operators.rules import Rules
from rampline.operators.runs import assign_to_runs
from rampline.operators.traces import span_request_name, span_run_id


def match_profiles(runs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return one row per run and ``profile`` that share at least one tag."""
    profile_tags = (
        profiles.where("profile IS NOT NULL")
        .select("profile", explode("tags").alias("tag"))
        .groupBy("profile")
        .agg(collect_set("tag").alias("profile_tags"))
        .withColumn("tag", explode("profile_tags"))
    )
    return (
        runs.withColumn("tag", explode(array_distinct("tags")))
        .join(profile_tags, "tag")
        # Keep only the first shared tag to deduplicate pairs without shuffling the runs.
        .where("tag = array_min(array_intersect(tags, profile_tags))")
        .drop("tag", "profile_tags")
    )


def get_applicable_checks(runs: DataFrame, rules: Rules) -> DataFrame:
    """Return ``run_id`` and the settings of each check matching the run's profile and workload."""
    checks = rules.checks.drop("doc_no").withColumnRenamed("doc_id", "check_id")
    return (
        match_profiles(runs.select("run_id", "workload", "tags"), rules.profiles)
        .join(checks, "profile")
        .where(passes_filter("workload", "workload_regex"))
        .select("run_id", *checks.columns)
        .drop("workload_regex")
    )


def discover_variable_values(
    runs: DataFrame,
    samples: DataFrame,
    records: DataFrame,
    points: DataFrame,
    spans: DataFrame,
) -> DataFrame:
    """Return each distinct dashboard ``variable`` and ``value`` found in a run's telemetry."""

    def select_values(
        df: DataFrame, key_cols: list, variable: str, value: Column
    ) -> DataFrame:
        selected = df.select(
            *key_cols, lit(variable).alias("variable"), value.alias("value")
        )
        return selected.where("value != ''")

    timestamped_values = union_by_name(
        # All series in a scrape share a timestamp, so this leaves one row per scrape to join.
        select_values(
            samples, [*SCOPE_KEYS, "ts"], "service", col("service")
        ).distinct(),
        select_values(records, [*SCOPE_KEYS, "ts"], "simulation", col("simulation")),
        select_values(
            points, [*SCOPE_KEYS, "ts"], "container", col("tags")["container_name"]
        ),
    )
    return union_by_name(
        assign_to_runs(timestamped_values, runs).select("run_id", "variable", "value"),
        select_values(
            spans, [span_run_id().alias("run_id")], "request", span_request_name()
        ),
    ).distinct()


def dashboard_instances(
    runs: DataFrame, rules: Rules, discovered_values: DataFrame
) -> DataFrame:
    """Return each run's dashboards, with one ``instance`` per value of the binding's variable.

    Fixed values override discovered ones. A binding's regex filters the values. If the regex is
    the name of a run variable, the pattern is read from that variable, so it can be set per run.
    """
    pattern = coalesce(col("variables")[col("value_regex")], "value_regex")
    run_bindings = (
        match_profiles(runs.select("run_id", "tags", "variables"), rules.profiles)
        .join(rules.bindings, "profile")
        .withColumn("pattern", valid_pattern_or_null(pattern))
        .withColumn(
            "variable", expr("if(size(fixed_values) > 0, NULL, split_variable)")
        )
    )
    candidates = expr("""CASE WHEN split_variable IS NULL THEN array('')
                WHEN size(fixed_values) > 0 THEN array_distinct(fixed_values)
                ELSE array(value) END""")
    instance_filter = (
        "instance != '' AND (value_regex IS NULL OR regexp_like(instance, pattern))"
    )
    return (
        run_bindings.join(discovered_values, ["run_id", "variable"], "left")
        .withColumn("instance", explode(candidates))
        .where(f"split_variable IS NULL OR {instance_filter}")
        .selectExpr("run_id", "doc_id AS binding_id", "instance", "dashboard")
    )
