"""Analyze sampled call stacks for time and memory hotspots and changes from the baseline run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    explode,
    expr,
    lit,
    try_element_at,
)

from rampline.functions.labels import fill_null_keys
from rampline.keys import SCOPE_KEYS
from rampline.operators.runs import assign_to_runs, get_reference_runs
from rampline.scratch import materialize

PROFILE_KEY = ["run_id", "service", "profile_type"]


def get_run_stacks(samples: DataFrame, runs: DataFrame) -> DataFrame:
    """Assign stack samples with a positive weight to runs, removing null frames."""
    frames = array_compact("frames").alias("frames")
    weighted_samples = samples.where("weight > 0").select(
        "ts", *SCOPE_KEYS, *fill_null_keys("service"), "profile_type", frames, "weight"
    )
    return assign_to_runs(weighted_samples, runs)


def profile_hotspots(samples: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute self and total (inclusive) weight per run, service, profile type and frame.

    Recursive frames are counted once per stack, so no total exceeds the weight of the profile.
    """
    frame_weights = materialize(
        get_run_stacks(samples, runs)
        .withColumn("leaf", try_element_at("frames", lit(-1)))
        .withColumn("frame", explode(array_distinct("frames")))
        .groupBy(*PROFILE_KEY, "frame")
        .agg(
            expr("sum(if(frame = leaf, weight, 0)) AS self_weight"),
            F.sum("weight").alias("total_weight"),
        )
    )
    profile_totals = frame_weights.groupBy(*PROFILE_KEY).agg(
        F.sum("self_weight").alias("weight")
    )
    with_totals = frame_weights.join(profile_totals, PROFILE_KEY)
    return with_totals.selectExpr(
        *frame_weights.columns, "self_weight / weight AS self_share"
    )


def profile_diff(samples: DataFrame, runs: DataFrame) -> DataFrame:
    """Compare each frame's share of a profile with its share in the baseline run.

    Using shares rather than weights makes runs of different duration or load comparable.
    Profiles present in only one of the two runs are excluded.
    """
    leaf_weights = (
        get_run_stacks(samples, runs)
        .groupBy(*PROFILE_KEY, try_element_at("frames", lit(-1)).alias("frame"))
        .agg(F.sum("weight").alias("weight"))
        .where("frame IS NOT NULL")
        .withColumnRenamed("run_id", "source_run_id")
    )
    source_runs = (
        get_reference_runs(runs)
        .where("baseline_run_id IS NOT NULL")
        .selectExpr(
            "run_id",
            "baseline_run_id",
            "explode(array(run_id, baseline_run_id)) AS source_run_id",
        )
    )
    frame_weights = materialize(
        source_runs.join(leaf_weights, "source_run_id")
        .groupBy(*PROFILE_KEY, "frame", "baseline_run_id")
        .agg(
            expr("sum(if(source_run_id = run_id, weight, 0)) AS self_weight"),
            expr("sum(if(source_run_id = run_id, 0, weight)) AS baseline_weight"),
        )
    )
    profile_totals = (
        frame_weights.groupBy(*PROFILE_KEY)
        .agg(
            F.sum("self_weight").alias("own"),
            F.sum("baseline_weight").alias("baseline"),
        )
        .where("own > 0 AND baseline > 0")
    )
    change_sql = """CASE WHEN baseline_weight = 0 THEN 'new' WHEN self_weight = 0 THEN 'gone'
                     WHEN abs(self_share - baseline_share) < 1e-12 THEN 'same'
                     WHEN self_share > baseline_share THEN 'up' ELSE 'down' END AS change"""
    return (
        frame_weights.join(profile_totals, PROFILE_KEY)
        .selectExpr(
            *frame_weights.columns,
            "self_weight / own AS self_share",
            "baseline_weight / baseline AS baseline_share",
        )
        .selectExpr("*", change_sql)
    )
