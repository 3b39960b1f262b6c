"""Compute flame graph layouts from call stacks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, size

from rampline.operators.ordered import (
    running_max,
    with_range_buckets,
    aggregate_preceding_rows,
    total,
)
from rampline.operators.profiles import PROFILE_KEY, get_run_stacks


def _sorted_stacks(samples: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each profile's distinct stacks with their predecessor and offset in sort order.

    ``before`` is the previous stack and ``edge`` is the total weight of all preceding stacks. An
    empty sentinel stack sorts last and closes every open call path.
    """
    sort_cols = ["is_end", "frames"]
    with_sentinel = (
        "stack(2, frames, weight, slice(frames, 1, 0), 0L) AS (frames, weight)"
    )
    stacks = (
        get_run_stacks(samples, runs)
        .where("size(frames) > 0")
        .selectExpr(*PROFILE_KEY, with_sentinel)
        .groupBy(*PROFILE_KEY, "frames")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("is_end", size("frames") == 0)
    )
    bucketed = with_range_buckets(stacks, [*PROFILE_KEY, *sort_cols])
    preceding_aggs = {"edge": total("weight"), "before": running_max("frames")}
    return aggregate_preceding_rows(
        bucketed, PROFILE_KEY, sort_cols, col("_range"), **preceding_aggs
    )


def build_flame_graphs(samples: DataFrame, runs: DataFrame) -> DataFrame:
    """Return one row per run, service, profile type and call path, with its weights and left edge.

    No tree traversal is needed. Once sorted, stacks that share a prefix are contiguous, with the
    prefix itself first. Where a stack diverges from the previous one, the previous stack's nodes
    close and its own nodes open, so the work is linear in the frame count regardless of depth.
    """
    frame_matches = "zip_with(frames, before, (own, other) -> own <=> other)"
    common_prefix_len = f"least(array_position(array_append({frame_matches}, false), false) - 1, size(frames), ended)"
    boundaries = (
        _sorted_stacks(samples, runs)
        .withColumn("ended", size(coalesce("before", array())))
        .withColumn("shared", expr(common_prefix_len).cast("int"))
        .selectExpr(
            *PROFILE_KEY,
            *["_range", "edge", "weight", "ended", "shared", "size(frames) AS height"],
            "posexplode(arrays_zip(slice(frames, shared + 1, size(frames)),"
            " array_repeat(true, ended - shared))) AS (position, step)",
        )
        .selectExpr("*", "shared + position + 1 AS depth", "step.`0` AS frame")
    )
    opened_node = expr("if(depth <= height, struct(edge, frame, height, weight), NULL)")
    level_keys = [*PROFILE_KEY, "depth"]
    nodes = aggregate_preceding_rows(
        boundaries, level_keys, ["edge"], col("_range"), node=running_max(opened_node)
    )
    return nodes.where("depth <= ended").selectExpr(
        *level_keys,
        "node.edge AS left_edge",
        "node.frame",
        "if(depth = node.height, node.weight, 0) AS self_weight",
        "edge - node.edge AS total_weight",
    )
