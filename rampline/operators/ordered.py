"""Order-dependent operations on groups that may be too large for a single task.

Each operator runs in two phases: first within blocks of a group, then across the per-block results.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    greatest,
    least,
    lit,
    struct,
)

from rampline.scratch import materialize


class RunningAggregate(NamedTuple):
    """An aggregate of ``value`` whose partial results can be re-aggregated or combined pairwise."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column | str) -> RunningAggregate:
    """Return a running sum of ``value``, which is 0 for empty input."""
    return RunningAggregate(
        value, F.sum, lambda a, b: coalesce(a, lit(0)) + coalesce(b, lit(0))
    )


def running_max(value: Column | str) -> RunningAggregate:
    """Return a running maximum of ``value``, which is null for empty input."""
    return RunningAggregate(value, F.max, greatest)


def lowest(value: Column | str) -> RunningAggregate:
    """Return a running minimum of ``value``, which is null for empty input."""
    return RunningAggregate(value, F.min, least)


def aggregate_preceding_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add ``aggregates`` over the rows that precede each row in its group.

    ``block`` (e.g. the day) must be monotonically non-decreasing in ``order``.
    """
    preceding = (Window.unboundedPreceding, -1)
    within_block = Window.partitionBy("_place").orderBy(*order).rowsBetween(*preceding)
    across_blocks = (
        Window.partitionBy("_place.group")
        .orderBy("_place.block")
        .rowsBetween(*preceding)
    )
    # A struct is never null, so the join adds no null filter and both sides reuse the upstream work.
    block_key = struct(struct(*keys).alias("group"), block.alias("block"))
    keyed = df.withColumn("_place", block_key)
    prefix_aggregates = keyed.groupBy("_place").agg(
        *[
            aggregate(aggregate(value)).over(across_blocks).alias(f"_{name}")
            for name, (value, aggregate, _) in aggregates.items()
        ]
    )
    result_cols = [
        combine(aggregate(value).over(within_block), col(f"_{name}")).alias(name)
        for name, (value, aggregate, combine) in aggregates.items()
    ]
    return keyed.join(prefix_aggregates, "_place", "left").select(
        *df.columns, *result_cols
    )


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order: str, block: Column, **sources: str
) -> DataFrame:
    """Add a cumulative sum of each source column, including the current row, named by its keyword."""
    prior_sums = {f"{name}_before": total(source) for name, source in sources.items()}
    sums = {
        name: col(f"{name}_before") + col(source) for name, source in sources.items()
    }
    return (
        aggregate_preceding_rows(df, keys, [order], block, **prior_sums)
        .withColumns(sums)
        .drop(*prior_sums)
    )


def with_range_buckets(
    df: DataFrame, order: Sequence[Column | str], bucket_size: int = 65_536
) -> DataFrame:
    """Add a ``_range`` bucket ID that follows ``order``.

    Buckets hold at most ``bucket_size`` rows regardless of the value distribution. Spark samples
    range boundaries randomly, so the result is checkpointed to keep them stable downstream.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    bucket_id = expr(f"monotonically_increasing_id() div {bucket_size:d}")
    return materialize(sorted_df.withColumn("_range", bucket_id))


def with_row_numbers(
    df: DataFrame, keys: Sequence[str], order: Column | str, name: str
) -> DataFrame:
    """Add 1-based row numbers per group in ``order``, without moving a whole group to one task."""
    bucketed = with_range_buckets(df, [*keys, order])
    counted = aggregate_preceding_rows(
        bucketed, keys, [order], col("_range"), **{name: total(lit(1))}
    )
    return counted.withColumn(name, col(name) + 1).drop("_range")


def group_consecutive_positions(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    block_size: int = 4096,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Return one row per maximal range of consecutive integer positions in a group (gaps and islands).

    The result has ``keys``, ``first_position``, ``last_position`` and ``aggregates``.
    """

    def merge_adjacent(ranges: DataFrame, group_keys: Sequence[str]) -> DataFrame:
        # Ranges in the same island have the same number of missing positions before them.
        running_window = (
            Window.partitionBy(*group_keys)
            .orderBy("first_position")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        covered_count = F.sum(expr("last_position - first_position + 1")).over(
            running_window
        )
        return (
            ranges.withColumn("_skipped", col("last_position") - covered_count)
            .groupBy(*group_keys, "_skipped")
            .agg(
                F.min("first_position").alias("first_position"),
                F.max("last_position").alias("last_position"),
                *[agg.aggregate(name).alias(name) for name, agg in aggregates.items()],
            )
        )

    unit_ranges = df.select(
        *keys,
        floor(position / block_size),
        position,
        position,
        *[agg.value for agg in aggregates.values()],
    ).toDF(*keys, "_block", "first_position", "last_position", *aggregates)
    return merge_adjacent(merge_adjacent(unit_ranges, [*keys, "_block"]), keys).drop(
        "_skipped"
    )
