"""Vector operations on time-aligned series: DataFrames of key columns, ``tick_ts`` and values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    expr,
    lag,
    lit,
    max_by,
    raise_error,
    struct,
    to_json,
    when,
)

from rampline.functions.numbers import apply_arithmetic, compare
from rampline.operators.frames import alias_columns, union_by_name


def when_metric(metric: str, column: str = "value") -> Column:
    """Return ``column`` for rows of the given metric, and null otherwise.

    Use in aggregations to pivot several metrics into columns with one scan and no join.
    """
    return when(col("metric") == metric, col(column))


def aggregate_by(
    vector: DataFrame, by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Aggregate across series at each tick, grouping by the ``by`` columns."""
    return vector.groupBy(*by, "tick_ts").agg(*alias_columns(**aggregates))


def filter_by_value(
    vector: DataFrame, op: str, threshold: float, value_column: str = "value"
) -> DataFrame:
    """Filter rows by comparing ``value_column`` to ``threshold``, leaving values unchanged."""
    return vector.where(compare(col(value_column), op, threshold))


def combine_series(
    left: DataFrame,
    op: str,
    right: DataFrame,
    on: Sequence[str],
    value_column: str = "value",
) -> DataFrame:
    """Apply an arithmetic operator to two vectors, matching rows by the ``on`` keys and tick.

    Unmatched rows are dropped, division by zero returns null, and an ambiguous match fails the job.
    """
    operands = union_by_name(
        left.select(*on, "tick_ts", col(value_column).alias("_left")),
        right.select(*on, "tick_ts", col(value_column).alias("_right")),
    )
    paired = aggregate_by(
        operands,
        on,
        _pairs=count("_left") * count("_right"),
        _result=apply_arithmetic(F.max("_left"), op, F.max("_right")),
    )
    ambiguity_error = raise_error(
        concat(lit("several series match "), to_json(struct(*on)))
    )
    result = when(col("_pairs") > 1, ambiguity_error).otherwise(col("_result"))
    return paired.where("_pairs > 0").select(*on, "tick_ts", result.alias(value_column))


def reduce_series(vector: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Compute legend statistics (min, mean, max, sum, last) for each series, ignoring nulls."""
    has_value = col("value").isNotNull()
    return vector.groupBy(*series_keys).agg(
        F.min("value").alias("min_value"),
        avg("value").alias("mean_value"),
        F.max("value").alias("max_value"),
        F.sum("value").alias("sum_value"),
        max_by("value", when(has_value, col("tick_ts"))).alias("last_value"),
    )


def histogram_quantiles(
    buckets: DataFrame, by: Sequence[str], **quantiles: float
) -> DataFrame:
    """Estimate quantiles from cumulative ``observations`` counts, one per numeric bound ``le``.

    Values are linearly interpolated within a bucket and capped at the highest finite bound.
    The result is null if the histogram is empty, has no +Inf bucket or has no finite
    bucket.
    """
    bucket_window = Window.partitionBy("tick_ts", *by).orderBy("le")
    preceding_window = bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Buckets are extrapolated independently, so use a running max to keep their counts monotonic.
    bucket_stats = buckets.select(
        "*",
        lag("le").over(bucket_window).alias("low"),
        F.max("observations").over(preceding_window).alias("below"),
        F.max("observations").over(full_window).alias("total"),
        F.max("le").over(full_window).alias("top"),
    )

    def estimate_quantile(q: float) -> Column:
        rank = f"({float(q)!r}D * total)"
        # The tolerance stops rounding errors from pushing a boundary rank into a later bucket.
        min_rank = f"{rank} * (1 - 1e-9)"
        lower_bound = "coalesce(low, 0)"
        count_below = "coalesce(below, 0)"
        interpolated = f"{lower_bound} + try_divide((le - {lower_bound}) * ({rank} - {count_below}), observations - {count_below})"
        return expr(f"""max(if(le = double('inf'), low, {interpolated})) FILTER (
                WHERE top = double('inf') AND total > 0
                  AND observations >= {min_rank} AND {count_below} < {min_rank})""")

    return aggregate_by(
        bucket_stats,
        by,
        **{name: estimate_quantile(q) for name, q in quantiles.items()},
    )
