"""Mergeable quantile sketches of non-negative values (DDSketch, Masson et al., 2019).

A sketch counts values in buckets whose bounds grow geometrically, stored as (keys, bucket, n) rows.
Its size depends on the range of the values, not their count. Sketches merge by summing counts, so
the result is independent of row order, partitioning and task retries.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, greatest, lit, ln, when

RELATIVE_ERROR = 0.005
ZERO_THRESHOLD = 1e-6

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def _value_to_bucket(value: Column) -> Column:
    return ceil(
        ln(greatest(value / ZERO_THRESHOLD, lit(1.0))) / math.log(_BUCKET_GROWTH_FACTOR)
    )


def _bucket_to_value(bucket: Column) -> Column:
    estimate = F.pow(_BUCKET_GROWTH_FACTOR, bucket) * (
        2 * ZERO_THRESHOLD / (1 + _BUCKET_GROWTH_FACTOR)
    )
    return when(bucket > 0, estimate).otherwise(0.0)


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build one sketch of ``value_col`` per key. Values up to ``ZERO_THRESHOLD`` count as 0."""
    bucket = _value_to_bucket(col(value_col)).alias("bucket")
    return df.groupBy(*keys, bucket).agg(count("*").alias("n"))


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches by ``keys`` to roll up finer-grained groups or combine batches."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], **quantiles: float
) -> DataFrame:
    """Return each key's count n and named nearest-rank quantiles, within ``RELATIVE_ERROR``."""
    window = Window.partitionBy(*keys)
    ranked = merge_sketches(sketches, keys).withColumns(
        {
            "rank": F.sum("n").over(window.orderBy("bucket")),
            "total": F.sum("n").over(window),
        }
    )

    def estimate_quantile(q: float) -> Column:
        return _bucket_to_value(
            F.min(when(col("rank") >= q * col("total"), col("bucket")))
        )

    quantile_cols = [estimate_quantile(q).alias(name) for name, q in quantiles.items()]
    return ranked.groupBy(*keys).agg(F.sum("n").alias("n"), *quantile_cols)
