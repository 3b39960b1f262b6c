"""Joins and rankings for skewed data, where one key may account for much of the corpus."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    octet_length,
    pmod,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from rampline.operators.skew import SALTS

MAX_BROADCAST_BYTES = 16 * 2**20

_SALT_BUCKETS = 256


def join_skewed(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Inner join two materialized tables, where ``df`` may have hot keys.

    The size of ``lookup_df`` is computed eagerly, and it is broadcast if small enough. Otherwise
    ``df`` is salted by ``spread_by``, and ``lookup_df`` is replicated only for the salts that occur
    with each key.
    """
    size_bytes = (
        lookup_df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    )
    broadcast_enabled = (
        df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1"
    )
    if broadcast_enabled and size_bytes <= MAX_BROADCAST_BYTES:
        return df.join(broadcast(lookup_df), list(join_keys))
    salted = df.withColumn("_salt", pmod(xxhash64(spread_by), lit(SALTS)))
    replicated = (
        salted.select(*join_keys, "_salt").distinct().join(lookup_df, list(join_keys))
    )
    return salted.join(replicated, [*join_keys, "_salt"]).drop("_salt")


def get_top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    spread_by: str,
) -> DataFrame:
    """Return the top ``limit`` rows of each group with a 1-based ``rank``.

    Each group is first ranked within salt buckets derived from ``spread_by``, which bounds the
    number of rows in its final task. Spark also applies the limit before each shuffle, which works
    best when each task has few distinct ``spread_by`` values.
    """
    salt = pmod(xxhash64(spread_by), lit(_SALT_BUCKETS))
    for partition_cols in ([*group_cols, salt], group_cols):
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by))
        df = df.withColumn("rank", rank).where(col("rank") <= limit)
    return df


def realias_columns(df: DataFrame) -> DataFrame:
    """Re-alias all columns so ``df`` can be cogrouped with a DataFrame of the same lineage."""
    return df.toDF(*df.columns)
