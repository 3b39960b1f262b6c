"""Handle data skew: detect groups too large to collect into one row, and salt joins on hot keys."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, xxhash64

from rampline.scratch import materialize

SALTS = 4096

_log = logging.getLogger(__name__)


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Left-join ``rows``, which may have hot keys, to a lookup ``table`` with one row per key.

    Rows are salted by a hash of the ``spread_by`` column. Each ``table`` row is replicated only for
    the salts present for its key, which avoids fan-out on rare keys. ``rows`` is read twice.
    """
    salted = rows.withColumn("_salt", pmod(xxhash64(spread_by), lit(SALTS)))
    replicated = salted.select(*keys, "_salt").distinct().join(table, list(keys))
    return salted.join(replicated, [*keys, "_salt"], "left").drop("_salt")


def split_oversized(
    rows: DataFrame,
    keys: Sequence[Column | str],
    limit: int,
    *,
    weight: str | None = None,
    max_listed: int = 1000,
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into (regular, oversized) by whether their group size exceeds ``limit``.

    Size is the row count, or the sum of ``weight`` if given. The second result is None if no group
    is oversized. Exact sizes are computed eagerly, so ``rows`` should be stored or materialized.

    Only a hash per group is shuffled; at worst, a collision marks both groups as oversized. The
    split uses a filter for up to ``max_listed`` oversized groups and a join if there are more.
    """
    key_hash = xxhash64(*keys)
    size = F.sum(weight) if weight else count("*")
    grouped = rows.groupBy(key_hash.alias("_group"))
    oversized = (
        grouped.agg(size.alias("_size")).where(f"_size > {limit:d}").select("_group")
    )
    # orderBy makes take() scan all partitions at once rather than incrementally.
    hot_hashes = [row[0] for row in oversized.orderBy("_group").take(max_listed + 1)]
    if not hot_hashes:
        return rows, None
    _log.info(
        "at least %d groups by %s have more than %d rows", len(hot_hashes), keys, limit
    )
    if len(hot_hashes) <= max_listed:
        return rows.where(~key_hash.isin(hot_hashes)), rows.where(
            key_hash.isin(hot_hashes)
        )
    oversized, join_cond = materialize(oversized), key_hash == col("_group")
    return rows.join(oversized, join_cond, "left_anti"), rows.join(
        oversized, join_cond, "left_semi"
    )


def split_after_deduplicating(
    rows: DataFrame, keys: Sequence[Column | str], limit: int, value_col: str
) -> tuple[DataFrame, DataFrame | None]:
    """Apply ``split_oversized``, then deduplicate the oversized groups and split them again.

    Among rows that differ only in ``value_col``, the maximum is kept. Most oversized groups exceed
    the limit only because of such duplicates and rejoin the regular groups, which are not
    deduplicated.
    """
    regular, skewed = split_oversized(rows, keys, limit)
    if skewed is None:
        return regular, None
    dedup_keys = [name for name in rows.columns if name != value_col]
    deduplicated = materialize(
        skewed.groupBy(*dedup_keys).agg(F.max(value_col).alias(value_col))
    )
    within_limit, oversized = split_oversized(deduplicated, keys, limit)
    return regular.unionByName(within_limit), oversized
