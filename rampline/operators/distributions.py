"""Exact quantiles and moments for groups of any size.

Integer values such as milliseconds have low cardinality, so a frequency per value is enough. For
other values, a regular group is collected into one sorted array, where a quantile is an index
lookup. An oversized group is reduced to value frequencies instead. These are split into range
buckets, so that ranks are computed without any single task processing the whole group.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    flatten,
    lit,
    sort_array,
    xxhash64,
)

from rampline.operators.frames import (
    with_columns_evaluated_once,
    alias_columns,
    union_by_name,
)
from rampline.operators.ordered import with_range_buckets
from rampline.operators.packing import (
    count_packed_rows,
    repartition_by_row_count,
    pack_blocks,
    stretch,
    unpack,
)
from rampline.operators.skew import split_after_deduplicating, split_oversized
from rampline.parallel import materialize_all
from rampline.scratch import materialize, materialize_to_table

MAX_VALUES_IN_ROW = 50_000

MOMENTS = ("n", "min_value", "max_value", "mean", "stddev")


def nearest_rank(percent: int) -> str:
    """Return SQL for the rank nearest to ``percent`` of ``n``, which selects an observed value."""
    return f"nullif((n * {percent:d} + 50) div 100, 0)"


def rank_whole_numbers(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    ranks: Mapping[str, str],
    count_conditions: Mapping[str, Column],
    time: str | None = None,
) -> DataFrame:
    """Compute ``MOMENTS``, the values at ``ranks`` (SQL in ``n``) and conditional counts per group.

    One distributed pass counts the rows per distinct value. Only these counts are shuffled to a
    single task per group, so its input is bounded by the number of distinct values.

    If one of the keys is a ``time`` column, there are many small groups. Rows are then eagerly
    pre-aggregated per input batch, and the counts are shuffled once as packed arrays.
    """
    if time:
        counts = _count_value_frequencies(df, keys, value, count_conditions, time)
    else:
        group_cols = [xxhash64(*keys).alias("_hash"), *keys]
        count_aggs = [
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ]
        counts = df.groupBy(*group_cols, col(value).alias("value")).agg(
            count("*").alias("frequency"), *count_aggs
        )
    group_window = Window.partitionBy("_hash", *keys).orderBy("value")
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = counts.select(
        "*",
        F.sum("frequency")
        .over(group_window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("last_rank"),
        F.sum("frequency").over(full_window).alias("n"),
        expr("sum(double(value) * frequency)").over(full_window).alias("value_sum"),
    )
    return (
        ranked.withColumn("mean", expr("value_sum / n"))
        .groupBy("_hash", *keys, "n")
        .agg(
            *alias_columns(
                min_value=F.min("value"), max_value=F.max("value"), mean=F.min("mean")
            ),
            *_build_rank_aggregates(ranks),
            *[F.sum(name).alias(name) for name in count_conditions],
        )
    )


def _count_value_frequencies(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    count_conditions: Mapping[str, Column],
    time: str,
) -> DataFrame:
    """Compute each value's ``frequency`` and conditional counts.

    The result is partitioned by a ``_hash`` of the series keys and time bucket.
    """
    series_keys = [name for name in keys if name != time]
    packed_cols = [time, "value", *count_conditions]
    partition_hash = xxhash64(*series_keys, stretch(time))
    projected = df.select(
        *keys,
        *alias_columns(_hash=partition_hash, value=col(value), **count_conditions),
    )
    materialized = materialize_to_table(
        pack_blocks(projected, *packed_cols, copies="frequency")
    )
    repartitioned = repartition_by_row_count(
        materialized, count_packed_rows(materialized, "value"), "_hash"
    )
    count_aggs = [
        expr(f"sum(if({name}, frequency, 0)) AS {name}") for name in count_conditions
    ]
    per_value = unpack(repartitioned, *packed_cols, "frequency").groupBy(
        "_hash", *keys, "value"
    )
    return per_value.agg(F.sum("frequency").alias("frequency"), *count_aggs)


def _build_rank_aggregates(ranks: Mapping[str, str]) -> list[Column]:
    """Build ``stddev`` and ``ranks`` aggregates over frequency rows with the group's n and mean."""
    stddev = "sqrt(try_divide(sum(frequency * pow(value - mean, 2)), n - 1)) AS stddev"
    rank_exprs = [
        f"min(if(last_rank >= {rank}, value, NULL)) AS {name}"
        for name, rank in ranks.items()
    ]
    return [expr(sql) for sql in (stddev, *rank_exprs)]


@dataclass(frozen=True)
class Distributions:
    """Value distributions per group: ``packed`` as sorted ``values``, or ``counted`` per ``value``.

    Each group is in exactly one of the two; ``counted`` is None if no group is oversized. Both also
    have the ``tallies`` columns, which are additive counts over a group's rows. Keys are non-null.
    """

    keys: tuple[str, ...]
    packed: DataFrame
    counted: DataFrame | None
    tallies: tuple[str, ...] = ()

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], max_in_row: int = MAX_VALUES_IN_ROW
    ) -> "Distributions":
        """Build per-group distributions of the non-null ``value`` column.

        ``df`` should be materialized, because its keys are scanned twice.
        """
        regular, oversized = split_oversized(df, keys, max_in_row)
        packed = _aggregate_with_hash_key(
            regular, keys, sort_array(collect_list("value")).alias("values")
        )
        if oversized is not None:
            oversized = oversized.groupBy(*keys, "value").agg(
                count("*").alias("frequency")
            )
        return cls(tuple(keys), packed, oversized)

    @classmethod
    def of_points(
        cls, points: DataFrame, keys: Sequence[str], max_in_row: int = MAX_VALUES_IN_ROW
    ) -> "Distributions":
        """Build distributions from the maximum non-null ``value`` per group and ``ts``.

        ``points`` is evaluated only once.
        """
        point_cols = ("ts", "value")
        packed_points = materialize(
            pack_blocks(points.select(*keys, *point_cols), *point_cols)
        )
        with_sizes = packed_points.withColumn("_n", F.size("ts"))
        regular, oversized = split_oversized(with_sizes, keys, max_in_row, weight="_n")
        if oversized is not None:
            unpacked = unpack(oversized.drop("_n"), *point_cols)
            within_limit, oversized = split_after_deduplicating(
                unpacked, keys, max_in_row, "value"
            )
            regular = union_by_name(
                regular, within_limit.withColumns({c: array(c) for c in point_cols})
            )
        collected = _aggregate_with_hash_key(
            regular, keys, *[flatten(collect_list(c)).alias(c) for c in point_cols]
        )
        deduplicated = (
            "filter(given, (point, i) -> NOT point.ts <=> get(given, i + 1).ts)"
        )
        packed = with_columns_evaluated_once(
            collected, given="sort_array(arrays_zip(ts, value))"
        ).selectExpr(*keys, f"sort_array({deduplicated}.value) AS values")
        if oversized is not None:
            oversized = oversized.groupBy(*keys, "value").agg(
                count("*").alias("frequency")
            )
        return cls(tuple(keys), packed, oversized)

    def materialized(self) -> "Distributions":
        """Return a materialized copy that can be reused without recomputation."""
        if self.counted is None:
            return replace(self, packed=materialize(self.packed))
        packed, counted = materialize_all(self.packed, self.counted)
        return replace(self, packed=packed, counted=counted)

    def pooled(
        self, pools: DataFrame, key: str, member: str, size: str
    ) -> "Distributions":
        """Merge groups into pools. Each row of ``pools`` maps a ``member`` group to a pool ``key``.

        The ``size`` column counts the members that have values. Pools must have few members, since
        each one can contribute up to the per-row value limit.
        """
        keys = list(self.keys)

        def join_to_pools(df: DataFrame) -> DataFrame:
            return df.withColumnRenamed(key, member).join(
                pools.select(key, member), member
            )

        def aggregate_pools(members: DataFrame) -> DataFrame:
            return _aggregate_with_hash_key(
                join_to_pools(members),
                keys,
                expr("sort_array(flatten(collect_list(values))) AS values"),
                count("*").alias(size),
                expr("count(values) < count(*) AS is_oversized"),
            )

        if self.counted is None:
            return Distributions(self.keys, aggregate_pools(self.packed), None, (size,))
        # A pool with an oversized member is stored entirely as frequencies, with its size in a
        # separate row.
        pooled = materialize(
            aggregate_pools(
                union_by_name(self.packed, self.counted.select(*keys).distinct())
            )
        )
        oversized_pools = pooled.where("is_oversized")
        counted = union_by_name(
            join_to_pools(self.counted).select(*keys, "value", "frequency"),
            oversized_pools.selectExpr(
                *keys, "explode(values) AS value", "1L AS frequency"
            ),
            oversized_pools.select(*keys, size),
        )
        return Distributions(
            self.keys, pooled.where("NOT is_oversized"), counted, (size,)
        )

    def at_ranks(self, **ranks: str) -> DataFrame:
        """Compute ``MOMENTS``, ``tallies`` and the values at ``ranks`` (SQL in ``n``) per group."""
        columns = [*self.keys, *MOMENTS, *self.tallies, *ranks]
        summaries = self._summarize_packed(ranks).select(*columns)
        if self.counted is None:
            return summaries
        return summaries.union(self._summarize_counted(ranks).select(*columns))

    def at_quantiles(self, **quantiles: float) -> DataFrame:
        """Like ``at_ranks``, but interpolate linearly at 0-based position (n - 1) * quantile."""
        ranks, quantile_exprs = {}, []
        for name, q in quantiles.items():
            position = f"((n - 1) * {float(q)!r}D)"
            low = f"{name}_low"
            high = f"{name}_high"
            ranks.update({low: f"floor({position}) + 1", high: f"ceil({position}) + 1"})
            quantile_exprs.append(
                f"{low} + ({high} - {low}) * ({position} % 1) AS {name}"
            )
        return self.at_ranks(**ranks).selectExpr(
            *self.keys, *MOMENTS, *self.tallies, *quantile_exprs
        )

    def _summarize_packed(self, ranks: Mapping[str, str]) -> DataFrame:
        sum_of_squares = (
            "aggregate(values, 0D, (so_far, v) -> so_far + (v - mean) * (v - mean))"
        )
        with_stats = self.packed.selectExpr(
            "*",
            "bigint(size(values)) AS n",
            "values[0] AS min_value",
            "element_at(values, -1) AS max_value",
        )
        mean = _clamped_mean("aggregate(values, 0D, (so_far, v) -> so_far + v)")
        return with_columns_evaluated_once(with_stats, mean=mean).selectExpr(
            "*",
            f"sqrt(try_divide({sum_of_squares}, n - 1)) AS stddev",
            *[
                f"get(values, int({rank}) - 1) AS {name}"
                for name, rank in ranks.items()
            ],
        )

    def _summarize_counted(self, ranks: Mapping[str, str]) -> DataFrame:
        keys = list(self.keys)
        counts = with_range_buckets(self.counted, [*keys, "value"])
        group_window = Window.partitionBy(*keys)
        preceding_buckets = group_window.orderBy("_range").rowsBetween(
            Window.unboundedPreceding, -1
        )
        totals = alias_columns(
            n=F.sum(F.sum("frequency")).over(group_window),
            min_value=F.min(F.min("value")).over(group_window),
            max_value=F.max(F.max("value")).over(group_window),
            value_sum=F.sum(expr("sum(double(value) * frequency)")).over(group_window),
            **{name: F.sum(F.sum(name)).over(group_window) for name in self.tallies},
            before=coalesce(F.sum(F.sum("frequency")).over(preceding_buckets), lit(0)),
        )
        bucket_stats = counts.groupBy(*keys, "_range").agg(*totals)
        bucket_window = Window.partitionBy("_range", *keys).orderBy("value")
        running_count = F.sum("frequency").over(
            bucket_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return (
            counts.drop(*self.tallies)
            .withColumn("so_far", running_count)
            .join(
                bucket_stats.withColumn("mean", _clamped_mean("value_sum")),
                ["_range", *keys],
            )
            .withColumn("last_rank", expr("before + so_far"))
            .groupBy(*keys, "n", "min_value", "max_value", "mean", *self.tallies)
            .agg(*_build_rank_aggregates(ranks))
        )


def _aggregate_with_hash_key(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    # A leading hash column lets sorts distinguish groups without comparing long string keys.
    return (
        df.groupBy(xxhash64(*keys).alias("_hash"), *keys).agg(*aggregates).drop("_hash")
    )


def _clamped_mean(value_sum: str) -> Column:
    """Return the mean clamped to [min, max], so that it is exact for a constant group."""
    return expr(f"least(greatest({value_sum} / n, min_value), max_value)")
