"""Pack the samples of each series into chunks: one row with sorted arrays per time block.

A sample is two numbers, but its series key is a few hundred bytes. Packing first means that keys
are normalized, compared and shuffled once per chunk instead of once per sample, and that the
samples around a timestamp are found by index instead of by sorting.

The samples are scanned once, and row size is bounded. An initial partial packing processes one
batch of input rows at a time. Long series are then split by time, and oversized hours are not
merged directly: they are deduplicated and downsampled row by row, across many tasks.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    expr,
    inline,
    lag,
    lead,
    lit,
    map_from_arrays,
    map_keys,
    map_values,
    row_number,
    size,
    unix_micros,
    xxhash64,
)

from rampline.functions.labels import fill_null_keys, label_set
from rampline.functions.numbers import is_finite
from rampline.functions.times import HOUR, to_micros
from rampline.keys import METRIC_SERIES_KEYS, SCOPE_KEYS, SERVICE_KEYS
from rampline.operators import packing
from rampline.operators.frames import (
    with_columns_evaluated_once,
    alias_columns,
    union_by_name,
)
from rampline.operators.skew import split_oversized
from rampline.scratch import materialize

# Maximum number of samples per series and hour that can be packed without downsampling.
MAX_PACKED_SAMPLES = 50_000

_HOUR_START = f"at - pmod(at, {to_micros(HOUR)}L)"

# With this many windows per block, at most 1/12 of its samples are copied from the previous block.
_WINDOWS_PER_BLOCK = 12


def _block_size(window: timedelta) -> int:
    return to_micros(HOUR) * -(-_WINDOWS_PER_BLOCK * window // HOUR)


@dataclass(frozen=True)
class Series:
    """Metric series with finite values, ready for the range functions. Times are in microseconds.

    ``pieces`` has an unsorted array of ``samples`` per ``hour`` and raw scraped labels.
    ``dense`` has the unpacked rows of oversized hours, or is None if there are none.
    ``derived`` are the label-derived columns included in results alongside the series key.
    ``is_large`` indicates that the total number of packed samples exceeds the per-task limit.
    """

    pieces: DataFrame
    dense: DataFrame | None
    derived: Mapping[str, Column] = field(default_factory=dict)
    is_large: bool = False

    @classmethod
    def of(cls, samples: DataFrame, max_packed: int = MAX_PACKED_SAMPLES) -> "Series":
        """Eagerly pack raw samples and detect oversized hours from the packed array sizes."""
        finite_df = samples.where(is_finite("value")).select(
            *fill_null_keys(*SERVICE_KEYS),
            "metric",
            *alias_columns(names=map_keys("labels"), texts=map_values("labels")),
            unix_micros("ts").alias("at"),
            "value",
        )
        pieces = materialize(
            packing.pack_blocks(
                finite_df.selectExpr("*", f"{_HOUR_START} AS hour"), "at", "value"
            )
            .withColumn("labels", map_from_arrays("names", "texts"))
            .withColumn("label_set", label_set("labels"))
            .select(*METRIC_SERIES_KEYS, "labels", "hour", "at", "value")
        )
        sized_df = pieces.withColumns(
            {"n": size("at"), "samples": arrays_zip("at", "value")}
        )
        regular_df, dense_df = split_oversized(
            sized_df, [*METRIC_SERIES_KEYS, "hour"], max_packed, weight="n"
        )
        return cls(
            regular_df.select(*METRIC_SERIES_KEYS, "labels", "hour", "samples"),
            (
                None
                if dense_df is None
                else dense_df.select(*METRIC_SERIES_KEYS, "labels", inline("samples"))
            ),
            is_large=packing.count_packed_rows(pieces, "at") > packing.ROWS_PER_TASK,
        )

    @property
    def columns(self) -> tuple[str, ...]:
        """The series key columns and derived columns included in results."""
        return (*METRIC_SERIES_KEYS, *self.derived)

    @property
    def is_thinned(self) -> bool:
        """Whether chunk samples have the downsampling fields ``skipped`` and ``lost``."""
        return self.dense is not None

    def count_samples(self) -> int:
        """Return the number of samples, including duplicates."""
        n_dense = 0 if self.dense is None else self.dense.count()
        return packing.count_packed_rows(self.pieces, "samples") + n_dense

    def where(self, condition: Column) -> "Series":
        """Filter the series by a ``condition`` on scope, service, metric and labels."""
        frames = {"pieces": self.pieces, "dense": self.dense}
        filtered = {
            name: df.where(condition) for name, df in frames.items() if df is not None
        }
        return replace(self, **filtered)

    def split_by_scope_size(self) -> list["Series"]:
        """Split the series into scopes that each fit in one task and oversized scopes, if any.

        Processing the parts separately keeps one skewed scope from forcing a shuffle of the others.
        """
        if not self.is_large:
            return [self]
        scope_hash = xxhash64(*SCOPE_KEYS)
        oversized_df = (
            self._scope_sizes()
            .where(col("n") > packing.ROWS_PER_TASK)
            .select(scope_hash)
        )
        hashes = [hash_value for (hash_value,) in oversized_df.collect()]
        is_oversized = scope_hash.isin(hashes)
        return (
            [self.where(~is_oversized), self.where(is_oversized)] if hashes else [self]
        )

    def deriving(self, **columns: Column) -> "Series":
        """Return a copy with ``columns`` as its derived columns."""
        return replace(self, derived=columns)

    def by_hour(self) -> DataFrame:
        """Return ``samples`` per series and ``hour``, keeping the maximum value per timestamp.

        Dense hours are not collected into a single array and have one row per sample instead.
        """
        hourly_df = self._merged(self._named(self.pieces, "hour", "samples"), "hour")
        if self.dense is None:
            return hourly_df
        singleton_exprs = [
            f"{_HOUR_START} AS hour",
            "array(struct(at, value)) AS samples",
        ]
        return union_by_name(
            hourly_df, self._dense_samples().selectExpr(*self.columns, *singleton_exprs)
        )

    def samples(self) -> DataFrame:
        """Return one row per series and ``ts``, keeping the maximum ``value`` among duplicates."""
        return unpack_samples(self.by_hour()).drop("hour")

    def chunks(self, window: timedelta, cell: timedelta) -> DataFrame:
        """Return the sorted ``samples`` per series and time block, including the lookback window.

        Each chunk serves the ranges that end in [``block_start``, ``block_end``). Ranges must be at
        most ``window`` long and begin and end on multiples of ``cell``.
        """
        block_size = _block_size(window)
        block_start = f"hour - pmod(hour, {block_size}L)"
        overlap_start = f"{block_start} + {block_size - to_micros(window)}L"
        overlap_samples = f"filter(samples, s -> s.at > {overlap_start})"
        overlap_or_null = (
            f"if(array_max(samples.at) > {overlap_start}, {overlap_samples}, NULL)"
        )
        pieces = self._named(self.pieces, "hour", "samples")
        if self.dense is not None:
            pieces = union_by_name(pieces, self._thinned(cell))
        stack_expr = f"stack(2, {block_start}, samples, {block_start} + {block_size}L, {overlap_or_null})"
        blocks_df = pieces.selectExpr(
            *self.columns, f"{stack_expr} AS (block_start, samples)"
        )
        merged_df = self._merged(blocks_df.where("samples IS NOT NULL"), "block_start")
        return merged_df.selectExpr("*", f"block_start + {block_size}L AS block_end")

    def _named(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        return df.select(
            *METRIC_SERIES_KEYS, *alias_columns(**self.derived), *extra_cols
        )

    def _one_description(self) -> list[Column]:
        """Pick one value per derived column, as different labels can normalize to one series."""
        return [F.min(name).alias(name) for name in self.derived]

    def _dense_samples(self) -> DataFrame:
        grouped = self._named(self.dense, "at", "value").groupBy(
            *METRIC_SERIES_KEYS, "at"
        )
        return grouped.agg(F.max("value").alias("value"), *self._one_description())

    def _merged(self, pieces: DataFrame, block: str) -> DataFrame:
        """Merge ``pieces`` into one sorted, deduplicated array per series and ``block``.

        Pieces of the same series can differ in label order or in empty labels.
        """
        group_keys = [*METRIC_SERIES_KEYS, block]
        if self.is_large:
            grouped = self._dealt(pieces, block).groupBy(*group_keys)
        else:
            grouped = pieces.groupBy(xxhash64(*group_keys), *group_keys)
        merged_df = grouped.agg(
            expr("sort_array(flatten(collect_list(samples))) AS given"),
            *self._one_description(),
        )
        dedup_expr = "filter(given, (s, i) -> NOT s.at <=> get(given, i + 1).at)"
        return with_columns_evaluated_once(merged_df, samples=dedup_expr).select(
            *self.columns, block, "samples"
        )

    def _dealt(self, pieces: DataFrame, block: str) -> DataFrame:
        """Repartition ``pieces`` so each task can merge in memory, colocating similar series keys.

        Scattered keys compress poorly, both in this shuffle and in downstream writes. If every
        scope fits in one task, partition by scope so that sums across its series need no shuffle.
        """
        n_samples, max_scope_size = (
            self._scope_sizes().agg(F.sum("n"), F.max("n")).first()
        )
        if (max_scope_size or 0) <= packing.ROWS_PER_TASK:
            return packing.repartition_by_row_count(pieces, n_samples or 0, *SCOPE_KEYS)
        n_partitions = packing.estimate_num_partitions(pieces, n_samples)
        return pieces.repartitionByRange(
            n_partitions, *SCOPE_KEYS, block, "service", "label_set", "metric"
        )

    def _scope_sizes(self) -> DataFrame:
        sizes_df = self.pieces.select(*SCOPE_KEYS, size("samples").alias("n"))
        if self.dense is not None:
            sizes_df = union_by_name(
                sizes_df, self.dense.select(*SCOPE_KEYS, lit(1).alias("n"))
            )
        return sizes_df.groupBy(*SCOPE_KEYS).agg(F.sum("n").alias("n"))

    def _thinned(self, cell: timedelta) -> DataFrame:
        """Downsample dense series to the first sample and the last two of each cell, as pieces.

        Ranges cover whole cells, so no other samples can be at their ends. The second-to-last
        sample summarizes the dropped ones: it records how many were ``skipped`` and how much the
        counter ``lost`` to resets.
        """
        cell_window = Window.partitionBy(*METRIC_SERIES_KEYS, "cell").orderBy("at")
        cumulative_window = cell_window.rowsBetween(Window.unboundedPreceding, 0)
        return (
            self._dense_samples()
            .selectExpr("*", f"at + pmod(-at, {to_micros(cell)}L) AS cell")
            .select(
                "*",
                row_number().over(cell_window).alias("position"),
                lag("value").over(cell_window).alias("previous"),
                lead("at").over(cell_window).isNull().alias("is_last"),
                lead("at", 2).over(cell_window).isNull().alias("is_near_end"),
            )
            .withColumn(
                "lost",
                F.sum(expr("if(value < previous, previous, 0)")).over(
                    cumulative_window
                ),
            )
            .where("position = 1 OR is_near_end")
            .select(
                *self.columns,
                expr(f"{_HOUR_START} AS hour"),
                expr(
                    """array(struct(at, value,
                           if(position = 1 OR is_last, NULL, position - 2) AS skipped,
                           if(position = 1 OR is_last, NULL, lost) AS lost)) AS samples"""
                ),
            )
        )


def unpack_samples(hours: DataFrame) -> DataFrame:
    """Explode the packed ``samples`` into one row per sample, with ``ts`` and ``value``."""
    other_cols = [name for name in hours.columns if name not in ("samples", "ts")]
    exploded_df = hours.selectExpr(*other_cols, "inline(samples)")
    return exploded_df.selectExpr(*other_cols, "timestamp_micros(at) AS ts", "value")
