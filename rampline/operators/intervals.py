"""Time range joins implemented as equi-joins on time bins.

Joining on the key alone would compare each row with every interval for that key and send a hot key
to a single task. Binning limits the comparison to nearby intervals.

The size of the intervals is computed eagerly because Spark's estimate does not account for binning.
Small interval tables are broadcast, which avoids shuffling the rows. Otherwise both sides are
shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from rampline.functions.times import MINUTE, to_micros
from rampline.operators.packing import estimate_num_partitions

MIN_BIN_WIDTH = 10 * MINUTE
MAX_BROADCAST_BYTES = 32 * 2**20

_FAN_OUT = 64
_MAX_BIN_WIDTH = 10**17
_HASH_BYTES = 16

# AQE does not split partitions when their count is set explicitly, so salt those bins up front.
_SIZED_SALTS = 4


def _bin(time_expr: str) -> Column:
    return expr(f"unix_micros({time_expr}) div _width")


def _explode_bins(intervals: DataFrame, start: str, end: str) -> DataFrame:
    return intervals.withColumn("_bin", explode(sequence(_bin(start), _bin(end))))


def _width(start: str, end: str, min_width: timedelta) -> Column:
    """Choose the smallest bin width at which an interval spans at most ``_FAN_OUT`` + 1 bins.

    This bounds the cost of very long intervals, such as those ending in the year 9999.
    """
    length = f"unix_micros({end}) - unix_micros({start})"
    width = to_micros(min_width)
    cases = []
    while width < _MAX_BIN_WIDTH:
        cases.append(f"WHEN {length} <= {width * _FAN_OUT}L THEN {width}L")
        width *= _FAN_OUT
    return expr(f"CASE {' '.join(cases)} ELSE {width}L END")


@dataclass(frozen=True)
class _Bins:
    """Intervals exploded to one row per bin, with their bin widths and broadcast eligibility."""

    rows: DataFrame
    widths: list[int]
    is_small: bool

    @classmethod
    def of(
        cls,
        intervals: DataFrame,
        start: str,
        end: str,
        min_width: timedelta,
        bin_bytes: int = 0,
    ) -> "_Bins":
        with_width = intervals.withColumn("_width", _width(start, end, min_width))
        row_bytes = bin_bytes or octet_length(to_json(struct(*intervals.columns)))
        size_expr = F.sum((_bin(end) - _bin(start) + 1) * row_bytes)
        widths, total_bytes = with_width.agg(collect_set("_width"), size_expr).first()
        can_broadcast = (
            with_width.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
            != "-1"
        )
        is_small = can_broadcast and (total_bytes or 0) <= MAX_BROADCAST_BYTES
        return cls(
            _explode_bins(with_width, start, end),
            widths or [to_micros(min_width)],
            is_small,
        )

    def at_each_width(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per bin width. There is almost always only one width."""
        widths = [lit(width).cast("long") for width in self.widths]
        return df.withColumn(
            "_width", explode(array(*widths)) if widths[1:] else widths[0]
        )

    def meet(
        self,
        df: DataFrame,
        on: Sequence[str],
        time_col: str,
        salts: int = 1,
        n_rows: int = 0,
    ) -> DataFrame:
        """Join rows to the intervals in the same bin. ``df`` must have ``_width`` and ``_bin``."""
        join_keys = [*on, "_width", "_bin"]
        if self.is_small:
            return df.join(broadcast(self.rows), join_keys)
        n_partitions = estimate_num_partitions(df, n_rows)
        salts = max(salts, _SIZED_SALTS) if n_partitions else salts
        salted = df.withColumn("_salt", pmod(F.hash(time_col), lit(salts)))
        replicated = self.rows.withColumn("_salt", explode(lit(list(range(salts)))))
        if n_partitions:
            if not self.widths[1:]:
                # Catalyst removes a constant from the join keys, which would cause a second shuffle.
                join_keys, replicated = [*on, "_bin"], replicated.drop("_width")
            salted, replicated = (
                side.repartition(n_partitions, *join_keys, "_salt")
                for side in (salted, replicated)
            )
        return salted.join(replicated.hint("merge"), [*join_keys, "_salt"]).drop(
            "_salt"
        )


def join_within(
    df: DataFrame,
    intervals: DataFrame,
    on: Sequence[str],
    time_col: str,
    bounds: tuple[str, str] = ("start_ts", "end_ts"),
    *,
    include_end: bool = False,
    min_bin_width: timedelta = MIN_BIN_WIDTH,
    salts: int = 1,
) -> DataFrame:
    """Join each row to every interval with the same ``on`` key where start <= time < end.

    Intervals are replicated per bin, so ``min_bin_width`` should be close to their typical length.
    In a shuffle join, each bin is salted across ``salts`` tasks at the cost of replicating its
    intervals that many times. AQE splits any partitions that are still too large.
    """
    start, end = bounds
    end_op = "<=" if include_end else "<"
    bins = _Bins.of(
        intervals.where(f"{start} {end_op} {end}"), start, end, min_bin_width
    )
    return (
        bins.meet(
            bins.at_each_width(df).withColumn("_bin", _bin(time_col)),
            on,
            time_col,
            salts,
        )
        .where(f"{start} <= {time_col} AND {time_col} {end_op} {end}")
        .drop("_width", "_bin")
    )


def join_overlapping(
    events: DataFrame,
    intervals: DataFrame,
    on: Sequence[str],
    event_bounds: tuple[str, str],
    bounds: tuple[str, str] = ("start_ts", "end_ts"),
    n_rows: int = 0,
) -> DataFrame:
    """Join events to overlapping intervals with the same ``on`` key and add ``overlap_s``.

    For packed events, pass the total unpacked row count as ``n_rows`` to size the shuffle.
    """
    overlap_start = f"greatest({event_bounds[0]}, {bounds[0]})"
    overlap_end = f"least({event_bounds[1]}, {bounds[1]})"
    overlap = expr(f"(unix_micros({overlap_end}) - unix_micros({overlap_start})) / 1e6")
    bins = _Bins.of(intervals.where(" < ".join(bounds)), *bounds, MIN_BIN_WIDTH)
    binned = _explode_bins(bins.at_each_width(events), *event_bounds)
    return (
        bins.meet(binned, on, event_bounds[0], n_rows=n_rows)
        # A pair can match in several bins. Deduplicate by keeping the bin where the overlap starts.
        .where((overlap > 0) & (col("_bin") == _bin(overlap_start)))
        .withColumn("overlap_s", overlap)
        .drop("_width", "_bin")
    )


def prefilter_by_intervals(
    df: DataFrame, intervals: DataFrame, key: Column, time_col: str, exempt: Column
) -> DataFrame:
    """Drop rows that share no bin with an interval of the same ``key``, without shuffling them.

    Only a hash of each bin is broadcast. This is purely an optimization, so all rows are returned
    if the hashes are too large to broadcast. Rows matching ``exempt`` are always kept.
    """
    bounds = intervals.where("start_ts < end_ts").select(
        key.alias("_key"), "start_ts", "end_ts"
    )
    bins = _Bins.of(bounds, "start_ts", "end_ts", MIN_BIN_WIDTH, _HASH_BYTES)
    if not bins.is_small:
        return df
    joined, should_keep = df, exempt
    for width in bins.widths:
        bin_hash = xxhash64("_key", "_bin").alias(f"_cell_{width}")
        bin_hashes = bins.rows.where(col("_width") == width).select(bin_hash).distinct()
        row_hash = xxhash64(key, expr(f"unix_micros({time_col}) div {width}L"))
        joined = joined.join(
            broadcast(bin_hashes), row_hash == col(f"_cell_{width}"), "left"
        )
        should_keep |= col(f"_cell_{width}").isNotNull()
    return joined.where(should_keep).select(df.columns)
