"""Evaluate irregularly sampled series at regular ticks: latest values, rates and deltas.

Ticks are the multiples of ``step`` since the epoch, and the range of a tick t is (t - window, t].
Every result includes the series columns and ``tick_ts``.
"""

from datetime import timedelta
from math import gcd
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rampline.functions.times import MINUTE, SECOND, TICK, to_micros
from rampline.operators.chunks import Series
from rampline.operators.frames import with_columns_evaluated_once

LOOKBACK = 5 * MINUTE

# Maximum lookback window of any panel.
LONGEST_WINDOW = 10 * MINUTE

_IS_THINNED = "array_max(samples.skipped) > 0"

_LAST = "samples[hi - 1]"
_BEFORE = "samples[hi - 2]"
_LAST_STEP = f"if({_LAST}.value < {_BEFORE}.value, {_LAST}.value, {_LAST}.value - {_BEFORE}.value)"
_INSTANT_RATE = f"{_LAST_STEP} / (({_LAST}.at - {_BEFORE}.at) / 1e6)"
_HEAD = "if(growth > 0 AND first.value >= 0, least(head, span * first.value / growth), head)"
_INCREASE = f"try_divide(growth * (span + {_HEAD} + tail), span)"
_DELTA = "try_divide((last.value - first.value) * (span + head + tail), span)"

RANGE_FUNCTIONS = {
    "latest": f"{_LAST}.value",
    "irate": f"if(hi - lo < 2, NULL, {_INSTANT_RATE})",
    "increase": _INCREASE,
    "rate": f"{_INCREASE} / window_s",
    "delta": _DELTA,
}


class _Grid(NamedTuple):
    """Chunks and their evaluation grid: ``window`` (SQL), ``step`` and ``cell`` in microseconds."""

    chunks: DataFrame
    window: str
    step: int
    cell: int
    is_thinned: bool

    @classmethod
    def of(cls, series: Series, window: timedelta, step: timedelta) -> "_Grid":
        if min(window, step) < SECOND or window % SECOND or step % SECOND:
            raise ValueError(
                "window and step must be positive whole numbers of seconds"
            )
        cell = gcd(window // SECOND, step // SECOND) * SECOND
        chunks = series.chunks(window, cell)
        return cls(
            chunks,
            f"{to_micros(window)}L",
            to_micros(step),
            to_micros(cell),
            series.is_thinned,
        )


def _sample_count_sql(time_sql: str, cell: int) -> str:
    """Build SQL counting an indexed chunk's samples at or before the cell boundary ``time_sql``."""
    indexed_count = f"get(counts, int(({time_sql} - origin) div {cell}L))"
    return f"if({time_sql} < origin, 0, coalesce({indexed_count}, size(samples)))"


def _index_chunks(chunks: DataFrame, window: str, step: int, cell: int) -> DataFrame:
    """Add the ``ticks`` whose ranges overlap each chunk, and the index for ``_sample_count_sql``.

    ``counts[c]`` is the cumulative sample count up to ``c`` cells after ``origin``. The last cell
    is omitted.
    """
    start = "greatest(samples[0].at, block_start)"
    first_tick = f"{start} + pmod(-{start}, {step}L)"
    end_inclusive = f"least(element_at(samples, -1).at + {window}, block_end) - 1"
    with_bounds = chunks.selectExpr(
        "*",
        f"samples[0].at - pmod(samples[0].at, {cell}L) AS origin",
        f"{first_tick} AS first_tick",
        f"{end_inclusive} AS last_moment",
    )
    with_cells = with_columns_evaluated_once(
        with_bounds.where("first_tick <= last_moment"),
        ticks=f"sequence(first_tick, last_moment, {step}L)",
        cells=f"transform(samples.at, at -> int((at - origin + {cell - 1}L) div {cell}L))",
    )
    repeat_count = "(cell, i) -> array_repeat(i, cell - coalesce(get(cells, i - 1), 0))"
    return with_columns_evaluated_once(
        with_cells, counts=f"flatten(transform(cells, {repeat_count}))"
    )


def _ranges(grid: _Grid, min_samples: int, **increments: str) -> DataFrame:
    """Return one row per series and tick ``t`` whose range has at least ``min_samples`` samples.

    The range spans ``samples[lo]`` through ``samples[hi - 1]``. Each entry in ``increments`` is a
    SQL expression for an array holding each sample's increment since the previous sample, or null
    if all would be 0. The sum of increments within the range is added as a column of the same name.
    """
    chunks = _index_chunks(grid.chunks, grid.window, grid.step, grid.cell)
    lo = _sample_count_sql(f"t - {grid.window}", grid.cell)
    hi = _sample_count_sql("t", grid.cell)

    # Sum before exploding: afterwards, a lambda would disable codegen and copy the chunk per tick.
    for name, increment_sql in increments.items():
        sliced = f"slice({name}_steps, {lo} + 2, greatest({hi} - {lo} - 1, 0))"
        tick_sums = f"transform(ticks, t -> aggregate({sliced}, 0D, (sum, amount) -> sum + amount))"
        chunks = with_columns_evaluated_once(chunks, **{f"{name}_steps": increment_sql})
        chunks = with_columns_evaluated_once(
            chunks, **{f"{name}_sums": f"if({name}_steps IS NULL, NULL, {tick_sums})"}
        )
    sums = [f"coalesce(get({name}_sums, tick_no), 0) AS {name}" for name in increments]
    return (
        chunks.selectExpr("*", "posexplode_outer(ticks) AS (tick_no, t)")
        .selectExpr(
            "*", "timestamp_micros(t) AS tick_ts", f"{lo} AS lo", f"{hi} AS hi", *sums
        )
        .where(f"hi - lo >= {min_samples}")
    )


def align_to_grid(
    series: Series, step: timedelta = TICK, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Return ``sample_ts`` and ``value`` of the latest sample within ``lookback`` of each tick."""
    return _ranges(_Grid.of(series, lookback, step), 1).selectExpr(
        *series.columns,
        "tick_ts",
        "timestamp_micros(samples[hi - 1].at) AS sample_ts",
        "samples[hi - 1].value AS value",
    )


def instant_rates(
    series: Series, window: timedelta = 2 * MINUTE, step: timedelta = TICK
) -> DataFrame:
    """Compute a counter's per-second ``rate`` from the last two samples of each range."""
    ranges = _ranges(_Grid.of(series, window, step), 2)
    return ranges.selectExpr(*series.columns, "tick_ts", f"{_INSTANT_RATE} AS rate")


def _with_extrapolation_bounds(
    grid: _Grid, min_samples: int, **increments: str
) -> DataFrame:
    """Return ranges with their sample count ``n``, first and last samples and extrapolation bounds.

    ``span`` is the time between the first and last sample; ``head`` and ``tail`` are the durations
    to extrapolate before and after them. All three are in seconds.
    """
    sample_count = "bigint(hi - lo)"
    if grid.is_thinned:
        skipped = "transform(samples, s -> coalesce(s.skipped, 0))"
        increments["skipped"] = f"if({_IS_THINNED}, {skipped}, NULL)"
        sample_count = "bigint(hi - lo + skipped)"

    def extrapolation_sql(boundary_gap: str) -> str:
        # A gap of at least 1.1x the mean sample interval means the series began or ended mid-range.
        is_large_gap = f"10 * ({boundary_gap}) * (n - 1) >= 11 * (last.at - first.at)"
        half_interval = "try_divide((last.at - first.at) / 1e6, n - 1) / 2"
        return f"if({is_large_gap}, {half_interval}, ({boundary_gap}) / 1e6)"

    return (
        _ranges(grid, min_samples, **increments)
        .selectExpr(
            "*",
            f"{sample_count} AS n",
            "samples[lo] AS first",
            "samples[hi - 1] AS last",
        )
        .selectExpr(
            "*",
            "(last.at - first.at) / 1e6 AS span",
            f"{extrapolation_sql(f'first.at - t + {grid.window}')} AS head",
            f"{extrapolation_sql('t - last.at')} AS tail",
        )
    )


def _with_counter_growth(
    grid: _Grid, min_samples: int, is_counter: str = "true"
) -> DataFrame:
    """Extend ``_with_extrapolation_bounds`` with ``growth``, adjusted for counter resets."""
    reset = "if(s.value < get(samples, i - 1).value, samples[i - 1].value, 0)"
    is_monotonic = "samples.value = sort_array(samples.value)"
    corrections = f"if({is_monotonic}, NULL, transform(samples, (s, i) -> {reset}))"
    if grid.is_thinned:
        corrections = f"if({_IS_THINNED}, transform(samples, (s, i) -> coalesce(s.lost, {reset})), {corrections})"
    ranges = _with_extrapolation_bounds(
        grid, min_samples, lost=f"if({is_counter}, {corrections}, NULL)"
    )
    return ranges.selectExpr("*", "last.value - first.value + lost AS growth")


def counter_rates(
    series: Series, window: timedelta = MINUTE, step: timedelta = TICK
) -> DataFrame:
    """Compute a counter's ``increase`` and ``rate`` over each range with ``n`` >= 2 samples.

    A decrease is treated as a counter reset. The increase is extrapolated to the range boundaries,
    but never back past the time at which the counter would have been zero.
    """
    return (
        _with_counter_growth(_Grid.of(series, window, step), 2)
        .selectExpr(*series.columns, "tick_ts", "n", f"{_INCREASE} AS increase")
        .withColumn("rate", col("increase") / window.total_seconds())
    )


def gauge_deltas(
    series: Series, window: timedelta = MINUTE, step: timedelta = TICK
) -> DataFrame:
    """Compute a gauge's extrapolated ``delta`` from the first and last samples of each range."""
    ranges = _with_extrapolation_bounds(_Grid.of(series, window, step), 2)
    return ranges.selectExpr(*series.columns, "tick_ts", f"{_DELTA} AS delta")


def evaluate_ranges(chunks: DataFrame, is_thinned: bool) -> DataFrame:
    """Evaluate each chunk's ``function`` over its ``window_s``, adding ``tick_ts`` and ``value``.

    The function must be in ``RANGE_FUNCTIONS`` and the window a multiple of ``TICK``. The value is
    null if the function requires two samples and the range has only one.
    """
    grid = _Grid(
        chunks, "window_s * 1000000", to_micros(TICK), to_micros(TICK), is_thinned
    )
    cases = " ".join(
        f"WHEN '{name}' THEN {sql}" for name, sql in RANGE_FUNCTIONS.items()
    )
    ranges = _with_counter_growth(
        grid, 1, is_counter="`function` IN ('increase', 'rate')"
    )
    return ranges.selectExpr("*", f"CASE `function` {cases} END AS value")
