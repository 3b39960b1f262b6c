"""Normalize load tool requests to a common schema and compute rollups."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    when,
)

from rampline.functions.labels import fill_null_keys, or_empty
from rampline.functions.times import BUCKET, floor_time, to_utc_date
from rampline.keys import SCOPE_KEYS, SIMULATION_KEYS
from rampline.operators.distributions import nearest_rank, rank_whole_numbers
from rampline.operators.frames import alias_columns
from rampline.operators.ordered import with_running_totals
from rampline.operators.runs import assign_to_runs

ROLLUP_KEY = (*SIMULATION_KEYS, "request_name", "ok", "bucket_ts")
THROUGHPUT_KEY = (*SIMULATION_KEYS, "bucket_ts")

ROLLUP_PERCENTILES = (50, 90, 95, 99)
REPORT_PERCENTILES = (50, 75, 95, 99)


@dataclass(frozen=True)
class ToolColumns:
    """A load tool's source column names and its outcome values for passed and failed requests."""

    name: str
    outcome: str
    passed: str
    failed: str
    simulation: str | None = None


LOAD_TOOLS = {
    "gatling": ToolColumns(
        "name", "outcome", passed="OK", failed="KO", simulation="simulation"
    ),
    "jmeter": ToolColumns("label", "success", passed="true", failed="false"),
}


def _select_by_tool(choices: Mapping[str, Column]) -> Column:
    cases = [when(col("tool") == tool, choice) for tool, choice in choices.items()]
    return coalesce(*cases, lit(None))


def _is_ok(tools: Mapping[str, ToolColumns]) -> Column:
    def parse_outcome(columns: ToolColumns) -> Column:
        outcome = col(columns.outcome)
        return when(outcome == columns.passed, True).when(
            outcome == columns.failed, False
        )

    return _select_by_tool(
        {tool: parse_outcome(columns) for tool, columns in tools.items()}
    )


def unify_load_tools(
    records: DataFrame, tools: Mapping[str, ToolColumns] = LOAD_TOOLS
) -> DataFrame:
    """Map valid records from all ``tools`` to the request schema. Supports batch and streaming."""
    name_cols = {tool: col(columns.name) for tool, columns in tools.items()}
    simulation_cols = {
        tool: col(columns.simulation)
        for tool, columns in tools.items()
        if columns.simulation
    }
    ok = _is_ok(tools)
    return records.where(ok.isNotNull() & (col("duration_ms") >= 0)).select(
        "ts",
        "arrival_ts",
        *fill_null_keys(*SCOPE_KEYS),
        "tool",
        or_empty(_select_by_tool(simulation_cols)).alias("simulation"),
        or_empty(_select_by_tool(name_cols)).alias("request_name"),
        ok.alias("ok"),
        "duration_ms",
        when(~ok, or_empty("error")).alias("error"),
    )


def get_rejected_records(
    records: DataFrame, tools: Mapping[str, ToolColumns] = LOAD_TOOLS
) -> DataFrame:
    """Return the raw records rejected by ``unify_load_tools``, with a ``reason`` column."""
    reason = (
        when(~or_empty("tool").isin(*tools), "unknown tool")
        .when(_is_ok(tools).isNull(), "unknown outcome")
        .when(col("duration_ms").isNull(), "no duration")
        .when(col("duration_ms") < 0, "negative duration")
    )
    return records.withColumn("reason", reason).where("reason IS NOT NULL")


def with_time_bucket(requests: DataFrame, every: timedelta = BUCKET) -> DataFrame:
    """Add ``bucket_ts``, the start of the epoch-aligned bucket in which a request was sent."""
    return requests.withColumn("bucket_ts", floor_time("ts", every))


def roll_up_buckets(bucketed: DataFrame, **conditions: Column) -> DataFrame:
    """Compute exact response-time percentiles and summary statistics per ``ROLLUP_KEY``.

    Each entry in ``conditions`` adds a column counting the requests that satisfy it.
    """
    ranks = {f"p{p}_ms": nearest_rank(p) for p in ROLLUP_PERCENTILES}
    stats = rank_whole_numbers(
        bucketed, ROLLUP_KEY, "duration_ms", ranks, conditions, "bucket_ts"
    )
    return stats.selectExpr(
        *ROLLUP_KEY,
        "n",
        *ranks,
        "min_value AS min_ms",
        "max_value AS max_ms",
        "mean AS mean_ms",
        "stddev AS stddev_ms",
        *conditions,
    )


def response_time_rollup(requests: DataFrame, every: timedelta = BUCKET) -> DataFrame:
    """Compute exact response-time percentiles and stats per request name, outcome and bucket."""
    return roll_up_buckets(with_time_bucket(requests, every))


def count_throughput(
    bucketed: DataFrame, *extra_keys: Column | str, **aggs: Column
) -> DataFrame:
    """Count ``total`` and ``failed`` requests per simulation and bucket."""
    counts = alias_columns(total=count("*"), failed=count_if(~col("ok")), **aggs)
    return bucketed.groupBy(*THROUGHPUT_KEY, *extra_keys).agg(*counts)


def with_running_throughput(counts: DataFrame) -> DataFrame:
    """Add the cumulative counts ``running_total`` and ``running_failed`` per simulation."""
    return with_running_totals(
        counts,
        SIMULATION_KEYS,
        "bucket_ts",
        to_utc_date("bucket_ts"),
        running_total="total",
        running_failed="failed",
    )


def summarize_requests(
    requests: DataFrame,
    runs: DataFrame,
    fast_below_ms: int = 800,
    slow_above_ms: int = 1200,
) -> DataFrame:
    """Compute each run's exact percentiles and latency class counts, by request name and total."""
    keys = ["run_id", "is_total", "request_name"]
    stacked = assign_to_runs(requests, runs).selectExpr(
        "run_id",
        "stack(2, false, request_name, true, '') AS (is_total, request_name)",
        "duration_ms",
        "ok",
    )
    ok, duration = col("ok"), col("duration_ms")
    latency_classes = {
        "fast": ok & (duration < fast_below_ms),
        "medium": ok & duration.between(fast_below_ms, slow_above_ms),
        "slow": ok & (duration > slow_above_ms),
        "failed": ~ok,
    }
    ranks = {f"p{p}_ms": nearest_rank(p) for p in REPORT_PERCENTILES}
    summaries = rank_whole_numbers(stacked, keys, "duration_ms", ranks, latency_classes)
    return summaries.select(*keys, "n", *ranks, *latency_classes)


def approximate_percentiles(requests: DataFrame, sketch_size: int = 4096) -> DataFrame:
    """Estimate long-term percentiles per request name, per system and overall using KLL sketches.

    Sketches are built once per request name and merged for the higher levels. The default size
    keeps the rank error at about 0.07%.
    """
    keys = [*SCOPE_KEYS, "request_name"]
    sketches = requests.groupBy(*keys).agg(
        count("*").alias("n"),
        kll_sketch_agg_bigint("duration_ms", sketch_size).alias("sketch"),
    )
    level_sql = """CASE WHEN request_name IS NOT NULL THEN 'request'
                    WHEN system_under_test IS NOT NULL THEN 'system' ELSE 'all' END AS level"""
    estimates = {
        f"p{p}_ms": kll_sketch_get_quantile_bigint("sketch", lit(p / 100)).cast(
            "double"
        )
        for p in REPORT_PERCENTILES
    }
    return (
        sketches.groupingSets([keys, ["system_under_test"], []], *keys)
        .agg(
            *alias_columns(
                n=F.sum("n"), sketch=kll_merge_agg_bigint("sketch", sketch_size)
            )
        )
        .select(
            expr(level_sql), *fill_null_keys(*keys), "n", *alias_columns(**estimates)
        )
    )
