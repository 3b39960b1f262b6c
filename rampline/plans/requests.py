"""Jobs that process load-tool requests."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from rampline.functions.times import BUCKET, shift_time
from rampline.keys import SIMULATION_KEYS
from rampline.operators import requests as ops
from rampline.panels import load
from rampline.scratch import materialize, resolve_output_folder
from rampline.sources.inputs import read_table
from rampline.sources.slices import Slice
from rampline.sources.storage import DayTable

_THROUGHPUT_SCHEMA = """
    system_under_test string, test_environment string, tool string, simulation string,
    bucket_ts timestamp, total bigint, failed bigint, last_load int"""


def read_requests(spark: SparkSession, data_dir: str | Slice) -> DataFrame:
    """Read the valid requests from all load tools in a common schema."""
    return ops.unify_load_tools(read_table(spark, data_dir, "load_requests"))


def quarantine_table(spark: SparkSession, out_dir: str) -> DayTable:
    """Return the table of invalid records and their rejection reasons."""
    return DayTable(spark, f"{out_dir}/unusable_requests")


def quarantine_invalid_records(records: DataFrame, out_dir: str) -> None:
    """Write invalid records to ``quarantine_table``, overwriting every day ``records`` covers."""
    table = quarantine_table(records.sparkSession, out_dir)
    table.replace_days(ops.get_rejected_records(records), covering=records.select("ts"))


def rollup_table(spark: SparkSession, out_dir: str) -> DayTable:
    """Return the response-time rollup table."""
    return DayTable(
        spark, f"{out_dir}/response_time_rollup", "bucket_ts", SIMULATION_KEYS
    )


def unify_load_tools(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Normalize records from different load tools to one schema and quarantine invalid ones."""
    records = read_table(spark, data_dir, "load_requests")
    quarantine_invalid_records(records, resolve_output_folder(spark, out_dir))
    return ops.unify_load_tools(records)


def response_time_rollup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    period: tuple[datetime, datetime] | None = None,
) -> DataFrame:
    """Store 10-second response-time percentiles per request name and outcome.

    With ``period``, only the buckets that start within it are recomputed and overwritten.
    """
    table = rollup_table(spark, resolve_output_folder(spark, out_dir))
    periods = None if period is None else [(period[0], period[1] + BUCKET)]
    records = read_table(spark, data_dir, "load_requests", periods)
    rollup = ops.response_time_rollup(ops.unify_load_tools(records))
    if period is None:
        return table.replace_days(rollup, covering=records.select("ts")).read()
    return table.replace_period(rollup, *period).read()


def upsert_throughput_rollup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert total and failed counts into the throughput table, correcting for late arrivals.

    Load 1 counts the requests that had arrived when each bucket closed; load 2 recounts the buckets
    with late-arriving requests. ``failed`` is never written for a bucket without failures.
    """
    path = f"{resolve_output_folder(spark, out_dir)}/throughput_rollup"
    table = DayTable(spark, path, "bucket_ts", SIMULATION_KEYS, _THROUGHPUT_SCHEMA)
    is_on_time = col("arrival_ts") <= shift_time("bucket_ts", BUCKET)
    counts = materialize(
        ops.count_throughput(
            ops.with_time_bucket(read_requests(spark, data_dir)),
            total_in_time=count_if(is_on_time),
            failed_in_time=count_if(is_on_time & ~col("ok")),
        )
    )
    keys = ops.THROUGHPUT_KEY
    batches = [
        counts.selectExpr(*keys, "total_in_time AS total", "failed_in_time AS failed"),
        counts.where("total > total_in_time"),
    ]
    for batch_id, batch in enumerate(batches, start=1):
        for field in ("total", "failed"):
            updates = batch.where(col(field) > 0)
            table.merge_fields(
                updates.select(*keys, field, lit(batch_id).alias("last_load")), keys
            )
    return table.read()


def cumulative_throughput(spark: SparkSession, data_dir: str | Slice) -> DataFrame:
    """Count total and failed requests per 10-second bucket, with their running totals."""
    counts = ops.count_throughput(ops.with_time_bucket(read_requests(spark, data_dir)))
    return ops.with_running_throughput(counts)


def load_response_times(spark: SparkSession, data_dir: str | Slice) -> DataFrame:
    """Compute the median, p99 and mean response-time series of successful requests per run."""
    rollup = ops.response_time_rollup(read_requests(spark, data_dir))
    return load.response_times(rollup, read_table(spark, data_dir, "test_runs"))


def load_throughput(spark: SparkSession, data_dir: str | Slice) -> DataFrame:
    """Compute successful and failed requests per second, per request name and in total."""
    return load.throughput(read_requests(spark, data_dir))


def load_errors(spark: SparkSession, data_dir: str | Slice) -> DataFrame:
    """Compute errors per second by message, with each message's percentage of all requests."""
    return load.errors(read_requests(spark, data_dir))


def request_summary(spark: SparkSession, data_dir: str | Slice) -> DataFrame:
    """Report each run's exact percentiles and its fast, medium, slow and failed request counts."""
    runs = read_table(spark, data_dir, "test_runs")
    return ops.summarize_requests(read_requests(spark, data_dir), runs)


def approx_request_percentiles(spark: SparkSession, data_dir: str | Slice) -> DataFrame:
    """Estimate long-term percentiles per request name, per system and across all systems."""
    return ops.approximate_percentiles(read_requests(spark, data_dir))
