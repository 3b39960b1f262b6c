"""Aggregate requests while a load test is running."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from rampline.functions.times import BUCKET, shift_time
from rampline.operators import requests as ops
from rampline.scratch import materialize
from rampline.streaming.job import GlobalClockJob
from rampline.streaming.tables import BatchStateTable

_SIMULATION = (
    "system_under_test string, test_environment string, tool string, simulation string"
)
_ROLLUP_KEY = f"{_SIMULATION}, request_name string, ok boolean, bucket_ts timestamp"
_ROLLUP_SCHEMA = f"""
    {_ROLLUP_KEY}, n bigint, p50_ms bigint, p90_ms bigint, p95_ms bigint, p99_ms bigint,
    min_ms bigint, max_ms bigint, mean_ms double, stddev_ms double"""


class _BucketFinalizingJob(GlobalClockJob):
    """Accepts requests that arrive within ``open_for`` of a bucket's start, then finalizes it.

    Requests in open buckets are kept as state between batches, because percentiles must be
    computed over all of a bucket's requests, not just the new ones.
    """

    source = "load_requests"
    row_schema = f"{_ROLLUP_KEY}, arrival_ts timestamp, duration_ms bigint"
    open_for = BUCKET

    @property
    def deadline(self) -> Column:
        """The latest allowed arrival time for requests in a row's bucket."""
        return shift_time("bucket_ts", self.open_for)

    def prepare(self, df: DataFrame) -> DataFrame:
        requests = ops.with_time_bucket(ops.unify_load_tools(df)).drop("ts", "error")
        return requests.where(col("arrival_ts") <= self.deadline)

    def is_late(self, watermark: Column) -> Column:
        return self.deadline < watermark


class ResponseRollup(_BucketFinalizingJob):
    """Appends each bucket's response-time percentiles to ``rollup`` when the bucket ends."""

    name = "response_rollup"
    output_name = "rollup"
    output_schema = _ROLLUP_SCHEMA

    def settle(self, df: DataFrame, watermark: Column) -> tuple[DataFrame, DataFrame]:
        is_closed = self.deadline < watermark
        return ops.roll_up_buckets(df.where(is_closed)), df.where(~is_closed)


class Throughput(_BucketFinalizingJob):
    """Appends each closed bucket's total and failed counts; running totals are computed on read."""

    name = "throughput"
    output_name = "counts"
    output_schema = f"{_SIMULATION}, bucket_ts timestamp, total bigint, failed bigint"

    def settle(self, df: DataFrame, watermark: Column) -> tuple[DataFrame, DataFrame]:
        is_closed = self.deadline < watermark
        return ops.count_throughput(df.where(is_closed)), df.where(~is_closed)

    def present(self, output_df: DataFrame) -> DataFrame:
        return ops.with_running_throughput(output_df)


class RevisedRollup(_BucketFinalizingJob):
    """Keeps the rollup current by recomputing the last three buckets as late requests arrive.

    Each batch overwrites the small ``open_buckets`` table. Once a bucket is finalized, it moves
    from there to ``rollup``.
    """

    name = "revised_rollup"
    output_name = "rollup"
    output_schema = f"{_ROLLUP_SCHEMA}, late_requests bigint"
    open_for = 3 * BUCKET

    def settle(self, df: DataFrame, watermark: Column) -> tuple[DataFrame, DataFrame]:
        is_late = col("arrival_ts") > shift_time("bucket_ts", BUCKET)
        return ops.roll_up_buckets(df, late_requests=is_late), df.where(
            self.deadline >= watermark
        )

    def store(self, output_df: DataFrame, watermark: Column, step: int) -> None:
        buckets = materialize(output_df)
        is_closed = self.deadline < watermark
        self.output.append(buckets.where(is_closed), step)
        self._open_buckets.hand_on(buckets.where(~is_closed), step)

    def result(self) -> DataFrame:
        last_step = self.clock().step
        return self.output.read(through=last_step).union(
            self._open_buckets.take_over(last_step + 1)
        )

    @cached_property
    def _open_buckets(self) -> BatchStateTable:
        return BatchStateTable(
            self.spark, f"{self.folder}/open_buckets", self.output_schema
        )
