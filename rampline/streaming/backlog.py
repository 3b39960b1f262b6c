"""Run a streaming job over all available input files and return its final result.

The result includes rows that are still open, without finalizing them. Rerunning a job with the same
``out_dir`` processes the files that have arrived since. ``files_per_batch`` splits a large backlog
into multiple micro-batches without changing the result.
"""

from pyspark.sql import DataFrame, SparkSession

from rampline.streaming.alerts import AlertStates, Notifications
from rampline.streaming.differences import DifferenceLedger
from rampline.streaming.logs import LogAdmission, LogRate
from rampline.streaming.requests import ResponseRollup, RevisedRollup, Throughput
from rampline.streaming.runs import RunChecks
from rampline.streaming.traces import SpanCounters, TraceAssembly


def stream_response_rollup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Aggregate requests into 10-second buckets, computing each bucket once when it closes."""
    return ResponseRollup(spark, data_dir, out_dir, files_per_batch).finish()


def stream_rollup_late(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the 10-second rollup, updating it with late-arriving requests."""
    return RevisedRollup(spark, data_dir, out_dir, files_per_batch).finish()


def stream_throughput(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count total and failed requests per 10-second bucket, with running totals."""
    return Throughput(spark, data_dir, out_dir, files_per_batch).finish()


def stream_log_rate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Compute the log rate per service and level over a one-minute sliding window."""
    return LogRate(spark, data_dir, out_dir, files_per_batch).finish()


def stream_reject_old_logs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest log lines into daily partitions, rejecting those over a week old on arrival."""
    return LogAdmission(spark, data_dir, out_dir, files_per_batch).finish()


def stream_trace_assembly(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Sessionize spans into traces, closing each trace after 10 seconds without a new span."""
    return TraceAssembly(spark, data_dir, out_dir, files_per_batch).finish()


def stream_span_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update call counters and latency histograms as spans arrive."""
    return SpanCounters(spark, data_dir, out_dir, files_per_batch).finish()


def stream_alert_states(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Run the ok/pending/alerting state machine on streaming container metrics."""
    return AlertStates(spark, data_dir, out_dir, files_per_batch).finish()


def stream_notifications(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Emit grouped, throttled alert notifications from streaming metrics, without duplicates."""
    return Notifications(spark, data_dir, out_dir, files_per_batch).finish()


def stream_run_checks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Evaluate checks and comparisons for each run as it finishes."""
    return RunChecks(spark, data_dir, out_dir, files_per_batch).finish()


def stream_difference_ledger(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a ledger of open and resolved differences that persists after raw points expire."""
    return DifferenceLedger(spark, data_dir, out_dir, files_per_batch).finish()
