"""Base classes for streaming jobs: output location, lifecycle and event-time tracking."""

import logging
from abc import ABC, abstractmethod
from datetime import datetime
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    lit,
    timestamp_micros,
    unix_micros,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from rampline.functions.times import MINUTE, to_micros
from rampline.operators.frames import alias_columns, union_by_name
from rampline.parallel import run_concurrently
from rampline.scratch import hadoop_path, materialize, resolve_output_folder
from rampline.sources.inputs import read_stream
from rampline.streaming.staging import StagingArea, TimeRange
from rampline.streaming.tables import BatchLog, BatchStateTable

_log = logging.getLogger(__name__)

# Timestamp bounds in epoch microseconds: the first day of year 1 and one of the last of 9999.
MIN_TIMESTAMP_US = -62_135_596_800_000_000
_MAX_TIMESTAMP_US = 253_402_128_000_000_000


class StreamJob(ABC):
    """Streams one input table from ``data_dir`` and stores results and state in ``out_dir``.

    A job created with the same ``out_dir`` resumes from the previous job's checkpoint.
    """

    name: str
    source: str

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None = None,
        files_per_batch: int | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.out_dir = resolve_output_folder(spark, out_dir)
        self.folder = f"{self.out_dir}/{self.name}"
        self.files_per_batch = files_per_batch
        self.is_live = False

    @abstractmethod
    def transform(self, df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to the job's tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result from the job's tables."""

    def read(self) -> DataFrame:
        """Read the input table as a stream."""
        return read_stream(self.spark, self.data_dir, self.source, self.files_per_batch)

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Trigger a batch every ``interval`` (e.g. "10 seconds"); if unset, run until caught up."""
        self.is_live = bool(interval)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.transform(self.read())
            .writeStream.option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self.write_batch)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available input, stop, and return the current result."""
        self.start().awaitTermination()
        return self.result()

    def finish(self) -> DataFrame:
        """Catch up and return the result as if the input had ended. The job can still resume."""
        return self.catch_up()


class EventTimeClock(NamedTuple):
    """A job's progress after a ``step``, with ``steps_left`` remaining in micro-batch ``batch``.

    Event-time fields, in microseconds: ``seen`` is the latest row timestamp, ``promised`` the
    latest heartbeat, and ``settled`` the watermark. Processing-time fields: ``heard`` is when rows
    last arrived, and ``waited`` is the cutoff up to which idle time is measured.
    """

    step: int = -1
    batch: int = -1
    steps_left: int = 0
    seen: int = MIN_TIMESTAMP_US
    promised: int = MIN_TIMESTAMP_US
    settled: int = MIN_TIMESTAMP_US
    heard: int = 0
    waited: int = 0


def micros_to_timestamp(microseconds: int) -> Column:
    """Convert epoch microseconds, as stored in ``EventTimeClock``, to a timestamp column."""
    return timestamp_micros(lit(microseconds))


class OrderedJob(StreamJob):
    """A job that processes rows in steps, ordered by the ``time`` column.

    A micro-batch contains all pending files and normally runs as one step. If it has more than
    ``files_per_batch`` files, it is first staged into time ranges, and each range is one step.

    Load test traffic is bursty: once a test ends, no later row arrives to advance the watermark.
    A live job therefore advances it with processing time after being idle for ``patience``. A
    ``heartbeat`` can also advance it.
    """

    time = "arrival_ts"
    patience = MINUTE

    @abstractmethod
    def prepare(self, df: DataFrame) -> DataFrame:
        """Filter and project input rows."""

    @abstractmethod
    def advance(
        self, df: DataFrame, prev_clock: EventTimeClock, clock: EventTimeClock
    ) -> None:
        """Process the prepared rows of one step. Must be idempotent."""

    def is_waiting(self, clock: EventTimeClock) -> bool:
        """Return whether there is pending state that could be finalized without new input."""
        return False

    @cached_property
    def staging(self) -> StagingArea:
        """The staging area used to partition a backlog by time."""
        return StagingArea(self.spark, f"{self.folder}/staging", self.time)

    @cached_property
    def _clocks(self) -> BatchStateTable:
        schema = ", ".join(f"{name} bigint" for name in EventTimeClock._fields)
        return BatchStateTable(self.spark, f"{self.folder}/clock", schema)

    def clock(self) -> EventTimeClock:
        """Return the clock after the last fully committed step."""
        clock_rows = [] if self._clocks.is_new() else self._clocks.read().collect()
        return max(
            (EventTimeClock(*row) for row in clock_rows), default=EventTimeClock()
        )

    def heartbeat(self, now: datetime) -> None:
        """Signal that all rows earlier than ``now`` are present in the input."""
        heartbeat_df = self.spark.range(1, numPartitions=1).select(
            lit(now).alias("heartbeat_ts")
        )
        heartbeat_df.write.mode("append").parquet(f"{self.folder}/heartbeats")

    def read(self) -> DataFrame:
        return read_stream(self.spark, self.data_dir, self.source)

    def transform(self, df: DataFrame) -> DataFrame:
        session = df.sparkSession
        path = f"{self.folder}/heartbeats"
        fs, folder = hadoop_path(self.spark, path)
        fs.mkdirs(folder)
        heartbeats = session.readStream.schema("heartbeat_ts timestamp").parquet(path)
        # Force a micro-batch on every trigger. A replayed batch keeps its original timestamp.
        rate_df = session.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
        )
        file_id = xxhash64("_metadata.file_path") if self.files_per_batch else lit(0)
        return union_by_name(
            self.prepare(df).withColumn("file", file_id),
            heartbeats,
            rate_df.select(current_timestamp().alias("pulse_ts")),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        clock = self.clock()
        if clock.batch == batch_id and not clock.steps_left:
            return
        batch_df = materialize(batch_df)
        agg_exprs = alias_columns(
            n_rows=count("file"),
            latest=unix_micros(F.max(self.time)),
            promised=unix_micros(F.max("heartbeat_ts")),
            now=unix_micros(F.max("pulse_ts")),
        )
        stats = batch_df.agg(*agg_exprs).fillna(MIN_TIMESTAMP_US).first()
        has_new_input = stats.n_rows or stats.promised > clock.promised
        if not has_new_input and not (self.is_live and self.is_waiting(clock)):
            return

        ranges = self._ranges(batch_df.dropna(subset="file"), batch_id, stats)
        if clock.batch != batch_id:
            clock = clock._replace(batch=batch_id, steps_left=len(ranges))
        for time_range in ranges[-clock.steps_left :]:
            prev_clock, clock = clock, self._moved_on(clock, time_range.latest, stats)
            self.advance(time_range.rows, prev_clock, clock)
            fields = [lit(value).alias(name) for name, value in clock._asdict().items()]
            self._clocks.hand_on(
                self.spark.range(1, numPartitions=1).select(*fields), clock.step
            )
        self.staging.clear()

    def _ranges(
        self, input_df: DataFrame, batch_id: int, stats: Row
    ) -> list[TimeRange]:
        df = input_df.drop("file", "heartbeat_ts", "pulse_ts")
        if staged_ranges := self.staging.find(batch_id, df.schema):
            return staged_ranges
        if self.files_per_batch:
            n_ranges = -(
                -input_df.select("file").distinct().count() // self.files_per_batch
            )
            if n_ranges > 1:
                return self.staging.stage(df, batch_id, n_ranges, stats.n_rows)
        return [TimeRange(df, stats.latest)]

    def _moved_on(
        self, clock: EventTimeClock, latest_us: int, stats: Row
    ) -> EventTimeClock:
        """Return the next clock. Heartbeats and idle time apply only on a batch's last step."""
        max_event_us = max(clock.seen, latest_us)
        last_input_us = stats.now if stats.n_rows else clock.heard
        is_last_step = clock.steps_left == 1
        heartbeat_us = (
            max(clock.promised, stats.promised) if is_last_step else clock.promised
        )
        idle_cutoff_us = (
            stats.now - to_micros(self.patience) if is_last_step and self.is_live else 0
        )
        watermark_us = max(
            clock.settled,
            heartbeat_us,
            max_event_us + max(idle_cutoff_us - last_input_us, 0),
        )
        position = clock.step + 1, clock.batch, clock.steps_left - 1
        return EventTimeClock(
            *position,
            max_event_us,
            heartbeat_us,
            watermark_us,
            last_input_us,
            idle_cutoff_us,
        )


class FinalizingJob(OrderedJob):
    """A job that appends finalized results to ``output`` and keeps pending rows as state.

    Spark's built-in watermarking is not sufficient: late rows must go to ``late_rows`` instead of
    being dropped, and pending state must be queryable.
    """

    row_schema: str
    output_name: str
    output_schema: str

    @cached_property
    def output(self) -> BatchLog:
        """The table of finalized results."""
        return BatchLog(
            self.spark, f"{self.folder}/{self.output_name}", self.output_schema
        )

    @cached_property
    def late_rows(self) -> BatchLog:
        """Rows excluded from the output because their results were already finalized."""
        return BatchLog(self.spark, f"{self.folder}/late_rows", self.row_schema)

    @cached_property
    def carried(self) -> BatchStateTable:
        """State passed from one step to the next."""
        return BatchStateTable(self.spark, f"{self.folder}/carried", self.row_schema)

    def is_waiting(self, clock: EventTimeClock) -> bool:
        return (
            not self.carried.take_over(clock.step + 1)
            .dropna(subset=self.time)
            .isEmpty()
        )

    def set_aside(self, late_df: DataFrame, step: int) -> None:
        """Store any late rows and log a warning. The first step cannot have late rows."""
        if step and (n_late := late_df.count()):
            _log.warning(
                "%d rows came too late to count; see %s", n_late, self.late_rows.path
            )
            self.late_rows.append(late_df, step)


class GlobalClockJob(FinalizingJob):
    """Finalizes results with one global watermark, which suits receiver-assigned timestamps."""

    @abstractmethod
    def settle(self, df: DataFrame, watermark: Column) -> tuple[DataFrame, DataFrame]:
        """Return the output as of ``watermark`` and the pending rows to keep as state.

        ``df`` contains both the new rows and the previous step's state.
        """

    def is_late(self, watermark: Column) -> Column:
        """Return a predicate for rows that would change results finalized at ``watermark``."""
        return col(self.time) < watermark

    def store(self, output_df: DataFrame, watermark: Column, step: int) -> None:
        """Write the output of ``settle``."""
        self.output.append(output_df, step)

    def present(self, output_df: DataFrame) -> DataFrame:
        """Build the job's result from the output of all steps."""
        return output_df

    def advance(
        self, df: DataFrame, prev_clock: EventTimeClock, clock: EventTimeClock
    ) -> None:
        step = clock.step
        watermark = micros_to_timestamp(clock.settled)
        is_late = self.is_late(micros_to_timestamp(prev_clock.settled)).eqNullSafe(True)
        input_df = union_by_name(self.carried.take_over(step), df.where(~is_late))
        output_df, pending_df = self.settle(input_df, watermark)
        run_concurrently(
            self.spark,
            lambda: self.store(output_df, watermark, step),
            lambda: self.carried.hand_on(pending_df, step),
            lambda: self.set_aside(df.where(is_late), step),
        )

    def result(self) -> DataFrame:
        return self.present(self.output.read())

    def finish(self) -> DataFrame:
        self.start().awaitTermination()
        state_df = self.carried.take_over(self.clock().step + 1)
        pending_output, _ = self.settle(
            state_df, micros_to_timestamp(_MAX_TIMESTAMP_US)
        )
        return self.present(
            union_by_name(self.output.read(), self.output.conform(pending_output))
        )
