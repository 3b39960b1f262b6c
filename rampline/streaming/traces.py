"""Assemble traces and count spans as they arrive."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    lit,
    pmod,
    session_window,
    unix_micros,
)

from rampline.functions.times import SECOND, shift_time
from rampline.operators import traces
from rampline.operators.frames import alias_columns
from rampline.operators.intervals import join_within
from rampline.parallel import run_concurrently
from rampline.scratch import materialize
from rampline.streaming.job import (
    EventTimeClock,
    GlobalClockJob,
    OrderedJob,
    micros_to_timestamp,
)
from rampline.streaming.seen import SeenKeys
from rampline.streaming.tables import CounterTable

_SPAN_ID = ["trace_id", "span_id"]
_SPAN_KEY = "trace_id string, span_id string"
_SERIES = ", ".join(f"{name} string" for name in traces.SPAN_SERIES)


class TraceAssembly(GlobalClockJob):
    """Sessionizes spans by trace and appends each session to ``pieces`` after a gap of ``idle``.

    Spans in open sessions are kept as state between batches, without their names and attributes.
    """

    name = "trace_assembly"
    source = "trace_spans"
    idle = 10 * SECOND
    row_schema = f"""
        {_SPAN_KEY}, arrival_ts timestamp, duration_us bigint, start_ts timestamp,
        is_root boolean"""
    output_name = "pieces"
    output_schema = """
        trace_id string, first_arrival_ts timestamp, last_arrival_ts timestamp,
        span_count bigint, start_ts timestamp, duration_us bigint, has_root boolean"""

    def prepare(self, df: DataFrame) -> DataFrame:
        is_root = col("parent_span_id").isNull().alias("is_root")
        return df.select(*_SPAN_ID, "arrival_ts", "duration_us", "start_ts", is_root)

    def settle(self, df: DataFrame, watermark: Column) -> tuple[DataFrame, DataFrame]:
        window = session_window("arrival_ts", f"{self.idle // SECOND} seconds")
        bounds = {
            "first_arrival_ts": F.min("arrival_ts"),
            "last_arrival_ts": F.max("arrival_ts"),
        }
        sessions = (
            df.groupBy("trace_id", window)
            .agg(*alias_columns(**bounds))
            .drop("session_window")
        )
        spans = join_within(
            df,
            materialize(sessions),
            ["trace_id"],
            "arrival_ts",
            (*bounds,),
            include_end=True,
        )
        agg_exprs = alias_columns(
            span_count=count_distinct("span_id"),
            start_ts=F.min("start_ts"),
            duration_us=unix_micros(F.max(traces.span_end()))
            - unix_micros(F.min("start_ts")),
            has_root=bool_or("is_root"),
        )
        is_closed = shift_time("last_arrival_ts", self.idle) < watermark
        closed_sessions = (
            spans.where(is_closed).groupBy("trace_id", *bounds).agg(*agg_exprs)
        )
        return closed_sessions, spans.where(~is_closed)


class SpanCounters(OrderedJob):
    """Maintains call counters and latency histograms per service, span name and request.

    Spans are deduplicated no matter how late they are resent. Only their IDs are kept in ``seen``.
    """

    name = "span_counters"
    source = "trace_spans"
    shards = 16

    @cached_property
    def _increments(self) -> dict[str, Column]:
        counts = {
            f"{name}_total": count for name, count in traces.latency_counts().items()
        }
        return {**counts, "duration_sum_us": F.sum("duration_us")}

    @cached_property
    def counters(self) -> CounterTable:
        """One row of counters per series. A step rewrites only the shards of affected services."""
        shard = pmod(F.hash("service"), lit(self.shards))
        path = f"{self.folder}/counters"
        return CounterTable(self.spark, path, _SERIES, list(self._increments), shard)

    @cached_property
    def seen(self) -> SeenKeys:
        """The IDs of all spans seen so far."""
        return SeenKeys(self.spark, f"{self.folder}/seen", _SPAN_KEY, self.time)

    def prepare(self, df: DataFrame) -> DataFrame:
        return df.select(
            *_SPAN_ID, "arrival_ts", "duration_us", *traces.span_series_columns()
        )

    def advance(
        self, df: DataFrame, prev_clock: EventTimeClock, clock: EventTimeClock
    ) -> None:
        spans = traces.deduplicate_spans(
            df, *traces.SPAN_SERIES, "duration_us", "arrival_ts"
        )
        spans = self.seen.unseen(spans, clock.step)
        grouped_spans = spans.where("duration_us >= 0").groupBy(*traces.SPAN_SERIES)
        run_concurrently(
            self.spark,
            lambda: self.counters.append(
                grouped_spans.agg(*alias_columns(**self._increments)), clock.step
            ),
            lambda: self.seen.remember(
                spans, clock.step, micros_to_timestamp(clock.seen)
            ),
        )

    def result(self) -> DataFrame:
        total_cols = ("calls_total", "duration_sum_us")
        return self.counters.read().select(
            *traces.SPAN_SERIES, traces.latency_buckets(), *total_cols
        )
