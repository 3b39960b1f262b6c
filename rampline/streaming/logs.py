"""Store and count log lines as they arrive."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, floor, lit, unix_seconds

from rampline.functions.labels import fill_null_keys
from rampline.functions.times import HOUR, MINUTE, to_utc_date
from rampline.keys import SERVICE_KEYS
from rampline.operators import logs
from rampline.operators.frames import union_by_name
from rampline.parallel import run_concurrently
from rampline.sources.schemas import LOG_ENTRIES
from rampline.streaming.job import StreamJob
from rampline.streaming.tables import BatchLog, CounterTable


class LogRate(StreamJob):
    """Maintains one-minute sliding-window line counts per service and level in ``counts``.

    Counts are order-independent, so a late line simply updates its ticks. A batch rewrites only
    the hourly partitions that its lines affect.
    """

    name = "log_rate"
    source = "log_entries"

    @cached_property
    def counts(self) -> CounterTable:
        """Current line counts, with one row per service, level and tick."""
        key_schema = (
            "".join(f"{name} string, " for name in logs.LEVEL_KEY) + "tick_ts timestamp"
        )
        hour = floor(unix_seconds("tick_ts") / HOUR.total_seconds())
        return CounterTable(
            self.spark, f"{self.folder}/counts", key_schema, ["line_count"], hour
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return logs.with_level_key(df.where(~logs.is_too_old())).select(
            *logs.LEVEL_KEY, "ts"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counts.append(logs.log_rate(batch_df, logs.LEVEL_KEY), batch_id)

    def result(self) -> DataFrame:
        per_second = col("line_count") / MINUTE.total_seconds()
        return self.counts.read().withColumn("lines_per_s", per_second)


class LogAdmission(StreamJob):
    """Writes incoming lines to ``accepted``, partitioned by day, or to ``rejected`` if too old."""

    name = "log_admission"
    source = "log_entries"

    @cached_property
    def accepted(self) -> BatchLog:
        """Lines that arrived on time, partitioned by event date."""
        return BatchLog(
            self.spark, f"{self.folder}/accepted", LOG_ENTRIES, by_day_of="ts"
        )

    @cached_property
    def rejected(self) -> BatchLog:
        """Lines rejected for being too old."""
        return BatchLog(self.spark, f"{self.folder}/rejected", LOG_ENTRIES)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn("too_old", logs.is_too_old())

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self.accepted.append(batch_df.where("NOT too_old"), batch_id),
            lambda: self.rejected.append(batch_df.where("too_old"), batch_id),
        )

    def result(self) -> DataFrame:
        """Return accepted and rejected line counts per service and arrival day."""
        lines = union_by_name(
            self.accepted.read().withColumn("accepted", lit(1)),
            self.rejected.read().withColumn("rejected", lit(1)),
        )
        return lines.groupBy(
            *fill_null_keys(*SERVICE_KEYS),
            to_utc_date("arrival_ts").alias("arrival_day"),
        ).agg(count("accepted").alias("accepted"), count("rejected").alias("rejected"))
