"""Store prepacked metric series in a bucketed table for shuffle-free range queries.

Each row holds one hour of a series plus a ten-minute lookback, so every tick in that hour can be
computed from a single row. Rows are partitioned by day, sorted by metric and bucketed by series,
so sums and ratios within a series or its label set also avoid a shuffle.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    map_from_entries,
    pmod,
    timestamp_micros,
)
from pyspark.sql.types import StructType

from rampline.functions.labels import label_entries
from rampline.functions.times import DAY, EPOCH, SECOND, to_micros, to_utc_date
from rampline.keys import METRIC_SERIES_KEYS
from rampline.operators.chunks import MAX_PACKED_SAMPLES, Series
from rampline.operators.frames import union_by_name
from rampline.operators.packing import repartition_by_row_count
from rampline.operators.ranges import LONGEST_WINDOW
from rampline.scratch import hadoop_path, materialize
from rampline.sources.slices import Slice
from rampline.sources.storage import day_of

# Dense hours are downsampled to the samples needed by ranges aligned to this interval.
CELL = 5 * SECOND
SAMPLES_PER_FILE = 5_000_000

_BUCKET_COLUMNS = ("service", "label_set")
_CHUNK_SCHEMA = f"""
    {", ".join(f"{name} string" for name in METRIC_SERIES_KEYS)}, labels map<string, string>,
    block_start bigint, block_end bigint,
    samples array<struct<at: bigint, value: double, skipped: int, lost: double>>, day date"""


@dataclass(frozen=True)
class StoredSeries(Series):
    """Series whose ``pieces`` are precomputed chunks from a ``SeriesStore``."""

    @property
    def is_thinned(self) -> bool:
        return True

    def chunks(self, window: timedelta, cell: timedelta) -> DataFrame:
        if cell % CELL:
            raise ValueError(
                f"on stored series, window and step must be multiples of {CELL}"
            )
        if window <= LONGEST_WINDOW:
            return self._named(self.pieces, "block_start", "samples", "block_end")
        block_samples = expr("filter(samples, s -> s.at >= block_start)")
        hourly_df = self.pieces.withColumns(
            {"hour": col("block_start"), "samples": block_samples}
        )
        return Series(hourly_df.where("size(samples) > 0"), None, self.derived).chunks(
            window, cell
        )

    def by_hour(self) -> DataFrame:
        raise TypeError(
            "stored series may be thinned out; single samples come from the raw table"
        )


def _day(epoch_us: Column) -> Column:
    return to_utc_date(timestamp_micros(epoch_us))


class SeriesStore:
    """Packed series stored in ``<parent>/packed_series``.

    Spark tracks bucketing only in its catalog, so the directory is registered as an external table.
    """

    def __init__(self, spark: SparkSession, parent: str):
        self.spark = spark
        self._files, table_path = hadoop_path(spark, f"{parent}/packed_series")
        self.path = self._files.makeQualified(table_path).toString()

    def n_buckets(self) -> int | None:
        """Return the bucket count set by the first load, or None if nothing has been loaded."""
        markers = self._files.globStatus(
            hadoop_path(self.spark, f"{self.path}/_buckets/*")[1]
        )
        return int(markers[0].getPath().getName()) if markers else None

    def read(self, data_slice: Slice | None = None) -> StoredSeries:
        """Read all stored series, or only chunks that match a slice and overlap its time range."""
        data_slice = data_slice or Slice(self.path)
        chunks_df = self._stored()
        if data_slice.since:
            ends_after_since = col("block_end") > to_micros(data_slice.since - EPOCH)
            chunks_df = chunks_df.where(
                (col("day") >= day_of(data_slice.since)) & ends_after_since
            )
        if data_slice.until:
            starts_before_until = col("block_start") < to_micros(
                data_slice.until - EPOCH
            )
            chunks_df = chunks_df.where(
                (col("day") <= day_of(data_slice.until)) & starts_before_until
            )
        return StoredSeries(
            chunks_df.where(data_slice.admits_row_of("packed_series")), None
        )

    def load(
        self, samples_df: DataFrame, max_packed: int = MAX_PACKED_SAMPLES
    ) -> "SeriesStore":
        """Overwrite the samples for each day in ``samples_df``, preserving those of other days."""
        daily_counts = dict(samples_df.groupBy(to_utc_date("ts")).count().collect())
        series = Series.of(samples_df, max_packed).deriving(
            labels=label_entries("labels")
        )
        chunks_df = series.chunks(LONGEST_WINDOW, CELL).withColumn(
            "day", _day(col("block_start"))
        )
        if self.n_buckets() is None:
            n_buckets = max(
                max(daily_counts.values(), default=0) // SAMPLES_PER_FILE + 1, 4
            )
            self._files.mkdirs(
                hadoop_path(self.spark, f"{self.path}/_buckets/{n_buckets}")[1]
            )
        elif daily_counts:
            chunks_df = self._with_neighbours(chunks_df, list(daily_counts))
        bucket = pmod(F.hash(*_BUCKET_COLUMNS), lit(self.n_buckets()))
        df = chunks_df.withColumn("labels", map_from_entries("labels"))
        df = df.to(StructType.fromDDL(_CHUNK_SCHEMA))
        # Each task sorts its output, and chunks compress too well to size tasks by shuffle bytes.
        df = repartition_by_row_count(df, sum(daily_counts.values()), "day", bucket)
        df.write.insertInto(self._table(), overwrite=True)
        return self

    def _with_neighbours(self, new_df: DataFrame, days: Sequence[date]) -> DataFrame:
        """Merge in stored samples from other days that share a partition or chunk with ``new_df``.

        Each rewritten day also gets a null placeholder row, because dynamic partition overwrite
        would otherwise leave stale data in a partition that receives no rows.
        """
        affected_days = sorted({*days, *[day + DAY for day in days]})
        other_day_samples = F.filter(
            "samples", lambda sample: ~_day(sample["at"]).isin(list(days))
        )
        retained_df = (
            self._stored()
            .where(col("day").isin(affected_days))
            .withColumns(
                {"samples": other_day_samples, "labels": label_entries("labels")}
            )
            .where("size(samples) > 0")
        )
        chunks_df = materialize(union_by_name(new_df, retained_df))
        at_midnight = f"block_start % {to_micros(DAY)}L = 0"
        merged_df = (
            chunks_df.where(at_midnight)
            .groupBy(*METRIC_SERIES_KEYS, "block_start", "block_end", "day")
            .agg(
                F.min("labels").alias("labels"),
                expr("sort_array(flatten(collect_list(samples))) AS samples"),
            )
        )
        day = explode(lit(affected_days)).alias("day")
        placeholders_df = self.spark.range(1, numPartitions=1).select(day)
        return union_by_name(
            chunks_df.where(f"NOT {at_midnight}"), merged_df, placeholders_df
        )

    def _stored(self) -> DataFrame:
        return self.spark.table(self._table()).where("metric IS NOT NULL")

    def _table(self) -> str:
        """Register the external table if needed, sync its partitions and return its name."""
        name = f"rampline_series_{hashlib.sha256(self.path.encode()).hexdigest()[:24]}"
        location = self.path.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {name} ({_CHUNK_SCHEMA}) USING parquet
                OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (day)
                CLUSTERED BY ({", ".join(_BUCKET_COLUMNS)})
                SORTED BY (metric, {", ".join(_BUCKET_COLUMNS)}, block_start)
                INTO {self.n_buckets():d} BUCKETS LOCATION '{location}'"""
        )
        self.spark.sql(f"REPAIR TABLE {name} SYNC PARTITIONS")
        return name
