"""Range-partition a backlog by time once, so that it can be processed in evenly sized steps.

Files arrive in any order and each may span the whole period, so processing them one by one could
not finalize anything until the last file. Staging splits the backlog into time ranges with similar
row counts. A manifest records them so that an interrupted job resumes with the same ranges.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    unix_micros,
)
from pyspark.sql.types import StructType

from rampline.operators.frames import alias_columns
from rampline.scratch import hadoop_path, create_unique_folder
from rampline.streaming.tables import BatchStateTable

ROWS_PER_FILE = 2_000_000

_MANIFEST_SCHEMA = (
    "range_no int, path string, first_ts timestamp, last_ts timestamp, n_rows bigint"
)


class TimeRange(NamedTuple):
    """The rows of one step and their ``latest`` timestamp in epoch microseconds."""

    rows: DataFrame
    latest: int


class StagingArea:
    """Stores a staged backlog in ``folder``, with one ``manifest`` row per time range."""

    def __init__(self, spark: SparkSession, folder: str, time: str):
        self.spark = spark
        self.folder = folder
        self.time = time
        self.manifest = BatchStateTable(spark, f"{folder}/manifest", _MANIFEST_SCHEMA)
        self._own_folders: list[str] = []

    def stage(
        self, df: DataFrame, batch_id: int, n_ranges: int, n_rows: int
    ) -> list[TimeRange]:
        """Partition ``df`` into at most ``n_ranges`` time ranges, earliest first.

        ``df`` must be materialized, and ``n_rows`` is its row count. Rows with the same timestamp
        may be split across adjacent ranges.
        """
        self._own_folders.append(
            create_unique_folder(self.spark, self.folder, f"batch-{batch_id}")
        )
        path = f"{self._own_folders[-1]}/rows"
        files_per_range = n_rows // (n_ranges * ROWS_PER_FILE) + 1
        numbered_df = df.withColumn("row_no", monotonically_increasing_id())
        partitioned_df = numbered_df.repartitionByRange(
            n_ranges * files_per_range, self.time, "row_no"
        )
        range_no = expr(f"int(spark_partition_id() div {files_per_range}) AS range_no")
        staged_df = partitioned_df.select(*df.columns, range_no)
        staged_df.write.partitionBy("range_no").parquet(path)

        agg_exprs = alias_columns(
            first_ts=F.min(self.time), last_ts=F.max(self.time), n_rows=count("*")
        )
        stored_df = self.spark.read.schema(staged_df.schema).parquet(path)
        entries = stored_df.groupBy("range_no").agg(*agg_exprs)
        entries = entries.withColumn(
            "path", concat(lit(f"{path}/range_no="), "range_no")
        )
        # Write a single file so that the manifest appears atomically.
        self.manifest.hand_on(entries.coalesce(1), batch_id)
        return self.find(batch_id, df.schema)

    def find(self, batch_id: int, schema: StructType) -> list[TimeRange]:
        """Return a batch's time ranges, or an empty list if it has not been staged."""
        if self.manifest.is_new():
            return []
        entries = self.manifest.take_over(batch_id + 1).dropna(subset="last_ts")
        manifest_rows = entries.select(
            "range_no", "path", unix_micros("last_ts")
        ).collect()
        reader = self.spark.read.schema(schema)
        return [
            TimeRange(reader.parquet(path), latest_us)
            for _, path, latest_us in sorted(manifest_rows)
        ]

    def clear(self) -> None:
        """Delete the data staged by this instance. Data left by an interrupted job is kept."""
        while self._own_folders:
            fs, folder = hadoop_path(self.spark, self._own_folders.pop())
            fs.delete(folder, True)
