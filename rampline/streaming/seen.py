"""Exact deduplication over a stream's full history, with bounded state."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from rampline.functions.times import MINUTE, floor_time, shift_time
from rampline.parallel import run_concurrently
from rampline.scratch import materialize
from rampline.sources.hashed import HashBucketedTable
from rampline.streaming.tables import BatchStateTable

GENERATION_INTERVAL = 10 * MINUTE


class SeenKeys:
    """A two-tier store of all keys seen in a stream.

    ``recent`` is the state: keys from the last two generations, which catch nearly all duplicates.
    Each expired generation moves to ``older`` in one append and is then used only for lookups.
    """

    def __init__(self, spark: SparkSession, path: str, key_schema: str, time: str):
        self.spark = spark
        self.keys = StructType.fromDDL(key_schema).names
        self.time = time
        self.recent = BatchStateTable(
            spark, f"{path}/recent", f"{key_schema}, {time} timestamp"
        )
        self.older = HashBucketedTable(
            spark, f"{path}/older", f"{key_schema}, step bigint", self.keys
        )

    def unseen(self, df: DataFrame, step: int) -> DataFrame:
        """Materialize and return the rows of ``df`` whose keys were not seen before ``step``."""
        df = materialize(df.join(self.recent.take_over(step), self.keys, "left_anti"))
        if self.older.is_new():
            return df
        archived_keys = self.older.find(df).where(col("step") < step)
        return materialize(df.join(archived_keys, self.keys, "left_anti"))

    def remember(self, unseen_df: DataFrame, step: int, now: Column) -> None:
        """Record the keys first seen in ``step``. This operation is idempotent."""
        recent_keys = self.recent.take_over(step).union(self.recent.conform(unseen_df))
        is_expired = col(self.time) < shift_time(
            floor_time(now, GENERATION_INTERVAL), -GENERATION_INTERVAL
        )
        expired_keys = recent_keys.where(is_expired).withColumn(
            "step", lit(step).cast("long")
        )
        run_concurrently(
            self.spark,
            lambda: self.older.append(expired_keys),
            lambda: self.recent.hand_on(recent_keys.where(~is_expired), step),
        )
