"""Parquet tables with idempotent writes, so retrying a micro-batch creates no duplicates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from rampline.functions.times import to_utc_date
from rampline.scratch import hadoop_path, materialize

BATCHES_PER_FOLDER = 64


class _BatchTable:
    """A table partitioned by ``part``, with each row tagged by the ``batch_id`` that wrote it."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self._stamped_schema = f"{schema}, batch_id bigint, part int"
        fs, folder = hadoop_path(spark, path)
        fs.mkdirs(folder)

    def read(self) -> DataFrame:
        """Read all rows."""
        return self._stored().select(*self.schema.names)

    def conform(self, df: DataFrame) -> DataFrame:
        """Project and cast ``df`` to the table schema, filling missing columns with null."""
        missing_cols = {
            name: lit(None) for name in set(self.schema.names) - set(df.columns)
        }
        typed_cols = [col(field.name).cast(field.dataType) for field in self.schema]
        return df.withColumns(missing_cols).select(*typed_cols)

    def _stored(self) -> DataFrame:
        stored_df = self.spark.read.schema(self._stamped_schema).parquet(self.path)
        return stored_df.where("batch_id IS NOT NULL")

    def _file_names(self, part: int | str) -> set[str]:
        fs, pattern = hadoop_path(self.spark, f"{self.path}/part={part}/*.parquet")
        return {status.getPath().getName() for status in fs.globStatus(pattern) or []}

    def _save(self, df: DataFrame, mode: str, *partition_cols: str) -> None:
        writer = df.write.mode(mode).option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*partition_cols, "part").parquet(self.path)

    def _replace(self, df: DataFrame, part: int, *partition_cols: str) -> None:
        """Overwrite partition ``part`` with ``df``.

        Dynamic overwrite skips partitions that receive no rows, so a placeholder row is written
        to clear a partition that has become empty.
        """
        existing_files = self._file_names(part)
        self._save(df, "overwrite", *partition_cols)
        if existing_files and existing_files == self._file_names(part):
            self._save(
                self._stamped(self.spark.range(1, numPartitions=1), None, part),
                "overwrite",
            )

    def _stamped(self, df: DataFrame, batch_id: int | None, part: int) -> DataFrame:
        metadata_cols = {"batch_id": lit(batch_id).cast("long"), "part": lit(part)}
        return self.conform(df).withColumns(metadata_cols)


class BatchLog(_BatchTable):
    """An append-only table. Consecutive batches share a partition, and the last one compacts it.

    If ``by_day_of`` is set, the table is first partitioned by the UTC date of that column.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, by_day_of: str | None = None
    ):
        super().__init__(spark, path, schema)
        self._day = {"day": to_utc_date(by_day_of)} if by_day_of else {}
        self._last_tried: int | None = None

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch's rows, replacing any written by an earlier attempt of the same batch."""
        part, batch_offset = divmod(batch_id, BATCHES_PER_FOLDER)
        df = self._stamped(df, batch_id, part)
        may_be_retry = self._last_tried is None or self._last_tried >= batch_id
        self._last_tried = batch_id
        if not may_be_retry and batch_offset < BATCHES_PER_FOLDER - 1:
            self._save(df.withColumns(self._day), "append", *self._day)
        elif batch_offset == 0:
            self._replace(df.withColumns(self._day), part, *self._day)
        else:
            previous_df = self._stored().where(
                f"part = {part} AND batch_id < {batch_id}"
            )
            combined_df = (
                previous_df.select(df.columns).union(df).withColumns(self._day)
            )
            self._replace(combined_df.hint("rebalance", *self._day), part, *self._day)

    def read(self, through: int | None = None) -> DataFrame:
        """Read all batches, or only those up to and including batch ``through``."""
        stored_df = self._stored()
        df = (
            stored_df
            if through is None
            else stored_df.where(col("batch_id") <= through)
        )
        return df.select(*self.schema.names)


class BatchStateTable(_BatchTable):
    """State passed between micro-batches, for processing that needs joins or windows.

    Batches alternate between two partitions, so the table stays bounded and a retried batch can
    still read the previous batch's state.
    """

    def is_new(self) -> bool:
        """Return True if no rows have been written yet."""
        return not self._file_names("*")

    def hand_on(self, df: DataFrame, batch_id: int) -> None:
        """Save ``df`` as the state for the batch after ``batch_id``."""
        self._replace(self._stamped(df, batch_id, batch_id % 2), batch_id % 2)

    def take_over(self, batch_id: int) -> DataFrame:
        """Load the state saved by the batch before ``batch_id``; empty for the first batch."""
        prev_batch_filter = f"part = {(batch_id - 1) % 2} AND batch_id = {batch_id - 1}"
        return (
            self._stored()
            .where(prev_batch_filter if batch_id else "false")
            .select(*self.schema.names)
        )


class CounterTable(_BatchTable):
    """Integer counters with one row per key. Only partitions with updated keys are rewritten.

    ``part`` is an integer partition expression derived from the key. Keys that are updated
    together should share a partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key_schema: str,
        counters: Sequence[str],
        part: Column,
    ):
        super().__init__(
            spark, path, key_schema + "".join(f", {name} bigint" for name in counters)
        )
        self.keys = [name for name in self.schema.names if name not in counters]
        self.counters = counters
        self._part = part.cast("int")

    def append(self, increments: DataFrame, batch_id: int) -> None:
        """Apply a batch's increments. Each key tracks its last batch to avoid double counting."""
        updates_df = materialize(
            self.conform(increments).withColumn("part", self._part)
        )
        affected_partitions = [
            row.part for row in updates_df.select("part").distinct().collect()
        ]
        df = self._stored().where(col("part").isin(affected_partitions))
        df = df.unionByName(updates_df, allowMissingColumns=True)
        is_already_applied = f"max(batch_id) >= {batch_id}"
        sum_exprs = [
            expr(
                f"if({is_already_applied}, max_by({name}, batch_id), sum({name})) AS {name}"
            )
            for name in self.counters
        ]
        last_batch_id = expr(f"max(coalesce(batch_id, {batch_id})) AS batch_id")
        merged_df = df.groupBy(*self.keys, "part").agg(*sum_exprs, last_batch_id)
        self._save(merged_df.hint("rebalance", "part"), "overwrite")
