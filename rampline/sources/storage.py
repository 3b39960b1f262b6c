"""Parquet tables partitioned by UTC day, with idempotent writes.

Every write is an append or a dynamic partition overwrite, so only affected partitions change, and
Spark commits new files only after all tasks succeed. Concurrent writes to a table are unsupported.
"""

from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode, lit, xxhash64
from pyspark.sql.types import AtomicType, DateType, StructField, StructType

from rampline.functions.times import to_utc_date
from rampline.operators.packing import (
    count_packed_rows,
    pack_by_interval,
    estimate_num_partitions,
    unpack,
)
from rampline.scratch import hadoop_path, materialize, materialize_to_table

# Use more shuffle partitions than a table has days, so Spark can coalesce and split them evenly.
_DAY_SLOTS = 256


def day_of(timestamp: datetime) -> date:
    """Return the UTC date of ``timestamp``, which is its partition value."""
    return timestamp.astimezone(timezone.utc).date()


def _collect_distinct_days(df: DataFrame) -> list[date]:
    return [row.day for row in df.select("day").distinct().collect()]


class _PartitionedTable:
    """A table with one ``day=...`` partition per day, whose files are sorted by ``order``.

    Spark overwrites only partitions that receive rows, so a partition is cleared by writing an
    all-null placeholder row. Reads filter these out on ``required``, which real rows always set.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        required: str,
        order: Sequence[str],
        schema: str | None,
    ):
        self.spark = spark
        self.path = path
        self._required = required
        self._order = list(order)
        self._schema = StructType.fromDDL(schema) if schema else None

    def days(self) -> list[date]:
        """List the partition dates without reading any data."""
        fs, pattern = hadoop_path(self.spark, f"{self.path}/day=*")
        names = [status.getPath().getName() for status in fs.globStatus(pattern) or []]
        return sorted(date.fromisoformat(name.removeprefix("day=")) for name in names)

    def is_new(self) -> bool:
        """Return True if no rows have been written yet."""
        fs, pattern = hadoop_path(self.spark, f"{self.path}/day=*")
        return not fs.globStatus(pattern)

    def read_with_day(self) -> DataFrame:
        """Read all rows, including the ``day`` partition column."""
        reader = self.spark.read
        if self._schema is not None:
            if self.is_new():
                return self._blanks([]).limit(0)
            reader = reader.schema(self._schema_with_day())
        return reader.parquet(self.path).where(col(self._required).isNotNull())

    def read(self) -> DataFrame:
        """Read all rows, without the partition column."""
        return self.read_with_day().drop("day")

    def keep_only(self, condition: Column, days: Sequence[date]) -> None:
        """Rewrite ``days`` with only the rows matching ``condition``; each must have a match."""
        self._write(self._read_days(days).where(condition), "overwrite")

    def _read_days(self, days: Sequence[date]) -> DataFrame:
        return self.read_with_day().where(col("day").isin(list(days)))

    def conform(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the table schema plus ``day``, or adopt its schema if none is set."""
        if self._schema is None:
            self._schema = df.drop("day").schema.toNullable()
            return df
        return df.select(*self._schema.names, "day").to(self._schema_with_day())

    def _schema_with_day(self) -> StructType:
        return StructType([*self._schema, StructField("day", DateType())])

    def _arranged(
        self, df: DataFrame, n_rows: int = 0, packed: Sequence[str] = ()
    ) -> DataFrame:
        if packed:
            packed_df = materialize_to_table(pack_by_interval(df, *packed))
            sorted_df = self._arranged(packed_df, count_packed_rows(packed_df))
            return unpack(sorted_df, "ts", *packed).select(df.columns)
        if n_partitions := estimate_num_partitions(df, n_rows):
            # Salt with a hash to split rows that share a sort key, such as those of a large run.
            atomic_columns = [
                field.name
                for field in df.schema
                if isinstance(field.dataType, AtomicType)
            ]
            repartitioned_df = df.repartitionByRange(
                n_partitions, "day", *self._order, xxhash64(*atomic_columns)
            )
        else:
            # Rebalancing writes a low-volume day to one file and splits a large one across tasks.
            repartitioned_df = df.hint("rebalance", _DAY_SLOTS, "day")
        return repartitioned_df.sortWithinPartitions("day", *self._order)

    def _save(self, df: DataFrame, mode: str) -> None:
        writer = df.write.mode(mode).option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("day").parquet(self.path)

    def _write(self, df: DataFrame, mode: str) -> None:
        self._save(self._arranged(df), mode)

    def _rewrite(self, df: DataFrame, days: Iterable[date]) -> None:
        """Overwrite the partitions present in ``df`` and clear the remaining ones in ``days``."""
        self._replace(self._arranged(df), days)

    def _replace(self, sorted_df: DataFrame, days: Iterable[date]) -> None:
        # Overwritten partitions get new files, so comparing file names avoids a second data scan.
        files_before = {
            day: self._file_names(day) for day in set(days).intersection(self.days())
        }
        self._save(sorted_df, "overwrite")
        days_to_clear = [
            day for day, names in files_before.items() if names == self._file_names(day)
        ]
        if days_to_clear:
            self._write(self._blanks(days_to_clear), "overwrite")

    def _file_names(self, day: date) -> set[str]:
        fs, partition_path = hadoop_path(self.spark, f"{self.path}/day={day}")
        return {status.getPath().getName() for status in fs.listStatus(partition_path)}

    def _blanks(self, days: Sequence[date]) -> DataFrame:
        null_columns = [
            lit(None).cast(field.dataType).alias(field.name) for field in self._schema
        ]
        day = explode(lit(list(days)).cast("array<date>")).alias("day")
        return self.spark.range(1, numPartitions=1).select(*null_columns, day)


class DayTable(_PartitionedTable):
    """A table partitioned by the date of ``time``. Rows with equal keys must share that time."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        time: str = "ts",
        order: Sequence[str] = (),
        schema: str | None = None,
    ):
        super().__init__(spark, path, time, [*order, time], schema)
        self.time = time

    def read_period(self, start: datetime, end: datetime) -> DataFrame:
        """Read rows with start <= time < end, pruning partitions outside that range."""
        inclusive_end = end - timedelta(microseconds=1)
        df = self.read_with_day().where(
            col("day").between(day_of(start), day_of(inclusive_end))
        )
        return df.where(col(self.time).between(start, inclusive_end)).drop("day")

    def replace_days(
        self,
        df: DataFrame,
        expand: Callable[[DataFrame], DataFrame] | None = None,
        covering: DataFrame | None = None,
        n_rows: int = 0,
        packed: Sequence[str] = (),
    ) -> "DayTable":
        """Overwrite only the partitions for the days present in ``df`` or ``covering``.

        ``covering`` has a single column with the timestamps of the input ``df`` was computed from.
        If given, a partition whose input no longer produces any rows is cleared.

        ``expand`` converts compact rows to table rows after the shuffle and sort. It must preserve
        the ``day`` column and keep each row within its day.

        Each task sorts all the rows it writes. Pass ``n_rows``, the approximate output row count,
        to size tasks for an in-memory sort, at the cost of an extra scan of ``df``. Rows that often
        differ only in ``ts`` and the ``packed`` columns are sized and shuffled in packed form.
        """
        covered_days = []
        if covering is not None and not self.is_new():
            covered_days = _collect_distinct_days(
                covering.select(to_utc_date(covering.columns[0]).alias("day"))
            )
        if expand is None:
            self._replace(self._arranged(self._dated(df), n_rows, packed), covered_days)
        else:
            expanded_df = expand(
                self._arranged(df.withColumn("day", to_utc_date(self.time)), n_rows)
            )
            self._replace(self.conform(expanded_df), covered_days)
        return self

    def replace_period(
        self, df: DataFrame, start: datetime, end: datetime, **owner: str
    ) -> "DayTable":
        """Replace the stored rows with start <= time < end with the rows of ``df`` in that range.

        ``owner`` holds column=value filters that apply to both the stored and the incoming rows.
        """
        inclusive_end = end - timedelta(microseconds=1)
        in_scope = col(self.time).between(start, inclusive_end)
        for name, value in owner.items():
            in_scope &= col(name).eqNullSafe(value)
        days = [
            day for day in self.days() if day_of(start) <= day <= day_of(inclusive_end)
        ]
        incoming_df = self._dated(df).where(in_scope)
        self._rewrite(
            incoming_df.unionByName(self._read_days(days).where(~in_scope)), days
        )
        return self

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> "DayTable":
        """Append rows whose ``keys`` are not yet stored. Rerunning completes an interrupted load.

        ``df`` is evaluated twice, so materialize it first if it is expensive to compute.
        """
        incoming_df = self._dated(df)
        if not self.is_new():
            incoming_df = incoming_df.join(
                self._read_days(_collect_distinct_days(incoming_df)),
                list(keys),
                "left_anti",
            )
        self._write(incoming_df, "append")
        return self

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> "DayTable":
        """Upsert ``df`` on ``keys``, replacing matching rows and inserting the rest."""
        if self.is_new():
            return self.replace_days(df)
        incoming_df = materialize(self._dated(df))
        unchanged_df = self._read_days(_collect_distinct_days(incoming_df)).join(
            incoming_df, list(keys), "left_anti"
        )
        self._write(incoming_df.unionByName(unchanged_df), "overwrite")
        return self

    def merge_fields(self, df: DataFrame, keys: Sequence[str]) -> "DayTable":
        """Upsert ``df``, keeping the stored value wherever a column is missing or null."""
        if self._schema is None and not self.is_new():
            self._schema = self.read().schema
        df = df.to(self._schema) if self._schema else df
        if self.is_new():
            return self.replace_days(df)
        incoming_df = materialize(self._dated(df))
        stored_df = self._read_days(_collect_distinct_days(incoming_df))
        joined_df = stored_df.alias("stored").join(
            incoming_df.alias("fresh"), list(keys), "full"
        )
        columns = [
            (
                name
                if name in keys
                else coalesce(f"fresh.{name}", f"stored.{name}").alias(name)
            )
            for name in incoming_df.columns
        ]
        self._write(joined_df.select(*columns), "overwrite")
        return self

    def _dated(self, df: DataFrame) -> DataFrame:
        return self.conform(df.withColumn("day", to_utc_date(self.time)))


class RunTable(_PartitionedTable):
    """A table of per-run rows, partitioned by run start date and sorted by run ID.

    If many rows differ only in ``ts`` and the ``packed`` columns, the initial load shuffles them
    in packed form.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        packed: Sequence[str] = (),
    ):
        super().__init__(spark, path, "run_id", ["run_id"], schema)
        self._packed = list(packed)

    @staticmethod
    def run_day() -> Column:
        """Return the ``day`` partition column, derived from the run's start time."""
        return to_utc_date("start_ts").alias("day")

    def read_run(self, run_id: str, start_ts: datetime) -> DataFrame:
        """Read one run's rows, scanning a single partition and skipping row groups by run ID."""
        return (
            self._read_days([day_of(start_ts)])
            .where(col("run_id") == run_id)
            .drop("day")
        )

    def read_runs(self, runs: DataFrame) -> DataFrame:
        """Read the rows of ``runs``, scanning only the partitions for their start dates."""
        run_days = runs.select("run_id", self.run_day())
        stored_df = self._read_days(_collect_distinct_days(run_days))
        return stored_df.join(run_days, "run_id", "left_semi").drop("day")

    def find_runs(self, runs: DataFrame) -> DataFrame:
        """Read the rows of ``runs``, even if their start dates changed after they were written."""
        stored_df = self._read_days(self.days_holding(runs))
        return stored_df.join(runs, "run_id", "left_semi").drop("day")

    def days_holding(self, runs: DataFrame) -> list[date]:
        """List the partitions containing rows of ``runs``, regardless of current start dates."""
        if self.is_new():
            return []
        return _collect_distinct_days(
            self.read_with_day().join(runs, "run_id", "left_semi")
        )

    def replace_runs(
        self,
        df: DataFrame,
        runs: DataFrame,
        previous_days: Sequence[date] | None = None,
    ) -> "RunTable":
        """Replace all stored rows of ``runs`` with ``df``, leaving other runs unchanged.

        A run with no rows in ``df`` has its old rows deleted, even if its start date has changed.
        Finding those rows takes a full table scan unless the caller passes ``previous_days``.
        Rows already assigned to ``runs`` can include the ``run_day`` column to avoid a join.
        """
        run_days = runs.select("run_id", self.run_day())
        incoming_df = self.conform(
            df if "day" in df.columns else df.join(run_days, "run_id")
        )
        if self.is_new():
            self._save(self._arranged(incoming_df, packed=self._packed), "overwrite")
            return self
        previous_days = (
            self.days_holding(runs) if previous_days is None else previous_days
        )
        days = [*previous_days, *_collect_distinct_days(run_days)]
        unchanged_df = self._read_days(days).join(run_days, "run_id", "left_anti")
        self._rewrite(incoming_df.unionByName(unchanged_df), days)
        return self

    def upsert(self, df: DataFrame, runs: DataFrame, keys: Sequence[str]) -> "RunTable":
        """Upsert ``df`` on ``keys``, replacing matching rows and inserting the rest."""
        if not self.is_new():
            df = materialize(df)
            df = df.unionByName(self.read().join(df, list(keys), "left_anti"))
        return self.replace_runs(df, runs)


class ConfigTable:
    """A configuration table, partitioned by one of its columns and rewritten on every change."""

    def __init__(self, spark: SparkSession, path: str, partition_col: str):
        self.spark = spark
        self.path = path
        self.partition = partition_col

    def is_new(self) -> bool:
        """Return True if no rows have been written yet."""
        fs, pattern = hadoop_path(self.spark, f"{self.path}/{self.partition}=*")
        return not fs.globStatus(pattern)

    def read(self) -> DataFrame:
        """Read all rows."""
        return self.spark.read.parquet(self.path)

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> "ConfigTable":
        """Upsert ``df`` on ``keys``, replacing matching rows and inserting the rest."""
        if not self.is_new():
            df = df.unionByName(self.read().join(df, list(keys), "left_anti"))
        writer = (
            df.hint("rebalance").write.mode("overwrite").partitionBy(self.partition)
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(self.path)
        return self
