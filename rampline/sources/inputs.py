"""Read input tables from ``<data_dir>/<name>.parquet``, either a single file or a directory.

A table may be partitioned by any columns. A ``day`` partition column must hold the UTC date of the
row's timestamp, because reads filtered by period use it for partition pruning.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, sequence, xxhash64
from pyspark.sql.types import StructType

from rampline.scratch import hadoop_path
from rampline.session import apply_defaults, create_stream_session
from rampline.sources.schemas import BY_TABLE, RAW_PAYLOADS, RULE_DOCUMENTS
from rampline.sources.slices import Slice
from rampline.sources.storage import day_of

# Half-open interval [start, end); None leaves that side unbounded.
Period = tuple[datetime | None, datetime | None]

LINE_FORMATS = ("request_log", "scrape", "agent_line", "graphite")


def _select_declared_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Drop any undeclared columns added by Spark's partition discovery."""
    undeclared = set(df.columns) - set(StructType.fromDDL(BY_TABLE[table_name]).names)
    return df.drop(*undeclared) if undeclared else df


def _filter_by_periods(
    df: DataFrame, time_col: str, periods: Sequence[Period]
) -> DataFrame:
    def in_range(column: str, lower: object, upper: object) -> Column:
        lower_filter = lit(True) if lower is None else col(column) >= lower
        return lower_filter if upper is None else lower_filter & (col(column) <= upper)

    def in_any_range(column: str, ranges: Sequence[tuple]) -> Column:
        return reduce(
            or_, [in_range(column, lower, upper) for lower, upper in ranges], lit(False)
        )

    closed_ranges = [
        (start, end and end - timedelta(microseconds=1)) for start, end in periods
    ]
    if "day" in df.columns:
        df = df.where(
            in_any_range(
                "day",
                [[ts and day_of(ts) for ts in bounds] for bounds in closed_ranges],
            )
        )
    return df.where(in_any_range(time_col, closed_ranges))


def read_table(
    spark: SparkSession,
    data_dir: str | Slice,
    name: str,
    periods: Sequence[Period] | None = None,
) -> DataFrame:
    """Read an input table, or a slice of it, with its declared schema.

    ``periods`` overrides the slice's time range. Run and rule tables are never filtered by time.
    """
    apply_defaults(spark)
    data_slice = Slice.of(data_dir)
    df = spark.read.schema(BY_TABLE[name]).parquet(
        f"{data_slice.data_dir}/{name}.parquet"
    )
    if periods is None and (data_slice.since or data_slice.until):
        periods = [(data_slice.since, data_slice.until)]
    time_col = "start_ts" if name == "trace_spans" else "ts"
    if periods is not None and time_col in df.columns:
        df = _filter_by_periods(df, time_col, periods)
    return _select_declared_columns(df, name).where(data_slice.admits_row_of(name))


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream, oldest file first, in a dedicated session."""
    apply_defaults(spark)
    path = f"{data_dir}/{name}.parquet"
    reader = create_stream_session(spark, path).readStream.schema(BY_TABLE[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    fs, location = hadoop_path(spark, path)
    if fs.isFile(location):
        # The streaming file source accepts a single file only if its path is a glob.
        path = f"{data_dir}/{{{name}.parquet}}"
    return _select_declared_columns(reader.parquet(path), name)


def read_payload_files(
    spark: SparkSession, path: str, wire_format: str, **sender_metadata: str
) -> DataFrame:
    """Read text files as raw payloads: one per line for ``LINE_FORMATS``, otherwise one per file.

    Splitting by line lets large load generator logs be parsed in parallel. ``sender_metadata``
    populates system_under_test, test_environment, job and instance. Payload IDs are derived from
    the file path and text, so re-ingesting a directory adds only new files and lines.
    """
    text_df = spark.read.text(path, wholetext=wire_format not in LINE_FORMATS).select(
        "_metadata.file_path", "_metadata.file_modification_time", "value"
    )
    counts_df = text_df.groupBy(*text_df.columns).count()
    payloads = counts_df.withColumn("copy", explode(sequence(lit(1), "count"))).select(
        xxhash64("file_path", "value", "copy").alias("payload_id"),
        col("file_modification_time").alias("received_ts"),
        lit(wire_format).alias("wire_format"),
        col("value").alias("body"),
        *[lit(value).alias(name) for name, value in sender_metadata.items()],
    )
    return payloads.to(StructType.fromDDL(RAW_PAYLOADS))


def read_rule_files(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON files that each contain an array of rule documents, failing on malformed files."""
    return spark.read.json(path, schema=RULE_DOCUMENTS, multiLine=True, mode="FAILFAST")
