"""Spark session configuration tuned for telemetry workloads."""

from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from rampline.scratch import hadoop_path, is_local

DEFAULT_SETTINGS = {
    # Telemetry compresses 50x or more, so even small files and shuffle blocks hold many rows.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "64k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
    # A single system or run can skew a join; splitting its partition is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Merge session windows before the shuffle so a very large trace is not merged in a single task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Unlike INT96, this type has row-group statistics, so time-range reads can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A table within its retention period has too few day partitions to justify a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
}

# Use RocksDB so that streaming state does not have to fit on the heap.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_INPUT_BYTES_PER_PARTITION = 32 * 2**20
_MAX_SHUFFLE_PARTITIONS = 100_000


def _set_missing_configs(spark: SparkSession, settings: dict[str, str]) -> None:
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def _get_size_bytes(spark: SparkSession, path: str) -> int:
    fs, fs_path = hadoop_path(spark, path)
    return fs.getContentSummary(fs_path).getLength()


def apply_defaults(spark: SparkSession) -> None:
    """Apply ``DEFAULT_SETTINGS`` without overriding values already set on the session."""
    _set_missing_configs(spark, DEFAULT_SETTINGS)


def tune_shuffle_partitions(spark: SparkSession, path: str) -> None:
    """Set the number of shuffle partitions from the input size, unless already configured.

    Overestimating is cheap because adaptive query execution coalesces small partitions.
    """
    min_partitions = spark.sparkContext.defaultParallelism if is_local(spark) else 200
    estimated_partitions = min(
        _get_size_bytes(spark, path) // _INPUT_BYTES_PER_PARTITION,
        _MAX_SHUFFLE_PARTITIONS,
    )
    _set_missing_configs(
        spark,
        {
            "spark.sql.shuffle.partitions": str(
                max(estimated_partitions, min_partitions)
            )
        },
    )


def create_stream_session(spark: SparkSession, path: str) -> SparkSession:
    """Clone the session for a stream over ``path``, isolating its settings from other jobs."""
    stream_session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if stream_session.conf.get(key, None) != value:
            # The builder may have added application-level configs, which a session cannot set.
            with suppress(AnalysisException):
                stream_session.conf.set(key, value)
    _set_missing_configs(stream_session, DEFAULT_SETTINGS | STREAM_SETTINGS)
    tune_shuffle_partitions(stream_session, path)
    return stream_session


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to spark-submit."""
    builder = (
        SparkSession.builder.appName("rampline")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_defaults(spark)
    return spark
