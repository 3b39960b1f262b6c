"""A table bucketed by key hash, supporting key lookups without a full scan."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from rampline.scratch import hadoop_path

BUCKETS = 32
MAX_LISTED_KEYS = 256
MAX_BROADCAST_KEYS = 2_000_000

_SPARE_FILES_PER_BUCKET = 16
_BYTES_PER_FILE = 16 * 2**20


class HashBucketedTable:
    """A table partitioned into ``bucket=...`` by the hash of ``keys``, with files sorted by hash."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self._columns = StructType.fromDDL(schema).names
        self._stored_schema = f"{schema}, key_hash bigint, bucket int"

    def is_new(self) -> bool:
        """Return True if no rows have been written yet."""
        fs, pattern = hadoop_path(self.spark, f"{self.path}/bucket=*")
        return not fs.globStatus(pattern)

    def read(self) -> DataFrame:
        """Read all rows."""
        return self._stored().select(*self._columns)

    def find(self, keys_df: DataFrame, max_listed: int = MAX_LISTED_KEYS) -> DataFrame:
        """Return the rows matching a key in ``keys_df``, which should be stored or materialized.

        Lookups of up to ``max_listed`` keys use partition pruning and row group skipping.
        Larger lookups scan the table, but shuffle it only above ``MAX_BROADCAST_KEYS`` keys.
        """
        stored_df = self._stored()
        hashes_df = keys_df.select(xxhash64(*self.keys).alias("key_hash"))
        n_keys = keys_df.count()
        if n_keys <= max_listed:
            key_hashes = {key_hash for (key_hash,) in hashes_df.collect()}
            bucket_filter = col("bucket").isin(
                {key_hash % BUCKETS for key_hash in key_hashes}
            )
            stored_df = stored_df.where(
                bucket_filter & col("key_hash").isin(key_hashes)
            )
        elif n_keys <= MAX_BROADCAST_KEYS:
            stored_df = stored_df.join(broadcast(hashes_df), "key_hash", "left_semi")
        return stored_df.join(keys_df, self.keys, "left_semi").select(*self._columns)

    def append(self, df: DataFrame) -> None:
        """Append ``df``, then compact the table if it has too many small files.

        The file count threshold grows with table size, keeping the amortized compaction cost low.
        """
        hashed_df = df.select(*self._columns, xxhash64(*self.keys).alias("key_hash"))
        self._save(
            hashed_df.withColumn("bucket", pmod("key_hash", lit(BUCKETS))), "append"
        )
        fs, table_path = hadoop_path(self.spark, self.path)
        summary = fs.getContentSummary(table_path)
        target_file_count = summary.getLength() // _BYTES_PER_FILE
        if (
            summary.getFileCount()
            > target_file_count + BUCKETS * _SPARE_FILES_PER_BUCKET
        ):
            self._save(self._stored(), "overwrite")

    def _stored(self) -> DataFrame:
        paths = [] if self.is_new() else [self.path]
        return self.spark.read.schema(self._stored_schema).parquet(*paths)

    def _save(self, df: DataFrame, mode: str) -> None:
        sorted_df = df.hint("rebalance", "bucket").sortWithinPartitions(
            "bucket", "key_hash"
        )
        writer = sorted_df.write.mode(mode).option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("bucket").parquet(self.path)
