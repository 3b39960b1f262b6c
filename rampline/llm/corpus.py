"""Corpus table reader and shared conventions for document operators.

A document table has the columns ``doc_id`` and ``text``. Operators select only the columns they
need, so extra columns never cause name collisions. A document is keyed by its id and a hash of its
text. Rows with a null or reused id therefore each get their own result, and duplicate rows get
identical results.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from rampline.scratch import hadoop_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SMALL_TABLE_BYTES_PER_CORE = 16 * 2**20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, repartitioning a few small files across all cores."""
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    fs, fs_path = hadoop_path(spark, path)
    summary = fs.getContentSummary(fs_path)
    n_cores = spark.sparkContext.defaultParallelism
    if (
        summary.getFileCount() < n_cores
        and summary.getLength() < n_cores * _SMALL_TABLE_BYTES_PER_CORE
    ):
        return df.repartition(n_cores)
    return df


def sanitize_text(text_col: str = "text") -> Column:
    """Return a text column with nulls replaced by '' and invalid UTF-8 bytes by U+FFFD."""
    return coalesce(make_valid_utf8(col(text_col).cast("string")), lit(""))


def doc_key() -> Column:
    """Build the non-null document key column ``doc`` from the id and text hash."""
    # Match the persisted type so that joins need no cast and preserve partitioning.
    stored_type = "struct<doc_id: bigint, text_hash: bigint>"
    return struct("doc_id", xxhash64("text")).cast(stored_type).alias("doc")


def join_findings(docs: DataFrame, findings: DataFrame, how: str) -> DataFrame:
    """Join documents to ``findings`` on ``doc``, nesting the document columns in struct ``row``."""
    return docs.select(doc_key(), struct("*").alias("row")).join(findings, "doc", how)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even when used inside a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if ``denominator`` is 0."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))
