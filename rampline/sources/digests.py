"""Detect changes to a table's day partitions without comparing or sorting rows."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, map_entries, sort_array, to_json, xxhash64
from pyspark.sql.types import ArrayType, MapType, StructField, StructType

from rampline.functions.times import to_utc_date


def _to_hashable_columns(field: StructField) -> list[Column]:
    """Return a null flag and a hashable value for ``field``.

    Spark's hash functions reject maps and skip nulls, so a value could otherwise swap places with
    a null without changing the hash.
    """
    value = col(field.name)
    if isinstance(field.dataType, MapType):
        value = sort_array(map_entries(value))
    if isinstance(field.dataType, (MapType, ArrayType, StructType)):
        value = to_json(
            value, {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "timeZone": "Z"}
        )
    return [value.isNull(), value]


def compute_daily_digests(df: DataFrame, time_col: str) -> dict[date, str]:
    """Return a digest per UTC day of ``time_col``: the row count and the sum of 64-bit row hashes.

    The digest is independent of row, column and map entry order. Duplicate rows are all counted.
    """
    fields = sorted(df.schema, key=lambda field: field.name)
    row_hash = xxhash64(
        *[column for field in fields for column in _to_hashable_columns(field)]
    )
    daily_totals = df.groupBy(to_utc_date(time_col)).agg(
        count("*"), F.sum(row_hash.cast("decimal(38)"))
    )
    return {
        day: f"{n_rows}-{int(hash_sum) % 2**64:016x}"
        for day, n_rows, hash_sum in daily_totals.collect()
    }
