"""Agent metric points, each with a measurement name, a tag set and multiple field values."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lead,
    lit,
    map_filter,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from rampline.functions.labels import fill_null_keys, label, label_entries, merge_labels
from rampline.functions.numbers import finite_or_null
from rampline.functions.times import BUCKET, floor_time, to_micros
from rampline.keys import SCOPE_KEYS
from rampline.operators.frames import literal_map, lookup_literal, alias_columns


def tag(name: str) -> Column:
    """Return the value of a tag, or '' if it is missing."""
    return label(name, "tags")


def select_points(
    points: DataFrame,
    measurements: Iterable[str],
    tag_patterns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Filter points by measurement and tag regexes. Patterns are not implicitly anchored."""
    filtered = points.where(col("measurement").isin(*measurements))
    for name, pattern in (tag_patterns or {}).items():
        filtered = filtered.where(tag(name).rlike(pattern))
    return filtered


def transform_points(
    points: DataFrame,
    global_tags: Mapping[str, str] | None = None,
    drop_field_prefixes: Mapping[str, str] | None = None,
    drop_tagged: Mapping[str, tuple[str, Sequence[str]]] | None = None,
) -> DataFrame:
    """Add missing global tags and drop excluded fields and points.

    Both drop rules are keyed by measurement: ``drop_field_prefixes`` maps to a field name prefix,
    and ``drop_tagged`` maps to a tag name and its excluded values.
    """
    measurement = col("measurement")
    for name, (tag_name, values) in (drop_tagged or {}).items():
        points = points.where((measurement != name) | ~tag(tag_name).isin(*values))
    if drop_field_prefixes:
        prefix = lookup_literal(drop_field_prefixes, "measurement")
        filtered_fields = map_filter(
            "field_values", lambda field, _: prefix.isNull() | ~field.startswith(prefix)
        )
        points = points.withColumn("field_values", filtered_fields)
    if global_tags:
        points = points.withColumn(
            "tags", merge_labels(literal_map(global_tags), "tags")
        )
    return points


def pivot_readings(
    points: DataFrame, tags: Mapping[str, str], **fields: tuple[str, str]
) -> DataFrame:
    """Pivot fields to columns, taking the max finite value per measurement, tag set and ``ts``.

    ``fields`` maps output columns to (measurement, field) pairs, and ``tags`` maps output columns
    to tag names. Rows where every field is null are dropped.
    """
    field_cols = {
        name: when(
            col("measurement") == source, finite_or_null(col("field_values")[field])
        )
        for name, (source, field) in fields.items()
    }
    return (
        select_points(points, sorted({source for source, _ in fields.values()}))
        .select(
            *fill_null_keys(*SCOPE_KEYS),
            "measurement",
            *alias_columns(
                tag_set=label_entries("tags"),
                **{c: tag(name) for c, name in tags.items()},
            ),
            "ts",
            *alias_columns(**field_cols),
        )
        .dropna(how="all", subset=list(fields))
        .groupBy(*SCOPE_KEYS, "measurement", "tag_set", *tags, "ts")
        .agg(*[F.max(name).alias(name) for name in fields])
        .drop("measurement", "tag_set")
    )


def last_reading(column: str) -> Column:
    """Aggregate to the latest non-null value by ``ts``, breaking ties by the largest value."""
    return F.max(when(col(column).isNotNull(), struct("ts", column)))[column]


def aggregate_by_bucket(
    df: DataFrame, keys: Sequence[str], every: timedelta = BUCKET, **aggregates: Column
) -> DataFrame:
    """Aggregate by ``keys`` and epoch-aligned time bucket; ``bucket_ts`` is the bucket start."""
    return df.groupBy(*keys, floor_time("ts", every).alias("bucket_ts")).agg(
        *alias_columns(**aggregates)
    )


def fill_empty_buckets(
    buckets: DataFrame, keys: Sequence[str], every: timedelta = BUCKET
) -> DataFrame:
    """Fill gaps between each group's first and last bucket with null-valued rows.

    Each group has one row per bucket, so window partition size depends on the time range rather
    than the data volume.
    """
    bucket_us = unix_micros("bucket_ts")
    interval_us = to_micros(every)
    next_bucket_us = lead(bucket_us).over(
        Window.partitionBy(*keys).orderBy("bucket_ts")
    )
    value_cols = [name for name in buckets.columns if name not in (*keys, "bucket_ts")]
    return (
        buckets.withColumn("_until", coalesce(next_bucket_us - interval_us, bucket_us))
        .withColumn("_at", explode(sequence(bucket_us, "_until", lit(interval_us))))
        .select(
            *keys,
            timestamp_micros("_at").alias("bucket_ts"),
            *[
                when(col("_at") == bucket_us, col(name)).alias(name)
                for name in value_cols
            ],
        )
    )
