"""Telemetry store inventory: label values for dashboard variables, and cardinality estimates."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    map_from_arrays,
    map_keys,
    map_values,
    when,
    xxhash64,
)

from rampline.functions.labels import fill_null_keys, label_entries
from rampline.keys import SCOPE_KEYS, SERVICE_KEYS
from rampline.operators.frames import (
    with_columns_evaluated_once,
    alias_columns,
    union_by_name,
)
from rampline.operators.ordered import with_row_numbers

# Time-series store limits: series per metric name and values per label.
CARDINALITY_LIMITS = {"series": 1_000_000, "values": 100_000}

# 2^14 HyperLogLog registers give a standard error of 0.8% and near-exact small counts.
_SKETCH_BITS = 14


def _distinct_series(
    df: DataFrame, columns: Sequence[str], labels_col: str
) -> DataFrame:
    """Deduplicate on ``columns`` and ``labels_col``, so labels are exploded only once per series."""
    label_arrays = alias_columns(
        names=map_keys(labels_col), texts=map_values(labels_col)
    )
    series = df.select(*columns, *label_arrays).distinct()
    return series.select(
        *fill_null_keys(*columns), map_from_arrays("names", "texts").alias("labels")
    )


def extract_label_pairs(df: DataFrame, labels_col: str = "labels") -> DataFrame:
    """Explode labels into rows of scope keys, ``label_name`` and ``label_value``.

    The ``service`` column, if present, is treated as a label.
    """
    keys, entries = SCOPE_KEYS, "map_entries(labels)"
    if "service" in df.columns:
        keys = SERVICE_KEYS
        entries = f"array_append({entries}, struct('service' AS key, service AS value))"
    return (
        _distinct_series(df, keys, labels_col)
        .selectExpr(*SCOPE_KEYS, f"inline({entries}) AS (label_name, label_value)")
        .where("label_value != ''")
    )


def get_label_values(
    pairs_by_source: Mapping[str, DataFrame], descending: bool = False
) -> DataFrame:
    """Deduplicate each source's ``extract_label_pairs`` output and add each value's sort ``position``."""
    values = union_by_name(
        *[
            df.select(lit(source).alias("source"), "*")
            for source, df in pairs_by_source.items()
        ]
    ).distinct()
    order = desc("label_value") if descending else asc("label_value")
    return with_row_numbers(
        values, ["source", *SCOPE_KEYS, "label_name"], order, "position"
    )


def _hash_series_and_labels(
    source: str, df: DataFrame, name_col: str, keys: Sequence[str], labels_col: str
) -> DataFrame:
    """Return one hash for each series and one for each of its label values."""
    series = with_columns_evaluated_once(
        _distinct_series(df, [*keys, name_col], labels_col),
        entries=label_entries("labels"),
    )
    items = f"inline(array_append(entries, struct({name_col} AS key, string(NULL) AS value)))"
    return series.select(
        xxhash64(*keys, "entries").alias("series"), expr(items)
    ).selectExpr(
        f"'{source}' AS source",
        "if(value IS NULL, 'series', 'values') AS kind",
        "key AS name",
        "if(value IS NULL, series, xxhash64(value)) AS item",
    )


def estimate_series_cardinality(
    samples: DataFrame,
    points: DataFrame,
    limits: Mapping[str, int] = CARDINALITY_LIMITS,
) -> DataFrame:
    """Estimate series per metric or measurement, values per label, and their share of ``limits``."""
    hashes = union_by_name(
        _hash_series_and_labels("samples", samples, "metric", SERVICE_KEYS, "labels"),
        _hash_series_and_labels("points", points, "measurement", SCOPE_KEYS, "tags"),
    )
    limit = when(col("kind") == "series", limits["series"]).otherwise(limits["values"])
    return (
        hashes.groupBy("source", "kind", "name")
        .agg(
            hll_sketch_estimate(hll_sketch_agg("item", _SKETCH_BITS)).alias("estimate")
        )
        .withColumn("share_of_limit", col("estimate") / limit)
    )
