"""DataFrame reshaping helpers, modeled on the transformations dashboards apply to query results."""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    from_json,
    inline,
    inline_outer,
    lit,
    map_from_arrays,
    struct,
)

_AGGREGATE_FUNCTIONS = {
    "min": F.min,
    "mean": avg,
    "max": F.max,
    "sum": F.sum,
    "count": count,
    "range": lambda column: F.max(column) - F.min(column),
}


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column with its keyword argument name."""
    return [column.alias(name) for name, column in columns.items()]


def literal_map(entries: Mapping[str, str]) -> Column:
    """Build a literal map column from ``entries``."""
    return map_from_arrays(lit(list(entries)), lit(list(entries.values())))


def literal_rows(records: Iterable[Mapping], schema: str) -> Column:
    """Build a generator column that emits literal rows without a Python worker or a join."""
    return inline(from_json(lit(json.dumps(list(records))), f"array<struct<{schema}>>"))


def lookup_literal(entries: Mapping[str, str], key_col: str) -> Column:
    """Look up the value of ``key_col`` in ``entries``, returning null if it is missing."""
    return literal_map(entries)[col(key_col)]


def with_columns_evaluated_once(df: DataFrame, **columns: Column | str) -> DataFrame:
    """Add expensive columns or SQL expressions so that they are not re-evaluated downstream.

    Catalyst inlines a projected expression into every filter that uses it, but does not inline
    generator output.
    """
    fields = {name: expr(c) if isinstance(c, str) else c for name, c in columns.items()}
    return df.select("*", inline_outer(array(struct(*alias_columns(**fields)))))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    if len(dfs) < 2:
        return dfs[0]
    # Spark analyses the whole plan at every union, so a balanced tree is much cheaper than a chain.
    left = union_by_name(*dfs[: len(dfs) // 2])
    right = union_by_name(*dfs[len(dfs) // 2 :])
    return left.unionByName(right, allowMissingColumns=True)


def full_outer_join_all(dfs: Sequence[DataFrame], on: Sequence[str]) -> DataFrame:
    """Full outer join DataFrames in a single shuffle. Each must have one row per ``on`` key."""
    unioned = union_by_name(*dfs)
    agg_exprs = [F.max(name).alias(name) for name in unioned.columns if name not in on]
    return unioned.groupBy(*on).agg(*agg_exprs)


def group_table(
    df: DataFrame, keys: Sequence[str], **aggregates: tuple[str, str]
) -> DataFrame:
    """Group by ``keys`` and apply ``aggregates``, e.g. ``spread=("range", "calls")``.

    Returns the distinct keys if no aggregates are given.
    """
    if not aggregates:
        return df.select(*keys).distinct()
    agg_exprs = {
        name: _AGGREGATE_FUNCTIONS[func](column)
        for name, (func, column) in aggregates.items()
    }
    return df.groupBy(*keys).agg(*alias_columns(**agg_exprs))


def organize_columns(
    df: DataFrame,
    exclude: Iterable[str] = (),
    rename: Mapping[str, str] | None = None,
    first: Sequence[str] = (),
) -> DataFrame:
    """Drop and rename columns, then move the columns in ``first`` to the front."""
    df = df.drop(*exclude).withColumnsRenamed(dict(rename or {}))
    return df.select(*first, *[name for name in df.columns if name not in first])
