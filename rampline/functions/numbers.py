"""Numeric expressions that return null when undefined, so they never pass or fail a threshold."""

import operator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    floor,
    format_string,
    greatest,
    isnan,
    least,
    lit,
    sort_array,
    try_divide,
    when,
)

ARITHMETIC_OPERATORS = {
    "+": operator.add,
    "-": operator.sub,
    "*": operator.mul,
    "/": try_divide,
}
COMPARISON_OPERATORS = {
    "<": operator.lt,
    "<=": operator.le,
    "==": operator.eq,
    "!=": operator.ne,
    ">=": operator.ge,
    ">": operator.gt,
}


def is_finite(value: Column | str) -> Column:
    """Return whether ``value`` is finite; null if null. NaN is false: Spark sorts it above +inf."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def compare(value: Column, op: str, threshold: float) -> Column:
    """Evaluate ``value op threshold``. NaN always gives false, although Spark sorts it highest."""
    return COMPARISON_OPERATORS[op](value, threshold) & ~isnan(value)


def apply_arithmetic(left: Column | float, op: str, right: Column | float) -> Column:
    """Evaluate ``left op right`` on columns or numbers; division by zero returns null."""
    return ARITHMETIC_OPERATORS[op](lit(left), lit(right))


def round_half_up(value: Column) -> Column:
    """Round to the nearest integer as a double, with ties towards +infinity: -2.5 becomes -2."""
    return when(F.abs(value) < 2.0**52, floor(value + 0.5).cast("double")).otherwise(
        value
    )


def rounded_percent(value: Column, total: Column) -> Column:
    """Return ``value`` as a rounded percentage of ``total``, or null if ``total`` is 0."""
    return round_half_up(apply_arithmetic(100 * value, "/", total))


def clamp_min(value: Column, lower_bound: float) -> Column:
    """Clamp ``value`` to at least ``lower_bound``. Unlike ``greatest``, this preserves nulls."""
    return when(value < lower_bound, lit(lower_bound)).otherwise(value)


def bounded_mean(value: Column | str) -> Column:
    """Compute a group's mean, clamped between its minimum and maximum.

    Floating-point error can put the mean of a constant series slightly above or below the
    constant, which could flip a check whose threshold is that same constant.
    """
    return least(greatest(avg(value), F.min(value)), F.max(value))


def deterministic_mean(value_col: str, frequency_col: str) -> Column:
    """Compute a reproducible frequency-weighted mean for groups with few distinct values.

    Terms are summed in sorted order, so the result is independent of row order. Rounding to 13
    significant digits then makes equal means of different inputs bit-identical at any magnitude.
    """
    terms = sort_array(collect_list(col(value_col) * col(frequency_col)))
    mean = aggregate(terms, lit(0.0), lambda acc, term: acc + term) / F.sum(
        frequency_col
    )
    rounded = format_string("%.12e", mean).cast("double")
    return least(greatest(rounded, F.min(value_col)), F.max(value_col))
