"""Helpers for Java regular expressions, including user-supplied patterns stored in columns."""

from pyspark.sql import Column
from pyspark.sql.functions import isnull, lit, regexp_like, try_reflect


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether ``pattern`` matches all of ``text``, including any trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def valid_pattern_or_null(pattern: Column) -> Column:
    """Return ``pattern`` if it compiles, else null, so an invalid regex cannot fail the job."""
    return try_reflect(lit("java.util.regex.Pattern"), lit("compile"), pattern)


def passes_filter(text: Column | str, pattern: Column | str) -> Column:
    """Return whether ``pattern`` matches anywhere in ``text``. A null pattern always matches."""
    return isnull(pattern) | regexp_like(text, pattern)
