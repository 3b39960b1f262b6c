"""Helpers shared by the wire format parsers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    posexplode_outer,
    regexp_replace,
    split,
    when,
)

from rampline.functions.json_text import parse_json
from rampline.functions.patterns import is_full_match
from rampline.operators.frames import with_columns_evaluated_once

NUMBER = r"-?[0-9]++(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
BAD_BODY_REASON = "body is not complete JSON of the expected shape"


def explode_with_position(
    df: DataFrame, items: Column, position_col: str, item_col: str
) -> DataFrame:
    """Explode ``items`` with 1-based positions. Both columns are null for a null or empty array."""
    exploded = df.select("*", posexplode_outer(items).alias(position_col, item_col))
    return exploded.withColumn(position_col, col(position_col) + 1)


def split_body_lines(
    payloads: DataFrame, comment_prefix: str | None = None
) -> DataFrame:
    """Split each body into non-empty ``raw`` lines. ``line_no`` also counts skipped lines."""
    lines = explode_with_position(
        payloads, split("body", r"\r?\n|\r\z"), "line_no", "raw"
    ).drop("body")
    lines = lines.where("raw != ''")
    return (
        lines.where(~col("raw").startswith(comment_prefix)) if comment_prefix else lines
    )


def extract_line_groups(lines: DataFrame, pattern: str, *names: str) -> DataFrame:
    """Add the capture groups of ``pattern`` as ``names``, null unless the whole line matches."""
    # Lines contain no line feeds, so using one as a delimiter extracts all groups in one match.
    replacement = "".join(f"\n${index}" for index in range(1, len(names) + 1))
    parts = split(regexp_replace("raw", rf"(?s)\A{pattern}\z", replacement), "\n")
    columns = [
        f"get(_parts, {index}) AS {name}" for index, name in enumerate(names, start=1)
    ]
    return with_columns_evaluated_once(lines, _parts=parts).selectExpr(
        *lines.columns, *columns
    )


def parse_json_bodies(
    payloads: DataFrame, schema: str, field: str | None = None
) -> DataFrame:
    """Parse each body, or its ``field``, into ``document``. Invalid bodies go to ``bad_body``.

    The ``body`` column is dropped so that valid bodies are not copied into every exploded row.
    """
    document = parse_json("body", schema)
    parsed = with_columns_evaluated_once(
        payloads, document=document[field] if field else document
    )
    bad_body = expr("if(document IS NULL, coalesce(body, ''), NULL)")
    return parsed.withColumn("bad_body", bad_body).drop("body")


def if_matches(text: Column, pattern: str) -> Column:
    """Return ``text`` if it fully matches ``pattern``, otherwise null."""
    return when(is_full_match(text, pattern), text)
