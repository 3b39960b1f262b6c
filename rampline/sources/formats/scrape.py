"""Parser for scraped metric pages: ``metric{label="text",...} value [epoch_ms]``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    expr,
    lit,
    map_from_arrays,
    regexp_extract_all,
    replace,
    size,
    split,
    timestamp_millis,
    transform,
    when,
)

from rampline.functions.labels import (
    fill_null_keys,
    label,
    merge_labels,
    drop_empty_labels,
    drop_labels,
)
from rampline.functions.numbers import finite_or_null
from rampline.keys import SCOPE_KEYS
from rampline.operators.frames import with_columns_evaluated_once, alias_columns
from rampline.sources.formats.common import (
    NUMBER,
    split_body_lines,
    extract_line_groups,
)

_NAME = "[A-Za-z_][A-Za-z0-9_]*+"
_TEXT = r'(?:[^"\\]++|\\[\\"n])*+'
_LABELS = rf'(?:{_NAME}="{_TEXT}"(?:,|(?=\}})))*+'
_LINE = (
    rf"([A-Za-z_:][A-Za-z0-9_:]*+)(?:\{{({_LABELS})\}})?"
    rf" ({NUMBER}|NaN|[+-]Inf)(?: ([0-9]{{1,13}}))?"
)
_LABEL = f'({_NAME})="({_TEXT})"'


def _unescape(text: Column) -> Column:
    # Split on escaped backslashes first so they cannot start another escape sequence.
    segments = transform(
        split(text, r"\\\\"),
        lambda segment: replace(
            replace(segment, lit(r"\""), lit('"')), lit(r"\n"), lit("\n")
        ),
    )
    return when(text.contains("\\"), array_join(segments, "\\")).otherwise(text)


def parse(payloads: DataFrame) -> DataFrame:
    """Parse each line into a sample. The job and instance labels default to the scrape target's."""
    lines = extract_line_groups(
        split_body_lines(payloads, "#"), _LINE, "metric", "pairs", "number", "epoch_ms"
    )
    parsed = with_columns_evaluated_once(
        lines,
        names=regexp_extract_all("pairs", lit(_LABEL), 1),
        texts=transform(regexp_extract_all("pairs", lit(_LABEL), 2), _unescape),
    )
    has_unique_keys = size(array_distinct("names")) == size("names")
    parsed = with_columns_evaluated_once(
        parsed,
        scraped=when(
            has_unique_keys, drop_empty_labels(map_from_arrays("names", "texts"))
        ),
    )
    target_labels = drop_empty_labels(expr("map('job', job, 'instance', instance)"))
    sample_columns = alias_columns(
        service=label("service", "scraped"),
        metric=col("metric"),
        labels=drop_labels(merge_labels(target_labels, "scraped"), ["service"]),
        ts=coalesce(timestamp_millis(col("epoch_ms").try_cast("long")), "received_ts"),
        value=finite_or_null(col("number").try_cast("double")),
        reason=when(col("metric").isNull(), "malformed line").when(
            ~has_unique_keys, "repeated label"
        ),
    )
    return parsed.select(
        "payload_id",
        "line_no",
        *fill_null_keys(*SCOPE_KEYS),
        *sample_columns,
        "received_ts",
        "raw",
    )
