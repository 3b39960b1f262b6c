"""Parser for agent lines: ``measurement[,tag=value...] field=value[,...] [epoch_ns]``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    lit,
    map_filter,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    size,
    substring_index,
    timestamp_micros,
    transform,
    when,
)

from rampline.functions.labels import or_empty, drop_labels
from rampline.functions.numbers import is_finite
from rampline.functions.times import nanos_to_micros
from rampline.keys import SCOPE_KEYS
from rampline.operators.frames import with_columns_evaluated_once, alias_columns
from rampline.operators.points import transform_points
from rampline.sources.formats.common import (
    NUMBER,
    split_body_lines,
    extract_line_groups,
)

# Drop rules by measurement: raw CPU times and in-memory file systems are not worth storing.
DROPPED_FIELD_PREFIXES = {"cpu": "time_"}
DROPPED_POINTS = {"disk": ("fstype", ["tmpfs", "devtmpfs", "devfs"])}

_NAME = r"(?:[^ ,=\\]++|\\[ ,=]?+)++"
_VALUE = rf'(?>-?[0-9]++i|{NUMBER}|true|false|"(?:[^"\\]++|\\.)*+")'
_LINE = (
    rf"({_NAME})((?:,{_NAME}={_NAME})*+)"
    rf" ({_NAME}={_VALUE}(?:,{_NAME}={_VALUE})*+)(?: ([0-9]{{1,19}}))?"
)
_TAG = f"({_NAME})=({_NAME})"
_FIELD = f"(?s)({_NAME})=({_VALUE})"


def _unescape(text: Column) -> Column:
    return when(
        text.contains("\\"), regexp_replace(text, r"\\([ ,=])", "$1")
    ).otherwise(text)


def _parse_number(text: Column) -> Column:
    """Parse a number, stripping the 'i' suffix of integers. Booleans and strings become null."""
    return when(
        text.rlike(r"\A[-0-9]"), substring_index(text, "i", 1).try_cast("double")
    )


def parse(payloads: DataFrame) -> DataFrame:
    """Parse each line into a point, keeping only finite numeric fields.

    Scope tags take precedence over the sender's scope.
    """
    lines = extract_line_groups(
        split_body_lines(payloads, "#"),
        _LINE,
        "measurement",
        "tag_text",
        "field_text",
        "epoch_ns",
    )

    def extract_all(text: str, pattern: str, group: int, decode) -> Column:
        return transform(regexp_extract_all(text, lit(pattern), group), decode)

    parsed = with_columns_evaluated_once(
        lines,
        tag_names=extract_all("tag_text", _TAG, 1, _unescape),
        tag_values=extract_all("tag_text", _TAG, 2, _unescape),
        field_names=extract_all("field_text", _FIELD, 1, _unescape),
        numbers=extract_all("field_text", _FIELD, 2, _parse_number),
    )

    def build_map_if_unique(keys_col: str, values_col: str) -> Column:
        has_unique_keys = size(array_distinct(keys_col)) == size(keys_col)
        return when(has_unique_keys, map_from_arrays(keys_col, values_col))

    parsed = with_columns_evaluated_once(
        parsed,
        tags=build_map_if_unique("tag_names", "tag_values"),
        fields=build_map_if_unique("field_names", "numbers"),
    )
    point_columns = alias_columns(
        **{name: or_empty(coalesce(col("tags")[name], name)) for name in SCOPE_KEYS},
        measurement=_unescape(col("measurement")),
        tags=drop_labels("tags", SCOPE_KEYS),
        field_values=map_filter("fields", lambda _, value: is_finite(value)),
        ts=coalesce(timestamp_micros(nanos_to_micros(col("epoch_ns"))), "received_ts"),
        reason=when(col("measurement").isNull(), "malformed line")
        .when(col("tags").isNull(), "repeated tag")
        .when(col("fields").isNull(), "repeated field"),
    )
    points = parsed.select(
        "payload_id", "line_no", *point_columns, "received_ts", "raw"
    )
    # Null out the tags of invalid lines so that drop rules cannot remove them before quarantine.
    points = points.withColumn("tags", when(col("reason").isNull(), col("tags")))
    return transform_points(
        points, drop_field_prefixes=DROPPED_FIELD_PREFIXES, drop_tagged=DROPPED_POINTS
    )
