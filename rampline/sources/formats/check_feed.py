"""Parser for JSON arrays of flat objects, such as daily check counts from other installations."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, regexp_replace, timestamp_millis, when

from rampline.functions.json_text import (
    ARRAY_SCHEMA,
    as_literal,
    as_object,
    as_scalar,
    to_json_text,
    string_of,
)
from rampline.operators.frames import with_columns_evaluated_once, alias_columns
from rampline.sources.formats.common import (
    BAD_BODY_REASON,
    if_matches,
    parse_json_bodies,
    explode_with_position,
)

_ISO_INSTANT = r"\d{4}-\d\d-\d\dT\d\d:\d\d(?::\d\d(?:\.\d+)?)?Z"

FieldSpecs = Mapping[str, tuple[str, Callable[[Column], Column]]]


def instant_of(node: Column) -> Column:
    """Parse a timestamp from integer epoch milliseconds or an ISO 8601 UTC string."""
    millis = if_matches(as_literal(node), "[0-9]{1,13}").cast("long")
    iso = regexp_replace(
        if_matches(string_of(node), _ISO_INSTANT), r"(T\d\d:\d\d)Z", "$1:00Z"
    )
    return coalesce(timestamp_millis(millis), iso.try_cast("timestamp"))


def count_of(node: Column) -> Column:
    """Parse a count from a JSON number or string."""
    return if_matches(as_scalar(node), "[0-9]{1,18}").cast("long")


# Maps each output column to its JSON key and parser.
CHECK_FIELDS: FieldSpecs = {
    "ts": ("time", instant_of),
    "label": ("label", string_of),
    "passed": ("meetsRequirementTrue", count_of),
    "failed": ("meetsRequirementFalse", count_of),
}


def parse(payloads: DataFrame, fields: FieldSpecs = CHECK_FIELDS) -> DataFrame:
    """Parse each object into a row. Unparseable values become null without rejecting the row."""
    items = explode_with_position(
        parse_json_bodies(payloads, ARRAY_SCHEMA), col("document"), "item_no", "item"
    )
    items = items.where("bad_body IS NOT NULL OR item_no IS NOT NULL")
    members = col("members")
    columns = alias_columns(
        **{name: parser(members[key]) for name, (key, parser) in fields.items()},
        reason=when(col("item_no").isNull(), BAD_BODY_REASON).when(
            members.isNull(), "not an object"
        ),
        raw=coalesce("bad_body", to_json_text(col("item"))),
    )
    parsed = with_columns_evaluated_once(items, members=as_object(col("item")))
    return parsed.select("payload_id", "item_no", *columns, "received_ts")
