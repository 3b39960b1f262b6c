"""Parser for log pushes: ``{"streams": [{"stream": {labels}, "values": [[epoch_ns, line]]}]}``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    expr,
    get,
    timestamp_micros,
    transform_values,
    when,
)

from rampline.functions.json_text import (
    OBJECT_SCHEMA,
    as_array,
    as_scalar,
    to_json_text,
    string_of,
)
from rampline.functions.labels import label, drop_empty_labels, drop_labels
from rampline.functions.times import nanos_to_micros
from rampline.keys import SERVICE_KEYS
from rampline.operators.frames import with_columns_evaluated_once, alias_columns
from rampline.operators.logs import is_too_old
from rampline.sources.formats.common import (
    BAD_BODY_REASON,
    if_matches,
    parse_json_bodies,
    explode_with_position,
)

_BODY_SCHEMA = (
    f"struct<streams array<struct<stream {OBJECT_SCHEMA}, values array<string>>>>"
)


def parse(payloads: DataFrame) -> DataFrame:
    """Parse each entry into a log row, promoting the scope and service labels to columns."""
    bodies = parse_json_bodies(payloads, _BODY_SCHEMA, "streams")
    streams = explode_with_position(bodies, col("document"), "stream_no", "s")
    labels = transform_values("s.stream", lambda _, node: as_scalar(node))
    streams = with_columns_evaluated_once(
        streams, labels=coalesce(drop_empty_labels(labels), create_map())
    )
    entries = explode_with_position(
        streams, col("s.values"), "entry_no", "entry"
    ).where("bad_body IS NOT NULL OR entry_no IS NOT NULL")
    nanos = if_matches(string_of(get("pair", 0)), "[0-9]{1,19}")
    parsed = with_columns_evaluated_once(
        entries, pair=as_array(col("entry"))
    ).withColumns(
        {
            "ts": timestamp_micros(nanos_to_micros(nanos)),
            "line": string_of(get("pair", 1)),
        }
    )
    reason = (
        when(col("bad_body").isNotNull(), BAD_BODY_REASON)
        .when(expr("ts IS NULL OR line IS NULL OR size(pair) != 2"), "malformed entry")
        .when(is_too_old("received_ts"), "too old")
    )
    return parsed.select(
        "payload_id",
        "stream_no",
        "entry_no",
        *alias_columns(
            **{name: label(name) for name in SERVICE_KEYS},
            labels=drop_labels("labels", SERVICE_KEYS),
        ),
        "ts",
        "line",
        "received_ts",
        *alias_columns(
            reason=reason, raw=coalesce("bad_body", to_json_text(col("entry")))
        ),
    )
