"""Parser for load generator TSV logs: ``REQUEST, group, name, start, end, outcome, message``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    get,
    size,
    split,
    substring_index,
    timestamp_millis,
    when,
)

from rampline.functions.labels import fill_null_keys
from rampline.keys import SCOPE_KEYS
from rampline.operators.frames import with_columns_evaluated_once, alias_columns
from rampline.sources.formats.common import split_body_lines, if_matches

_FIELD_NAMES = ("kind", "group", "name", "start", "end", "outcome", "message")


def parse(payloads: DataFrame) -> DataFrame:
    """Parse ``REQUEST`` records and add the sender's scope. Other record types are skipped."""
    lines = split_body_lines(payloads).where(
        substring_index("raw", "\t", 1) == "REQUEST"
    )
    fields = {name: get("cells", index) for index, name in enumerate(_FIELD_NAMES)}
    time_columns = {
        f"{name}_ms": if_matches(fields[name], "[0-9]{1,13}").cast("long")
        for name in ("start", "end")
    }
    parsed = with_columns_evaluated_once(
        with_columns_evaluated_once(lines, cells=split("raw", "\t")), **time_columns
    )
    duration = col("end_ms") - col("start_ms")
    reason = (
        when(size("cells") != len(_FIELD_NAMES), "not seven cells")
        .when(duration.isNull(), "malformed time")
        .when(duration < 0, "ends before it starts")
        .when(~fields["outcome"].isin("OK", "KO"), "unknown outcome")
    )
    request_columns = alias_columns(
        ts=timestamp_millis("start_ms"),
        request_name=fields["name"],
        ok=fields["outcome"] == "OK",
        duration_ms=duration,
        error=when(fields["outcome"] == "KO", fields["message"]),
        reason=reason,
    )
    return parsed.select(
        "payload_id",
        "line_no",
        *fill_null_keys(*SCOPE_KEYS),
        *request_columns,
        "received_ts",
        "raw",
    )
