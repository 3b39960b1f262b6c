"""Parser for Graphite lines: ``dotted.path value epoch_s``, with positional path segments."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    inline,
    lit,
    size,
    split,
    struct,
    timestamp_seconds,
    when,
)

from rampline.functions.numbers import is_finite
from rampline.keys import SCOPE_KEYS
from rampline.operators.frames import with_columns_evaluated_once, alias_columns
from rampline.sources.formats.common import (
    NUMBER,
    split_body_lines,
    extract_line_groups,
)

PATH_COLUMNS = (*SCOPE_KEYS, "simulation", "request", "status", "scenario", "field")


class Template(NamedTuple):
    """A path template. Segments in ``PATH_COLUMNS`` are captured; others must match literally."""

    measurement: str
    path: str


# Templates for the load generator's metric paths, most specific first.
TEMPLATES = (
    Template(
        "gatling2_users",
        "gatling2.system_under_test.test_environment.simulation.users.request.field",
    ),
    Template(
        "gatling2",
        "gatling2.system_under_test.test_environment.simulation.request.status.field",
    ),
    Template("gatling2_users", "gatling2.simulation.users.scenario.field"),
    Template("gatling2", "gatling2.simulation.request.status.field"),
)


def _build_path_struct(measurement: Column, columns: dict[str, Column]) -> Column:
    all_columns = {name: columns.get(name, lit("")) for name in PATH_COLUMNS}
    return struct(*alias_columns(measurement=measurement, **all_columns))


def _parse_with_template(template: Template) -> Column:
    """Parse the path into a struct using ``template``, or return null if it does not match."""
    segments = template.path.split(".")
    is_match = size("parts") == len(segments)
    columns = {}
    for index, segment in enumerate(segments):
        if segment in PATH_COLUMNS:
            columns[segment] = get("parts", index)
        else:
            is_match &= get("parts", index) == segment
    return when(is_match, _build_path_struct(lit(template.measurement), columns))


def parse(payloads: DataFrame, templates: Sequence[Template] = TEMPLATES) -> DataFrame:
    """Parse each line into a point using the first matching template.

    If no template matches, the full path is used as the measurement name.
    """
    pattern = f"([^ ]++) ({NUMBER}) ([0-9]{{1,10}})"
    lines = extract_line_groups(
        split_body_lines(payloads), pattern, "path", "number", "epoch_s"
    )
    parsed = with_columns_evaluated_once(
        lines, parts=split("path", r"\."), value=col("number").cast("double")
    )
    fallback = _build_path_struct(col("path"), {"field": lit("value")})
    reason = when(col("path").isNull(), "malformed line").when(
        ~is_finite("value"), "value out of range"
    )
    return parsed.select(
        "payload_id",
        "line_no",
        inline(array(coalesce(*map(_parse_with_template, templates), fallback))),
        timestamp_seconds(col("epoch_s").cast("long")).alias("ts"),
        "value",
        reason.alias("reason"),
        "received_ts",
        "raw",
    )
