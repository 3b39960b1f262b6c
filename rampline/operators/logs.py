"""Log operators: line rates and query-time field extraction from JSON lines."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    desc,
    exists,
    flatten,
    lit,
    map_entries,
    map_keys,
    regexp_count,
    row_number,
    sort_array,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
    when,
)

from rampline.functions.json_text import (
    is_scalar,
    as_object,
    parse_json,
    as_scalar,
    string_of,
)
from rampline.functions.labels import (
    fill_template,
    fill_null_keys,
    label,
    labels_from_pairs,
    merge_labels,
    or_empty,
    sanitize_name,
)
from rampline.functions.times import HOUR, MINUTE, TICK, to_micros
from rampline.keys import SERVICE_KEYS
from rampline.operators.frames import with_columns_evaluated_once, alias_columns

# Lines older than this on arrival are rejected.
MAX_AGE = 168 * HOUR

LEVEL_KEY = (*SERVICE_KEYS, "level")
APPLICATION_LEVELS = ("INFO", "WARN", "ERROR")
PARSE_ERROR = "JSONParserErr"
PACKED_KEY = "_entry"

# Default label value that the log store assigns to lines sent without a service name.
LOAD_GENERATOR_SERVICE = "unknown_service"

APPLICATION_FORMAT = "{{.class}} {{.thread}} {{.message}}"
REQUEST_FORMAT = (
    "{{.request_name}} status_code {{.status_code}} {{.method}} {{.url}} {{.message}}"
)


def is_too_old(arrival_col: str = "arrival_ts", max_age: timedelta = MAX_AGE) -> Column:
    """Return whether a line was older than ``max_age`` on arrival."""
    return unix_micros(arrival_col) - unix_micros("ts") > to_micros(max_age)


def with_level_key(logs: DataFrame) -> DataFrame:
    """Return the logs with all ``LEVEL_KEY`` columns present and non-null."""
    other_cols = [name for name in logs.columns if name not in SERVICE_KEYS]
    return logs.select(
        *fill_null_keys(*SERVICE_KEYS), label("level").alias("level"), *other_cols
    )


def explode_to_ticks(
    logs: DataFrame, window: timedelta = MINUTE, step: timedelta = TICK
) -> DataFrame:
    """Explode each line into one row per ``tick_ts`` t where t - window < ts <= t."""
    ts_us = "unix_micros(ts)"
    window_us = f"{to_micros(window)}L"
    step_us = f"{to_micros(step)}L"
    first_tick = f"{ts_us} + pmod(-{ts_us}, {step_us})"
    ticks = f"sequence({first_tick}, {first_tick} + {window_us} - 1, {step_us})"
    return (
        logs.selectExpr("*", f"explode({ticks}) AS _tick")
        .where(f"_tick < {ts_us} + {window_us}")
        .withColumn("tick_ts", timestamp_micros("_tick"))
        .drop("_tick")
    )


def count_lines(
    exploded_logs: DataFrame, by: Sequence[str], window: timedelta = MINUTE
) -> DataFrame:
    """Compute ``line_count`` and ``lines_per_s`` per group and tick from ``explode_to_ticks`` output."""
    line_count = count("*")
    return exploded_logs.groupBy(*by, "tick_ts").agg(
        *alias_columns(
            line_count=line_count, lines_per_s=line_count / window.total_seconds()
        )
    )


def log_rate(
    logs: DataFrame,
    by: Sequence[str],
    window: timedelta = MINUTE,
    step: timedelta = TICK,
) -> DataFrame:
    """Compute lines per second over a sliding ``window``, without extrapolation."""
    return count_lines(explode_to_ticks(logs, window, step), by, window)


def _key_value_struct(key: Column, value: Column) -> Column:
    return struct(key.alias("key"), value.alias("value"))


def _resolve_label_collision(name: Column) -> Column:
    """Append ``_extracted`` to a field name that would shadow one of the line's existing labels."""
    has_collision = array_contains(map_keys("labels"), name)
    return when(has_collision, concat(name, lit("_extracted"))).otherwise(name)


def _flatten_json(document: Column, raw_json: Column) -> Column:
    """Flatten a parsed JSON object of any depth into (path, node) pairs."""

    def expand_entry(entry: Column) -> Column:
        children = transform(
            map_entries(as_object(entry.value)),
            lambda child: _key_value_struct(
                concat_ws("_", entry.key, child.key), child.value
            ),
        )
        return coalesce(children, array(entry))

    def flatten_one_level(entries: Column, _: Column) -> Column:
        is_nested = exists(entries, lambda entry: entry.value.startswith("{"))
        return when(is_nested, flatten(transform(entries, expand_entry))).otherwise(
            entries
        )

    # The number of object-valued keys is an upper bound on the nesting depth.
    levels = array_repeat(lit(0), regexp_count(raw_json, lit(r'"\s*:\s*\{')))
    root_entries = map_entries(document).cast("array<struct<key string, value string>>")
    return aggregate(levels, root_entries, flatten_one_level)


def extract_json_fields(
    logs: DataFrame, names: Sequence[str] | None = None
) -> DataFrame:
    """Add ``fields``, a map of each JSON line's scalars (or only ``names``), and ``parse_error``.

    Nested keys are joined with '_'; arrays and nulls are skipped. The map is sorted by name. If two
    fields resolve to the same name, the lexicographically greater value is kept.
    """
    scalars = F.filter(
        _flatten_json(col("_document"), col("line")), lambda leaf: is_scalar(leaf.value)
    )
    pairs = transform(
        scalars, lambda leaf: _key_value_struct(sanitize_name(leaf.key), leaf.value)
    )
    if names is not None:
        pairs = F.filter(pairs, lambda pair: pair.key.isin(*names))
    label_pairs = transform(
        pairs,
        lambda pair: _key_value_struct(
            _resolve_label_collision(pair.key), as_scalar(pair.value)
        ),
    )
    df = with_columns_evaluated_once(logs, _document=parse_json("line"))
    df = with_columns_evaluated_once(
        df, _pairs=coalesce(sort_array(label_pairs), array())
    )
    return df.select(
        *logs.columns,
        labels_from_pairs(col("_pairs")).alias("fields"),
        when(col("_document").isNull(), PARSE_ERROR).alias("parse_error"),
    )


def unpack_lines(logs: DataFrame) -> DataFrame:
    """Unpack lines that were packed by a log shipper.

    The embedded entry becomes the line, and the other string fields become labels. Adds an
    ``unpacked`` flag; lines that were not packed pass through unchanged.
    """
    line = col("line")
    # A substring search can only miss the key if it is written with \\u escapes.
    may_be_packed = line.contains(PACKED_KEY) | line.contains("\\u")
    df = with_columns_evaluated_once(
        logs, _document=when(may_be_packed, parse_json(line))
    )
    entry = string_of(col("_document")[PACKED_KEY])
    label_fields = F.filter(
        map_entries("_document"),
        lambda field: (field.key != PACKED_KEY) & string_of(field.value).isNotNull(),
    )
    # Sort descending so a renamed field follows, and overrides, any field that has its new name.
    pairs = transform(
        sort_array(label_fields, asc=False),
        lambda field: _key_value_struct(
            _resolve_label_collision(field.key), string_of(field.value)
        ),
    )
    df = with_columns_evaluated_once(
        df, _entry=entry, _pairs=when(entry.isNotNull(), pairs)
    )
    df = with_columns_evaluated_once(df, _added=labels_from_pairs(col("_pairs")))
    return df.withColumns(
        {
            "unpacked": col("_entry").isNotNull(),
            "labels": when(col("_entry").isNull(), col("labels")).otherwise(
                merge_labels("labels", "_added")
            ),
            "line": coalesce("_entry", line),
        }
    ).select(*logs.columns, "unpacked")


def format_line(template: str, document: Column) -> Column:
    """Fill ``{{.name}}`` placeholders from a parsed line, using '' for missing or non-scalar fields."""
    return fill_template(template, lambda name: as_scalar(document[name]))


def tail_logs(logs: DataFrame, by: Sequence[str], limit: int = 100) -> DataFrame:
    """Return the latest ``limit`` lines per group, numbered by ``position``.

    Spark applies the group limit in each task before the shuffle, which keeps hot groups small.
    """
    latest_first = Window.partitionBy(*by).orderBy(desc("ts"), "line", label("level"))
    ranked = logs.withColumn("position", row_number().over(latest_first))
    return ranked.where(col("position") <= limit)


def tail_application_logs(logs: DataFrame, limit: int = 100) -> DataFrame:
    """Return the latest application lines per service, formatted as level, class, thread and message."""
    app_logs = logs.where(label("level").isin(*APPLICATION_LEVELS)).dropna(
        subset=SERVICE_KEYS
    )
    latest = with_columns_evaluated_once(
        tail_logs(app_logs, SERVICE_KEYS, limit), document=parse_json("line")
    )
    formatted = concat_ws(
        " ", label("level"), format_line(APPLICATION_FORMAT, col("document"))
    )
    return latest.select(*SERVICE_KEYS, "position", "ts", formatted.alias("formatted"))


def parse_request_lines(logs: DataFrame) -> DataFrame:
    """Extract request fields from the JSON-encoded message in the load generator's debug lines.

    Adds ``request_name``, ``status_code`` and ``formatted``. Drops lines whose outer or inner JSON
    fails to parse, and lines without a request name.
    """
    debug_logs = with_columns_evaluated_once(
        logs.where(label("level") == "DEBUG"), _outer=parse_json("line")
    )
    df = with_columns_evaluated_once(
        debug_logs, _message=string_of(col("_outer")["message"])
    )
    df = with_columns_evaluated_once(df, _inner=parse_json("_message"))
    message = col("_inner")
    return df.select(
        *logs.columns,
        string_of(message["request_name"]).alias("request_name"),
        or_empty(as_scalar(message["status_code"])).alias("status_code"),
        format_line(REQUEST_FORMAT, message).alias("formatted"),
    ).where("request_name != ''")


def compute_response_rate(logs: DataFrame) -> DataFrame:
    """Compute the load generator's ``log_rate`` per request name (see ``parse_request_lines``)."""
    load_generator_logs = logs.where(label("service_name") == LOAD_GENERATOR_SERVICE)
    return log_rate(parse_request_lines(load_generator_logs), ["request_name"])
