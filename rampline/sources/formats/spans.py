"""Parse spans from the Zipkin and OpenTelemetry protocol (OTLP) JSON encodings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    coalesce,
    col,
    flatten,
    lower,
    lpad,
    size,
    struct,
    timestamp_micros,
    transform,
    transform_values,
    when,
    zip_with,
)

from rampline.functions.json_text import (
    ARRAY_SCHEMA,
    as_array,
    as_literal,
    as_object,
    as_scalar,
    to_json_text,
    string_of,
)
from rampline.functions.labels import labels_from_pairs
from rampline.functions.times import nanos_to_micros
from rampline.operators.frames import with_columns_evaluated_once, alias_columns
from rampline.operators.traces import REQUEST_ATTRIBUTE, RUN_ATTRIBUTE
from rampline.sources.formats.common import (
    BAD_BODY_REASON,
    if_matches,
    parse_json_bodies,
    explode_with_position,
)

_HEX_16 = "[0-9a-fA-F]{16}"

_OTLP_VALUES = ("stringValue", "intValue", "doubleValue", "boolValue")
_OTLP_ATTRIBUTE = f"struct<key string, value struct<{', '.join(f'{value_type} string' for value_type in _OTLP_VALUES)}>>"
_OTLP_SCHEMA = """struct<resourceSpans array<struct<
    resource struct<attributes string>, scopeSpans array<struct<spans array<string>>>>>>"""


def _explode_spans(bodies_df: DataFrame, items: Column, span_col: str) -> DataFrame:
    """Return one row per item and per malformed body, with ``span_col`` parsed into ``span``."""
    df = explode_with_position(bodies_df, items, "span_no", "item")
    df = df.where("bad_body IS NOT NULL OR span_no IS NOT NULL")
    df = df.withColumn("raw", coalesce("bad_body", to_json_text(col(span_col))))
    return with_columns_evaluated_once(df, span=as_object(col(span_col)))


def _span_field(name: str) -> Column:
    return col("span")[name]


def _parse_id(name: str, pattern: str) -> Column:
    return lower(if_matches(string_of(_span_field(name)), pattern))


def _build_span_rows(df: DataFrame, **columns: Column) -> DataFrame:
    reason = (
        when(col("span_no").isNull(), BAD_BODY_REASON)
        .when(col("trace_id").isNull(), "malformed trace id")
        .when(col("span_id").isNull(), "malformed span id")
        .when(col("start_ts").isNull(), "malformed start time")
    )
    spans_df = df.select(
        "payload_id", "span_no", *alias_columns(**columns), "received_ts", "raw"
    )
    return spans_df.withColumn("reason", reason)


def parse_zipkin(payloads: DataFrame) -> DataFrame:
    """Parse Zipkin span arrays. 64-bit trace IDs are zero-padded so they join with 128-bit IDs."""
    df = _explode_spans(
        parse_json_bodies(payloads, ARRAY_SCHEMA), col("document"), "item"
    )
    tags = col("tags")
    return _build_span_rows(
        with_columns_evaluated_once(df, tags=as_object(_span_field("tags"))),
        trace_id=lpad(_parse_id("traceId", f"(?:{_HEX_16}){{1,2}}"), 32, "0"),
        span_id=_parse_id("id", _HEX_16),
        parent_span_id=_parse_id("parentId", "(?s).+"),
        service=string_of(as_object(_span_field("localEndpoint"))["serviceName"]),
        span_name=string_of(_span_field("name")),
        start_ts=timestamp_micros(
            if_matches(as_literal(_span_field("timestamp")), "[0-9]{1,16}").cast("long")
        ),
        duration_us=if_matches(
            as_literal(_span_field("duration")), "-?[0-9]+"
        ).try_cast("long"),
        run_id=string_of(tags[RUN_ATTRIBUTE]),
        request_name=string_of(tags[REQUEST_ATTRIBUTE]),
        attributes=transform_values(tags, lambda _, node: as_scalar(node)),
    )


def _parse_otlp_attributes(node: Column) -> Column:
    """Parse key/value objects into a map of typed values, keeping the last value for each key."""
    pairs = transform(
        as_array(node, _OTLP_ATTRIBUTE),
        lambda pair: struct(*alias_columns(key=string_of(pair.key), value=pair.value)),
    )
    valid_pairs = F.filter(pairs, lambda pair: pair.key.isNotNull())
    return transform(array(valid_pairs), labels_from_pairs)[0]


def _spans_with_service(resource: Column) -> Column:
    service = _parse_otlp_attributes(resource.resource.attributes)[
        "service.name"
    ].stringValue
    spans = flatten(array_compact(resource.scopeSpans.spans))
    return zip_with(
        spans,
        array_repeat(service, size(spans)),
        lambda span, service_name: struct(
            *alias_columns(node=span, service=service_name)
        ),
    )


def parse_otlp(payloads: DataFrame) -> DataFrame:
    """Parse OTLP exports into spans in document order, each with its resource's service name."""
    items = flatten(array_compact(transform("document", _spans_with_service)))
    df = _explode_spans(
        parse_json_bodies(payloads, _OTLP_SCHEMA, "resourceSpans"), items, "item.node"
    )

    def parse_nanos(name: str) -> Column:
        return if_matches(as_scalar(_span_field(name)), "[0-9]{1,19}").cast(
            "decimal(19,0)"
        )

    df = with_columns_evaluated_once(
        df,
        start_ns=parse_nanos("startTimeUnixNano"),
        end_ns=parse_nanos("endTimeUnixNano"),
        typed=_parse_otlp_attributes(_span_field("attributes")),
    )
    typed_attrs = col("typed")
    duration_ns = col("end_ns") - col("start_ns")
    return _build_span_rows(
        df,
        trace_id=_parse_id("traceId", _HEX_16 * 2),
        span_id=_parse_id("spanId", _HEX_16),
        parent_span_id=_parse_id("parentSpanId", "(?s).+"),
        service=string_of(col("item.service")),
        span_name=string_of(_span_field("name")),
        start_ts=timestamp_micros(nanos_to_micros(col("start_ns"))),
        duration_us=when(duration_ns >= 0, nanos_to_micros(duration_ns)),
        run_id=string_of(typed_attrs[RUN_ATTRIBUTE].stringValue),
        request_name=string_of(typed_attrs[REQUEST_ATTRIBUTE].stringValue),
        attributes=transform_values(
            typed_attrs,
            lambda _, value: as_scalar(
                coalesce(*[value[value_type] for value_type in _OTLP_VALUES])
            ),
        ),
    )
