"""Ingest raw payloads into tables and quarantine records that cannot be parsed."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, expr, lit
from pyspark.sql.types import StructType

from rampline.parallel import run_concurrently
from rampline.scratch import materialize
from rampline.sources.formats import (
    agent_line,
    check_feed,
    graphite,
    log_push,
    request_log,
    scrape,
    spans,
)
from rampline.sources.schemas import BY_TABLE
from rampline.sources.storage import DayTable


@dataclass(frozen=True)
class WireFormat:
    """A format's parser, the columns locating a row within its payload, and its target table."""

    parse: Callable[[DataFrame], DataFrame]
    position: tuple[str, ...]
    table: str
    time: str = "ts"


WIRE_FORMATS = {
    "request_log": WireFormat(request_log.parse, ("line_no",), "requests"),
    "scrape": WireFormat(scrape.parse, ("line_no",), "scraped_samples"),
    "agent_line": WireFormat(agent_line.parse, ("line_no",), "agent_points"),
    "graphite": WireFormat(graphite.parse, ("line_no",), "graphite_points"),
    "log_push": WireFormat(log_push.parse, ("stream_no", "entry_no"), "log_lines"),
    "zipkin": WireFormat(spans.parse_zipkin, ("span_no",), "zipkin_spans", "start_ts"),
    "otlp": WireFormat(spans.parse_otlp, ("span_no",), "otlp_spans", "start_ts"),
    "check_feed": WireFormat(
        check_feed.parse, ("item_no",), "reported_checks", "received_ts"
    ),
}


@dataclass(frozen=True)
class InputLayout:
    """A format's target input table, with SQL expressions that derive the missing columns.

    ``misfit`` is a SQL expression giving the reason to reject a well-formed row, or NULL.
    """

    table: str
    columns: Mapping[str, str] = field(default_factory=dict)
    misfit: str = "NULL"


_ARRIVAL = {"arrival_ts": "received_ts"}
_GRAPHITE_TAGS = """
    map('simulation', simulation, 'request', request, 'status', status, 'scenario', scenario)"""

INPUT_LAYOUTS = {
    "request_log": InputLayout(
        "load_requests",
        {
            **_ARRIVAL,
            "tool": "'gatling'",
            "name": "request_name",
            "outcome": "if(ok, 'OK', 'KO')",
        },
    ),
    "scrape": InputLayout(
        "metric_samples", misfit="if(value IS NULL, 'value not finite', NULL)"
    ),
    "agent_line": InputLayout("agent_points"),
    "graphite": InputLayout(
        "agent_points",
        {
            "tags": f"map_filter({_GRAPHITE_TAGS}, (name, text) -> text != '')",
            "field_values": "map(field, value)",
        },
    ),
    "log_push": InputLayout("log_entries", _ARRIVAL),
    "zipkin": InputLayout("trace_spans", _ARRIVAL),
    "otlp": InputLayout("trace_spans", _ARRIVAL),
}


def ingest(payloads: DataFrame, wire_format: str, out_dir: str) -> DayTable:
    """Parse one format's payloads once, appending valid rows and quarantining invalid ones by day.

    Rows are keyed by payload ID and position, so reloading a payload is idempotent.
    """
    table_dir = WIRE_FORMATS[wire_format].table
    return _load(_parse(payloads, wire_format), wire_format, out_dir, table_dir)


def ingest_as_input(payloads: DataFrame, wire_format: str, out_dir: str) -> DayTable:
    """Like ``ingest``, but write to the matching input table so jobs can run on ``out_dir``."""
    layout = INPUT_LAYOUTS[wire_format]
    position_ddl = "".join(
        f", {name} int" for name in WIRE_FORMATS[wire_format].position
    )
    schema = StructType.fromDDL(
        f"{BY_TABLE[layout.table]}, payload_id bigint{position_ddl}"
    )

    def conform_to_schema(df: DataFrame) -> DataFrame:
        derived_columns = [f"{sql} AS {name}" for name, sql in layout.columns.items()]
        return df.selectExpr("*", *derived_columns).to(schema)

    reason = expr(f"coalesce(reason, {layout.misfit})")
    parsed_df = _parse(payloads, wire_format).withColumn("reason", reason)
    return _load(
        parsed_df, wire_format, out_dir, f"{layout.table}.parquet", conform_to_schema
    )


def quarantine_unknown(payloads: DataFrame, out_dir: str) -> DayTable:
    """Append payloads with an unsupported format to ``payloads_quarantine``, unchanged."""
    unknown_df = payloads.where(~col("wire_format").isin(*WIRE_FORMATS))
    table = DayTable(
        payloads.sparkSession, f"{out_dir}/payloads_quarantine", "received_ts"
    )
    return table.append_new(
        unknown_df.withColumn("reason", lit("unknown format")), ["payload_id"]
    )


def _parse(payloads: DataFrame, wire_format: str) -> DataFrame:
    return WIRE_FORMATS[wire_format].parse(
        payloads.where(col("wire_format") == wire_format)
    )


def _load(
    parsed_df: DataFrame,
    wire_format: str,
    out_dir: str,
    table_dir: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DayTable:
    spark = parsed_df.sparkSession
    spec = WIRE_FORMATS[wire_format]
    parsed_df = materialize(
        parsed_df.withColumn("raw", expr("if(reason IS NULL, NULL, raw)"))
    )
    valid_df = transform(parsed_df.where("reason IS NULL").drop("reason", "raw"))
    invalid_df = parsed_df.where("reason IS NOT NULL").select(
        "payload_id",
        concat_ws(".", *spec.position).alias("position"),
        lit(wire_format).alias("wire_format"),
        "received_ts",
        "reason",
        "raw",
    )
    table = DayTable(spark, f"{out_dir}/{table_dir}", spec.time)
    quarantine = DayTable(spark, f"{out_dir}/{spec.table}_quarantine", "received_ts")
    run_concurrently(
        spark,
        lambda: table.append_new(valid_df, ["payload_id", *spec.position]),
        lambda: quarantine.append_new(invalid_df, ["payload_id", "position"]),
    )
    return table
