"""Jobs that process application, load generator and database logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, map_entries, transform

from rampline.functions.labels import label_set
from rampline.keys import SCOPE_KEYS
from rampline.operators import logs
from rampline.operators.statements import slow_statements, summarize_statements
from rampline.scratch import resolve_output_folder
from rampline.sources.inputs import read_table
from rampline.sources.slices import Slice, looks_back
from rampline.sources.storage import DayTable


def _read_log_entries(spark: SparkSession, data_dir: str | Slice) -> DataFrame:
    return read_table(spark, data_dir, "log_entries")


@looks_back
def log_rate(spark: SparkSession, data_dir: str | Slice) -> DataFrame:
    """Chart log lines per second by service and level over a one-minute sliding window."""
    return logs.log_rate(
        logs.with_level_key(_read_log_entries(spark, data_dir)), logs.LEVEL_KEY
    )


def log_json_fields(spark: SparkSession, data_dir: str | Slice) -> DataFrame:
    """Extract every field of JSON log lines without a schema, flagging lines that do not parse."""
    extracted = transform(
        map_entries("fields"), lambda entry: concat_ws("=", entry.key, entry.value)
    )
    return logs.extract_json_fields(_read_log_entries(spark, data_dir)).select(
        "ts", "service", "line", extracted.alias("extracted"), "parse_error"
    )


def log_unpack(spark: SparkSession, data_dir: str | Slice) -> DataFrame:
    """Unpack log lines, using the embedded entry as the line and the other fields as labels."""
    return logs.unpack_lines(_read_log_entries(spark, data_dir)).select(
        "ts", "service", "unpacked", label_set("labels").alias("label_set"), "line"
    )


def tail_app_logs(
    spark: SparkSession, data_dir: str | Slice, *, limit: int = 100
) -> DataFrame:
    """Return the latest application log lines for each service in readable form."""
    return logs.tail_application_logs(_read_log_entries(spark, data_dir), limit)


def request_log_lines(spark: SparkSession, data_dir: str | Slice) -> DataFrame:
    """Parse the load generator's double-encoded debug lines into readable lines per request."""
    lines = logs.parse_request_lines(_read_log_entries(spark, data_dir))
    filtered_lines = lines.where(Slice.of(data_dir).admits(requests="request_name"))
    return filtered_lines.select("ts", "request_name", "status_code", "formatted")


@looks_back
def request_log_rate(spark: SparkSession, data_dir: str | Slice) -> DataFrame:
    """Chart the load generator's logged responses per second by request name."""
    rates = logs.compute_response_rate(_read_log_entries(spark, data_dir))
    return rates.where(Slice.of(data_dir).admits(requests="request_name"))


def slow_queries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the slow-query log: statements that take over 0.1 seconds or use no index."""
    table = DayTable(
        spark, f"{resolve_output_folder(spark, out_dir)}/slow_log", order=SCOPE_KEYS
    )
    statements = read_table(spark, data_dir, "db_statements")
    return table.replace_days(
        slow_statements(statements), covering=statements.select("ts")
    ).read()


def slow_query_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each run's slow statements by fingerprint and compare their cost with the baseline run."""
    statements = slow_statements(read_table(spark, data_dir, "db_statements"))
    return summarize_statements(statements, read_table(spark, data_dir, "test_runs"))
