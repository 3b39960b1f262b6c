"""Build small input tables and read results back as plain Python values."""

from collections import Counter
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rampline.sources.schemas import BY_TABLE

MIDNIGHT = datetime(2025, 4, 7, tzinfo=timezone.utc)
HOUR, DAY = 3600, 86400
SHOP_SCOPE = {"system_under_test": "shop", "test_environment": "acc"}


def at(seconds: float) -> datetime:
    """Return the UTC timestamp ``seconds`` after ``MIDNIGHT``."""
    return MIDNIGHT + timedelta(seconds=seconds)


def seconds(timestamp: datetime) -> float:
    """Return the offset from ``MIDNIGHT`` in seconds; the inverse of ``at``."""
    return (timestamp - MIDNIGHT).total_seconds()


def make_arrow_table(schema: str, records: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table. ``schema`` is DDL or an input table name; missing keys become null."""
    fields = to_arrow_schema(StructType.fromDDL(BY_TABLE.get(schema, schema)))
    dicts = [
        row if isinstance(row, dict) else dict(zip(fields.names, row))
        for row in records
    ]
    return pa.Table.from_pylist(dicts, fields)


def frame(
    spark: SparkSession, schema: str, records: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from ``records`` using ``make_arrow_table``."""
    return spark.createDataFrame(make_arrow_table(schema, records))


def add_file(data_dir: Path, name: str, records: pa.Table | Iterable[dict]) -> Path:
    """Append a Parquet part file to an input table and return the table directory."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = (
        records if isinstance(records, pa.Table) else make_arrow_table(name, records)
    )
    pq.write_table(
        table, table_dir / f"part-{len(list(table_dir.iterdir())):04}.parquet"
    )
    return table_dir


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write input tables to ``data_dir`` and return its path."""
    for name, records in tables.items():
        add_file(data_dir, name, records)
    return str(data_dir)


def read_records(data_dir: str, name: str) -> list[dict]:
    """Read an input table as a list of dicts without using Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist(
        maps_as_pydicts="strict"
    )


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, with timestamps in UTC and map columns as dicts."""
    return df.toArrow().to_pylist(maps_as_pydicts="strict")


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first."""
    records = collect_dicts(df.select(*columns) if columns else df)
    tuples = [tuple(row.values()) for row in records]
    return sorted(tuples, key=lambda row: [(cell is not None, cell) for cell in row])


def assert_same_multiset(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that both inputs are non-empty and contain the same rows with the same counts."""
    got, want = (
        Counter(tuple(map(_to_hashable, row)) for row in records)
        for records in (actual, expected)
    )
    assert want
    assert got == want, f"extra {list(got - want)[:3]}\nmissing {list(want - got)[:3]}"


def _to_hashable(cell):
    return tuple(cell) if isinstance(cell, list) else cell


def run(run_id: str, start: float, end: float | None, **columns) -> dict:
    """Build a load test run record in ``SHOP_SCOPE``."""
    timestamps = {"start_ts": at(start), "end_ts": None if end is None else at(end)}
    return {
        "run_id": run_id,
        **SHOP_SCOPE,
        "workload": "loadTest",
        **timestamps,
        **columns,
    }


def request(second: float, duration_ms: int | None, **columns) -> dict:
    """Build a successful request record with no ingestion delay."""
    timing = {"ts": at(second), "arrival_ts": at(second), "duration_ms": duration_ms}
    defaults = {
        "tool": "gatling",
        "simulation": "main",
        "name": "home",
        "outcome": "OK",
    }
    return {**timing, **SHOP_SCOPE, **defaults, **columns}


def sample(
    second: float, value: float, metric: str = "hits_total", **labels: str
) -> dict:
    """Build a metric sample for the web service in ``SHOP_SCOPE``."""
    series_key = {**SHOP_SCOPE, "service": "web", "metric": metric, "labels": labels}
    return {"ts": at(second), **series_key, "value": value}


def panel_point(second: float, value: float | None, **columns) -> dict:
    """Build a data point for the response-time panel in ``SHOP_SCOPE``."""
    series_key = {
        "dashboard": "gateway",
        "instance": "",
        "panel_id": 2,
        "series": "home",
    }
    return {"ts": at(second), **SHOP_SCOPE, **series_key, "value": value, **columns}


def target(number: int, **columns) -> dict:
    """Build a target that charts memory usage per pod on a dedicated custom panel."""
    panel = {"target_no": number, "dashboard": "own", "panel_id": number}
    query = {"source": "pod_memory", "value_column": "working_set_bytes", "filters": {}}
    name_templates = {"series_parts": ["{pod} on {node}"], "pooled_parts": ["{pod}"]}
    return {**panel, **query, **name_templates, **columns}


def span(
    span_id: str, parent_id: str | None = None, arrival: float = 0, **columns
) -> dict:
    """Build a span record with a fixed default trace ID."""
    ids = {"trace_id": "ab" * 16, "span_id": span_id, "parent_span_id": parent_id}
    return {
        **ids,
        "start_ts": at(0),
        "arrival_ts": at(arrival),
        "duration_us": 1000,
        **columns,
    }
