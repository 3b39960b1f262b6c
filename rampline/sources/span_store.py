"""Span storage that supports looking up complete traces by ID."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count

from rampline.functions.times import to_utc_date
from rampline.operators.frames import literal_rows
from rampline.operators.traces import get_traces
from rampline.parallel import run_concurrently
from rampline.scratch import materialize
from rampline.sources.hashed import MAX_LISTED_KEYS, HashBucketedTable
from rampline.sources.schemas import TRACE_SPANS
from rampline.sources.storage import DayTable

_ARRIVAL_KEY = ["trace_id", "span_id", "arrival_ts"]
_INDEX_SCHEMA = "trace_id string, day date"


def create_trace_ids_df(spark: SparkSession, trace_ids: Sequence[str]) -> DataFrame:
    """Create a DataFrame with the deduplicated ``trace_ids`` in a ``trace_id`` column."""
    records = [{"trace_id": trace_id} for trace_id in dict.fromkeys(trace_ids)]
    return spark.range(1, numPartitions=1).select(
        literal_rows(records, "trace_id string")
    )


class SpanStore:
    """Spans partitioned by day and sorted by trace, with an index from trace ID to partitions.

    ``base_dir`` has the layout of an input directory, so any trace job can run against it.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        path = f"{base_dir}/trace_spans.parquet"
        self.spans = DayTable(spark, path, "start_ts", ["trace_id"], TRACE_SPANS)
        self.index = HashBucketedTable(
            spark, f"{base_dir}/trace_days", _INDEX_SCHEMA, ["trace_id"]
        )

    def load(self, spans: DataFrame) -> "SpanStore":
        """Append span arrivals that are not yet stored. Rerunning completes an interrupted load."""
        spans = materialize(spans.dropDuplicates(_ARRIVAL_KEY))
        index_entries = spans.select(
            "trace_id", to_utc_date("start_ts").alias("day")
        ).distinct()
        if not self.index.is_new():
            index_entries = materialize(index_entries)
            index_entries = index_entries.join(
                self.index.find(index_entries), index_entries.columns, "left_anti"
            )
        run_concurrently(
            self.spark,
            lambda: self.index.append(index_entries),
            lambda: self.spans.append_new(spans, _ARRIVAL_KEY),
        )
        return self

    def fetch(
        self, trace_ids: DataFrame, max_listed_keys: int = MAX_LISTED_KEYS
    ) -> DataFrame:
        """Return all stored spans for ``trace_ids``, which should be stored or materialized.

        Only partitions containing these traces are scanned. With at most ``max_listed_keys``
        matching index entries, predicate pushdown also skips unrelated row groups.
        """
        index_entries = materialize(self.index.find(trace_ids, max_listed_keys))
        days, n_entries = index_entries.agg(collect_set("day"), count("*")).first()
        spans = self.spans.read_with_day().where(col("day").isin(days)).drop("day")
        if n_entries > max_listed_keys:
            return get_traces(spans, index_entries)
        return get_traces(spans, [entry.trace_id for entry in index_entries.collect()])
