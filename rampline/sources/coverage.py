"""The coverage ledger, which tracks telemetry completeness per run and raw table.

Retention is controlled upstream, and a table's oldest row does not show whether a given run is
complete. Each run's rows are therefore counted at snapshot time and again when the run is needed.

``complete``  The run has rows, with none missing at either end. Rows may have been corrected.
``expired``   The row count has dropped and the rows start later or end earlier, or none remain.
``empty``     The run has never had rows in this table.
"""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct, when

from rampline.functions.labels import fill_null_keys
from rampline.functions.times import BUCKET, to_micros
from rampline.keys import SCOPE_KEYS
from rampline.operators.frames import literal_rows, alias_columns, union_by_name
from rampline.operators.packing import pack_by_interval
from rampline.operators.ranges import LONGEST_WINDOW
from rampline.operators.runs import assign_packs_to_runs, with_lead_in
from rampline.sources.storage import RunTable

LEDGER_KEY = ["run_id", "raw_table"]
LEDGER_SCHEMA = """
    run_id string, raw_table string, start_ts timestamp, end_ts timestamp,
    n_rows bigint, first_ts timestamp, last_ts timestamp, status string"""

# The (before, after) margins of input around a run that are needed to compute its points.
TIME_MARGINS = {
    "panel_points": (timedelta(0), timedelta(0)),
    "load_requests": (timedelta(0), BUCKET),
    "agent_points": (timedelta(0), BUCKET),
    "metric_samples": (LONGEST_WINDOW, timedelta(0)),
    "log_entries": (LONGEST_WINDOW, timedelta(0)),
}

_STAT_COLUMNS = ("start_ts", "end_ts", "n_rows", "first_ts", "last_ts")

# Rows excluded by a correction to the run's time range do not count as expired.
_STATUS = """
    CASE WHEN now.n_rows = 0 THEN if(was.n_rows > 0, 'expired', 'empty')
         WHEN is_trusted OR was.start_ts != now.start_ts OR was.end_ts != now.end_ts THEN 'complete'
         WHEN now.n_rows < was.n_rows AND (now.first_ts > was.first_ts OR now.last_ts < was.last_ts)
              THEN 'expired'
         ELSE 'complete' END"""


def compute_coverage_stats(
    runs: DataFrame, raw_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute the current row count and the first and last timestamp per run and raw table.

    Only scope and timestamp columns are read. Timestamps are packed by interval before being
    joined to the runs of their scope.
    """
    margins = [
        {
            "raw_table": name,
            "before": to_micros(TIME_MARGINS[name][0]),
            "after": to_micros(TIME_MARGINS[name][1]),
        }
        for name in raw_tables
    ]
    entries = runs.select(
        "*", literal_rows(margins, "raw_table string, before long, after long")
    )
    padded_runs = with_lead_in(entries).withColumns(
        {
            "start_ts": expr("timestamp_micros(unix_micros(start_ts) - before)"),
            "end_ts": expr("timestamp_micros(unix_micros(end_ts) + after)"),
        }
    )
    timestamp_dfs = [
        df.select(lit(name).alias("raw_table"), *fill_null_keys(*SCOPE_KEYS), "ts")
        for name, df in raw_tables.items()
    ]
    packs = pack_by_interval(union_by_name(*timestamp_dfs))
    n_rows = union_by_name(*timestamp_dfs).count()
    matched = assign_packs_to_runs(
        packs, padded_runs, on=["raw_table", *SCOPE_KEYS], n_rows=n_rows
    )
    aggregates = alias_columns(
        n_rows=count("ts"), first_ts=F.min("ts"), last_ts=F.max("ts")
    )
    return (
        union_by_name(
            matched.select(*LEDGER_KEY, "ts"),
            entries.select(*LEDGER_KEY, "start_ts", "end_ts"),
        )
        .groupBy(*LEDGER_KEY)
        .agg(
            *alias_columns(start_ts=F.max("start_ts"), end_ts=F.max("end_ts")),
            *aggregates,
        )
    )


class CoverageLedger:
    """The ``<parent_dir>/coverage`` table. Each entry stores the statistics from snapshot time."""

    def __init__(self, spark: SparkSession, parent_dir: str):
        self.table = RunTable(spark, f"{parent_dir}/coverage", LEDGER_SCHEMA)

    def review(self, coverage_stats: DataFrame, trust_input: bool = False) -> DataFrame:
        """Return each entry's ``status`` with its current (``now``) and recorded (``was``) stats.

        With ``trust_input``, any entry that has rows is treated as complete.
        """
        current = coverage_stats.select(
            *LEDGER_KEY, struct(*_STAT_COLUMNS).alias("now")
        )
        if self.table.is_new():
            comparison = current.withColumn("was", expr("if(false, now, NULL)"))
            comparison = comparison.withColumn(
                "former_status", lit(None).cast("string")
            )
        else:
            recorded = self.table.read().select(
                *LEDGER_KEY,
                *alias_columns(was=struct(*_STAT_COLUMNS), former_status=col("status")),
            )
            comparison = current.join(recorded, LEDGER_KEY, "left")
        comparison = comparison.withColumn("is_trusted", lit(trust_input))
        return comparison.withColumn("status", expr(_STATUS))

    def record(
        self, reviewed: DataFrame, runs: DataFrame, is_refreshed: Column
    ) -> None:
        """Upsert the statuses, updating statistics only for initial and refreshed snapshots."""
        stats = when(is_refreshed | expr("was IS NULL OR was.n_rows = 0"), col("now"))
        entries = reviewed.withColumn("figures", stats.otherwise(col("was")))
        changed = entries.where("NOT (figures <=> was AND status <=> former_status)")
        changed = changed.select(*LEDGER_KEY, "figures.*", "status")
        if self.table.is_new():
            self.table.replace_runs(changed.select("*", RunTable.run_day()), runs)
        elif not changed.isEmpty():
            runs = runs.join(changed, "run_id", "left_semi")
            unchanged = self.table.read().join(changed, LEDGER_KEY, "left_anti")
            self.table.replace_runs(changed.unionByName(unchanged), runs)
