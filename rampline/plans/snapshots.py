"""Jobs that manage snapshots, which retain a run's panel points after its raw telemetry expires."""

from collections.abc import Sequence
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, when

from rampline.functions.times import shift_time
from rampline.operators import bindings, checks
from rampline.operators.frames import union_by_name
from rampline.operators.runs import (
    filter_finished_runs,
    get_reference_pairs,
    get_run_points,
)
from rampline.parallel import run_concurrently, materialize_all
from rampline.plans.checks import VERDICT_SCHEMA, read_rules
from rampline.plans.selection import Selection
from rampline.scratch import resolve_output_folder
from rampline.sources.coverage import (
    TIME_MARGINS,
    CoverageLedger,
    compute_coverage_stats,
)
from rampline.sources.inputs import read_table
from rampline.sources.retention import RETENTION_POLICIES
from rampline.sources.snapshots import SNAPSHOT_RETENTION, Capture, SnapshotStore

# Panels chart metrics, so raw panel points have the same retention period as metric samples.
RAW_RETENTION = RETENTION_POLICIES["metric_samples"].lifetime

# Evaluate retention at fixed timestamps rather than wall-clock time, so that jobs are reproducible.
DEFAULT_EXPIRY_TIME = datetime(2025, 6, 22, 6, tzinfo=timezone.utc)
DEFAULT_AS_OF_TIMES = (
    datetime(2025, 4, 14, 6, tzinfo=timezone.utc),
    DEFAULT_EXPIRY_TIME,
)


def snapshot_runs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Snapshot each run's panel data and retain it for 90 days, longer than the raw telemetry.

    An existing snapshot is overwritten only if its run is in ``run_ids``. It is replaced with the
    run's current raw points, even if they are incomplete; a run with none keeps its snapshot.
    """
    runs = filter_finished_runs(read_table(spark, data_dir, "test_runs"))
    store = SnapshotStore(spark, resolve_output_folder(spark, out_dir))
    if run_ids is None:
        return _backfill_snapshots(store, runs, data_dir).read_panel_points()
    runs = runs.where(col("run_id").isin(list(run_ids)))
    capture = Selection(runs, runs, is_partial=True).capture_panel_points(data_dir)
    store.keep(capture, runs, retaken=runs, trust_input=True)
    return store.read_panel_points(runs)


def _backfill_snapshots(
    store: SnapshotStore, runs: DataFrame, data_dir: str
) -> SnapshotStore:
    """Create any missing snapshots and return ``store``. Existing points are left unchanged."""
    raw_points = read_table(runs.sparkSession, data_dir, "panel_points")
    store.keep(Capture.of_panel_points(raw_points, runs), runs)
    return store


def snapshot_coverage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report per run and raw table whether its telemetry is complete, has expired or never existed.

    ``n_rows`` is the current input row count, and ``snapshot_rows`` is the count when the run was
    snapshotted in ``out_dir``. This job is read-only.
    """
    runs = filter_finished_runs(read_table(spark, data_dir, "test_runs"))
    stats = compute_coverage_stats(
        runs, {name: read_table(spark, data_dir, name) for name in TIME_MARGINS}
    )
    coverage = CoverageLedger(spark, resolve_output_folder(spark, out_dir)).review(
        stats
    )
    stat_exprs = [
        "now.n_rows",
        "now.first_ts",
        "now.last_ts",
        "was.n_rows AS snapshot_rows",
    ]
    return coverage.selectExpr("run_id", "raw_table", "status", *stat_exprs)


def expire_snapshots(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: datetime = DEFAULT_EXPIRY_TIME,
) -> DataFrame:
    """Expire snapshots past their 90-day retention at ``now`` and report what is kept or removed.

    The input is read only to backfill a store that has never held a snapshot.
    """
    store = SnapshotStore(spark, resolve_output_folder(spark, out_dir))
    if store.table.is_new() and store.expiry.limit() is None:
        _backfill_snapshots(
            store,
            filter_finished_runs(read_table(spark, data_dir, "test_runs")),
            data_dir,
        )
    return store.expire(now)


def _evaluate_as_of(
    spark: SparkSession,
    data_dir: str,
    store: SnapshotStore,
    out_dir: str,
    as_of: datetime,
) -> DataFrame:
    raw_cutoff = as_of - RAW_RETENTION
    source = (
        when(col("start_ts") >= raw_cutoff, "raw")
        .when(shift_time("end_ts", SNAPSHOT_RETENTION) < as_of, "expired")
        .otherwise("snapshot")
    )
    runs = filter_finished_runs(read_table(spark, data_dir, "test_runs")).withColumn(
        "source", source
    )
    unexpired_runs = runs.where("source != 'expired'")
    rules = read_rules(spark, data_dir)
    raw_points = read_table(spark, data_dir, "panel_points", [(raw_cutoff, None)])
    snapshot_points = store.read_panel_points().where(col("expires_ts") >= as_of)
    points = union_by_name(
        get_run_points(raw_points, runs.where("source = 'raw'")),
        snapshot_points.join(runs.where("source = 'snapshot'"), "run_id", "left_semi"),
    ).where(checks.is_checked_panel(rules.checks))
    references = runs.selectExpr(
        "run_id AS reference_run_id", "source AS reference_source"
    )
    requirements, reference_pairs = materialize_all(
        checks.check_requirements(
            points, bindings.get_applicable_checks(unexpired_runs, rules)
        ),
        get_reference_pairs(runs).join(references, "reference_run_id", "left"),
    )

    # Include expired runs, so that any results an earlier call stored for them are deleted.
    selection = Selection(runs, runs, is_partial=False)
    results_dir = f"{out_dir}/judged_at_{as_of.astimezone(timezone.utc):%Y%m%dT%H%M%SZ}"
    comparisons = checks.check_comparisons(requirements, reference_pairs).withColumn(
        "status", expr("if(reference_source <=> 'expired', 'lost', status)")
    )
    comparisons = selection.store(comparisons, f"{results_dir}/comparison_results")
    verdicts = checks.run_verdicts(unexpired_runs, requirements, comparisons)
    verdicts = selection.store(verdicts, f"{results_dir}/verdicts", VERDICT_SCHEMA)

    def get_reference_source(reference_type: str):
        return F.max(when(col("against") == reference_type, col("reference_source")))

    combined_results = union_by_name(
        unexpired_runs.select("run_id", "source"),
        reference_pairs.select("run_id", "against", "reference_source"),
        comparisons.select("run_id", "status"),
        verdicts.select("run_id", "verdict"),
    )
    statuses = ("passed", "failed", "skipped", "lost")
    summaries = combined_results.groupBy(lit(as_of).alias("as_of"), "run_id").agg(
        F.max("source").alias("source"),
        *[
            get_reference_source(name).alias(f"{name}_source")
            for name in ("previous", "baseline")
        ],
        *[count_if(col("status") == status).alias(status) for status in statuses],
        F.max("verdict").alias("verdict"),
    )
    return summaries.where("source IS NOT NULL")


def judge_from_snapshots(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    moments: Sequence[datetime] = DEFAULT_AS_OF_TIMES,
) -> DataFrame:
    """Evaluate runs as of each time in ``moments``, using snapshots where raw points have expired.

    Missing snapshots in ``out_dir`` are backfilled first; existing snapshots are never modified.
    A comparison against a run whose snapshot has also expired is marked ``lost`` and does not count
    as a failure. Writes ``comparison_results`` and ``verdicts`` under ``judged_at_<timestamp>``.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    runs = filter_finished_runs(read_table(spark, data_dir, "test_runs"))
    store = _backfill_snapshots(SnapshotStore(spark, out_dir), runs, data_dir)
    evaluate = partial(_evaluate_as_of, spark, data_dir, store, out_dir)
    return union_by_name(
        *run_concurrently(spark, *[partial(evaluate, as_of) for as_of in set(moments)])
    )
