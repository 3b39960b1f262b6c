"""Jobs that evaluate the built-in alert rules on stored metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import greatest

from rampline.functions.labels import fill_null_keys
from rampline.functions.times import HOUR, floor_time, shift_time
from rampline.keys import SCOPE_KEYS
from rampline.operators import alerts
from rampline.operators.frames import full_outer_join_all, lookup_literal
from rampline.operators.ranges import LOOKBACK
from rampline.operators.samples import selector
from rampline.panels import alert_rules
from rampline.parallel import run_concurrently
from rampline.plans.metrics import read_samples
from rampline.scratch import materialize, resolve_output_folder
from rampline.sources.inputs import read_table
from rampline.sources.slices import Slice
from rampline.sources.storage import DayTable

_COVERAGE_SCHEMA = """
    system_under_test string, test_environment string, start_ts timestamp, n_samples bigint"""


def metric_alert_episodes(spark: SparkSession, data_dir: str | Slice) -> DataFrame:
    """Evaluate metric alert rules every 15 seconds and merge consecutive firings into episodes."""
    return alert_rules.build_metric_episodes(read_samples(spark, data_dir))


def panel_alert_states(spark: SparkSession, data_dir: str | Slice) -> DataFrame:
    """Return each container's ok/pending/alerting transitions for CPU, throttling and restarts."""
    return alert_rules.get_container_state_transitions(read_samples(spark, data_dir))


def alerts_for_runs(spark: SparkSession, data_dir: str | Slice) -> DataFrame:
    """Join alert episodes to the test runs that they overlap."""
    runs_df = read_table(spark, data_dir, "test_runs")
    run_alerts_df = alerts.join_alerts_to_runs(
        metric_alert_episodes(spark, data_dir), runs_df
    )
    return run_alerts_df.drop(*SCOPE_KEYS, "peak_value", "severity")


def _refresh_stored_episodes(samples_df: DataFrame, out_dir: str) -> DataFrame:
    """Refresh the ``alert_episodes`` table and return its contents.

    ``alert_coverage`` tracks the highest sample count seen per scope and hour. This distinguishes
    episodes whose samples have expired from episodes invalidated by a data correction.
    """
    spark = samples_df.sparkSession
    hour_keys = [*SCOPE_KEYS, "start_ts"]
    episode_table = DayTable(
        spark, f"{out_dir}/alert_episodes", "start_ts", ["alert_name"]
    )
    coverage_table = DayTable(
        spark, f"{out_dir}/alert_coverage", "start_ts", schema=_COVERAGE_SCHEMA
    )
    hourly_counts_df = (
        samples_df.where(
            selector(alert_rules.get_required_metrics(alert_rules.METRIC_RULES))
        )
        .groupBy(*fill_null_keys(*SCOPE_KEYS), floor_time("ts", HOUR).alias("start_ts"))
        .count()
    )
    coverage_df = full_outer_join_all(
        [hourly_counts_df, coverage_table.read()], hour_keys
    )
    max_counts_df = coverage_df.withColumn("n_samples", greatest("count", "n_samples"))
    if episode_table.is_new():
        run_concurrently(
            spark,
            lambda: episode_table.replace_days(
                alert_rules.build_metric_episodes(samples_df)
            ),
            lambda: coverage_table.replace_days(max_counts_df),
        )
        return episode_table.read()
    gaps_df = coverage_df.where("coalesce(count, 0) < n_samples")
    gaps_df = materialize(
        gaps_df.select(*hour_keys, shift_time("start_ts", HOUR).alias("end_ts"))
    )
    recomputed_df = alert_rules.build_metric_episodes(samples_df)
    episodes_df = alerts.reconcile_episodes(
        episode_table.read(), recomputed_df, gaps_df, LOOKBACK
    )
    coverage_table.replace_days(max_counts_df)
    return episode_table.replace_days(
        episodes_df, covering=episode_table.read().select("start_ts")
    ).read()


def alert_notifications(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group firing alerts by name, throttle repeats, and append due notifications to an outbox.

    Writes ``alert_episodes``, ``outbox_members`` and ``outbox`` in that order, so consumers can
    always find a notification's members. Existing notifications are not appended again, and an
    episode keeps its start time after its earliest samples expire.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    episodes_df = _refresh_stored_episodes(read_samples(spark, data_dir), out_dir)
    notifications_df = materialize(alerts.schedule_notifications(episodes_df))
    keys = ["alert_name", "tick_ts"]
    summary = lookup_literal(
        {rule.name: rule.summary for rule in alert_rules.METRIC_RULES}, "alert_name"
    )
    DayTable(spark, f"{out_dir}/outbox_members", "tick_ts").append_new(
        alerts.get_notification_members(notifications_df, episodes_df).withColumn(
            "summary", summary
        ),
        [*keys, *SCOPE_KEYS, "service", "pool"],
    )
    return (
        DayTable(spark, f"{out_dir}/outbox", "tick_ts")
        .append_new(notifications_df, keys)
        .read()
    )
