"""Built-in alert rules and their evaluation against metric samples."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lit, struct, when

from rampline.functions.numbers import bounded_mean, rounded_percent
from rampline.functions.times import MINUTE, SECOND, TICK, to_micros, shift_time
from rampline.keys import CONTAINER_KEYS, SCOPE_KEYS
from rampline.operators.alerts import build_firing_episodes, get_state_transitions
from rampline.operators.frames import alias_columns, union_by_name
from rampline.operators.ranges import align_to_grid
from rampline.operators.samples import Samples, select_series
from rampline.operators.vectors import aggregate_by
from rampline.panels import cluster


@dataclass(frozen=True)
class MetricRule:
    """Fires immediately when the mean of ``metric`` per scope and ``by`` exceeds ``threshold``.

    If ``percent_of`` is set, the mean is evaluated as a rounded percentage of that metric's mean.
    """

    name: str
    metric: str
    threshold: float
    percent_of: str | None = None
    by: tuple[str, ...] = ()
    severity: str = "warning"
    summary: str = ""

    @property
    def metrics(self) -> list[str]:
        """The metrics that the rule reads."""
        return [self.metric, self.percent_of] if self.percent_of else [self.metric]


METRIC_RULES = (
    MetricRule(
        "gc_pause",
        "jvm_gc_pause_seconds_max",
        50,
        summary="Long garbage collection pause",
    ),
    MetricRule(
        "pool_usage",
        "hikaricp_connections_active",
        80,
        percent_of="hikaricp_connections_max",
        by=("service", "pool"),
        summary="Database connection pool nearly full",
    ),
    MetricRule(
        "tasks_queued", "executor_queued_tasks", 50, summary="Executor tasks piling up"
    ),
)


def get_required_metrics(rules: Sequence["MetricRule | ContainerRule"]) -> list[str]:
    """Return the sorted, distinct names of the metrics that ``rules`` read."""
    return sorted({metric for rule in rules for metric in rule.metrics})


def evaluate_metric_rules(
    samples: Samples, rules: Sequence[MetricRule] = METRIC_RULES, step: timedelta = TICK
) -> DataFrame:
    """Evaluate all rules in one scan and return the firing ticks with their ``value``.

    Grouping columns that a rule does not use are set to an empty string.
    """
    group_keys = list(dict.fromkeys(name for rule in rules for name in rule.by))
    gauges = select_series(
        samples,
        get_required_metrics(rules),
        labels=[n for n in group_keys if n != "service"],
    )

    def build_rule_struct(rule: MetricRule) -> Column:
        fields = alias_columns(
            alert_name=lit(rule.name),
            severity=lit(rule.severity),
            threshold=lit(float(rule.threshold)),
            is_percent=lit(rule.percent_of is not None),
            is_whole=col("metric") != rule.metric,
            **{name: col(name) if name in rule.by else lit("") for name in group_keys},
        )
        return when(col("metric").isin(rule.metrics), struct(*fields))

    rule_inputs = (
        align_to_grid(gauges, step)
        .select(
            *SCOPE_KEYS,
            "tick_ts",
            "value",
            inline(array(*map(build_rule_struct, rules))),
        )
        .where("alert_name IS NOT NULL")
    )
    metric_mean = bounded_mean(expr("if(is_whole, NULL, value)"))
    denominator = bounded_mean(expr("if(is_whole, value, NULL)"))
    evaluations = aggregate_by(
        rule_inputs,
        ["alert_name", *SCOPE_KEYS, *group_keys, "severity", "threshold", "is_percent"],
        value=when(
            col("is_percent"), rounded_percent(metric_mean, denominator)
        ).otherwise(metric_mean),
    )
    return evaluations.where("value > threshold").drop("threshold", "is_percent")


def build_metric_episodes(
    samples: Samples, rules: Sequence[MetricRule] = METRIC_RULES, step: timedelta = TICK
) -> DataFrame:
    """Return the continuous firing intervals for each rule and group."""
    episodes = build_firing_episodes(evaluate_metric_rules(samples, rules, step), step)
    return episodes.select(*episodes.drop("severity").columns, "severity")


@dataclass(frozen=True)
class ContainerRule:
    """Checks whether a container's value exceeds ``threshold``, at the interval set by ``every``.

    ``values`` maps ``metrics`` samples and a step to ``CONTAINER_KEYS``, ``tick_ts`` and ``value``.
    A breach alerts after ``hold``. Missing data resets the state to ok unless ``keeps_state``.
    """

    name: str
    metrics: tuple[str, ...]
    values: Callable[[Samples, timedelta], DataFrame]
    threshold: float
    every: timedelta
    hold: timedelta
    keeps_state: bool = True


def _cpu_percent(samples: Samples, step: timedelta) -> DataFrame:
    return cluster.container_cpu_of_limit(samples, step).withColumnRenamed(
        "pct", "value"
    )


def _throttled_ratio(samples: Samples, step: timedelta) -> DataFrame:
    return cluster.cpu_throttling(samples, step, value=MINUTE)


def _recent_restarts(samples: Samples, step: timedelta) -> DataFrame:
    return cluster.recent_restarts(samples, step).withColumnRenamed("delta", "value")


CONTAINER_RULES = (
    ContainerRule(
        "cpu",
        (cluster.CPU_USAGE, cluster.LIMITS),
        _cpu_percent,
        threshold=90,
        every=MINUTE,
        hold=30 * SECOND,
    ),
    ContainerRule(
        "throttling",
        (cluster.THROTTLED_PERIODS, cluster.CPU_PERIODS),
        _throttled_ratio,
        threshold=0.5,
        every=MINUTE,
        hold=30 * SECOND,
    ),
    ContainerRule(
        "restart",
        (cluster.RESTARTS,),
        _recent_restarts,
        threshold=0,
        every=10 * SECOND,
        hold=10 * SECOND,
        keeps_state=False,
    ),
)

TARGET_KEY = ("alert_name", *CONTAINER_KEYS)
CHANGE_COLUMNS = (*TARGET_KEY, "tick_ts", "old_state", "new_state", "value")


def evaluate_container_rules(
    samples: Samples, rules: Sequence[ContainerRule] = CONTAINER_RULES
) -> DataFrame:
    """Evaluate the maximum value per ``TARGET_KEY`` and tick, for ``get_state_transitions``."""
    series = select_series(samples, get_required_metrics(rules))

    def compute_rule_values(rule: ContainerRule) -> DataFrame:
        values = rule.values(series, rule.every)
        points = [struct("tick_ts", "value")]
        if not rule.keeps_state:
            # Emit a null at the next tick so the rule is evaluated once more after the series ends.
            next_tick = shift_time("tick_ts", rule.every)
            points.append(
                struct(
                    *alias_columns(tick_ts=next_tick, value=lit(None).cast("double"))
                )
            )
        return values.select(
            lit(rule.name).alias("alert_name"),
            *CONTAINER_KEYS,
            inline(array(*points)),
            lit(float(rule.threshold)).alias("threshold"),
            lit(to_micros(rule.hold)).cast("long").alias("hold_us"),
        )

    evaluations = aggregate_by(
        union_by_name(*map(compute_rule_values, rules)),
        [*TARGET_KEY, "threshold", "hold_us"],
        value=F.max("value"),
    )
    return evaluations.withColumn("breached", expr("(value > threshold) IS TRUE")).drop(
        "threshold"
    )


def get_container_state_transitions(
    samples: Samples, rules: Sequence[ContainerRule] = CONTAINER_RULES
) -> DataFrame:
    """Return each container's state transitions between ok, pending and alerting."""
    return get_state_transitions(
        evaluate_container_rules(samples, rules), TARGET_KEY
    ).select(*CHANGE_COLUMNS)
