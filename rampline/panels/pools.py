"""Panels for database and HTTP client connection pools and their request metrics."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, try_divide

from rampline.functions.labels import label
from rampline.functions.numbers import clamp_min
from rampline.functions.times import MINUTE, TICK
from rampline.keys import SERVICE_KEYS
from rampline.operators.frames import union_by_name
from rampline.operators.ranges import align_to_grid, counter_rates, instant_rates
from rampline.operators.samples import Samples, select_series
from rampline.operators.vectors import (
    aggregate_by,
    combine_series,
    filter_by_value,
    when_metric,
)

DB_POOL = "hikaricp_connections_"
DB_POOL_PHASES = ("acquire", "usage", "creation")
DB_POOL_TIMERS = [
    f"{DB_POOL}{phase}_seconds_{stat}"
    for phase in DB_POOL_PHASES
    for stat in ("sum", "count")
]
DB_POOL_TIMEOUTS = DB_POOL + "timeout_total"

HTTP_POOL = "httpcomponents_httpclient_pool_"
HTTP_POOL_GAUGES = [
    HTTP_POOL + name
    for name in ("total_connections", "total_max", "total_pending", "route_max_default")
]
HTTP_TIMERS = [
    f"http_{side}_requests_seconds_{stat}"
    for side in ("server", "client")
    for stat in ("count", "sum")
]


def db_pool_connections(
    samples: Samples,
    step: timedelta = TICK,
    states: tuple[str, ...] = ("active", "idle", "pending"),
) -> DataFrame:
    """Compute the mean number of database connections in each of ``states``, per pool and pod."""
    gauges = select_series(
        samples, [DB_POOL + state for state in states], labels=["pool", "pod"]
    )
    means = {state: avg(when_metric(DB_POOL + state)) for state in states}
    return aggregate_by(
        align_to_grid(gauges, step), [*SERVICE_KEYS, "pool", "pod"], **means
    )


def db_pool_timings(samples: Samples, step: timedelta = TICK) -> DataFrame:
    """Compute connection acquire, usage and creation times (s) and query and timeout rates."""
    counters = select_series(samples, [*DB_POOL_TIMERS, DB_POOL_TIMEOUTS])
    rates_df = union_by_name(
        instant_rates(select_series(counters, DB_POOL_TIMERS), 2 * MINUTE, step),
        counter_rates(select_series(counters, DB_POOL_TIMEOUTS), 2 * MINUTE, step),
    )

    def rate(metric: str) -> Column:
        return F.max(when_metric(DB_POOL + metric, "rate"))

    aggregates = {
        f"{phase}_s": try_divide(
            rate(f"{phase}_seconds_sum"), rate(f"{phase}_seconds_count")
        )
        for phase in DB_POOL_PHASES
    }
    aggregates.update(
        queries_per_s=rate("usage_seconds_count"), timeouts_per_s=rate("timeout_total")
    )
    timings_df = aggregate_by(rates_df, [*SERVICE_KEYS, "label_set"], **aggregates)
    return timings_df.dropna(how="all", subset=list(aggregates))


def saturated_db_pools(
    samples: Samples, step: timedelta = TICK, threshold: float = 0.8
) -> DataFrame:
    """Return the ticks where an instance's pool utilization (``in_use``) exceeds ``threshold``.

    The pool alert averages over a service's instances, which can mask a single saturated one.
    """
    gauges = select_series(samples, [DB_POOL + "active", DB_POOL + "max"])
    active_df, max_size_df = (
        align_to_grid(select_series(gauges, DB_POOL + name), step)
        for name in ("active", "max")
    )
    utilization_df = combine_series(
        active_df, "/", max_size_df, [*SERVICE_KEYS, "label_set"]
    )
    return filter_by_value(utilization_df, ">", threshold).withColumnRenamed(
        "value", "in_use"
    )


def http_pool_usage(samples: Samples, step: timedelta = TICK) -> DataFrame:
    """Compute pool utilization (leased / max), limits and pending requests per HTTP client."""
    connections, total_max, pending, route_max = HTTP_POOL_GAUGES
    gauges = select_series(
        samples,
        HTTP_POOL_GAUGES,
        (col("metric") != connections) | (label("state") == "leased"),
        labels=["httpclient"],
    )
    return aggregate_by(
        align_to_grid(gauges, step),
        [*SERVICE_KEYS, "httpclient"],
        in_use=avg(when_metric(connections))
        / avg(clamp_min(when_metric(total_max), 1.0)),
        total_max=avg(when_metric(total_max)),
        pending=avg(when_metric(pending)),
        route_max=avg(when_metric(route_max)),
    ).dropna(how="all", subset=["total_max", "pending", "route_max"])


def http_requests(samples: Samples, step: timedelta = TICK) -> DataFrame:
    """Compute request rate, 5xx rate and mean latency for inbound and outbound HTTP requests."""
    timers = select_series(samples, HTTP_TIMERS, labels=["uri", "status"])
    rates_df = counter_rates(timers, MINUTE, step)
    request_metrics_df = rates_df.selectExpr(
        "*",
        "if(startswith(metric, 'http_server'), 'server', 'client') AS side",
        "if(endswith(metric, '_count'), rate, NULL) AS requests",
        "if(endswith(metric, '_sum'), rate, NULL) AS seconds",
    )
    return aggregate_by(
        request_metrics_df,
        [*SERVICE_KEYS, "side", "uri"],
        requests_per_s=F.sum("requests"),
        errors_per_s=expr(
            "coalesce(sum(if(startswith(status, '5'), requests, NULL)), 0)"
        ),
        mean_s=try_divide(F.sum("seconds"), F.sum("requests")),
    ).dropna(subset=["requests_per_s"])
