"""DuckDB reference queries for the alert jobs."""

from rampline.plans.common_sql import FINISHED_RUNS, SCOPE, SERVICE, label_columns
from rampline.plans.dashboards_sql import (
    CONTAINER_CPU_OF_LIMIT,
    CPU_THROTTLING,
    RESTARTS_FILTER,
)
from rampline.plans.metrics_sql import align_to_ticks, deltas

_GROUP_KEY = f"alert_name, {SERVICE}, pool"
_TARGET_KEY = f"{SCOPE}, namespace, pod, container"

ALERT_EPISODES = f"""
WITH firings AS (
    SELECT if(metric LIKE 'jvm%', 'gc_pause', 'tasks_queued') AS alert_name, {SCOPE},
           '' AS service, '' AS pool, tick_ts, avg(value) AS tested
    FROM ({align_to_ticks("metric IN ('jvm_gc_pause_seconds_max', 'executor_queued_tasks')")})
    GROUP BY ALL HAVING tested > 50
    UNION ALL
    SELECT 'pool_usage', {SERVICE}, {label_columns("pool")}, tick_ts,
           floor(100 * avg(value) FILTER (metric LIKE '%active')
                 / nullif(avg(value) FILTER (metric LIKE '%max'), 0) + 0.5) AS tested
    FROM ({align_to_ticks("metric IN ('hikaricp_connections_active', 'hikaricp_connections_max')")})
    GROUP BY ALL HAVING tested > 80)
SELECT {_GROUP_KEY}, min(tick_ts) AS start_ts, max(tick_ts) + INTERVAL 15 SECOND AS end_ts,
       max(tested) AS peak_value, 'warning' AS severity
FROM (SELECT *, epoch(tick_ts) - 15 * row_number() OVER (PARTITION BY {_GROUP_KEY} ORDER BY tick_ts)
                AS episode
      FROM firings)
GROUP BY {_GROUP_KEY}, episode"""

RUN_ALERTS = f"""
SELECT run_id, alert_name, service, pool, e.start_ts AS alert_start_ts, e.end_ts AS alert_end_ts,
       (epoch_us(least(e.end_ts, r.end_ts)) - epoch_us(greatest(e.start_ts, r.start_ts))) / 1e6
           AS overlap_s
FROM ({ALERT_EPISODES}) e JOIN ({FINISHED_RUNS}) r USING ({SCOPE})
WHERE e.start_ts < r.end_ts AND e.end_ts > r.start_ts"""

NOTIFICATIONS = f"""
WITH ticks AS (
    SELECT alert_name, tick_ts, count(*) AS members,
           count(*) FILTER (tick_ts = start_ts) AS new_members
    FROM (SELECT *, unnest(range(start_ts, end_ts, INTERVAL 15 SECOND)) AS tick_ts
          FROM ({ALERT_EPISODES}))
    GROUP BY ALL)
SELECT alert_name, tick_ts, tick_ts + INTERVAL 1 SECOND AS notify_ts,
       CASE WHEN lag(tick_ts) OVER w IS DISTINCT FROM tick_ts - INTERVAL 15 SECOND THEN 'start'
            WHEN new_members > 0 THEN 'new_member'
            WHEN (epoch(tick_ts) - epoch(max(if(new_members > 0, tick_ts, NULL)) OVER w))
                 % 10800 = 0 THEN 'repeat' END AS reason,
       members, new_members
FROM ticks WINDOW w AS (PARTITION BY alert_name ORDER BY tick_ts) QUALIFY reason IS NOT NULL"""

# No rule's pending period exceeds its evaluation interval, so a second consecutive breach
# always alerts.
ALERT_STATE_CHANGES = f"""
WITH restarts AS (
    SELECT {SCOPE}, {label_columns("namespace", "pod", "container")}, tick_ts, delta
    FROM ({deltas(RESTARTS_FILTER, 10)})),
tests AS (
    SELECT alert_name, {_TARGET_KEY}, tick_ts, max(tested) AS value,
           coalesce(max(tested) > max(threshold), false) AS breached
    FROM (SELECT 'cpu' AS alert_name, {_TARGET_KEY}, tick_ts, pct AS tested, 90 AS threshold
          FROM ({CONTAINER_CPU_OF_LIMIT}) WHERE epoch(tick_ts) % 60 = 0
          UNION ALL
          SELECT 'throttling', {_TARGET_KEY}, tick_ts, ratio_1m, 0.5
          FROM ({CPU_THROTTLING}) WHERE epoch(tick_ts) % 60 = 0 AND ratio_1m IS NOT NULL
          UNION ALL
          SELECT 'restart', {_TARGET_KEY}, tick_ts, delta, 0 FROM restarts
          UNION ALL
          SELECT 'restart', {_TARGET_KEY}, tick_ts + INTERVAL 10 SECOND, NULL, 0 FROM restarts)
    GROUP BY ALL),
states AS (
    SELECT *, CASE WHEN NOT breached THEN 'ok'
                   WHEN lag(breached) OVER (PARTITION BY alert_name, {_TARGET_KEY} ORDER BY tick_ts)
                   THEN 'alerting' ELSE 'pending' END AS new_state
    FROM tests)
SELECT alert_name, {_TARGET_KEY}, tick_ts,
       lag(new_state, 1, 'ok') OVER (PARTITION BY alert_name, {_TARGET_KEY} ORDER BY tick_ts)
           AS old_state,
       new_state, value
FROM states QUALIFY old_state <> new_state"""
