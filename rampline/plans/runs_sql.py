"""DuckDB reference queries for the run reporting jobs."""

from rampline.plans.alerts_sql import RUN_ALERTS
from rampline.plans.common_sql import FINISHED_RUNS, REFERENCE_RUNS, join_to_runs
from rampline.plans.logs_sql import SLOW_QUERIES
from rampline.plans.metrics_sql import STORED_SAMPLES
from rampline.plans.requests_sql import UNIFIED_REQUESTS


def config_changes_since(reference_col: str) -> str:
    """Build SQL to diff each run's config against the run identified by ``reference_col``."""
    return f"""
    WITH items AS (
        SELECT run_id AS owner, coalesce(array_to_string(list_sort(list_distinct(tags)), ','), '')
               AS tag_set, config_key, max(config_value) AS value
        FROM run_config GROUP BY ALL),
    pairs AS (SELECT run_id, {reference_col} FROM ({REFERENCE_RUNS}) WHERE {reference_col} IS NOT NULL)
    SELECT run_id, tag_set, config_key, {reference_col},
           CASE WHEN was.owner IS NULL THEN 'added' WHEN now.owner IS NULL THEN 'removed'
                WHEN was.value IS DISTINCT FROM now.value THEN 'changed' END AS change,
           was.value AS old_value, now.value AS new_value
    FROM (FROM pairs JOIN items ON owner = run_id) now
    FULL JOIN (FROM pairs JOIN items ON owner = {reference_col}) was
    USING (run_id, {reference_col}, tag_set, config_key)
    WHERE change IS NOT NULL"""


CONFIG_CHANGES = config_changes_since("previous_run_id")

SAMPLE_COVERAGE = f"""
SELECT run_id, metric, in_ramp_up, count(*) AS samples,
       count(DISTINCT (service, label_set)) AS series_count, min(ts) AS first_ts, max(ts) AS last_ts
FROM ({join_to_runs(STORED_SAMPLES)}) GROUP BY ALL"""

_ERROR_LINES = "SELECT * FROM log_entries WHERE labels['level'] = 'ERROR'"

RUN_OVERVIEW = f"""
WITH sent AS ({join_to_runs(UNIFIED_REQUESTS)})
SELECT run_id,
       (SELECT count(*) FROM sent WHERE run_id = r.run_id) AS requests,
       (SELECT count(*) FROM sent WHERE run_id = r.run_id AND NOT ok) AS failed_requests,
       (SELECT avg(duration_ms) FROM sent WHERE run_id = r.run_id AND ok) AS mean_ms,
       (SELECT count(*) FROM ({join_to_runs(_ERROR_LINES)}) WHERE run_id = r.run_id) AS error_lines,
       (SELECT count(*) FROM ({join_to_runs(SLOW_QUERIES)}) WHERE run_id = r.run_id) AS slow_statements,
       (SELECT count(DISTINCT trace_id) FROM trace_spans WHERE attributes['test-run-id'] = r.run_id)
           AS traces,
       (SELECT count(*) FROM ({RUN_ALERTS}) WHERE run_id = r.run_id) AS alerts
FROM ({FINISHED_RUNS}) r"""

_STACKS = f"""
SELECT run_id, coalesce(service, '') AS service, profile_type, weight,
       [f FOR f IN frames IF f IS NOT NULL] AS stack
FROM ({join_to_runs("FROM profile_samples")}) WHERE weight > 0 AND len(stack) > 0"""

FLAME_GRAPHS = f"""
WITH RECURSIVE nodes AS (
    SELECT run_id, service, profile_type, stack[:depth] AS path, stack[:depth - 1] AS parent,
           sum(if(depth = len(stack), weight, 0)) AS self_weight, sum(weight) AS total_weight
    FROM (SELECT *, unnest(range(1, len(stack) + 1)) AS depth FROM ({_STACKS})) GROUP BY ALL),
siblings AS MATERIALIZED (
    SELECT *, sum(total_weight) OVER (PARTITION BY run_id, service, profile_type, parent
                                      ORDER BY path[-1]) - total_weight AS indent
    FROM nodes),
placed AS (
    SELECT *, indent AS left_edge FROM siblings WHERE len(path) = 1
    UNION ALL
    SELECT s.*, p.left_edge + p.self_weight + s.indent
    FROM placed p JOIN siblings s
      ON (s.run_id, s.service, s.profile_type, s.parent)
       = (p.run_id, p.service, p.profile_type, p.path))
SELECT run_id, service, profile_type, len(path)::int AS depth, left_edge::bigint AS left_edge,
       path[-1] AS frame, self_weight::bigint AS self_weight, total_weight::bigint AS total_weight
FROM placed"""

PROFILE_HOTSPOTS = f"""
WITH stacks AS ({_STACKS})
SELECT *, self_weight / sum(self_weight) OVER (PARTITION BY run_id, service, profile_type)
          AS self_share
FROM (SELECT run_id, service, profile_type, frame,
             sum(if(stack[-1] = frame, weight, 0))::bigint AS self_weight,
             sum(weight)::bigint AS total_weight
      FROM (SELECT *, unnest(list_distinct(stack)) AS frame FROM stacks) GROUP BY ALL)"""

PROFILE_DIFF = f"""
WITH spots AS (SELECT * EXCLUDE (run_id), run_id AS owner FROM ({PROFILE_HOTSPOTS})
               WHERE self_weight > 0),
pairs AS (SELECT run_id, baseline_run_id FROM ({REFERENCE_RUNS}))
SELECT *, CASE WHEN baseline_weight = 0 THEN 'new' WHEN self_weight = 0 THEN 'gone'
               WHEN abs(self_share - baseline_share) < 1e-12 THEN 'same'
               ELSE if(self_share > baseline_share, 'up', 'down') END AS change
FROM (SELECT run_id, service, profile_type, frame, baseline_run_id,
             coalesce(now.self_weight, 0) AS self_weight,
             coalesce(was.self_weight, 0) AS baseline_weight,
             coalesce(now.self_share, 0) AS self_share,
             coalesce(was.self_share, 0) AS baseline_share
      FROM (FROM pairs JOIN spots ON owner = run_id) now
      FULL JOIN (FROM pairs JOIN spots ON owner = baseline_run_id) was
      USING (run_id, baseline_run_id, service, profile_type, frame))
WINDOW w AS (PARTITION BY run_id, service, profile_type)
QUALIFY max(self_weight) OVER w > 0 AND max(baseline_weight) OVER w > 0"""
