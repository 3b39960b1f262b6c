"""DuckDB reference queries for the rule provisioning and check jobs."""

from rampline.plans.common_sql import (
    FINISHED_RUNS,
    REFERENCE_RUNS,
    RUN_POINTS,
    SCOPE,
    regex_matches,
    join_to_runs,
)


def _is_valid(pattern: str) -> str:
    return (
        f"({pattern} IS NULL OR ({regex_matches('kind', f'({pattern})')}) IS NOT NULL)"
    )


_VALIDATED = f"""
SELECT *, CASE WHEN NOT is_valid THEN 'rejected'
               WHEN doc_no = max(doc_no) OVER (PARTITION BY kind, doc_id, is_valid) THEN 'current'
               ELSE 'replaced' END AS status
FROM (SELECT *, check_rule.requirement AS req, check_rule.comparison AS cmp,
             coalesce(doc_id IS NOT NULL AND CASE kind
                 WHEN 'binding' THEN {_is_valid("binding.value_regex")}
                 WHEN 'check' THEN {_is_valid("check_rule.workload_regex")}
                      AND {_is_valid("check_rule.series_regex")}
                      AND check_rule.evaluate IN ('avg', 'max')
                      AND NOT (req IS NULL AND cmp IS NULL)
                      AND (req IS NULL OR req['op'] IN ('lt', 'gt') AND isfinite(req['threshold']))
                      AND (cmp IS NULL
                           OR cmp['op'] IN ('pst', 'pst-pct') AND isfinite(cmp['allowed']))
                 ELSE kind IN ('profile', 'classification', 'compare') END, false) AS is_valid
      FROM rule_documents)"""

DOCUMENT_STATUSES = f"""
SELECT doc_no, kind, doc_id, status, check_rule.evaluate, req.op AS requirement_op,
       req.threshold AS requirement_threshold, cmp.op AS comparison_op,
       cmp.allowed AS comparison_allowed
FROM ({_VALIDATED})"""


def current(kind: str) -> str:
    """Return SQL that selects the current rule documents of the given kind."""
    return f"SELECT * FROM ({_VALIDATED}) WHERE status = 'current' AND kind = '{kind}'"


def _run_rules_sql(kind: str) -> str:
    return f"""
    SELECT r.* EXCLUDE (tags), d.* FROM test_runs r, ({current(kind)}) d
    WHERE EXISTS (FROM ({current("profile")}) p
                  WHERE p.profile = d.profile AND list_has_any(p.tags, r.tags))"""


RUN_PROFILES = f"""
SELECT DISTINCT run_id, profile FROM test_runs r, ({current("profile")}) p
WHERE profile IS NOT NULL AND list_has_any(p.tags, r.tags)"""

_APPLICABLE = f"""
SELECT *, doc_id AS check_id, check_rule.label FROM ({_run_rules_sql("check")})
WHERE {regex_matches("workload", "(coalesce(check_rule.workload_regex, ''))")}"""

APPLICABLE_CHECKS = f"""
SELECT run_id, check_id, profile, dashboard, panel_id, label FROM ({_APPLICABLE})"""

_VARIABLE_OCCURRENCES = f"""
SELECT {SCOPE}, ts, 'service' AS variable, service AS value FROM metric_samples
UNION ALL SELECT {SCOPE}, ts, 'simulation', simulation FROM load_requests
UNION ALL SELECT {SCOPE}, ts, 'container', tags['container_name'] FROM agent_points"""

DASHBOARD_INSTANCES = f"""
WITH bound AS (
    SELECT run_id, doc_id AS binding_id, dashboard, binding.split_variable AS variable,
           coalesce(binding.fixed_values, []) AS fixed,
           coalesce(variables[binding.value_regex], binding.value_regex, '') AS pattern
    FROM ({_run_rules_sql("binding")})),
discovered AS (
    SELECT run_id, variable, value FROM ({join_to_runs(_VARIABLE_OCCURRENCES)})
    UNION SELECT attributes['test-run-id'], 'request', attributes['request-name'] FROM trace_spans),
candidates AS (
    SELECT bound.*, value FROM bound JOIN discovered USING (run_id, variable) WHERE len(fixed) = 0
    UNION ALL SELECT *, unnest(fixed) FROM bound WHERE variable IS NOT NULL)
SELECT run_id, binding_id, '' AS instance, dashboard FROM bound WHERE variable IS NULL
UNION
SELECT run_id, binding_id, value, dashboard FROM candidates
WHERE value <> '' AND {regex_matches("value", "pattern")}"""

_REQUIREMENTS = f"""
WITH applicable AS (SELECT * EXCLUDE (status) FROM ({_APPLICABLE}) WHERE end_ts > start_ts),
reduced AS (
    SELECT run_id, check_id, instance, series, count(*) AS n,
           if(any_value(check_rule.evaluate) = 'avg', avg(value), max(value)) AS reduced
    FROM applicable JOIN ({RUN_POINTS}) USING (run_id, dashboard, panel_id)
    WHERE {regex_matches("series", "(coalesce(check_rule.series_regex, ''))")}
      AND NOT (in_ramp_up AND coalesce(check_rule.exclude_ramp_up, false))
    GROUP BY ALL)
SELECT applicable.*, coalesce(instance, '') AS instance, coalesce(series, '') AS series,
       coalesce(n, 0) AS n,
       coalesce(reduced, if(isfinite(check_rule.no_data_value), check_rule.no_data_value, NULL))
           AS value,
       CASE WHEN value IS NULL THEN 'no_data' WHEN req IS NULL THEN 'unchecked'
            WHEN if(req.op = 'lt', value < req.threshold, value > req.threshold) THEN 'passed'
            ELSE 'failed' END AS status
FROM applicable LEFT JOIN reduced USING (run_id, check_id)"""

REQUIREMENT_RESULTS = f"""
SELECT run_id, check_id, instance, series, n, value, status FROM ({_REQUIREMENTS})"""

COMPARISON_RESULTS = f"""
WITH results AS ({_REQUIREMENTS})
SELECT run_id, check_id, instance, series, against, reference_run_id, value, reference_value,
       CASE WHEN reference_value IS NULL THEN 'skipped'
            WHEN if(cmp.op = 'pst', value - reference_value > cmp.allowed,
                    100 * (value - reference_value) > cmp.allowed * abs(reference_value)
                    AND (cmp.abs_threshold IS NULL OR value - reference_value > cmp.abs_threshold))
            THEN 'failed' ELSE 'passed' END AS status
FROM results
JOIN (SELECT run_id, unnest(['previous', 'baseline']) AS against,
             unnest([previous_run_id, baseline_run_id]) AS reference_run_id
      FROM ({REFERENCE_RUNS})) USING (run_id)
LEFT JOIN (SELECT run_id AS reference_run_id, check_id, instance, series, value AS reference_value
           FROM results) USING (reference_run_id, check_id, instance, series)
WHERE value IS NOT NULL AND cmp IS NOT NULL"""

RUN_VERDICTS = f"""
WITH outcomes AS (
    SELECT run_id, check_id, bool_or(status = 'failed') AS is_failed,
           bool_or(status = 'no_data') AS lacks_data
    FROM (FROM ({REQUIREMENT_RESULTS}) UNION ALL BY NAME FROM ({COMPARISON_RESULTS})) GROUP BY ALL)
SELECT run_id, count(*) FILTER (NOT is_failed AND NOT lacks_data) AS passed,
       count(*) FILTER (is_failed) AS failed,
       count(*) FILTER (NOT is_failed AND lacks_data) AS no_data,
       coalesce(list(check_id ORDER BY check_id) FILTER (is_failed), []) AS failed_checks,
       if(bool_or(is_failed OR lacks_data), 'failed', 'passed') AS verdict
FROM ({FINISHED_RUNS}) LEFT JOIN outcomes USING (run_id) GROUP BY run_id"""

_CONCLUSIVE_CHECKS = f"""
SELECT run_id, check_id, profile, label, team, system_under_test,
       timezone('UTC', end_ts)::date AS day, bool_and(status = 'passed') AS met
FROM ({_REQUIREMENTS}) WHERE status IN ('passed', 'failed') GROUP BY ALL"""

RESULTS_OVER_TIME = f"""
SELECT day, profile, coalesce(label, '') AS label, level, member,
       count(*) FILTER (met) AS passed, count(*) FILTER (NOT met) AS failed
FROM (SELECT *, unnest(['all', 'team', 'system']) AS level,
             unnest(['', coalesce(team, ''), system_under_test]) AS member
      FROM ({_CONCLUSIVE_CHECKS}))
GROUP BY ALL"""

RESULT_DIMENSIONS = f"""
SELECT date_trunc('month', day)::date AS month, profile, dimension, member,
       count(DISTINCT run_id) AS runs
FROM (SELECT *, unnest(['label', 'team', 'system']) AS dimension,
             unnest([label, team, system_under_test]) AS member
      FROM ({_CONCLUSIVE_CHECKS}))
WHERE member <> '' GROUP BY ALL"""
