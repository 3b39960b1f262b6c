"""DuckDB reference queries for the regression jobs."""

from rampline.plans.checks_sql import current
from rampline.plans.common_sql import FINISHED_RUNS, REFERENCE_RUNS, RUN_POINTS, SCOPE
from rampline.plans.requests_sql import LOAD_RESPONSE_TIMES

_HISTORY_KEY = f"{SCOPE}, workload"
_SERIES_KEY = "dashboard, instance, panel_id, series"
_STEADY_STATE_POINTS = f"SELECT * FROM ({RUN_POINTS}) WHERE NOT in_ramp_up"
_SETTINGS = (
    "statistic iqr_threshold pct_threshold abs_threshold n_threshold ignored".split()
)

_STATISTICS = """
    count(*) AS n, avg(value) AS mean, stddev_samp(value) AS stddev, min(value) AS min_value,
    quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q3, max(value) AS max_value,
    quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr"""

METRIC_STATISTICS = f"SELECT run_id, {_SERIES_KEY}, {_STATISTICS} FROM ({_STEADY_STATE_POINTS}) GROUP BY ALL"

CONTROL_GROUPS = f"""
SELECT r.run_id, c.run_id AS control_run_id,
       (row_number() OVER (PARTITION BY r.run_id ORDER BY c.start_ts DESC, c.run_id DESC))::int
           AS recency
FROM ({FINISHED_RUNS}) r JOIN ({FINISHED_RUNS}) c USING ({_HISTORY_KEY})
WHERE c.is_baseline AND (c.start_ts, c.run_id) < (r.start_ts, r.run_id)
QUALIFY recency <= 3"""

CONTROL_GROUP_STATISTICS = f"""
SELECT g.run_id, {_SERIES_KEY}, count(DISTINCT control_run_id) AS control_runs, {_STATISTICS}
FROM ({CONTROL_GROUPS}) g JOIN ({_STEADY_STATE_POINTS}) p ON p.run_id = g.control_run_id GROUP BY ALL"""


def _resolve_setting(setting: str) -> str:
    order_and_filter = f"ORDER BY rank, doc_no DESC) FILTER ({setting} IS NOT NULL)"
    return f"first({setting} {order_and_filter} AS {setting}, first(level {order_and_filter} AS {setting}_source"


_KEYS_MATCH = " AND ".join(
    f"coalesce(d.{key} = s.{key}, true)"
    for key in f"{_HISTORY_KEY}, {_SERIES_KEY}".split(", ")
)

COMPARE_SETTINGS = f"""
WITH classes AS (
    SELECT doc_no, dashboard, panel_id, classification.* FROM ({current("classification")})
    WHERE dashboard IS NOT NULL AND panel_id IS NOT NULL
    QUALIFY doc_no = max(doc_no) OVER (PARTITION BY dashboard, panel_id)),
documents AS (
    SELECT *, CASE WHEN series IS NOT NULL THEN 1 WHEN panel_id IS NOT NULL THEN 2
                   WHEN dashboard IS NOT NULL OR instance IS NOT NULL THEN 3
                   WHEN coalesce({_HISTORY_KEY}) IS NOT NULL THEN 4 ELSE 5 END AS rank,
           ['series', 'panel', 'dashboard', 'scope', 'default'][rank] AS level
    FROM (SELECT doc_no, dashboard, panel_id, compare.* FROM ({current("compare")})
          UNION ALL BY NAME
          SELECT doc_no, dashboard, panel_id, abs_threshold, ignored FROM classes)),
classified AS (
    SELECT DISTINCT {_HISTORY_KEY}, {_SERIES_KEY}, metric_class, higher_is_better, min_mean_diff
    FROM ({_STEADY_STATE_POINTS}) LEFT JOIN classes USING (dashboard, panel_id))
SELECT s.*, {", ".join(map(_resolve_setting, _SETTINGS))}
FROM classified s LEFT JOIN documents d ON {_KEYS_MATCH} GROUP BY ALL"""


def _label_comparisons(pairs_query: str) -> str:
    """Build SQL to label rows with test (``t``) and control (``c``) stats and series settings."""
    test_value, control_value = (
        f"""CASE statistic WHEN 'mean' THEN {side}.mean WHEN 'min' THEN {side}.min_value
                 WHEN 'q1' THEN {side}.q1 WHEN 'q3' THEN {side}.q3 WHEN 'max' THEN {side}.max_value
                 ELSE {side}.median END""" for side in "tc"
    )
    return f"""
    SELECT *, {test_value} AS test_value, {control_value} AS control_value, test_value - control_value AS diff,
           diff / nullif(abs(control_value), 0) AS rel_diff,
           CASE WHEN ignored THEN 'ignored'
                WHEN diff IS NULL OR t.n < n_threshold OR c.n < n_threshold THEN 'incomparable'
                WHEN NOT (abs(diff) > 0
                          AND coalesce(abs(diff) > pct_threshold * abs(control_value), true)
                          AND coalesce(abs(diff) > iqr_threshold * c.iqr, true)
                          AND coalesce(abs(diff) > abs_threshold, true)
                          AND coalesce(abs(t.mean - c.mean) >= min_mean_diff, true))
                THEN 'no_difference'
                WHEN higher_is_better IS NULL THEN if(diff > 0, 'increase', 'decrease')
                ELSE if((diff > 0) = higher_is_better, 'improvement', 'regression') END AS label
    FROM ({pairs_query})"""


_TEST_RUN_STATISTICS = f"SELECT run_id, {_SERIES_KEY}, t FROM ({METRIC_STATISTICS}) t"
_NUMBERED_RUNS = f"""
SELECT run_id, {_HISTORY_KEY}, run_no, max(run_no) OVER (PARTITION BY {_HISTORY_KEY}) AS last_run_no
FROM ({REFERENCE_RUNS}) JOIN test_runs USING (run_id)"""

_DIFFERENCES = _label_comparisons(f"""SELECT * FROM ({_TEST_RUN_STATISTICS})
        FULL JOIN (SELECT run_id, {_SERIES_KEY}, c FROM ({CONTROL_GROUP_STATISTICS}) c)
             USING (run_id, {_SERIES_KEY})
        JOIN ({_NUMBERED_RUNS}) USING (run_id)
        JOIN ({COMPARE_SETTINGS}) USING ({_HISTORY_KEY}, {_SERIES_KEY})""")

LABELLED_RESULTS = f"""
SELECT run_id, {_SERIES_KEY}, metric_class, test_value, control_value, diff, rel_diff, label
FROM ({_DIFFERENCES})"""

CONCLUSIONS = f"""
SELECT *, CASE WHEN regressions > 0 THEN 'regression'
               WHEN improvements + unclassified_changes + unchanged = 0 THEN 'skipped'
               ELSE 'passed' END AS conclusion
FROM (SELECT run_id, coalesce(size, 0) AS control_runs,
             count(*) FILTER (label = 'regression') AS regressions,
             count(*) FILTER (label = 'improvement') AS improvements,
             count(*) FILTER (label IN ('increase', 'decrease')) AS unclassified_changes,
             count(*) FILTER (label = 'no_difference') AS unchanged,
             count(*) FILTER (label = 'incomparable') AS incomparable,
             count(*) FILTER (label = 'ignored') AS ignored
      FROM ({FINISHED_RUNS})
      LEFT JOIN (SELECT run_id, count(*) AS size FROM ({CONTROL_GROUPS}) GROUP BY ALL)
           USING (run_id)
      LEFT JOIN ({LABELLED_RESULTS}) USING (run_id)
      GROUP BY ALL)"""

_STREAKS = f"""
SELECT arg_min(run_id, run_no) AS first_run_id, {_SERIES_KEY}, arg_max(run_id, run_no) AS last_run_id,
       label, count(*) AS runs, max(run_no) = max(last_run_no) AS ongoing,
       {_HISTORY_KEY}, min(run_no) AS first_run_no, arg_min(c, run_no) AS c
FROM (SELECT *, run_no - row_number() OVER (PARTITION BY {_HISTORY_KEY}, {_SERIES_KEY}, label
                                            ORDER BY run_no) AS streak
      FROM ({_DIFFERENCES}) WHERE label IN ('regression', 'improvement', 'increase', 'decrease'))
GROUP BY {_HISTORY_KEY}, {_SERIES_KEY}, label, streak"""

TRACKED_DIFFERENCES = (
    f"SELECT * EXCLUDE ({_HISTORY_KEY}, first_run_no, c) FROM ({_STREAKS})"
)

_RETESTS = _label_comparisons(
    f"""SELECT * EXCLUDE (label), label AS first_label FROM ({_STREAKS})
        JOIN ({COMPARE_SETTINGS}) USING ({_HISTORY_KEY}, {_SERIES_KEY})
        JOIN ({_NUMBERED_RUNS}) USING ({_HISTORY_KEY})
        LEFT JOIN ({_TEST_RUN_STATISTICS}) USING (run_id, {_SERIES_KEY})
        WHERE run_no > first_run_no"""
)

TRACKED_RESULTS = f"""
SELECT first_run_id, {_SERIES_KEY}, run_id, test_value, control_value, label,
       if(label IN (first_label, 'incomparable'), 'open', 'resolved') AS status
FROM ({_RETESTS})
QUALIFY count(*) FILTER (label NOT IN (first_label, 'incomparable')) OVER (
    PARTITION BY first_run_id, {_SERIES_KEY} ORDER BY run_no
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0"""

DIFFERENCE_LEDGER = f"""
SELECT first_run_id, {_SERIES_KEY}, label, runs, control_value, opening_value,
       coalesce(last_value, opening_value) AS latest_value, coalesce(tested, 0) AS retests,
       if(resolved_run_id IS NULL, 'open', 'resolved') AS status, resolved_run_id
FROM ({TRACKED_DIFFERENCES})
JOIN (SELECT run_id AS first_run_id, {_SERIES_KEY}, control_value, test_value AS opening_value
      FROM ({LABELLED_RESULTS})) USING (first_run_id, {_SERIES_KEY})
LEFT JOIN (SELECT first_run_id, {_SERIES_KEY}, count(*) AS tested,
                  arg_max(test_value, run_no) FILTER (test_value IS NOT NULL) AS last_value,
                  max(run_id) FILTER (status = 'resolved') AS resolved_run_id
           FROM ({TRACKED_RESULTS}) JOIN ({REFERENCE_RUNS}) USING (run_id) GROUP BY ALL)
     USING (first_run_id, {_SERIES_KEY})"""

REQUEST_REGRESSIONS = f"""
WITH points AS (SELECT * FROM ({LOAD_RESPONSE_TIMES}) WHERE NOT in_ramp_up)
SELECT *, CASE WHEN least(test_n, control_n) < 5 THEN 'incomparable'
               WHEN abs(test_median - control_median)
                    <= greatest(0.15::double * control_median, 2 * control_iqr, 0.025)
               THEN 'no_difference'
               ELSE if(test_median > control_median, 'regression', 'improvement') END AS label
FROM (SELECT run_id, tool, simulation, request_name, count(t) AS test_n, count(c) AS control_n,
             quantile_cont(t, 0.5) AS test_median, quantile_cont(c, 0.5) AS control_median,
             quantile_cont(c, 0.75) - quantile_cont(c, 0.25) AS control_iqr
      FROM (SELECT run_id, tool, simulation, request_name, p50_ms::double AS t, NULL::double AS c
            FROM points
            UNION ALL
            SELECT g.run_id, tool, simulation, request_name, NULL, p50_ms
            FROM ({CONTROL_GROUPS}) g JOIN points p ON p.run_id = g.control_run_id)
      GROUP BY ALL)"""

SERIES_TRENDS = f"""
SELECT run_id, {_SERIES_KEY}, count(*) AS n, max(a) AS intercept, max(b) AS slope_per_min,
       sqrt(avg((value - a - b * x) ** 2)) AS rmse
FROM (SELECT *, regr_intercept(value, x) OVER w AS a, regr_slope(value, x) OVER w AS b
      FROM (SELECT *, (epoch_us(ts) - min(epoch_us(ts)) OVER (PARTITION BY run_id, {_SERIES_KEY})) / 6e7
                      AS x
            FROM ({_STEADY_STATE_POINTS}))
      WINDOW w AS (PARTITION BY run_id, {_SERIES_KEY}))
GROUP BY ALL HAVING count(*) >= 5"""
