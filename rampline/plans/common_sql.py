"""Building blocks for the DuckDB statements in the ``*_sql`` modules.

Those statements say what a job returns in the plainest way, with no thought for scale. The tests
run them over the same tables as the jobs and compare the rows.
"""

SCOPE = "system_under_test, test_environment"
SERVICE = f"{SCOPE}, service"
FILLED_SCOPE = """
    coalesce(system_under_test, '') AS system_under_test,
    coalesce(test_environment, '') AS test_environment"""
COALESCED_SERVICE_KEY = f"{FILLED_SCOPE}, coalesce(service, '') AS service"

FINISHED_RUNS = "SELECT * FROM test_runs WHERE end_ts > start_ts"


def floor_time(time: str, seconds: int) -> str:
    """The last multiple of ``seconds`` since the epoch at or before ``time``."""
    return f"make_timestamptz(epoch_us({time}) // {seconds}000000 * {seconds}000000)"


def ceil_time(time: str, seconds: int) -> str:
    """The first multiple of ``seconds`` since the epoch at or after ``time``."""
    return floor_time(f"{time} + to_microseconds({seconds}000000 - 1)", seconds)


def explode_window_ticks(time: str, window_s: int, step_s: int = 15) -> str:
    """One row per tick t with t - window < time <= t; the window is a multiple of the step."""
    return f"{ceil_time(time, step_s)} + to_seconds(unnest(range(0, {window_s}, {step_s})))"


def label(name: str, labels: str = "labels") -> str:
    """A label's value, '' if it is missing."""
    return f"coalesce({labels}['{name}'], '')"


def label_columns(*names: str) -> str:
    """The named labels as columns."""
    return ", ".join(f"{label(name)} AS {name}" for name in names)


def label_set(labels: str) -> str:
    """The labels that have a value as sorted text."""
    entries = f"list_sort(map_entries({labels}))"
    pairs = f"[e.key || '=' || e.value FOR e IN {entries} IF e.value <> '']"
    return f"coalesce(array_to_string({pairs}, ','), '')"


def join_to_runs(rows: str, time: str = "ts") -> str:
    """Each row of a statement with every run of its scope and time."""
    return f"""
    SELECT x.*, r.run_id, r.workload, r.variables, r.end_ts AS run_end_ts,
           x.{time} < r.start_ts + to_seconds(coalesce(r.ramp_up_s, 0)) AS in_ramp_up
    FROM ({rows}) x JOIN test_runs r USING ({SCOPE})
    WHERE r.start_ts <= x.{time} AND x.{time} < r.end_ts"""


def regex_matches(text: str, pattern: str) -> str:
    """Whether a pattern is found in a text; null if the pattern is invalid.

    DuckDB has no lookahead, so the form ``^(?!X).*`` is turned into "does not start with X".
    """
    return f"""
    CASE WHEN {pattern} LIKE '^(?!%).*'
         THEN NOT try(regexp_matches({text}, '^(?:' || {pattern}[5:-4] || ')'))
         ELSE try(regexp_matches({text}, {pattern})) END"""


REFERENCE_RUNS = f"""
SELECT run_id, row_number() OVER history AS run_no, lag(run_id) OVER history AS previous_run_id,
       coalesce(last_value(if(is_baseline, run_id, NULL) IGNORE NULLS) OVER earlier,
                first_value(run_id) OVER earlier) AS baseline_run_id
FROM ({FINISHED_RUNS})
WINDOW history AS (PARTITION BY {SCOPE}, workload ORDER BY start_ts, run_id),
       earlier AS (PARTITION BY {SCOPE}, workload ORDER BY start_ts, run_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

RUN_POINTS = join_to_runs(
    f"""SELECT {SCOPE}, dashboard, instance, panel_id, series, ts, max(value) AS value
        FROM panel_points WHERE isfinite(value) GROUP BY ALL"""
)
