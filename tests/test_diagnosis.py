"""Tests for regression root cause analysis and slow query normalization."""

from rampline.operators.statements import normalize_statement
from rampline.plans import diagnosis, logs
from rampline.plans.diagnosis_sql import DIAGNOSES
from rampline.plans.logs_sql import SLOW_QUERY_DIGEST
from tests.support.sql import assert_same_rows, run_sql
from tests.support.tables import (
    HOUR,
    SHOP_SCOPE,
    at,
    frame,
    request,
    rows,
    run,
    sample,
    span,
    write_tables,
)

RUNS = [
    run("base", 0, 60, is_baseline=True),
    run("between", 900, 960),
    run("slow", HOUR, 2 * HOUR),
]

NORMALIZED_QUERIES = {
    "SELECT * FROM t1 WHERE a = 'it''s 7' AND b>-1.50": "select * from t1 where a = ? and b>-?",
    "\x0b x IN (1,2 , '3',\n4) ,, 5\t": "x in (?) ,, ?",
    "É 1.2.3 v2.5 _9 é9 'open": "É ?.? v2.? _9 é? 'open",
    "VALUES (" + "'a'" * 20_000 + ",1" * 20_000 + ")": "values (?)",
    "": "",
}


def test_diagnosis_finds_injected_causes_and_keeps_untraced_requests(spark, tmp_path):
    tables = {"load_requests": [], "trace_spans": [], "profile_samples": []}
    for run_id, start, scale in [("base", 0, 1), ("slow", HOUR, 4)]:
        times = range(start, start + 50, 10)
        tables["load_requests"] += [
            request(t, 100 * scale, name=n) for t in times for n in "ab"
        ]
        trace_fields = {
            "trace_id": run_id,
            "attributes": {"test-run-id": run_id, "request-name": "a"},
        }
        tables["trace_spans"] += [
            span(name, service=service, span_name=name, duration_us=us, **trace_fields)
            for service, name, us in [
                ("db", "z", scale),
                ("web", "y", scale),
                ("api", "x", 9),
            ]
        ]
        tables["profile_samples"] += [
            {
                "ts": at(start),
                **SHOP_SCOPE,
                "profile_type": kind,
                "frames": [leaf],
                "weight": weight,
            }
            for kind, leaf, weight in [
                ("cpu", "sort", scale),
                ("cpu", "io", 4),
                ("mem", run_id, 1),
            ]
        ]
    source = write_tables(
        tmp_path,
        test_runs=RUNS,
        run_config=[
            {"run_id": run_id, "config_key": key, "config_value": value}
            for run_id, values in {"base": "11", "between": "22", "slow": "21"}.items()
            for key, value in zip(("pool", "heap"), values)
        ],
        metric_samples=[sample(HOUR - 290, 99, "executor_queued_tasks")],
        **tables,
    )
    diagnoses_df = diagnosis.diagnose_regressions(spark, source)
    run_level_causes = ("", "sort", 0.3, ["pool"], ["tasks_queued"])
    assert [row[3:] for row in rows(diagnoses_df)] == [
        ("a", "base", 400, 100, "db", "z", 3, *run_level_causes),
        ("b", "base", 400, 100, None, None, None, *run_level_causes),
    ]
    assert_same_rows(diagnoses_df.toArrow(), run_sql(DIAGNOSES, source))


def test_normalizes_literals_case_and_whitespace(spark):
    queries_df = frame(spark, "text string", [(text,) for text in NORMALIZED_QUERIES])
    assert (
        dict(rows(queries_df.withColumn("shape", normalize_statement("text"))))
        == NORMALIZED_QUERIES
    )


def test_digest_compares_normalized_queries_with_baseline(spark, tmp_path):
    query_log = [
        (0, "GET 1", 1),
        (HOUR, "get  2", 2),
        (HOUR, "GET '3'", 3),
        (HOUR, "GET 4", 0.01),
    ]
    query_log += [(HOUR, text, 1) for text in NORMALIZED_QUERIES]
    statements = [
        {"ts": at(t), **SHOP_SCOPE, "sql_text": q, "query_time_s": s}
        for t, q, s in query_log
    ]
    source = write_tables(tmp_path, test_runs=RUNS, db_statements=statements)
    digest_df = logs.slow_query_digest(spark, source)
    assert rows(digest_df.where("shape IN ('get ?', '')")) == [
        ("base", "get ?", 1, 1, 1, None, None),
        ("slow", "", 1, 1, 1, 0, 0),
        ("slow", "get ?", 2, 5, 3, 1, 1),
    ]
    assert_same_rows(digest_df.toArrow(), run_sql(SLOW_QUERY_DIGEST, source))
