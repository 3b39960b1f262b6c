"""The sample corpus, together with odd rows that are made up for the test."""

import shutil

import pytest

from rampline.llm import queries, queries_sql
from tests.llm.support import DOCUMENTS_SCHEMA, edge_case_rows, table
from tests.support.sql import assert_same_rows, run_sql

EDGE_CASE_PAGES = [
    (-3, None, None),
    (-2, "", ""),
    *[(-1, "a b", "é")] * 2,
    (None, "c", "é"),
]
EDGE_CASE_TABLES = {
    "documents": (DOCUMENTS_SCHEMA, edge_case_rows()),
    "pages": ("page_id long, url string, html string", EDGE_CASE_PAGES),
}


@pytest.mark.parametrize(
    "job, name, sql",
    [
        (queries.substring_dedup, "documents", queries_sql.SUBSTRING_DEDUP_SQL),
        (queries.warc_round_trip, "pages", queries_sql.ARCHIVED_PAGES_SQL),
        (queries.lexical_search, "documents", queries_sql.BEST_MATCHES_SQL),
        (queries.source_divergence, "documents", queries_sql.SOURCE_DIVERGENCES_SQL),
    ],
    ids=["substring_dedup", "warc_round_trip", "lexical_search", "source_divergence"],
)
def test_job_matches_reference_sql(spark, sample_dir, tmp_path, job, name, sql):
    edge_case_df = table(spark, *EDGE_CASE_TABLES[name])
    path = f"{tmp_path}/{name}.parquet"
    sample_df = spark.read.parquet(f"{sample_dir}/{name}.parquet")
    sample_df.unionByName(edge_case_df, allowMissingColumns=True).write.parquet(path)
    shutil.copyfile(f"{sample_dir}/benchmark.parquet", tmp_path / "benchmark.parquet")
    assert_same_rows(job(spark, str(tmp_path)).toArrow(), run_sql(sql, tmp_path))
