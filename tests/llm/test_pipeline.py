"""Test the pipeline and the standard queries on synthetic corpora and the sample tables."""

import hashlib
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from rampline.llm import queries
from rampline.llm.pieces import decode_ids, load_vocabulary
from rampline.llm.stages import run_stages
from tests.llm.support import row_multiset, documents, edge_case_rows, prose, table
from tests.llm.test_quality import reference_counts
from tests.llm.test_secret_scan import BASE_RULES, HEX_SECRET, reference_spans
from tests.llm.test_simhash import reference_fingerprint
from tests.llm.test_substrings import reference_dedup

ITEM = prose("benchmark", 30)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def write_corpus(spark, data_dir, rows) -> str:
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = table(spark, "item_id long, text string", [(1, ITEM)])
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def sample(sample_dir) -> list[tuple]:
    rows = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=["doc_id", "text", "lang"]
    )
    return [tuple(row.values()) for row in rows.to_pylist()]


def test_pipeline_applies_every_stage_and_handles_edge_cases(spark, tmp_path):
    clean_text = (
        f"{prose('clean', 90)} token = lexer.next_token() at {HEX_SECRET[::-1]}"
    )
    long_text = prose("copied", 3000)
    rows = [
        (1, clean_text),
        (2, "12345 --- 678"),
        (3, long_text),
        (4, f"{long_text} more"),
        (5, f"{prose(5, 40)} {ITEM} {prose(-5, 40)}"),
        (6, f"{prose(6, 40)} token = {HEX_SECRET}"),
        *edge_case_rows(),
    ]
    input_dir = write_corpus(spark, tmp_path / "in", rows)
    encoded_df = corpus_pipeline.run(spark, input_dir, str(tmp_path / "out"))
    decoded_df = decode_ids(
        encoded_df, load_vocabulary(queries.get_default_piece_model_path())
    )
    expected = {
        (1, clean_text),
        (3, long_text),
        (6, f"{prose(6, 40)} token = [SECRET]"),
    }
    expected |= {
        (doc_id, text) for doc_id, text, *_ in edge_case_rows() if (text or "").strip()
    }
    assert row_multiset(decoded_df, "doc_id", "text") == Counter(expected)
    for path in sorted((tmp_path / "out").iterdir())[:-1]:
        assert spark.read.parquet(str(path)).dtypes == documents(spark, []).dtypes


def test_failed_run_resumes_unless_input_changed(spark, tmp_path):
    input_dir = write_corpus(spark, tmp_path / "in", [(1, "a")])
    calls = []

    def make_stage(name: str):
        def apply(spark, docs, data_dir):
            calls.append(name)
            return docs.where(
                "raise_error(doc_id) IS NULL" if len(calls) == 2 else "true"
            )

        return name, apply

    def run() -> int:
        return run_stages(
            spark, [make_stage("a"), make_stage("b")], input_dir, str(tmp_path / "out")
        ).count()

    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        run()
    assert (run(), run(), calls) == (1, 1, ["a", "b", "b"])
    documents(spark, [(2, "b")]).write.mode("append").parquet(
        f"{input_dir}/documents.parquet"
    )
    assert (run(), calls[3:]) == (2, ["a", "b"])


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).count() == 0


def test_sample_contamination_matches_substring_search(spark, sample_dir, sample):
    items = pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist()
    expected = [
        (n, any(item.lower() in text.lower() for item in items))
        for n, text, _ in sample
    ]
    result_df = queries.benchmark_decontamination(spark, sample_dir)
    assert row_multiset(result_df, "doc_id", "contaminated") == Counter(expected)


def test_sample_substring_dedup_matches_reference(spark, sample_dir, sample):
    expected = Counter(
        (*counts, sha256(text)) for *counts, text in reference_dedup(sample, 50)
    )
    assert row_multiset(queries.substring_dedup(spark, sample_dir), "*") == expected


def test_sample_secret_spans_match_reference(spark, sample_dir, sample):
    by_id = {
        row.doc_id: row for row in queries.secret_scan(spark, sample_dir).collect()
    }
    for doc_id, text, _ in sample:
        spans = sorted(
            reference_spans(text),
            key=lambda span: (span[0], [*BASE_RULES].index(span[2])),
        )
        expected, row = [f"{kind}:{start}:{end}" for start, end, kind in spans], by_id[
            doc_id
        ]
        assert row.base_sha256 == sha256(",".join(expected))
        assert [
            span for span in row.spans.split(",") if span[:4] not in ("live", "")
        ] == expected
        assert row.n_assign + row.n_access + row.n_hex == len(spans)


def test_sample_quality_agrees_with_labels(spark, sample_dir, sample):
    by_id = {
        row.doc_id: row for row in queries.quality_rules(spark, sample_dir).collect()
    }
    assert {n: row[1:7] for n, row in by_id.items()} == {
        n: reference_counts(t) for n, t, _ in sample
    }
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    labeled_rows = [(by_id[label["doc_id"]], label["quality"]) for label in labels]
    is_correct = [
        row.kept == bool(quality)
        for row, quality in labeled_rows
        if not row.base_failed
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_sample_language_id_accuracy_on_holdout_split(spark, sample_dir, sample):
    by_id = {
        row.doc_id: row for row in queries.language_id(spark, sample_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % n) % 3 == 1) for n, row in by_id.items()
    )
    is_correct = [
        by_id[n].lang_pred == lang for n, _, lang in sample if by_id[n].held_out
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_sample_hex_fingerprints_match_reference(spark, sample_dir, sample):
    expected = Counter(
        (n, f"{reference_fingerprint(text):016x}") for n, text, _ in sample
    )
    assert (
        row_multiset(queries.simhash_groups(spark, sample_dir), "doc_id", "fingerprint")
        == expected
    )


def test_sample_emails_are_replaced_and_other_text_is_unchanged(
    spark, sample_dir, sample, recwarn
):
    by_id = {
        row.doc_id: row for row in queries.pii_surrogates(spark, sample_dir).collect()
    }
    assert any("public key" in str(warning.message) for warning in recwarn)
    assert any("example.com" in text for _, text, _ in sample)
    for doc_id, text, _ in sample:
        assert "example.com" not in by_id[doc_id].text
        assert by_id[doc_id].text == text or any(char.isdigit() for char in text)


def test_sample_pages_round_trip_through_warc(spark, sample_dir):
    pages = pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    expected = Counter(
        (page["page_id"], len(page["html"].encode()), None) for page in pages
    )
    result_df = queries.warc_round_trip(spark, sample_dir)
    assert row_multiset(result_df, "page_id", "payload_bytes", "error") == expected
