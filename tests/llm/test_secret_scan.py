"""Every credential here is made up for the test."""

import hashlib
import random
import re
from collections import Counter

from pyspark.sql.functions import inline, length

from rampline.llm import queries
from rampline.llm.secret_scan import OwnershipRules, redact_secrets, scan_secrets
from tests.llm.support import row_multiset, documents, edge_case_rows, table

HEX_SECRET = "9f3c07be51d24a68e0b7c1d95a42f6e8"
ACCESS_KEY_ID = "AKIA" + "Q7ZK2M9XW4TB6RNP"
OPAQUE_TOKEN = "svc_Zk8Qw3Lm9Xr2Vb7Nt4Hs6Dp1"
BASE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def reference_spans(text: str | None, whole_match: bool = False) -> tuple:
    return tuple(
        sorted(
            (*match.span(0 if whole_match else group), kind)
            for kind, (pattern, group, min_length) in BASE_RULES.items()
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
    )


def verdicts(scan_df) -> dict:
    return {
        doc_id: [(f.kind, f.verdict) for f in findings]
        for doc_id, findings in scan_df.collect()
    }


def test_base_spans_match_reference(spark):
    rng = random.Random(5)
    parts = [
        "Token",
        "PASSWD",
        "api_key",
        "apikey",
        "ſecret",
        ":",
        "=",
        " ",
        '"',
        "'",
        "\n",
        "😀",
    ]
    parts += [
        "é",
        "abcde",
        "hunter22",
        "token:",
        "token = ",
        HEX_SECRET,
        HEX_SECRET[:23],
        ACCESS_KEY_ID,
        ACCESS_KEY_ID[:19],
    ]
    rows = [(n, "".join(rng.choices(parts, k=30))) for n in range(300)]
    rows += [
        rows[0],
        (0, rows[1][1]),
        (400, f"é token={HEX_SECRET} " * 5000),
        *edge_case_rows(),
    ]
    actual = Counter(
        (row.doc_id, tuple((f.start, f.end, f.kind) for f in row.findings if f.base))
        for row in scan_secrets(documents(spark, rows)).collect()
    )
    assert actual == Counter((row[0], reference_spans(row[1])) for row in rows)


def test_counts_and_digests_match_reference(spark, tmp_path):
    rng, kinds = random.Random(8), list(BASE_RULES)
    parts = [
        "API_KEY=",
        "token: '",
        "ſecret=",
        " ",
        "\0",
        "\r\n",
        "😀",
        "İ",
        "abc",
        HEX_SECRET,
        ACCESS_KEY_ID,
    ]
    rows = [
        (n, "".join(rng.choices(parts, k=20)), None, rng.choice("abc"))
        for n in range(100)
    ]
    rows += edge_case_rows()

    def build_expected_row(doc_id: int | None, text: str | None, *_) -> tuple:
        matches = reference_spans(text, whole_match=True)
        spans = sorted(matches, key=lambda span: (span[0], kinds.index(span[2])))
        serialized = ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
        counts = [sum(span[2] == kind for span in spans) for kind in kinds]
        return doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest()

    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = queries.secret_scan(spark, str(tmp_path))
    columns = ["doc_id", *[f"n_{kind}" for kind in kinds], "base_sha256"]
    assert row_multiset(result_df, *columns) == Counter(
        build_expected_row(*row) for row in rows
    )


def test_assignment_span_includes_name_and_live_span_covers_only_value(spark, tmp_path):
    rows = [(1, f"😀 token = '{HEX_SECRET}'", None, "a")]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result = queries.secret_scan(spark, str(tmp_path)).first()
    assert result.spans == "assign:2:43,hex:11:43,live:11:43"
    assert result.base_sha256 == hashlib.sha256(b"assign:2:43,hex:11:43").hexdigest()


def test_classifies_secrets_by_owner_count_not_frequency(spark):
    rows = [
        (n, f"use {ACCESS_KEY_ID} or {OPAQUE_TOKEN}", None, f"owner {n % 3}")
        for n in range(5)
    ]
    rows += [
        (100 + n, f"key {HEX_SECRET} {HEX_SECRET}", None, "one owner")
        for n in range(30)
    ]
    rows += [(200 + n, "secret: Tr0ub4dor", None, None) for n in range(30)]
    rows += [
        (300, "password = changeme"),
        (301, f"{OPAQUE_TOKEN}x at db://me:s3cr3t-pw@host"),
    ]
    scan_df = scan_secrets(documents(spark, rows))
    verdicts_by_id = verdicts(scan_df)
    assert verdicts_by_id[0] == [("access", "example")]
    assert verdicts_by_id[100] == [("hex", "live")] * 2
    assert verdicts_by_id[200] == [("assign", "live")]
    assert verdicts_by_id[300] == [("assign", "placeholder")]
    assert verdicts_by_id[301] == [("opaque", "live"), ("url_password", "live")]
    findings_df = scan_df.where("doc_id IN (0, 100)").select(inline("findings"))
    assert row_multiset(findings_df, "n_repositories", "n_owners") == {
        (5, 3): 1,
        (30, 1): 2,
    }


def test_files_in_same_repository_count_once(spark):
    schema = "doc_id long, text string, account string, project string"
    rows = [(n, f"key {HEX_SECRET}", f"owner {n % 3}", "tools") for n in range(30)]
    scan_df = scan_secrets(
        table(spark, schema, rows), OwnershipRules("account", "project")
    )
    assert verdicts(scan_df)[0] == [("hex", "live")]


def test_redaction_replaces_findings_and_preserves_other_data(spark):
    rows = [(n, f"😀 {ACCESS_KEY_ID}.", None, f"owner {n}") for n in range(5)]
    rows += [(7, f'é token = "{HEX_SECRET}" und {HEX_SECRET}', None, "a")] * 2
    docs = documents(spark, rows + edge_case_rows()).withColumn(
        "n_chars", length("text")
    )
    redacted_df = redact_secrets(docs)
    assert redacted_df.columns == docs.columns
    expected = [(n, "😀 [EXAMPLE].") for n in range(5)]
    expected += [(7, 'é token = "[SECRET]" und [SECRET]')] * 2
    assert row_multiset(redacted_df, "doc_id", "text", "n_chars", "edits") == Counter(
        (doc_id, text, None if text is None else len(text), "extra")
        for doc_id, text, *_ in expected + edge_case_rows()
    )
    assert (
        redact_secrets(docs, only_live=True).where("doc_id = 0").first().text
        == rows[0][1]
    )


def test_redacts_credentials_but_not_code_hashes_or_numbers(spark):
    clean_texts = [
        "token = lexer.next_token() or self.token2; secret = config['a'], password: getPass2()",
        "def login(password: Optional, token=default_token): the secret: always knock",
        f"commit {HEX_SECRET[::-1]}12ab90cd, pi is 3.14159265358979323846264338327950288",
    ]
    leaks = [
        "password=hunter22",
        "passwd: 'correcthorse'",
        "token=qXtRvbLkWz",
        f"Bearer {HEX_SECRET}",
    ]
    leaks += [f"the key is 0{HEX_SECRET}.", f"known from above: {HEX_SECRET}"]
    docs = documents(spark, list(enumerate(clean_texts + leaks)))
    texts = [
        text for _, text in sorted(row_multiset(redact_secrets(docs), "doc_id", "text"))
    ]
    assert texts == clean_texts + [
        "password=[SECRET]",
        "passwd: '[SECRET]'",
        "token=[SECRET]",
        "Bearer [SECRET]",
        "the key is [SECRET].",
        "known from above: [SECRET]",
    ]


def test_ownership_verdicts_match_reference(spark):
    rng = random.Random(6)
    keys = [f"{ACCESS_KEY_ID}{letter}" for letter in "BCDFGHJKLMNPQRST"]
    rows = [
        (rng.randrange(40), rng.choice(keys), None, rng.choice("aaabc"))
        for _ in range(90)
    ]

    def classify(key: str) -> str:
        repositories = {
            (owner, doc_id) for doc_id, text, _, owner in rows if text == key
        }
        return (
            "example"
            if len(repositories) >= 5 and len(dict(repositories)) >= 3
            else "live"
        )

    result_df = scan_secrets(documents(spark, rows)).selectExpr(
        "doc_id", "findings[0].verdict"
    )
    assert row_multiset(result_df, "*") == Counter(
        (doc_id, classify(key)) for doc_id, key, *_ in rows
    )
    assert set(map(classify, keys)) == {"example", "live"}


def test_empty_input(spark):
    assert scan_secrets(documents(spark, [])).count() == 0
