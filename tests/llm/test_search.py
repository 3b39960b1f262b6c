"""Ranked search against scoring every document. All texts are made up for the test."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rampline.llm import strata
from rampline.llm.search import TERM_PATTERN, SearchIndex, build_index, search
from rampline.llm.strata import Bm25, ShardSearch, build_stratified_postings
from rampline.llm.terms import NOT_LETTERS_OR_DIGITS, split_terms
from tests.llm.support import row_multiset, documents, edge_case_rows, prose, table

ITEMS_SCHEMA = "item_id long, text string"
RESULT_COLUMNS = ("item_id", "rank", "doc_id", "score")


def extract_terms(text: str | None) -> list[str]:
    return re.findall(TERM_PATTERN, (text or "").encode().lower().decode())


def brute_force_search(
    rows, items, limit: int = 20, k1: int = 12, b: int = 25
) -> Counter:
    docs = [
        (row[0], Counter(terms)) for row in rows if (terms := extract_terms(row[1]))
    ]
    n_terms = sum(counts.total() for _, counts in docs)
    doc_freq = Counter(term for _, counts in docs for term in counts)
    results = Counter()
    for item_id, text in set(items):
        query_tf, hits = Counter(extract_terms(text)), []
        for doc_id, tf in docs:
            length_norm = 100 - b + b * tf.total() * len(docs) // n_terms
            score = sum(
                query_tf[term]
                * math.floor(
                    1000 * math.log((2 * len(docs) + 2) / (2 * doc_freq[term] + 1))
                )
                * (10**9 * tf[term] // (1000 * tf[term] + k1 * length_norm))
                for term in query_tf.keys() & tf.keys()
            )
            if score > 0:
                hits.append((-score, doc_id is None, doc_id or 0, doc_id))
        top_hits = sorted(hits, key=lambda hit: hit[:3])[:limit]
        results.update(
            (item_id, rank, hit[3], -hit[0]) for rank, hit in enumerate(top_hits, 1)
        )
    return results


def make_corpus(seed: int, size: int = 300) -> list[tuple]:
    rng = random.Random(seed)
    rows = [
        (n, prose((seed, n), rng.randint(1, 120), "ka lo Mi 7 É")) for n in range(size)
    ]
    duplicates = [(1000 + n, rows[5][1]) for n in rng.sample(range(500), 60)]
    return rows + duplicates


def make_query_items(rows) -> list[tuple]:
    excerpts = [
        (n, " ".join(rows[n][1].split()[:12] * (1 + n % 2))) for n in range(0, 40, 5)
    ]
    edge_cases = [
        (50, None),
        (51, ""),
        (52, "unheard"),
        (None, "KAKA, kalo!"),
        (53, "one 中文 àb ÀB"),
    ]
    return [
        *excerpts,
        *edge_cases,
        (54, "lolo"),
        (54, "lolo"),
        (54, "mimi"),
        (55, prose("long", 20_000)),
    ]


@pytest.mark.parametrize(
    "session, shard_bytes, terms_per_block",
    [("spark", 2**24, 2**14), ("spark", 4000, 400), ("cluster_like", 20_000, 2**14)],
)
def test_ranking_matches_brute_force_search(
    spark, cluster_like, session, shard_bytes, terms_per_block
):
    spark = spark if session == "spark" else cluster_like
    rows = make_corpus(1) + edge_case_rows()
    index = build_index(documents(spark, rows), shard_bytes=shard_bytes)
    hits_df = search(
        index,
        table(spark, ITEMS_SCHEMA, make_query_items(rows)),
        terms_per_block=terms_per_block,
    )
    assert row_multiset(hits_df, *RESULT_COLUMNS) == brute_force_search(
        rows, make_query_items(rows)
    )


def test_saved_index_preserves_bm25_parameters(spark, tmp_path):
    rows = make_corpus(2, 80)
    build_index(documents(spark, rows), str(tmp_path), Bm25(k1=20, b=75))
    hits_df = search(
        SearchIndex.load(spark, str(tmp_path)),
        table(spark, ITEMS_SCHEMA, make_query_items(rows)),
        3,
    )
    assert row_multiset(hits_df, *RESULT_COLUMNS) == brute_force_search(
        rows, make_query_items(rows), limit=3, k1=20, b=75
    )


def test_term_in_every_document_has_zero_weight(spark):
    index = build_index(documents(spark, [(n, f"all w{n}") for n in range(600)]))
    hits_df = search(index, table(spark, ITEMS_SCHEMA, [(1, "all"), (2, "all w7")]))
    assert [row[:3] for row in hits_df.collect()] == [(2, 1, 7)]


@pytest.mark.parametrize(
    "rows, items",
    [([], [(1, "a")]), ([(1, None), (2, "?!")], [(1, "a")]), ([(1, "a")], [])],
)
def test_empty_index_or_query_set_returns_no_hits(spark, rows, items):
    hits_df = search(
        build_index(documents(spark, rows)), table(spark, ITEMS_SCHEMA, items)
    )
    assert hits_df.columns == list(RESULT_COLUMNS) and hits_df.isEmpty()


def build_shard(texts: list[str]) -> pa.Table:
    terms = split_terms(pa.chunked_array([texts]), NOT_LETTERS_OR_DIGITS)
    length_norms = Bm25().normalisers(terms.lengths, len(texts), len(terms.codes))
    return pa.table(build_stratified_postings(terms, length_norms))


def make_shard_search(shard: pa.Table, queries: dict[str, list[int]]) -> ShardSearch:
    rows = [row for row in shard.to_pylist() if row["term"] in queries]
    for row in rows:
        row.update(
            queries=queries[row["term"]], weights=[1000] * len(queries[row["term"]])
        )
    return ShardSearch(pa.Table.from_pylist(rows), Bm25())


def test_postings_are_sorted_by_stratum_then_descending_term_frequency():
    shard = build_shard(["a b b b", "a a", "a b", "a a a b", "b a"])
    runs = {
        "run_m": [92, 92, 110, 110],
        "run_tf": [2, 1, 3, 1],
        "run_size": [1, 2, 1, 1],
    }
    assert shard.to_pylist()[0] == {
        "term": "a",
        "df": 5,
        **runs,
        "docs": [1, 2, 4, 3, 0],
    }


def test_prunes_strata_that_cannot_reach_top_k():
    searcher = make_shard_search(
        build_shard(["needle" + " hay" * 5 * n for n in range(40)]), {"needle": [9]}
    )
    assert searcher.best(3).doc.tolist() == [0, 1, 2]
    assert searcher.visits == 3


def test_batched_scoring_of_large_stratum_matches_unbatched(monkeypatch):
    shard = build_shard([text for _, text in make_corpus(3)])
    queries = {"kaka": [1, 2, 3], "lolo": [2, 4], "mika": [3, 4, 5]}
    unbatched_hits = make_shard_search(shard, queries).best(7)
    monkeypatch.setattr(strata, "_POSTINGS_AT_ONCE", 5)
    assert np.array_equal(make_shard_search(shard, queries).best(7), unbatched_hits)
