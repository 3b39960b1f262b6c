"""The source audit against term-by-term sums. All texts are made up for the test."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from rampline.llm.count_trees import CountForest
from rampline.llm.divergence import _term_probability, audit_sources
from tests.llm.support import row_multiset, documents, edge_case_rows, prose

TERM_PATTERN = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
RESULT_COLUMNS = ("lang", "source", "part", "item", "value", "rank")


def brute_force(rows, top_terms: int = 200) -> Counter:
    counts_by_lang = defaultdict(lambda: defaultdict(Counter))
    doc_freq = Counter()
    for _, text, lang, source in rows:
        terms = re.findall(TERM_PATTERN, (text or "").encode().lower().decode())
        counts_by_lang[lang or ""][source or ""].update(terms)
        doc_freq.update((lang or "", term) for term in set(terms))

    def compute_probabilities(counts: Counter, vocabulary: list[str]) -> dict[str, int]:
        total = sum(counts[term] + 1 for term in vocabulary)
        return {term: 1 + 10**9 * (counts[term] + 1) // total for term in vocabulary}

    result = Counter()
    for lang, counts_by_source in counts_by_lang.items():
        vocabulary = [
            term
            for (term_lang, term), n_docs in doc_freq.items()
            if term_lang == lang and n_docs >= 3
        ]
        lang_probs = compute_probabilities(
            sum(counts_by_source.values(), Counter()), vocabulary
        )
        probs_by_source = {
            source: compute_probabilities(counts, vocabulary)
            for source, counts in counts_by_source.items()
        }
        for source, p in probs_by_source.items():
            pair_divergences = {
                other_source: sum(
                    (p[term] - q[term]) ** 2 // q[term] for term in vocabulary
                )
                for other_source, q in probs_by_source.items()
                if other_source != source
            }
            terms = {
                term: (p[term] - lang_probs[term]) ** 2 // lang_probs[term]
                for term in vocabulary
                if counts_by_source[source][term] and p[term] > lang_probs[term]
            }
            for part, values, limit in [
                ("pair", pair_divergences, None),
                ("term", terms, top_terms),
            ]:
                ranked = sorted(
                    values.items(), key=lambda entry: (-entry[1], entry[0].encode())
                )[:limit]
                result.update(
                    (lang, source, part, *entry, rank)
                    for rank, entry in enumerate(ranked, 1)
                )
    return result


def make_corpus() -> list[tuple]:
    rng = random.Random(1)
    sources = ["hot"] * 5 + ["a", "b", "B", "é", "😀", "ｚ", "", None]
    groups = [(rng.choice(["en", "de", None]), rng.choice(sources)) for _ in range(300)]
    rows = [
        (n, prose(n, n % 80, "ka Lo mi 7 É ｚ 😀"), *group)
        for n, group in enumerate(groups)
    ]
    duplicate_text_rows = [
        (500 + n, rows[3][1], "en", f"twin{n % 3}") for n in range(6)
    ]
    out_of_vocab_rows = [
        (600, "1 2 3", "en", "digits"),
        (601, "rare", "xx", "a"),
        (602, None, "xx", "b"),
    ]
    return [
        *rows,
        *duplicate_text_rows,
        *out_of_vocab_rows,
        *[(700, "only one", "yy", "a")] * 3,
        *edge_case_rows(),
    ]


@pytest.mark.parametrize(
    "session, terms_per_segment, sources_per_tile",
    [
        ("spark", 15_000, 32),
        ("spark", 3, 32),
        ("spark", 100, 4),
        ("cluster_like", 200, 1),
    ],
)
def test_divergences_match_brute_force(
    spark, cluster_like, session, terms_per_segment, sources_per_tile
):
    docs_df = documents(spark if session == "spark" else cluster_like, make_corpus())
    result_df = audit_sources(docs_df, 3, 25, terms_per_segment, sources_per_tile)
    assert row_multiset(result_df, *RESULT_COLUMNS) == brute_force(
        make_corpus(), top_terms=25
    )


def test_handles_groups_without_terms_and_empty_input(spark):
    blank_rows = [(1, None, "en", "a"), (2, "", "en", "b")]
    actual = row_multiset(audit_sources(documents(spark, blank_rows)), *RESULT_COLUMNS)
    assert set(actual) == {
        ("en", "a", "pair", "b", 0, 1),
        ("en", "b", "pair", "a", 0, 1),
    }
    assert audit_sources(documents(spark, [])).isEmpty()


def test_term_probability_avoids_long_overflow(spark):
    counts = [
        (n, 3 * n + 7) for n in (5, 9_223_372_034, 9_223_372_035, 9_223_372_036, 10**15)
    ]
    probs_df = spark.createDataFrame(counts, "n long, mass long").select(
        _term_probability("n", "mass")
    )
    assert [p for (p,) in probs_df.collect()] == [
        1 + 10**9 * (n + 1) // total for n, total in counts
    ]


def test_count_forest_deduplicates_subtrees_and_scores_each_pair_once():
    counts = np.array([[0, 1] * 512, [0, 1] * 512, [2, 0, 0, 0] * 256])
    forest, scored_pairs = CountForest(counts), []

    def score_pairs(contexts, left, right):
        scored_pairs.extend(zip(left.tolist(), right.tolist()))
        return (10 * left + right + 1)[:, None]

    assert forest.roots[0] == forest.roots[1] != forest.roots[2]
    assert forest.n_nodes == 3 + 3 + 2 * 9
    sums = forest.sum_pairs(
        np.zeros(2, int), forest.roots[[0, 1]], forest.roots[[2, 2]], score_pairs
    )
    assert sums.ravel().tolist() == [(10 * counts[0] + counts[2] + 1).sum()] * 2
    assert sorted(scored_pairs) == [(0, 0), (0, 2), (1, 0)]
