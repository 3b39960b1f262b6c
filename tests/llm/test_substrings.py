import random
from collections import Counter

import pytest

from rampline.llm.substrings import DIFFERENCE_COVERS, remove_repeated_passages
from tests.llm.support import (
    row_multiset,
    documents,
    edge_case_rows,
    prose,
    split_words,
)


def reference_dedup(rows, window: int) -> Counter:
    def extract_ngrams(text):
        words = split_words(text)
        return [" ".join(words[i : i + window]) for i in range(len(words) - window + 1)]

    min_doc_id: dict[str, int] = {}
    for doc_id, text, *_ in sorted(
        (row for row in rows if row[0] is not None), key=lambda r: r[0]
    ):
        for ngram in extract_ngrams(text):
            min_doc_id.setdefault(ngram, doc_id)
    results = Counter()
    for doc_id, text, *_ in rows:
        ngrams = [] if doc_id is None else extract_ngrams(text)
        starts = [i for i, ngram in enumerate(ngrams) if min_doc_id[ngram] < doc_id]
        removed = {i + offset for i in starts for offset in range(window)}
        kept_words = [
            word for i, word in enumerate(split_words(text)) if i not in removed
        ]
        results[
            doc_id, len(kept_words) + len(removed), len(removed), " ".join(kept_words)
        ] += 1
    return results


def make_duplicate_passages(window: int) -> list[tuple]:
    """Build rows with exact duplicates and shared passages around the window size at varied offsets."""
    rng = random.Random(window)
    passages = [prose(n, 3 * window).split() for n in range(25)]
    rows = []
    for doc_id in rng.sample(range(-100, 900), 150):
        words = []
        for part in range(rng.randint(1, 3)):
            start = rng.choice([0, 0, 1, window])
            size = window + rng.choice([-1, 0, 0, 1, window])
            words += prose((doc_id, part), rng.randrange(40)).split()
            words += rng.choice(passages)[start : start + size]
        rows.append((doc_id, rng.choice([" ", "\n", " \t"]).join(words)))
    duplicates = [(1000 + n, rows[n % 5][1]) for n in range(20)]
    edge_cases = [
        (2000, "la " * 200),
        (2001, "la " * window),
        (2002, "one"),
        (None, rows[0][1]),
    ]
    return rows + duplicates + edge_cases


@pytest.mark.parametrize(("period", "cover"), DIFFERENCE_COVERS.items())
def test_difference_covers_generate_all_residues(period, cover):
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize(
    ("window", "batch_rows"), [(50, 9999), (50, 1), (9, 7), (100, 7), (1, 7)]
)
def test_dedup_matches_brute_force_reference(spark, window, batch_rows):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows))
    rows = make_duplicate_passages(window) + edge_case_rows()
    deduped_df = remove_repeated_passages(documents(session, rows), window)
    assert row_multiset(
        deduped_df, "doc_id", "n_words", "n_removed", "text"
    ) == reference_dedup(rows, window)


def test_removed_ranges_use_word_offsets(spark):
    passage = prose("shared", 60)
    rows = [(1, passage), (2, f"a b c {passage} d {passage}"), (3, passage)]
    results = (
        remove_repeated_passages(documents(spark, rows)).orderBy("doc_id").collect()
    )
    assert [row.removed for row in results] == [[], [[3, 63], [64, 124]], [[0, 60]]]


def test_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0
