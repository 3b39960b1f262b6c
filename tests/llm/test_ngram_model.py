"""Language-model scores against plain counting. All texts are made up for the test."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from rampline.llm import queries
from rampline.llm.count_filter import build_filter, probe_levels, quantise
from rampline.llm.ngram_model import PRIOR, NgramModel, fit_ngram_model, score_texts
from tests.llm.support import documents, edge_case_rows, prose, split_words


def tokenize(text: str | None) -> list[str]:
    return [*split_words((text or "").encode().lower().decode()), ""]


def ngrams_per_token(tokens: list[str], order: int):
    """Yield the n-grams ending at each token, shortest first."""
    padded = ["", *tokens]
    for end in range(2, len(padded) + 1):
        yield [tuple(padded[end - n : end]) for n in range(1, min(order, end) + 1)]


def brute_force_scores(train_rows, rows, order: int) -> list[tuple]:
    """Compute the expected scores, assuming the count filters have no false positives."""
    train_ngrams = (
        ngrams
        for row in train_rows
        for ngrams in ngrams_per_token(tokenize(row[1]), order)
    )
    counts = Counter(ngram for ngrams in train_ngrams for ngram in ngrams)
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    smoothed_total = sum(unigram_counts) + 0.5 * (len(unigram_counts) + 1)

    def get_quantised_count(ngram: tuple) -> float:
        lower_bound = 2 ** counts[ngram].bit_length() // 2
        return (3 * lower_bound - 1) / 2 if lower_bound else 0

    def estimate_probability(ngrams: list[tuple]) -> float:
        estimate = min((get_quantised_count(ngrams[0]) + 0.5) / smoothed_total, 1)
        for ngram in ngrams[1:]:
            estimate = (get_quantised_count(ngram) + PRIOR * estimate) / (
                get_quantised_count(ngram[:-1]) + PRIOR
            )
        return estimate

    return [
        (
            row[0],
            len(tokens := tokenize(row[1])),
            sum(counts[token,] > 0 for token in tokens),
            sum(
                math.log10((counts[token,] + 0.5) / smoothed_total) for token in tokens
            ),
            sum(
                math.log10(estimate_probability(ngrams))
                for ngrams in ngrams_per_token(tokens, order)
            ),
        )
        for row in rows
    ]


def assert_scores(actual, expected) -> None:
    def sort_rows(rows):
        return sorted(
            map(tuple, rows), key=lambda row: (row[0] or -1, row[1], round(row[3], 6))
        )

    actual, expected = sort_rows(actual), sort_rows(expected)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-9
    )
    errors = np.array(
        [
            abs(actual_row[4] - expected_row[4])
            for actual_row, expected_row in zip(actual, expected)
        ]
    )
    assert errors.sum() <= 0.005 * sum(row[1] for row in expected)
    return errors


def make_corpus(seed: int, n_docs: int) -> list[tuple]:
    return [(n, prose((seed, n), 1 + n % 25, "ka Lo mi É")) for n in range(n_docs)]


@pytest.mark.parametrize(
    "order, broadcast_bytes, block_bytes",
    [
        (1, 2**25, 2**23),
        (2, 2**25, 2**23),
        (2, 8000, 50_000),
        (3, 8000, 2**23),
        (4, 0, 50_000),
    ],
)
def test_scores_match_brute_force_with_quantised_counts(
    spark, order, broadcast_bytes, block_bytes
):
    train_rows = make_corpus(1, 300) + edge_case_rows()
    rows = train_rows[200:] + make_corpus(2, 150)
    model = fit_ngram_model(
        documents(spark, train_rows), None, order, broadcast_bytes, block_bytes
    )
    actual = score_texts(
        documents(spark, rows), model, block_bytes=block_bytes
    ).collect()
    errors = assert_scores(actual, brute_force_scores(train_rows, rows, order))
    assert np.mean(errors < 1e-9) > 0.6
    assert sum(len(head.bits) for head in model.heads().values()) <= broadcast_bytes


def test_broadcast_size_stays_bounded_as_model_grows(spark):
    def measure_shard_bytes(n_docs: int, broadcast_limit: int) -> tuple[int, int]:
        model = fit_ngram_model(
            documents(spark, make_corpus(3, n_docs)), broadcast_bytes=broadcast_limit
        )
        return tuple(
            model.shards.selectExpr("sum(length(head))", "sum(length(tail))").first()
        )

    small = measure_shard_bytes(300, 10_000)
    large = measure_shard_bytes(3000, 10_000)
    fully_broadcast = measure_shard_bytes(3000, 2**20)
    assert 0 < small[0] <= 10_000 and 0 < large[0] <= 10_000
    assert sum(large) > 4 * sum(small)
    assert fully_broadcast[1] == 0 and fully_broadcast[0] == pytest.approx(
        sum(large), rel=0.01
    )


def test_word_order_affects_scores_of_unseen_texts(spark, tmp_path):
    rng = random.Random(4)

    def sample_markov_chain() -> list[str]:
        steps = np.cumsum([rng.randrange(50), *rng.choices([1, 2], k=60)])
        return [f"w{step % 50}" for step in steps]

    fit_ngram_model(
        documents(spark, [(n, " ".join(sample_markov_chain())) for n in range(400)]),
        str(tmp_path),
    )
    words = sample_markov_chain()
    docs_df = documents(
        spark, [(1, " ".join(words)), (2, " ".join(rng.sample(words, len(words))))]
    )
    ordered, permuted = sorted(
        score_texts(docs_df, NgramModel.load(spark, str(tmp_path))).collect()
    )
    assert ordered.base_score == pytest.approx(permuted.base_score)
    assert (
        ordered.score > ordered.base_score + 30
        and permuted.score < permuted.base_score - 10
    )


def test_handles_empty_input(spark):
    untrained_model = fit_ngram_model(documents(spark, []))
    rows = [(1, "a b"), (2, None)]
    actual = score_texts(documents(spark, rows), untrained_model).collect()
    assert sorted(map(tuple, actual)) == [(1, 3, 0, 0.0, 0.0), (2, 1, 0, 0.0, 0.0)]
    assert score_texts(
        documents(spark, []), fit_ngram_model(documents(spark, rows))
    ).isEmpty()


def test_job_excludes_held_out_documents_from_training(spark, sample_dir):
    input_table = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=["doc_id", "text"]
    )
    rows = list(zip(*input_table.to_pydict().values()))
    held_out_ids = {row[0] for row in rows if zlib.crc32(str(row[0]).encode()) % 5 == 1}
    train_rows = [row for row in rows if row[0] not in held_out_ids]
    actual = queries.ngram_scores(spark, sample_dir).collect()
    assert {row.doc_id for row in actual if row.held_out} == held_out_ids
    assert {row.train_tokens for row in actual} == {
        sum(len(tokenize(row[1])) for row in train_rows)
    }
    scores = [
        (row.doc_id, row.n_tokens, row.n_known, row.base_score, row.score)
        for row in actual
    ]
    assert_scores(scores, brute_force_scores(train_rows, rows, order=2))


def test_count_filter_never_underestimates_and_rarely_overestimates():
    keys = (
        np.random.default_rng(5).choice(2**32, 200_000, replace=False).astype(np.uint32)
    )
    counts = np.concatenate(
        [np.random.default_rng(6).zipf(1.8, 100_000), np.zeros(100_000, int)]
    )
    levels = quantise(counts)
    assert levels.tolist() == [int(count).bit_length() for count in counts]
    level_errors = (
        probe_levels(build_filter(keys[:100_000], levels[:100_000]), keys).astype(int)
        - levels
    )
    assert level_errors.min() == 0
    assert np.mean(level_errors > 0) < 0.006 and np.mean(level_errors > 1) < 0.0001
