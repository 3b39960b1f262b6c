import math
import random
import re
from collections import Counter

import pytest

from rampline.llm.quality import (
    COUNT_COLUMNS,
    SIGNALS,
    evaluate_quality,
    measure_texts,
    build_signal_sketches,
)
from rampline.llm.sketches import RELATIVE_ERROR, build_sketches, estimate_quantiles
from tests.llm.support import (
    row_multiset,
    documents,
    edge_case_rows,
    prose,
    table,
    split_words,
)


def reference_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeated = len(
        {i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(8)}
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def make_text_with_symbols(seed: object) -> str:
    return prose(seed, 80).replace(" ", "> ", 40)


def test_counts_and_base_rules_match_reference(spark):
    rng = random.Random(3)
    parts = [prose(n, rng.randint(1, 12)) for n in range(12)] + [
        "",
        " ",
        "a|b <c>",
        "x\r",
    ]
    rows = [
        (n, "\n".join(rng.choices(parts, k=rng.randint(1, 12)))) for n in range(150)
    ]
    rows += [(200 + n, "la " * n) for n in (7, 8, 9, 20_000)] + edge_case_rows()
    for n_filler in (69, 70):
        rows.append((n_filler, f"{prose(1, 15)} {prose(2, n_filler)} {prose(1, 15)}"))
    result_df = evaluate_quality(documents(spark, rows))
    expected = Counter((row[0], *reference_counts(row[1])) for row in rows)
    assert row_multiset(result_df, "doc_id", *COUNT_COLUMNS, "base_failed") == expected
    assert result_df.where("kept IS NULL OR kept AND base_failed").count() == 0


def test_outlier_detection_uses_per_source_quartiles(spark):
    rows = [(n, prose(n, 80), "en", "news") for n in range(400)]
    rows += [(1000 + n, make_text_with_symbols(n), "en", "code") for n in range(100)]
    rows += [
        (2000 + n, make_text_with_symbols(n), "de", f"blog {n}") for n in range(110)
    ]
    rows += [(3000 + n, prose(n, 80), None, None) for n in range(400)]
    outliers = {
        -1: ("en", "news"),
        -2: ("en", "tiny"),
        -3: ("rare", "tiny"),
        -4: (None, None),
    }
    rows += [
        (doc_id, make_text_with_symbols(doc_id), *group)
        for doc_id, group in outliers.items()
    ]
    rejected = evaluate_quality(documents(spark, rows)).where("NOT kept").collect()
    assert {row.doc_id: row.outliers for row in rejected} == dict.fromkeys(
        outliers, ["symbols"]
    )


def test_filtering_matches_exact_quartiles_outside_sketch_error_margin(spark):
    rng, signal = random.Random(5), SIGNALS[1]
    group_sizes = {
        ("en", "a"): 300,
        ("en", "b"): 150,
        ("en", "tiny"): 40,
        ("de", "a"): 40,
    }
    rows = [
        (1000 * i + n, prose(n, 50) + "#" * int(rng.lognormvariate(i % 3, 1.2)), *group)
        for i, (group, size) in enumerate(group_sizes.items())
        for n in range(size)
    ]
    result_df = evaluate_quality(documents(spark, rows), [signal])
    kept_by_id = dict(result_df.select("doc_id", "kept").collect())
    confusion_matrix = Counter()
    for group in group_sizes:
        rows_by_level = [
            [row for row in rows if row[2 : 2 + n] == group[:n]] for n in (2, 1, 0)
        ]
        baseline_rows = next(
            level_rows for level_rows in rows_by_level if len(level_rows) >= 100
        )
        values = sorted(row[1].count("#") / 50 for row in baseline_rows)
        q1, q3 = (
            values[math.ceil(quantile * len(values)) - 1] for quantile in (0.25, 0.75)
        )
        threshold = q3 + 3 * max(q3 - q1, signal.min_spread)
        tolerance = 7 * q3 * RELATIVE_ERROR
        for doc_id, text, *_ in rows_by_level[0]:
            if abs(text.count("#") / 50 - threshold) > tolerance:
                confusion_matrix[
                    kept_by_id[doc_id], text.count("#") / 50 < threshold
                ] += 1
    assert set(confusion_matrix) == {(True, True), (False, False)}
    assert confusion_matrix.total() > 0.98 * len(rows)


def test_evaluates_batch_against_historical_sketches(spark):
    history_df = documents(spark, [(n, prose(n, 80), "en", "news") for n in range(120)])
    batch_df = documents(spark, [(500, make_text_with_symbols(1), "en", "news")])
    assert evaluate_quality(batch_df).first().kept
    sketches = build_signal_sketches(measure_texts(history_df))
    assert not evaluate_quality(batch_df, earlier_sketches=sketches).first().kept


def test_merged_sketch_quantiles_are_within_relative_error(spark):
    rng = random.Random(4)
    values = sorted([0.0] * 200 + [rng.lognormvariate(0, 3) for _ in range(1800)])
    rows = [(0, n % 7, x) for n, x in enumerate(values)]
    df = table(spark, "all int, part int, x double", rows)
    quantiles = {"low": 0.05, "median": 0.5, "high": 0.99}
    estimates = estimate_quantiles(
        build_sketches(df, ["all", "part"], "x"), ["all"], **quantiles
    ).first()
    assert estimates.n == len(values)
    for name, quantile in quantiles.items():
        exact = values[math.ceil(quantile * len(values)) - 1]
        assert estimates[name] == pytest.approx(exact, rel=RELATIVE_ERROR * 1.001)


def test_empty_input(spark):
    assert evaluate_quality(documents(spark, [])).count() == 0
