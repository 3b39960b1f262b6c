"""Tests for exact quantiles, computed within a single row or across sorted ranges."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from rampline.operators.distributions import (
    Distributions,
    nearest_rank,
    rank_whole_numbers,
)
from rampline.operators.skew import split_after_deduplicating, split_oversized
from tests.support.tables import collect_dicts, frame, rows

# These limits make none, one or nearly all of the groups below oversized.
parametrize_limits = pytest.mark.parametrize("limit", [10_000, 100, 1])


@pytest.fixture(scope="module")
def groups() -> dict[str, list[float]]:
    rng = random.Random(3)
    return {
        "hot": [rng.randrange(300) / 8 for _ in range(900)],
        "steady": [1e12 + rng.randrange(3) for _ in range(40)],
        "constant": [0.1] * 7,
        "single": [-4.0],
    }


def assert_statistics_match(row: dict, values: list[float]) -> None:
    assert (row["n"], row["min_value"], row["max_value"]) == (
        len(values),
        min(values),
        max(values),
    )
    assert row["mean"] == pytest.approx(np.mean(values), rel=1e-14)
    expected_stddev = pytest.approx(np.std(values, ddof=1)) if len(values) > 1 else None
    assert row["stddev"] == (
        0 if len(values) > len(set(values)) == 1 else expected_stddev
    )
    if "q" in row:
        assert row["q"] == pytest.approx(np.quantile(values, 0.3), rel=1e-14)
    else:
        assert row["p90"] == sorted(values)[(len(values) * 90 + 50) // 100 - 1]


@parametrize_limits
def test_quantiles_and_moments(spark, groups, limit):
    df = frame(
        spark, "g string, value double", [(g, v) for g in groups for v in groups[g]]
    )
    actual = collect_dicts(
        Distributions.of(df, ["g"], max_in_row=limit).at_quantiles(q=0.3)
    )
    assert sorted(row["g"] for row in actual) == sorted(groups)
    for row in actual:
        assert_statistics_match(row, groups[row["g"]])


def test_integer_ranks_moments_and_conditional_counts(spark, groups):
    int_groups = {
        g: [int(8 * value) for value in values] for g, values in groups.items()
    }
    df = frame(
        spark,
        "g string, ms bigint",
        [(g, ms) for g in int_groups for ms in int_groups[g]],
    )
    ranks = {"p90": nearest_rank(90)}
    count_conditions = {"small": col("ms") < 40}
    actual = collect_dicts(rank_whole_numbers(df, ["g"], "ms", ranks, count_conditions))
    assert sorted(row["g"] for row in actual) == sorted(groups)
    for row in actual:
        assert_statistics_match(row, int_groups[row["g"]])
        assert row["small"] == sum(ms < 40 for ms in int_groups[row["g"]])


@parametrize_limits
def test_pooled_statistics_of_deduplicated_groups(spark, groups, limit):
    points = [
        (g, n, v - offset)
        for g in groups
        for n, v in enumerate(groups[g])
        for offset in (0, 0, 1)
    ]
    df = frame(spark, "g string, ts int, value double", points)
    members = {
        "a": ["hot", "single", "absent"],
        "b": ["constant", "single"],
        "c": ["hot"],
    }
    pools_df = frame(
        spark, "g string, member string", [(g, m) for g in members for m in members[g]]
    )
    distributions = Distributions.of_points(df, ["g"], max_in_row=limit)
    actual = collect_dicts(
        distributions.pooled(pools_df, "g", "member", size="size").at_quantiles(q=0.3)
    )
    assert sorted((row["g"], row["size"]) for row in actual) == [
        ("a", 2),
        ("b", 2),
        ("c", 1),
    ]
    for row in actual:
        assert_statistics_match(
            row, [v for member in members[row["g"]] for v in groups.get(member, [])]
        )


@pytest.mark.parametrize("max_listed", [1, 1000])
def test_splits_oversized_groups_by_filter_or_join(spark, max_listed):
    df = frame(spark, "g string", [(g,) for g in [*"aaabbc", None, None, None]])
    regular_df, oversized_df = split_oversized(df, ["g"], 2, max_listed=max_listed)
    assert rows(regular_df) == [("b",), ("b",), ("c",)]
    assert rows(oversized_df) == [(None,)] * 3 + [("a",)] * 3


def test_group_is_not_oversized_after_deduplication(spark):
    df = frame(spark, "g string, value int", [("copies", n % 3) for n in range(50)])
    regular_df, oversized_df = split_after_deduplicating(df, ["g"], 2, "value")
    assert rows(regular_df) == [("copies", 2)] and oversized_df is None
