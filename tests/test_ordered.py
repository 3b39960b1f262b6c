"""Compare block-wise running aggregates and binned range joins with plain Python loops."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import col, desc, expr

from rampline.operators.intervals import join_overlapping, join_within
from rampline.operators.ordered import (
    group_consecutive_positions,
    running_max,
    with_row_numbers,
    aggregate_preceding_rows,
    with_running_totals,
)
from tests.support.tables import DAY, assert_same_multiset, at, frame, rows

YEAR = 365 * DAY


@pytest.fixture(params=["BroadcastHashJoin", "SortMergeJoin"])
def strategy(request, monkeypatch) -> str:
    """Return the expected join strategy, disabling interval broadcasts for SortMergeJoin."""
    if request.param == "SortMergeJoin":
        monkeypatch.setattr("rampline.operators.intervals.MAX_BROADCAST_BYTES", 0)
    return request.param


def random_intervals(rng: random.Random, count: int, lengths: list[int]) -> list[tuple]:
    starts = [
        300 * rng.randint(-6, 6) + rng.choice([0, 0, -60 * YEAR]) for _ in range(count)
    ]
    return [
        (interval_id, rng.choice("ab"), at(start), at(start + rng.choice(lengths)))
        for interval_id, start in enumerate(starts)
    ]


def test_join_within_matches_intervals_of_any_length(spark, strategy):
    rng = random.Random(4)
    intervals = random_intervals(rng, 60, [-5, 0, 300, 600, DAY, 90 * DAY, 7000 * YEAR])
    events = [(n, key, start) for n, key, start, _ in random_intervals(rng, 200, [0])]
    tables = (
        frame(spark, "event int, key string, ts timestamp", events),
        frame(
            spark, "id int, key string, start_ts timestamp, end_ts timestamp", intervals
        ),
    )
    for include_end in (False, True):
        joined = join_within(*tables, ["key"], "ts", include_end=include_end, salts=3)
        assert strategy in joined._jdf.queryExecution().executedPlan().toString()
        expected = [
            (event_id, interval_id)
            for event_id, key, ts in events
            for interval_id, interval_key, start, end in intervals
            if key == interval_key
            and start <= ts
            and (ts < end or include_end and ts == end)
        ]
        assert_same_multiset(rows(joined, "event", "id"), expected)


def test_join_overlapping_returns_each_pair_once_and_excludes_adjacent_intervals(
    spark, strategy
):
    rng = random.Random(5)
    intervals = random_intervals(rng, 40, [0, 300, 1800, 3 * DAY, 7000 * YEAR])
    events = random_intervals(rng, 40, [15, 300, 4000])
    joined = join_overlapping(
        frame(spark, "event int, key string, since timestamp, till timestamp", events),
        frame(
            spark, "id int, key string, start_ts timestamp, end_ts timestamp", intervals
        ),
        ["key"],
        ("since", "till"),
    )
    expected = [
        (event_id, interval_id, overlap_s)
        for event_id, key, since, till in events
        for interval_id, interval_key, start, end in intervals
        if key == interval_key
        and (overlap_s := (min(till, end) - max(since, start)).total_seconds()) > 0
    ]
    assert_same_multiset(rows(joined, "event", "id", "overlap_s"), expected)


def test_running_aggregates_span_blocks_including_null_keys(spark):
    values = random.Random(6).choices(range(100), k=50)
    records = [(key, n, value) for key in ("a", None) for n, value in enumerate(values)]
    df = frame(spark, "key string, n int, value int", records)
    block = expr("n div 7")
    totals = with_running_totals(df, ["key"], "n", block, so_far="value")
    assert_same_multiset(
        rows(totals, "n", "so_far"), list(enumerate(accumulate(values))) * 2
    )
    records = aggregate_preceding_rows(
        df, ["key"], ["n"], block, record=running_max("value")
    )
    expected = list(enumerate([None, *accumulate(values[:-1], max)]))
    assert_same_multiset(rows(records, "n", "record"), expected * 2)


def test_row_numbers_follow_sort_order_across_ranges(spark):
    names = [f"pod-{n:05}" for n in range(3000)]
    df = frame(
        spark,
        "key string, name string",
        [("hot", name) for name in names] + [("x", "y")],
    )
    numbered = with_row_numbers(df, ["key"], desc("name"), "position")
    expected = [(name, 3000 - n) for n, name in enumerate(names)] + [("y", 1)]
    assert rows(numbered, "name", "position") == expected


def test_consecutive_positions_are_grouped_across_blocks(spark):
    positions = sorted(random.Random(7).sample(range(-40, 60), 85))
    df = frame(spark, "key string, n bigint", [("a", n) for n in positions])
    actual = group_consecutive_positions(
        df, ["key"], col("n"), block_size=4, top=running_max("n")
    )
    groups = [
        list(group)
        for _, group in groupby(enumerate(positions), lambda pair: pair[1] - pair[0])
    ]
    assert rows(actual) == [
        ("a", group[0][1], group[-1][1], group[-1][1]) for group in groups
    ]
