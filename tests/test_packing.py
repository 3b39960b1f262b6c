"""Packing is lossless, and shuffles operate on the packed rows."""

import json
import random
import re
from collections import Counter

import pytest

from rampline.keys import SCOPE_KEYS
from rampline.operators import packing
from rampline.operators.runs import assign_packs_to_runs, assign_to_runs
from tests.support.tables import DAY, HOUR, at, collect_dicts, frame, rows, run, sample
from tests.test_plans import get_plan

POINTS_SCHEMA = """
    run_id string, dashboard string, instance string, panel_id long, series string,
    lasting_series string, unit string, raw_table string, in_ramp_up boolean, ts timestamp,
    value double"""


def make_point(
    second: int, value: float, series: str, lasting_series: str | None = None
) -> tuple:
    return (
        "one",
        "own",
        "",
        1,
        series,
        lasting_series,
        None,
        "raw",
        False,
        at(second),
        value,
    )


def get_shuffles(df) -> list[tuple[str, str]]:
    """Return the input columns and partitioning keys of each shuffle in the query plan."""
    return re.findall(r"\) Exchange\nInput (.*)\nArguments: (.*)", get_plan(df))


@pytest.mark.parametrize("block_bytes", [1, packing.BYTES_PER_BLOCK])
def test_pack_unpack_round_trip_preserves_all_rows(spark, block_bytes):
    rng = random.Random(3)
    lists = [None, [], [None], [""], ["a", None], [None, "a"], ["a", "b"], ["ab"]]
    maps = [
        None,
        {},
        {"a": None},
        {"a": ""},
        {"a": "b"},
        {"b": "a"},
        {"a": "b", "b": "a"},
    ]
    choices = [
        [None, "", "é"],
        lists,
        maps,
        [None, float("nan"), -0.0, 1.0],
        [None, [], [None, 2]],
    ]
    schema = "name string, parts array<string>, labels map<string, string>, v double, w array<int>"
    input_df = frame(
        spark, schema, [tuple(map(rng.choice, choices)) for _ in range(12_000)]
    )
    packed = packing.pack_blocks(
        input_df.coalesce(1), "v", "w", block_bytes=block_bytes
    )
    unpacked = packing.unpack(packed, "v", "w")
    assert Counter(map(json.dumps, collect_dicts(unpacked))) == Counter(
        map(json.dumps, collect_dicts(input_df))
    )
    assert packed.count() == 3 * len(lists) * len(maps) * (2 if block_bytes == 1 else 1)


def test_packing_handles_unlabeled_rows_and_empty_input(spark):
    input_df = frame(spark, "metric_samples", [sample(0, 1), sample(1, 2)])
    assert rows(packing.pack_by_interval(input_df.coalesce(1), "value"), "value") == [
        ([1, 2],)
    ]
    assert (
        packing.count_packed_rows(packing.pack_by_interval(input_df.limit(0), "value"))
        == 0
    )


def test_packed_run_assignment_matches_row_level_assignment(cluster_like):
    times = [-1, 0, 30, 599.999999, 600, 601, 700, HOUR, 2 * DAY]
    input_df = frame(cluster_like, "metric_samples", [sample(t, t) for t in times * 2])
    input_df = input_df.select(*SCOPE_KEYS, "ts", "value").coalesce(1)
    runs = [run("a", 0, 601, ramp_up_s=30), run("b", 30, 9 * DAY), run("c", 1, 2)]
    runs = frame(cluster_like, "test_runs", [*runs, run("open", 0, None)])
    expected = assign_to_runs(input_df, runs)
    actual = assign_packs_to_runs(
        packing.pack_by_interval(input_df, "value"), runs, ["value"]
    )
    assert rows(actual, *expected.columns) == rows(expected)
