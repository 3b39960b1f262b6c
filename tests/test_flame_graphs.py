import random
from collections import Counter

from rampline.operators.flame_graphs import build_flame_graphs
from tests.support.tables import SHOP_SCOPE, at, frame, rows, run

NODE_COLUMNS = ("depth", "left_edge", "frame", "self_weight", "total_weight")


def compute_layout(spark, stacks: list[list[str]]) -> list[tuple]:
    base_sample = {"ts": at(1), **SHOP_SCOPE, "profile_type": "cpu", "weight": 1}
    samples_df = frame(
        spark, "profile_samples", [base_sample | {"frames": stack} for stack in stacks]
    )
    return rows(
        build_flame_graphs(samples_df, frame(spark, "test_runs", [run("r", 0, 10)])),
        *NODE_COLUMNS,
    )


def test_nodes_spanning_partitions_match_brute_force_path_counts(spark):
    session = spark.newSession()
    rng = random.Random(5)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    stacks = [rng.choices(["a", "b", ""], k=rng.randint(1, 6)) for _ in range(400)]
    totals = Counter(
        tuple(stack[:depth]) for stack in stacks for depth in range(1, len(stack) + 1)
    )
    assert compute_layout(session, stacks) == sorted(
        (
            len(path),
            sum(stack < [*path] for stack in stacks),
            path[-1],
            stacks.count([*path]),
            total,
        )
        for path, total in totals.items()
    )


def test_deep_recursion_preserves_every_level(spark):
    depth = 60_000
    assert compute_layout(spark, [["f"] * depth, ["f"] * (depth - 1) + ["g"]]) == [
        *[(level, 0, "f", 0, 2) for level in range(1, depth)],
        (depth, 0, "f", 1, 1),
        (depth, 1, "g", 1, 1),
    ]
