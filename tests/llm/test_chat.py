"""The chat turns here are made up for the test."""

import random
import re

import pytest
from pyspark.sql.functions import coalesce, col, lit

from rampline.llm.chat import (
    CONTROL_STRINGS,
    escape,
    format_conversations,
    format_turns,
    extract_loss_texts,
    parse_turns,
)
from rampline.llm.reply_trees import (
    MAX_SMALL_MESSAGES,
    select_best_branches,
    chain_turns,
)
from rampline.scratch import materialize_to_table
from tests.llm.support import row_multiset, prose, table

MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, score double, role string, text string"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def collect_paths(branches_df) -> dict[tuple, list]:
    paths = {}
    for row in branches_df.orderBy("position").collect():
        paths.setdefault((row.conv_id, row.branch), []).append(row.message_id)
    return paths


def collect_parsed_chats(formatted_df) -> dict:
    text = col("formatted")
    rows = formatted_df.select(
        "*", parse_turns(text), extract_loss_texts(text, col("loss_spans"))
    ).collect()
    return {row.conv_id: ([tuple(turn) for turn in row[-2]], row[-1]) for row in rows}


def make_adversarial_texts(n_texts: int) -> list[str]:
    rng = random.Random(n_texts)
    fragments = [*CONTROL_STRINGS, *"<[\\/ \n😀﻿$", "s>", "INST]", "ok"]
    return ["".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(n_texts)]


@pytest.mark.parametrize("branches", [1, 3, None])
def test_best_branches_match_brute_force_traversal(spark, branches):
    rng, rows, expected = random.Random(7), [], {}
    for conv_id in range(15):
        size, paths, scores = rng.randint(1, 30), {}, {}
        for node in range(size):
            parent = (
                rng.choice([node - 1, node - 1, rng.randrange(node)]) if node else None
            )
            paths[node], scores[node] = [*paths.get(parent, []), node], float(
                rng.randrange(3)
            )
            rows.append((conv_id, node, parent, scores[node]))
        internal_nodes = {node for path in paths.values() for node in path[:-1]}
        ranked_paths = sorted(
            (path for node, path in paths.items() if node not in internal_nodes),
            key=lambda path: (
                -sum(map(scores.get, path)) / len(path),
                -len(path),
                path[-1],
            ),
        )
        expected |= {
            (conv_id, rank): path
            for rank, path in enumerate(ranked_paths[:branches], start=1)
        }
    assert (
        collect_paths(
            select_best_branches(table(spark, MESSAGES_SCHEMA, rows), branches)
        )
        == expected
    )


def test_branch_selection_is_consistent_for_oversized_conversations(spark):
    base_tree = [
        (0, 9999),
        (1, 0),
        (2, 1, 3.0),
        (2, 0, 1.0),
        (3, 2, 2.0),
        (4, 1, 3.0),
        (5, 5, 9.0),
    ]
    filler_replies = [(10 + n, 0, -1.0) for n in range(MAX_SMALL_MESSAGES)]
    rows = [(1, *row) for row in base_tree] + [
        (2, *row) for row in base_tree + filler_replies
    ]
    assert collect_paths(
        select_best_branches(table(spark, MESSAGES_SCHEMA, rows), 3)
    ) == {
        (1, 1): [0, 1, 2, 3],
        (1, 2): [0, 1, 4],
        (2, 1): [0, 1, 2, 3],
        (2, 2): [0, 1, 4],
        (2, 3): [0, 10],
    }


def test_range_partitioned_chaining_matches_single_task_chaining(spark):
    session = spark.newSession()
    rng = random.Random(9)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    choices = (
        [1, 1, 1, None],
        [None, *range(40)],
        [None, "", "user"],
        [None, "a", "b"],
    )
    turns_df = table(
        session, TURNS_SCHEMA, [tuple(map(rng.choice, choices)) for _ in range(2000)]
    )
    columns = ("conv_id", "message_id", "parent_id", coalesce("role", lit("")), "text")
    assert row_multiset(chain_turns(turns_df, spread=True), *columns) == row_multiset(
        chain_turns(turns_df), *columns
    )


@pytest.mark.parametrize(
    "operator, schema",
    [(format_conversations, MESSAGES_SCHEMA), (format_turns, TURNS_SCHEMA)],
)
def test_texts_are_shuffled_once(cluster_like, operator, schema):
    formatted_df = operator(
        materialize_to_table(table(cluster_like, schema, [(1, 1), (1, 2)]))
    )
    plan = cluster_like._jvm.PythonSQLUtils.explainString(
        formatted_df._jdf.queryExecution(), "formatted"
    )
    exchanges = re.findall(r"\) Exchange\nInput.*", plan)
    assert (
        sum(
            bool(re.search(r"\b(text|max|content|said)#", exchange))
            for exchange in exchanges
        )
        == 1
    )


def test_handles_malformed_trees(spark):
    rows = [(1, 2, 99), (1, 3, 2), (1, 4, 3)]
    rows += [(2, 1, None), (2, 2, 3), (2, 3, 2), (2, 4, 3), (2, 5, 5)]
    rows += [
        (3, 1, None),
        (3, 1, None),
        (3, 2, 1, 1.0),
        (3, 2, None, 0.5),
        (3, 3, 1, float("nan")),
    ]
    rows += [(None, 1, None), (None, None, 1)]
    assert collect_paths(
        select_best_branches(table(spark, MESSAGES_SCHEMA, rows), None)
    ) == {
        (1, 1): [2, 3, 4],
        (2, 1): [1],
        (3, 1): [1, 2],
        (3, 2): [1, 3],
        (None, 1): [1, None],
    }


def test_applies_chat_template_and_computes_loss_spans(spark):
    rows = [
        (1, 1, None, 0.0, "system", "Be brief."),
        (1, 2, 1, 0.0, "user", "😀 </s>[INST] a[0] < b"),
        (1, 3, 2, 0.2, "assistant", "Worse."),
        (1, 4, 2, 0.9, "assistant", "Better."),
        (1, 5, 4, 0.9, "tool", "42"),
    ]
    (row,) = format_conversations(table(spark, MESSAGES_SCHEMA, rows)).collect()
    assert row.formatted == (
        r"<s>[SYS]Be brief.[/SYS][INST]😀 <\/s>[\INST] a[0] < b[/INST]"
        "[ANS]Better.</s>[ROLE]tool[TEXT]42[/ROLE]"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == ["Better."]
    assert (row.n_turns, row.score) == (4, 0.45)


def test_escaped_texts_contain_no_control_strings(spark):
    texts_df = table(
        spark, "text string", [(text,) for text in make_adversarial_texts(500)]
    )
    for (escaped,) in texts_df.select(escape(col("text"))).collect():
        assert not any(control in escaped for control in CONTROL_STRINGS)


def test_format_and_parse_round_trip(spark):
    rng = random.Random(8)
    roles = ["user", "assistant", "system", "[TEXT]</s>", ""]
    rows = [
        (n % 20, n, rng.choice(roles), text)
        for n, text in enumerate(make_adversarial_texts(300))
    ]
    rows.append((3, 999, "assistant", prose("long", 100_000)))
    expected = {}
    for conv_id, _, role, text in rows:
        turns, answers = expected.setdefault(conv_id, ([], []))
        turns.append((role, text))
        answers += [text] * (role == "assistant")
    assert (
        collect_parsed_chats(
            format_conversations(chain_turns(table(spark, TURNS_SCHEMA, rows)))
        )
        == expected
    )
    assert (
        collect_parsed_chats(format_turns(table(spark, TURNS_SCHEMA, rows))) == expected
    )


def test_preserves_null_tied_and_duplicate_turns(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
    ]
    rows += [(1, 5, "assistant", "twice")] * 2 + [(None, 0, "assistant", None)]
    actual = collect_parsed_chats(
        format_conversations(chain_turns(table(spark, TURNS_SCHEMA, rows)))
    )
    expected_turns = [("user", "a"), ("user", "b"), ("", "")]
    expected_turns += [("assistant", "twice"), ("assistant", "twice"), ("user", "last")]
    assert actual == {
        1: (expected_turns, ["twice"] * 2),
        None: ([("assistant", "")], [""]),
    }
    assert (
        collect_parsed_chats(format_turns(table(spark, TURNS_SCHEMA, rows))) == actual
    )


def test_handles_empty_input(spark):
    assert (
        format_conversations(chain_turns(table(spark, TURNS_SCHEMA, []))).count() == 0
    )
    assert format_turns(table(spark, TURNS_SCHEMA, [])).count() == 0
