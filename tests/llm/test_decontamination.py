"""The benchmark questions here are made up for the test."""

import random
from collections import Counter
from itertools import product

import pytest

from rampline.llm.decontamination import (
    MatchRules,
    _find_matching_windows,
    drop_contaminated,
    find_contamination,
    unchecked_items,
)
from tests.llm.support import row_multiset, documents, edge_case_rows, prose, table

QUESTION_TEMPLATE = (
    "{a} walks {x} {u} to school and gives {b} {y} apples. Then {a2} walks {x2} {u2} back home. "
    "How far did {a2} walk, and how many apples does {b} have?"
)
ORIGINAL_VALUES = {"a": "Ann", "b": "Bob", "x": "3", "y": "12", "u": "km"}
PASSAGE = prose("item", 40)
SEQUENCE = "Continue 2, 3, 5, 8, 13, 21, 34, 55, 89, 144, 233, 377, 610"


def make_question(**overrides: str) -> str:
    values = ORIGINAL_VALUES | overrides
    return QUESTION_TEMPLATE.format(
        **{f"{name}2": values[name] for name in "axu"} | values
    )


BENCHMARK_ITEMS = [
    *[(1, make_question())] * 2,
    (2, PASSAGE),
    (3, SEQUENCE),
    (4, "Why do owls hunt nightly?"),
    (5, "Yes."),
    (6, None),
    (7, ""),
    (None, prose("nameless item", 20)),
]
PASSAGE_WORDS = PASSAGE.split()
# doc_id -> (embedded text, expected item IDs, whether the match is reparameterised).
CASES = {
    1: (make_question(), [1], False),
    2: (
        make_question(a="Mary Lou", b="Ömer", x="4.5", y="seven", u="miles"),
        [1],
        True,
    ),
    3: (make_question(x="1", y="1", u="mile", u2="miles"), [1], True),
    4: (make_question().upper(), [1], False),
    5: (make_question().title().replace(".", " --\n"), [1], False),
    6: (make_question(a="Eva", a2="Joe", b="Tim", x="5"), [], False),
    7: (make_question(a="Eva", b="Eva", x="5"), [], False),
    8: (make_question(a="Eva", b="Joe", x="5", x2="6"), [], False),
    9: (" ".join(PASSAGE_WORDS[5:18]), [2], False),
    10: (" ".join(PASSAGE_WORDS[5:17]), [], False),
    11: (" ".join([*PASSAGE_WORDS[:9], "inserted", *PASSAGE_WORDS[9:18]]), [2], False),
    12: (SEQUENCE, [3], False),
    13: ("Continue 1, 4, 9, 16, 25, 36, 49, 64, 81, 100, 121, 145, 169", [], False),
    14: (f"Yes. why do owls hunt nightly {PASSAGE}", [2, 4], False),
    15: ("Yes.", [], False),
    16: (f"Homework {make_question()}", [1], False),
    17: (
        make_question(a="Eva", a2="Joe", b="Tim", x="5").replace("Then", "And then"),
        [],
        False,
    ),
    18: (make_question(a="Eva", b="Tim", x="5").replace("Then", "And then"), [1], True),
    19: (f"{make_question(a='Eva', x='5')} {make_question(a='Joe', x='6')}", [1], True),
}


def make_corpus() -> list[tuple]:
    return [
        (n, f"{prose(n, n)} {snippet} {prose(-n, 30)}")
        for n, (snippet, *_) in CASES.items()
    ]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return table(spark, "item_id long, text string", items)


@pytest.mark.parametrize("rules", [MatchRules(), MatchRules(broadcast_bytes=2**15)])
def test_matches_items_with_consistent_slots_with_and_without_broadcast(spark, rules):
    actual = find_contamination(
        documents(spark, make_corpus()), benchmark(spark), rules
    ).collect()
    assert {row.doc_id: (row.item_ids, row.reparameterised) for row in actual} == {
        doc_id: case[1:] for doc_id, case in CASES.items()
    }
    assert all(
        row.contaminated == bool(row.item_ids) == bool(row.matched_tokens)
        for row in actual
    )


@pytest.mark.parametrize("window", [3, 8])
def test_matches_full_item_at_any_length_and_offset(spark, window):
    items = [(n_words, prose(("item", n_words), n_words)) for n_words in range(3, 11)]
    cases = list(product(items, range(7), range(3)))
    docs = [
        (doc_id, f"{prose('before', n_before)} {item} {prose('after', n_after)}")
        for doc_id, ((_, item), n_before, n_after) in enumerate(cases)
    ]
    rules = MatchRules(window=window, min_fixed_tokens=3)
    actual = find_contamination(
        documents(spark, docs), benchmark(spark, items), rules
    ).collect()
    assert {row.doc_id: (row.item_ids, row.matched_tokens) for row in actual} == {
        doc_id: ([n_words], n_words) for doc_id, ((n_words, _), *_) in enumerate(cases)
    }


SLOT_VALUES = {
    "name": ["Ann", "Bob", "Eva"],
    "number": ["3", "12", "40"],
    "unit": ["km", "kg"],
}
KIND_BY_VALUE = {
    value: kind for kind, values in SLOT_VALUES.items() for value in values
}


def brute_force_match_count(
    doc: list[str], item: list[str], slot_kinds: dict[str, str]
) -> int:
    """Count matched item tokens by comparing every item window at every position in ``doc``."""
    alignments: dict[int, tuple[set, set]] = {}
    for doc_start, item_start in product(range(len(doc) - 7), range(len(item) - 7)):
        pairs = list(zip(item[item_start : item_start + 8], doc[doc_start:]))
        if all(
            slot_kinds.get(old, old) == slot_kinds.get(new, new) for old, new in pairs
        ):
            is_verbatim = all(old == new for old, new in pairs)
            if is_verbatim or sum(old not in slot_kinds for old, _ in pairs) >= 4:
                covered, verbatim = alignments.setdefault(
                    doc_start - item_start, (set(), set())
                )
                covered.update(range(item_start, item_start + 8))
                verbatim.update(range(item_start, item_start + 8 * is_verbatim))
    chains, prev_bounds = [], None
    for offset in sorted(
        alignments, key=lambda shift: (min(alignments[shift][0]) + shift, shift)
    ):
        covered = alignments[offset][0]
        bounds = (min(covered), max(covered), max(covered) + offset)
        if not prev_bounds or any(
            curr <= prev for curr, prev in zip(bounds, prev_bounds)
        ):
            chains.append([])
        chains[-1].append(offset)
        prev_bounds = bounds
    matched_positions = set()
    for chain in chains:
        aligned_pairs = [
            (item[pos], doc[pos + offset])
            for offset in chain
            for pos in alignments[offset][0]
        ]
        bindings = {(old, new) for old, new in aligned_pairs if old in slot_kinds}
        has_conflict = any(
            left != right
            and (left[0] == right[0] or left[1] == right[1] and not left[1].isdigit())
            for left, right in product(bindings, bindings)
        )
        matched_positions.update(
            *[alignments[offset][has_conflict] for offset in chain]
        )
    return (
        len(matched_positions)
        if len(matched_positions) >= min(13, 0.7 * len(item))
        else 0
    )


@pytest.mark.parametrize("rules", [MatchRules(), MatchRules(broadcast_bytes=0)])
def test_fuzzed_slot_substitutions_match_brute_force(cluster_like, rules):
    rng = random.Random(11)

    def make_tokens(n_words: int) -> list[str]:
        slots = [
            rng.sample([*KIND_BY_VALUE], rng.random() < 0.4) for _ in range(n_words)
        ]
        words = prose(rng.random(), n_words).split()
        return [token for word, slot in zip(words, slots) for token in [word, *slot]]

    def mutate_item(item: list[str]) -> list[str]:
        substitutions = {
            old: new
            for values in SLOT_VALUES.values()
            for old, new in zip(values, values[1:] + values)
        }
        words = (
            [substitutions.get(word, word) for word in item]
            if rng.random() < 0.7
            else [*item]
        )
        for pos in rng.sample(range(len(words)), rng.randrange(4)):
            kind = KIND_BY_VALUE.get(words[pos])
            words[pos] = rng.choice(
                SLOT_VALUES[kind] if kind else ["", f"{words[pos]} added"]
            )
        return " ".join(words[: rng.randint(8, 2 * len(words))]).split()

    preambles = [[], make_tokens(7), make_tokens(8), make_tokens(12)]
    items = [rng.choice(preambles) + make_tokens(rng.randint(8, 16)) for _ in range(14)]
    docs = [
        make_tokens(n % 5) + mutate_item(items[n % 14]) + mutate_item(items[n % 3])
        for n in range(120)
    ]
    expected = {}
    for doc_id, doc in enumerate(docs):
        match_counts = [
            max(
                brute_force_match_count(doc, item, kinds)
                for kinds in (KIND_BY_VALUE, {})
            )
            for item in items
        ]
        expected[doc_id] = (
            [item_id for item_id, count in enumerate(match_counts) if count],
            max(match_counts),
        )
    doc_rows, item_rows = (
        enumerate(map(" ".join, token_lists)) for token_lists in (docs, items)
    )
    result_df = find_contamination(
        documents(cluster_like, doc_rows), benchmark(cluster_like, item_rows), rules
    )
    assert {
        row.doc_id: (row.item_ids, row.matched_tokens) for row in result_df.collect()
    } == expected
    assert len({len(item_ids) for item_ids, _ in expected.values()}) > 2


def test_shared_preamble_does_not_cause_join_fanout(spark):
    preamble = prose("preamble", 11)
    items = [
        (n, f"{preamble} {'x' * (n + 1)} {prose(('item', n), 20)}") for n in range(100)
    ]
    docs = [(n, f"{preamble} {prose(('doc', n), 20)}") for n in range(100)]
    input_dfs = documents(spark, [*docs, (100, items[7][1])]), benchmark(spark, items)
    matches_df = _find_matching_windows(*input_dfs, MatchRules())
    assert row_multiset(matches_df, "doc.doc_id", "item.item_id") == {
        (100, 7): 2 * (32 - 7)
    }


def test_edge_case_rows_are_checked_independently(spark):
    contaminated_rows = [
        (None, PASSAGE),
        (9009, PASSAGE),
        (20, prose("nameless item", 20)),
    ]
    contaminated_rows += [(21, f"{prose('filler', 50_000)} {PASSAGE}")] * 2
    docs_df = documents(spark, contaminated_rows + edge_case_rows())
    expected = [(row[0], True) for row in contaminated_rows] + [
        (row[0], False) for row in edge_case_rows()
    ]
    result_df = find_contamination(docs_df, benchmark(spark))
    assert row_multiset(result_df, "doc_id", "contaminated") == Counter(expected)
    clean_df = drop_contaminated(docs_df, benchmark(spark))
    assert clean_df.columns == docs_df.columns
    assert row_multiset(clean_df, "doc_id", "text", "lang", "source") == Counter(
        edge_case_rows()
    )


def test_short_items_are_reported_as_unchecked(spark):
    assert row_multiset(unchecked_items(benchmark(spark)), "item_id") == {
        (5,): 1,
        (6,): 1,
        (7,): 1,
    }


def test_handles_empty_input(spark):
    assert find_contamination(documents(spark, []), benchmark(spark)).count() == 0
    assert drop_contaminated(
        documents(spark, make_corpus()), benchmark(spark, [])
    ).count() == len(CASES)
