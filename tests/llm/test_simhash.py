import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from rampline.llm.components import connected_components
from rampline.llm.covering import (
    _AnchorFlipIndex,
    _compute_syndromes,
    build_hamming_edges,
)
from rampline.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.support import (
    row_multiset,
    documents,
    edge_case_rows,
    prose,
    table,
    split_words,
)


def signed(word: int) -> int:
    return word - (word >> 63 << 64)


def reference_fingerprint(text: str | None) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_groups(fingerprints, max_distance: int) -> dict[int, frozenset]:
    groups = {fp: frozenset([fp]) for fp in fingerprints}
    for left, right in combinations(groups, 2):
        if (left ^ right).bit_count() <= max_distance and right not in groups[left]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def make_near_duplicates() -> list[tuple]:
    rng, rows = random.Random(1), []
    for seed in range(8):
        for _ in range(12):
            words = prose(seed, 400).split()
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(400)] = rng.choice(["OTHER", "other", "Öther"])
            rows.append((rng.randrange(9000), " ".join(words)))
    return rows


def test_groups_match_all_pairs_comparison(spark):
    rows = make_near_duplicates() + edge_case_rows()
    fingerprints = [(row[0], reference_fingerprint(row[1])) for row in rows]
    groups = reference_groups({fp for _, fp in fingerprints}, 2)
    assert max(map(len, groups.values())) > 2

    def get_min_doc_id(word):
        return min(
            (i for i, fp in fingerprints if fp in groups[word] and i is not None),
            default=None,
        )

    groups_df = find_near_duplicate_groups(documents(spark, rows))
    assert row_multiset(groups_df, *groups_df.columns) == Counter(
        (i, signed(fp), get_min_doc_id(fp)) for i, fp in fingerprints
    )


@pytest.mark.parametrize(
    ("distance", "max_residents"), [(1, 1000), (2, 1000), (2, 8), (3, 1000)]
)
def test_hamming_edge_components_match_reference(spark, distance, max_residents):
    rng = random.Random(distance)
    words = {0, 1, 2**63, 2**64 - 1}
    for _ in range(60):
        word = rng.getrandbits(64)
        for _ in range(12):
            word ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 1))
            )
            words.add(word)
    words_df = table(spark, "word long", [(signed(word),) for word in words]).select(
        "word"
    )
    components_df = connected_components(
        build_hamming_edges(words_df, distance, max_residents)
    )
    roots = [
        (signed(w), min(map(signed, g)))
        for w, g in reference_groups(words, distance).items()
    ]
    assert row_multiset(components_df, "node", "root") == Counter(
        (w, root) for w, root in roots if w != root
    )


def test_fingerprint_maps_to_every_anchor_within_radius_plus_threshold():
    word = random.Random(5).getrandbits(64)
    flip_index = _AnchorFlipIndex(reach=3, cell_shift=54)
    masks = [
        sum(1 << bit for bit in bits)
        for n in range(4)
        for bits in combinations(range(64), n)
    ]
    hamming_ball = np.array([word ^ mask for mask in masks], np.uint64)
    anchors = [
        flip_index.to_anchors(np.array([word], np.uint64), cell)[1]
        for cell in range(1024)
    ]
    assert sorted(np.concatenate(anchors)) == sorted(
        hamming_ball[_compute_syndromes(hamming_ball) == 0]
    )


def test_long_chain_across_tasks_forms_single_component(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "16")
    nodes = random.Random(2).sample(range(-150, 150), 300)
    chain = [(max(edge), min(edge)) for edge in zip(nodes, nodes[1:])]
    edges_df = table(session, "node long, root long", chain)
    components_df = connected_components(edges_df.select("node", "root"))
    assert row_multiset(components_df, "node", "root") == Counter(
        (node, -150) for node in range(-149, 150)
    )


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    text = prose("copied", 80)
    rows = [
        (None, text),
        (7, text.replace("ka", "KA")),
        (3, text, "en"),
        (3, text, "de"),
    ]
    docs = documents(spark, rows + edge_case_rows())
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert row_multiset(deduped_df, "doc_id") == Counter(
        (i,) for i in (3, 9001, 9004, 9005, 9006, 9007, 9008, 9009, 9009, None)
    )
    assert row_multiset(deduped_df.where("doc_id = 3"), "lang", "doc") == Counter(
        [("de", "extra")]
    )


def test_empty_input_and_invalid_max_distance(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="max_distance"):
        find_near_duplicate_groups(documents(spark, []), max_distance=4)
