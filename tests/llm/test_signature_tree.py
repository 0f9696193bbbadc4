"""Groups of similar texts, against a comparison of all pairs."""

import random

import numpy as np
import pyarrow as pa
import pytest

from shiftlens.llm import signature_tree


def groups_of(texts: dict[int, str]) -> dict[int, int]:
    """The smallest id that links reach, by comparing everything."""
    words = {i: t.split() for i, t in texts.items()}
    sets = {i: {tuple(w[k : k + 5]) for k in range(len(w) - 4)} for i, w in words.items()}
    group = {i: i for i in texts}
    for a in texts:
        for b in texts:
            if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted([group[a], group[b]])
                group = {i: low if g == high else g for i, g in group.items()}
    return group


@pytest.mark.parametrize("node, combined", [(512, 1_000_000), (6, 3)])
def test_chains_and_shared_passages(spark, monkeypatch, node, combined):
    """Chains of small changes link end to end, and a passage that all texts share links none; small nodes change nothing."""
    monkeypatch.setattr(signature_tree, "NODE", node)
    monkeypatch.setattr(signature_tree, "COMBINED_PAIRS", combined)
    rng = random.Random(5)
    word = lambda: f"w{rng.randrange(5000)}"
    passage = [word() for _ in range(60)]
    texts = {}
    for chain in range(12):
        own = [word() for _ in range(rng.choice([30, 45, 60, 300]))]
        for _ in range(5):
            texts[len(texts)] = " ".join(passage + own)
            for _ in range(rng.choice([1, 2, 3])):
                own[rng.randrange(len(own))] = word()
    got = signature_tree.similar_groups(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in got.collect()} == groups_of(texts)
    assert 12 <= len(set(groups_of(texts).values())) < len(texts)


def test_frequent_shingles_equal_a_count():
    values = np.random.default_rng(3).integers(0, 40, 300).astype("uint64")
    found, counts = np.unique(values, return_counts=True)
    want = found[counts >= signature_tree.COMMON_IN]
    assert 0 < len(want) < len(found)
    assert signature_tree._frequent(values).tolist() == want.tolist()
    assert signature_tree._frequent(values[:3]).tolist() == []


def test_candidates_do_not_grow_with_the_square_of_a_group(spark):
    """Sets that meet below many roots give one pair each at first, and then every pair once, not once a root."""
    sets, roots = 40, 12
    members = spark.createDataFrame([(root, sets, key, 100, key, [255] * 8) for root in range(roots) for key in range(sets)],
                                    "root long, n long, set_key long, size long, component long, bitmap array<long>").repartition(roots, "root")
    closest = signature_tree.search_trees(members, 80, closest=True).collect()
    assert len(closest) <= sets and {key for pair in closest for key in pair} == set(range(sets))
    every = signature_tree.search_trees(members, 80).collect()
    assert sorted((r.a, r.b) for r in every) == [(a, b) for a in range(sets) for b in range(a + 1, sets)]


def test_a_pair_is_found_below_its_first_root_only():
    rows = lambda root, earlier: pa.RecordBatch.from_pydict({"root": [root] * 3, "set_key": [1, 2, 3], "size": [100] * 3, "component": [1, 2, 3],
                                                             "bitmap": [[255] * 8] * 3, "earlier": pa.array(earlier, pa.list_(pa.int64()))})
    found = []
    for root, earlier in [(4, [[], [], []]), (7, [[4], [4], [5]])]:
        node = signature_tree.Node(rows(root, earlier), 8)
        found.append({tuple(sorted(p[:2].tolist())) for pairs in signature_tree.search(node, node, root, 80) for p in pairs})
    assert found == [{(1, 2), (1, 3), (2, 3)}, {(1, 3), (2, 3)}]
