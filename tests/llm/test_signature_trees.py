"""Similarity groups against a comparison of all pairs, on made-up texts."""

import random

import numpy as np
import pytest

from orderlens.llm import signature_trees
from orderlens.llm.shingles import shingle_set
from orderlens.llm.signature_trees import bitmap, bitmap_size, signature_tree, similarity_groups, traverse
from orderlens.sources.workspace import staged


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups(texts):
    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b]) if a < b else 0
            if common and 100 * common >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(s), group[i]) for i, s in sets.items()}


def made_up_texts():
    """Families of edited copies; a passage that most texts quote; odd texts."""
    rng = random.Random(11)
    words = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    passage, texts = words(60), {}
    for family in range(10):
        base = words(rng.choice([8, 40, 150, 150, 400]))
        for copy in range(8):
            changed = list(base)
            for _ in range(copy * len(base) // 110):
                changed[rng.randrange(len(base))] = f"x{rng.random()}"
            at = rng.randrange(len(changed))
            quoted = [*changed[:at], *passage, *changed[at:]] if family % 3 else changed
            texts[100 * family + copy + 10] = " ".join(quoted)
    texts |= {2000 + i: " ".join([*words(12), *passage]) for i in range(12)}
    return texts | {1: None, 2: "", 3: " \n", 4: "one two", 5: "One  two", 6: "one two three", 7: texts[10]}


@pytest.mark.parametrize("common, branch", [(128, 256), (3, 4)])
def test_groups_equal_all_pairs_comparison(spark, monkeypatch, common, branch):
    monkeypatch.setattr(signature_trees, "COMMON", common)
    monkeypatch.setattr(signature_trees, "BRANCH", branch)
    texts = made_up_texts()
    rows = [*((i, t, "x") for i, t in texts.items()), (None, "one two", None), (10, texts[10], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string").repartition(3)
    result = similarity_groups(docs).collect()
    assert len(result) == len(rows)
    assert [(r.n_shingles, r.component_id) for r in result if r.doc_id is None] == [(1, None)]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in result if r.doc_id is not None}
    assert found == groups(texts)


def test_no_documents_give_no_groups(spark):
    assert similarity_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_traversal_loses_no_similar_pair():
    rng = np.random.default_rng(2)
    pool = rng.integers(0, 2**63, 400).astype(np.uint64)
    sets = [np.unique(rng.choice(pool[: 40 + 5 * i], 30 + 2 * i)) for i in range(37)]
    sets += [np.unique(np.append(s[2:], pool[:1])) for s in sets]
    sizes = np.array([len(s) for s in sets])
    bitmaps = [bitmap(s, bitmap_size(len(s))).tobytes() for s in sets]
    tree = signature_tree(bitmaps, sizes, np.arange(len(sets)), max(map(len, bitmaps)))
    found = set(zip(*(side.tolist() for side in traverse(tree, tree[:], 80))))
    similar = {(i, j) for i in range(74) for j in range(74) if i != j and signature_trees.similar(sets[i], sets[j], 80)}
    assert similar and similar <= found and len(found) < 74 * 73 / 4


def test_traversal_of_one_tree_gives_each_pair_once():
    """Pairs in one group already, or of too unlike sizes, are left out before their bitmaps are compared."""
    members = np.arange(1, 101, dtype=np.uint64)
    sets = [members] * 38 + [members[:50]] * 2
    bitmaps, sizes = [bitmap(s, 512).tobytes() for s in sets], np.array([len(s) for s in sets])
    tree = signature_tree(bitmaps, sizes, np.arange(40) // 2, 64)
    found = list(zip(*(side.tolist() for side in traverse(tree, tree, 80))))
    assert len(found) == len(set(found))
    assert set(found) == {(i, j) for i in range(38) for j in range(i + 1, 38) if i // 2 != j // 2}


def test_shingles_of_odd_texts():
    assert [len(shingle_set(t, 5)) for t in (None, "", " \n\t", "one", "a b " * 50)] == [0, 0, 0, 1, 2]
    assert np.array_equal(shingle_set("ONE  two\nThree", 5), shingle_set("one two three", 5))
    assert not np.array_equal(shingle_set("É", 5), shingle_set("é", 5))
    many = shingle_set(" ".join(map(str, range(300))) * 2, 5)
    assert np.array_equal(many, np.unique(many))


def test_no_shingles_are_stored_for_documents_that_share_none(spark, monkeypatch):
    stored = {}

    def kept(table, job):
        stored[job] = staged(table, job)
        return stored[job]

    monkeypatch.setattr(signature_trees, "staged", kept)
    texts = {i: " ".join(f"w{i}x{j}" for j in range(50)) for i in range(20)}
    result = similarity_groups(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in result.collect()} == {i: (46, i) for i in texts}
    lists = [table for table in stored.values() if "array<bigint>" in dict(table.dtypes).values()]
    assert sum(table.count() for table in lists) == 0
