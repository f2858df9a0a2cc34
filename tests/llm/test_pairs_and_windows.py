"""Near-duplicate groups and benchmark passages against brute force, on made-up rows."""

import random

from pyspark.sql import functions as F

from orderlens.llm.decontamination import window_occurrences
from orderlens.llm.near_duplicates import duplicate_groups


def made_up_words(seed, n):
    rng = random.Random(seed)
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_groups_equal_all_pairs_comparison(spark):
    rows = [(1, None), (2, ""), (3, " \n "), (4, "one two"), (5, "One  two"), (6, "one two three")]
    for base in range(8):
        words = made_up_words(base, 60 + 100 * base)
        for copy in range(8):
            changed = list(words)
            for i in range(copy * len(words) // 90):
                changed[(i * 17 + copy) % len(words)] = f"x{copy}{i}"
            rows.append((100 + 10 * base + copy, " ".join(changed)))
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    docs = spark.createDataFrame([*rows, (None, "one two")], "doc_id long, text string").withColumn("kept", F.lit("odd"))
    result = duplicate_groups(docs).collect()
    assert len(result) == len(rows) + 1
    for r in result:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id) == (len(sets[r.doc_id]), group[r.doc_id])
            assert r.kept == (r.doc_id == r.component_id)


def test_no_documents_give_no_groups(spark):
    assert duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_windows_count_each_hit_word_once(spark):
    item = " ".join(f"a{i}" for i in range(12))
    docs = [
        (1, f"x {item.upper()}, y"),
        (2, " ".join(item.split()[:9])),
        (3, "alone, solo! tiny item here"),
        (4, None),
        (5, f"{item} {item}"),
        (None, item),
    ]
    items = [(7, item), (8, item), (9, "solo"), (10, None), (11, "tiny item"), (12, "")]
    found = window_occurrences(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame(items, "item_id long, text string"),
    ).collect()
    assert {r.doc_id: (r.n_hit, sorted(r["items"])) for r in found} == {1: (12, [7, 8]), 3: (3, [9, 11]), 5: (24, [7, 8])}


def test_no_benchmark_finds_nothing(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert window_occurrences(docs, spark.createDataFrame([], "item_id long, text string")).collect() == []
