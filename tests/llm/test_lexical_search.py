"""Ranked search against a plain scoring of every document, on made-up texts."""

import math
import random
import re
from collections import Counter

import pandas as pd
import pytest

from orderlens.llm import lexical_search
from orderlens.llm.lexical_search import build_index, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return Counter(TERM.findall(lowered))


def expected(docs, queries, places):
    counted = [(i, terms(t)) for i, t in docs if i is not None and terms(t)]
    documents, total = len(counted), sum(sum(c.values()) for _, c in counted)
    holders = Counter(t for _, c in counted for t in c)
    rows = set()
    for item, text in queries:
        scored = []
        for doc, c in counted:
            m = 25 + 75 * sum(c.values()) * documents // total
            score = sum(
                times
                * math.floor(1000 * math.log((2 * documents + 2) / (2 * holders[t] + 1)))
                * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t, times in terms(text).items()
            )
            if score > 0:
                scored.append((-score, doc))
        rows |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:places], 1)}
    return rows


def found(spark, docs, queries, places=10):
    index = build_index(spark.createDataFrame(docs, "doc_id long, text string, m string").repartition(5))
    asked = spark.createDataFrame(queries, "item_id long, text string")
    return sorted(tuple(r) for r in search(index, asked, places).collect())


@pytest.mark.parametrize("shard_docs, block", [(1024, 256), (3, 4)])
def test_ranks_equal_plain_scoring(spark, monkeypatch, shard_docs, block):
    monkeypatch.setattr(lexical_search, "SHARD_DOCS", shard_docs)
    monkeypatch.setattr(lexical_search, "QUERY_BLOCK", block)
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)] + ["Straße", "ÉTÉ", "été", "A1", "a1"]
    text = lambda n: rng.choice([" ", ", ", "-", "\n"]).join(words[int(65 * rng.random() ** 2)] for _ in range(n))
    docs = [(i, text(rng.choice([1, 5, 5, 12, 80])), "x") for i in range(150)]
    docs += [(1000 + i, docs[7][1], "x") for i in range(15)]
    docs += [(2000, None, None), (2001, "", None), (2002, " .!\n", None), (None, "w1 w2", None), (2003, "w3 " * 30_000, None)]
    queries = [(i, text(rng.choice([1, 3, 20]))) for i in range(12)]
    queries += [(90, "w1 w1 W1 w2"), (91, None), (92, "nowhere"), (93, "a1")]
    rows = expected([d[:2] for d in docs], queries, 10)
    assert found(spark, docs, queries + [(90, "w1 w1 W1 w2"), (None, "w1")]) == sorted(rows)


def test_long_queries_stay_exact(spark):
    docs = [(i, "common " + "rare " * i, None) for i in range(4)] + [(9, "other", None)]
    queries = [(1, "rare common " * 1_500_000)]
    assert found(spark, docs, queries) == sorted(expected([d[:2] for d in docs], queries, 10))


def test_without_documents_or_queries(spark):
    assert found(spark, [], [(1, "a")]) == []
    assert found(spark, [(1, "a", None)], []) == []
    assert found(spark, [(1, None, None)], [(1, "a")]) == []


def test_terms_are_counted_in_small_parts():
    rows = pd.DataFrame({"id": range(2500), "text": ["one two one"] * 2500})
    parts = list(lexical_search._counted(iter([rows])))
    assert [len(part) for part in parts] == [1024, 1024, 452]
    assert pd.concat(parts)["id"].tolist() == list(range(2500))
