"""Rules, scans and line removal on made-up rows, odd ones included."""

import math
import random

import pytest
from pyspark.sql import functions as F

from orderlens.llm.language_rules import divergence, judge_documents
from orderlens.llm.license_scan import document_licenses, license_detections
from orderlens.llm.line_frequency import drop_site_boilerplate
from orderlens.llm.rule_ensemble import quality_scores, tree_rules


def test_repeated_windows_and_lines(spark):
    run = "a b c d e f g h"
    rows = [
        (1, f"{run} {run} x", "en"),
        (2, f"{run}\n\n{run}\n{run}\n", None),
        (3, "one#two $$ |", "de"),
        (4, None, "en"),
        (5, "z " * 30, "xx"),
        (6, "", "en"),
    ]
    judged = judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    got = {r.doc_id: (r.n_words, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in judged}
    assert got == {
        1: (17, 0, 0, 16, True),
        2: (24, 0, 2, 24, True),
        3: (3, 4, 0, 0, True),
        4: (0, 0, 0, 0, True),
        5: (30, 0, 0, 30, True),
        6: (0, 0, 0, 0, True),
    }


#: Ordinary paragraphs made up for the test, in languages with and without a list of common words.
POLISH = """Rano poszedłem na targ, bo w domu nie było już chleba ani mleka. Na rogu ulicy spotkałem sąsiada,
który wracał z pracy i opowiadał o nowym moście nad rzeką. Potem kupiłem jabłka, ser i gazetę, a sprzedawczyni
życzyła mi miłego dnia. Wieczorem cała rodzina usiadła przy stole i długo rozmawiała o wakacjach nad morzem."""
RUSSIAN = """Утром я пошёл на рынок, потому что дома не осталось ни хлеба, ни молока. На углу улицы встретился сосед,
который возвращался с работы и рассказывал о новом мосте через реку. Потом я купил яблоки, сыр и газету, а продавщица
пожелала мне хорошего дня. Вечером вся семья села за стол и долго говорила об отпуске у моря и о старых друзьях."""
ENGLISH = """In the morning the baker opened the shop and put the bread in the window. A neighbour came to talk of the
new bridge over the river, and said that it is a fine thing to have. The children went to school, and the old man on
the corner sold apples to the people that came from the station. In the evening the lamps were lit."""


def test_languages_without_a_reference_are_judged_by_characters(spark):
    rng = random.Random(5)
    symbols = " ".join("".join(rng.choice("#$%&*+/<=>@^|~") for _ in range(6)) for _ in range(80))
    strange = " ".join("".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(80))
    rows = [(100 + i, ENGLISH, "en") for i in range(40)] + [
        (10, POLISH, "pl"), (11, RUSSIAN, "ru"), (12, RUSSIAN, None), (13, symbols, "pl"), (14, symbols, "en"), (15, strange, "en"),
    ]
    judged = judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert {r.doc_id: r.kept for r in judged} == {
        **dict.fromkeys(range(100, 140), True), 10: True, 11: True, 12: True, 13: False, 14: False, 15: False
    }
    assert {r.doc_id for r in judged if r.word_distance is None} == {10, 11, 12, 13}


def test_distances_equal_a_plain_computation(spark):
    shares = [0.5, 0.25, 0.25, 0.0]
    rows = [([2, 1, 1, 0],), ([0, 0, 0, 7],), ([1, 1, 0, 2],), ([0, 0, 0, 0],)]
    got = spark.createDataFrame(rows, "counts array<long>").select(divergence(F.col("counts"), shares).alias("d")).collect()

    def plain(counts):
        p = [c / sum(counts) for c in counts]
        middle = [(a + b) / 2 for a, b in zip(p, shares)]
        apart = lambda x: sum(a * math.log2(a / m) for a, m in zip(x, middle) if a)
        return math.sqrt((apart(p) + apart(shares)) / 2)

    # By hand: equal shares are 0 apart, shares without a common class 1, and an empty histogram counts as 1.
    assert [r.d for r in got] == pytest.approx([0.0, 1.0, plain([1, 1, 0, 2]), 1.0])


def test_contained_detections_give_way(spark):
    text = "Licensed under the GNU Lesser General Public License, version 2.1.\nSPDX-License-Identifier: MIT"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "no word of it")], "doc_id long, text string")
    found = license_detections(docs).orderBy("start").collect()
    assert [(r.doc_id, r.rule) for r in found] == [(1, "lgpl/grant"), (1, "mit/tag")]
    assert text[found[1].start : found[1].end] == "SPDX-License-Identifier: MIT"


def test_wrapped_and_marked_up_statements_are_found(spark, scratch):
    texts = {
        1: "This work is in the public\ndomain.",
        2: "(c) The authors, all  rights\nreserved",
        3: "Photo: _CC BY 4.0_",
        4: "Zero-Clause BSD",
        5: "Open Data Commons Database License",
        6: "A plain text, acc by acc",
    }
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: (r.n_base, r.labels) for r in document_licenses(spark, scratch).collect()}
    assert found == {
        1: (0, "public-domain"),
        2: (0, "all-rights-reserved"),
        3: (1, "cc-by"),
        4: (0, "0bsd"),
        5: (0, "odbl"),
        6: (0, ""),
    }


#: Statements made up for the test, and the labels they give besides the phrases counted word by word.
STATEMENTS = {
    "Creative Commons Attribution 4.0 International": "cc-by",
    "Creative Commons Attribution-ShareAlike 4.0": "cc-by-sa",
    "Creative Commons Attribution-NonCommercial": "cc-by-nc",
    "Attribution-NonCommercial-NoDerivs": "cc-by-nc-nd",
    "Attribution-NonCommercial-ShareAlike 3.0": "cc-by-nc-sa",
    "Attribution-NoDerivatives": "cc-by-nd",
    "BSD 3-Clause License": "bsd",
    "BSD-3-Clause": "bsd",
    "licensed under Apache 2.0": "apache",
    "Apache-2.0": "apache",
    "GPLv3": "gpl",
    "GNU GPL": "gpl",
    "LGPL-2.1-or-later": "lgpl",
    "(CC-BY-SA-4.0)": "cc-by-sa",
    "CC-BY-NC-ND-4.0": "cc-by-nc-nd",
    "see https://creativecommons.org/licenses/by-sa/4.0/": "cc-by-sa",
    "https://www.apache.org/licenses/LICENSE-2.0.txt": "apache",
    "http://opensource.org/licenses/MIT": "mit",
    "http://www.gnu.org/licenses/gpl-3.0.html": "gpl",
    "http://scripts.sil.org/OFL": "ofl",
    "https://mozilla.org/MPL/2.0/": "mpl",
    "# Permission is hereby granted, free of charge, to any\n# person obtaining a copy of this software": "mit",
    "Redistribution and use in source and binary forms, with or without\nmodification, are permitted": "bsd",
    "This is free and unencumbered software released into the public domain.": "unlicense",
    "This software is provided 'as-is', without any express or implied\nwarranty. In no event will the authors be held liable": "zlib",
    "A. Writer has waived all copyright and related or neighboring rights": "cc0",
    "The station sells GPL. Apache 2.4 serves pages at MIT.": "",
    "The right is hereby granted; redistribution of wealth, without warranty": "",
}


def test_licence_texts_addresses_and_short_forms(spark):
    rows = list(enumerate(STATEMENTS))
    found = license_detections(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    labels = {text: ",".join(sorted({r.label for r in found if r.doc_id == i})) for i, text in rows}
    assert labels == STATEMENTS


def test_lines_frequent_on_one_host_only(spark):
    rows = [(i, "a", f"menu\ntext {i}\n") for i in range(20)] + [(50, "b", "menu\nother"), (51, None, None), (52, "a", "menu")]
    rows += [(100 + i, "a", "copied story") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("host", F.lit(1))
    cleaned = {r.doc_id: r for r in drop_site_boilerplate(docs, F.col("source")).collect()}
    assert cleaned[3].text == "text 3\n" and cleaned[3].dropped_lines == 1
    assert cleaned[50].text == "menu\nother" and cleaned[51].text is None
    assert cleaned[52].text == "" and cleaned[120].text == "copied story"


def test_rarer_headers_and_footers_go_but_sentences_stay(spark):
    rows = [(i, "a", f"opening {i}\nSo it goes.\nclosing {i}") for i in range(1000)]
    for i in range(20):
        rows[i] = (i, "a", f"Site name\nSections\n\nstory {i}\nSo it goes.\nend {i}\nAll sections\n")
    rows[20:] = [(i, "a", t if i < 40 else t.replace("So it goes.", f"middle {i}")) for i, _, t in rows[20:]]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    cleaned = {r.doc_id: r for r in drop_site_boilerplate(docs, F.col("source")).collect()}
    assert cleaned[3].text == "\nstory 3\nSo it goes.\nend 3\n" and cleaned[3].dropped_lines == 3
    assert all(cleaned[i].text == text and cleaned[i].dropped_lines == 0 for i, _, text in rows[20:])


def test_equal_shares_give_equal_results_on_small_and_large_hosts(spark):
    sizes = {"small": 9, "middle": 90, "large": 900}
    rows = [
        (host, i, f"story {i}\n" + ("All sections" if i % 3 == 0 else f"end {i}"))
        for host, pages in sizes.items()
        for i in range(pages)
    ]
    # An article and its edited copy are no proof of a repeat.
    rows += [("pair", i, f"Same start\nedit {i}") for i in range(2)]
    docs = spark.createDataFrame(rows, "source string, doc_id long, text string")
    cleaned = drop_site_boilerplate(docs, F.col("source")).groupBy("source").agg(F.sum("dropped_lines").alias("n")).collect()
    assert {r.source: r.n for r in cleaned} == {"small": 3, "middle": 30, "large": 300, "pair": 0}


def test_tree_paths_become_rules():
    printed = """DecisionTree
  If (feature 0 <= 1.5)
   If (feature 2 <= 0.5)
    Predict: 0.0
   Else (feature 2 > 0.5)
    Predict: 1.0
  Else (feature 0 > 1.5)
   Predict: 1.0
"""
    rules = [[(t.feature, t.above, t.value) for t in rule] for rule in tree_rules(printed)]
    assert rules == [
        [(0, False, 1.5)],
        [(0, False, 1.5), (2, False, 0.5)],
        [(0, False, 1.5), (2, True, 0.5)],
        [(0, True, 1.5)],
    ]


def test_scores_tell_held_out_shouting_from_text(spark):
    rng = random.Random(1)
    plain = lambda: " ".join(rng.choice(["some", "words", "of", "plain", "text", "here"]) + "." * (rng.random() < 0.1) for _ in range(40))
    rows = [(i, plain().upper().replace(" ", "!! ") if i % 3 == 0 else plain()) for i in range(300)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string").withColumn("label", F.lit(9))
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(1, 1), (2, None)], "doc_id long, quality int")
    scored = quality_scores(docs, labels).collect()
    assert len(scored) == 302 and all(0 <= r.score <= 1 for r in scored)
    held = [r for r in scored if r.held_out and r.doc_id < 300]
    assert held and all((r.score >= 0.7) == (r.doc_id % 3 > 0) for r in held)


@pytest.mark.parametrize("labels", [[], [(1, 1)]])
def test_scores_without_both_labels(spark, labels):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    scored = quality_scores(docs, spark.createDataFrame(labels, "doc_id long, quality int")).collect()
    assert len({r.score for r in scored}) == 1
