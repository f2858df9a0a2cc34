"""Licence statements in texts, found by ordered signature rules.

Every known licence gives several rules, from an exact identifier tag over a
grant ("licensed under ...") to a mere mention of its name. Further rules know
the opening words of licence texts, web addresses and short forms ("GPLv3"). A
text is tested for a rule's pattern only when it has the rule's keyword, and for
keywords only when it speaks of licences at all. Where detections overlap, one that lies
inside another of higher priority, or inside a longer one of the same, is
dropped. All steps are built-in expressions; the rule table has a fixed size.

Null texts have no detections. Repeated rows are scanned alike and share their
detections; rows without an id have none. An empty table gives an empty result.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.words import ascii_lower, plain_words
from orderlens.sources.tables import table_path
from orderlens.sources.workspace import staged

#: Label, identifier tag, keyword in lower case, and name as a pattern, in which a blank is any white space.
LICENSES = [
    ("0bsd", "0BSD", "bsd", r"(?:0BSD|Zero[-\s]Clause BSD)"),
    ("afl", r"AFL-[\d.]+", "academic free", r"Academic Free License"),
    ("agpl", r"AGPL-[\w.-]+", "affero", r"(?:GNU )?Affero General Public License"),
    ("apache", r"Apache-[\d.]+", "apache", r"Apache (?:Software )?License"),
    ("artistic", r"Artistic-[\w.-]+", "artistic", r"Artistic License"),
    ("bsd", r"BSD-[\w-]+", "bsd", r"(?:(?:2|3|4|two|three|four)[-\s]clause )?BSD(?:[-\s]style|[-\s](?:2|3|4)[-\s]clause)? License"),
    ("bsl", r"BSL-[\d.]+", "boost", r"Boost Software License"),
    ("busl", r"BUSL-[\d.]+", "business source", r"Business Source License"),
    ("cc-by", r"CC-BY-\d[\d.]*", "attribution", r"(?:Creative Commons |CC )Attribution(?: \d[\d.]*)?(?!\s*-)"),
    ("cc-by-nc", r"CC-BY-NC-\d[\d.]*", "cc by nc", r"CC[-\s]BY[-\s]NC(?![-\s]+(?:SA|ND))"),
    ("cc-by-nc-nd", r"CC-BY-NC-ND-[\d.]+", "cc by nc nd", r"CC[-\s]BY[-\s]NC[-\s]ND"),
    ("cc-by-nc-sa", r"CC-BY-NC-SA-[\d.]+", "cc by nc sa", r"CC[-\s]BY[-\s]NC[-\s]SA"),
    ("cc-by-nd", r"CC-BY-ND-[\d.]+", "cc by nd", r"CC[-\s]BY[-\s]ND"),
    ("cc-by-sa", r"CC-BY-SA-[\d.]+", "cc by sa", r"CC[-\s]BY[-\s]SA"),
    ("cc0", r"CC0-[\d.]+", "cc0", r"CC0"),
    ("cddl", r"CDDL-[\d.]+", "common development", r"Common Development and Distribution License"),
    ("cecill", r"CECILL-[\w.]+", "cecill", r"CeCILL(?: Free Software)?(?: License)?"),
    ("cpl", r"CPL-[\d.]+", "common public", r"Common Public License"),
    ("ecl", r"ECL-[\d.]+", "educational community", r"Educational Community License"),
    ("epl", r"EPL-[\d.]+", "eclipse", r"Eclipse Public License"),
    ("eupl", r"EUPL-[\d.]+", "european union", r"European Union Public Licen[cs]e"),
    ("gfdl", r"GFDL-[\w.-]+", "free documentation", r"(?:GNU )?Free Documentation License"),
    ("gpl", r"GPL-[\w.-]+", "general public", r"(?:GNU )?General Public License"),
    ("isc", "ISC", "isc license", r"ISC License"),
    ("lgpl", r"LGPL-[\w.-]+", "lesser general", r"(?:GNU )?Lesser General Public License"),
    ("lppl", r"LPPL-[\w.]+", "latex project", r"LaTeX Project Public License"),
    ("mit", r"MIT(?:-0)?", "mit license", r"MIT License"),
    ("mpl", r"MPL-[\w.-]+", "mozilla", r"Mozilla Public License"),
    ("ms-pl", "MS-PL", "microsoft public", r"Microsoft Public License"),
    ("ms-rl", "MS-RL", "microsoft reciprocal", r"Microsoft Reciprocal License"),
    ("ncsa", "NCSA", "ncsa", r"(?:University of Illinois/)?NCSA Open Source License"),
    ("odbl", r"ODbL-[\d.]+", "database license", r"Open (?:Data Commons )?(?:Open )?Database License"),
    ("ofl", r"OFL-[\w.-]+", "open font", r"(?:SIL )?Open Font License"),
    ("osl", r"OSL-[\d.]+", "open software", r"Open Software License"),
    ("postgresql", "PostgreSQL", "postgresql", r"PostgreSQL License"),
    ("psf", r"PSF-[\d.]+", "python software", r"Python Software Foundation License"),
    ("public-domain", "LicenseRef-Public-Domain", "public domain", r"Public Domain(?: Dedication)?"),
    ("qpl", r"QPL-[\d.]+", "q public", r"Q Public License"),
    ("unlicense", "Unlicense", "unlicense", r"(?:The )?Unlicense"),
    ("upl", r"UPL-[\d.]+", "universal permissive", r"Universal Permissive License"),
    ("vim", "Vim", "vim license", r"Vim License"),
    ("wtfpl", "WTFPL", "wtfpl", r"WTFPL"),
    ("zlib", "Zlib", "zlib", r"zlib(?:/libpng)? License"),
    ("zpl", r"ZPL-[\d.]+", "zope", r"Zope Public License"),
    ("all-rights-reserved", "LicenseRef-Proprietary", "all rights reserved", r"All rights reserved"),
]

#: Priority (1 is highest), confidence, and how a statement is built around a name.
FORMS = [
    (1, 1.0, "tag", r"SPDX-License-Identifier:\s*{tag}(?![\w.-])"),
    (2, 0.95, "grant", r"(?:licen[cs]ed|released|distributed|published|available|provided)\s+under\s+(?:the\s+|an?\s+)?(?:terms\s+of\s+)?(?:the\s+)?{name}(?:,?\s+(?:version|v\.?)?\s*\d[\d.]*\d?)?"),
    (2, 0.9, "terms", r"(?:subject\s+to|under)\s+the\s+(?:terms|conditions)\s+(?:and\s+conditions\s+)?of\s+the\s+{name}"),
    (3, 0.8, "version", r"{name},?\s+(?:version|v\.?)\s*\d[\d.]*\d?"),
    (3, 0.75, "copy", r"(?:copy|text)\s+of\s+the\s+{name}"),
    (4, 0.6, "mention", r"{name}"),
]

#: Other names: label, keyword, and name as above. They take all forms but the tag.
OTHER_NAMES = [
    ("agpl", "agpl", r"(?:GNU )?AGPL(?:[-\s]?v?\d(?:\.\d)?)?"),
    ("apache", "apache", r"Apache-2\.0"),
    ("bsd", "bsd", r"BSD[-\s](?:2|3|4|two|three|four)[-\s]clause"),
    ("cc-by-nc", "noncommercial", r"(?:Creative Commons |CC )?Attribution\s*-\s*Non-?Commercial(?!\s*-)"),
    ("cc-by-nc-nd", "noderiv", r"(?:Creative Commons |CC )?Attribution\s*-\s*Non-?Commercial\s*-\s*NoDeriv(?:ative)?s"),
    ("cc-by-nc-sa", "noncommercial", r"(?:Creative Commons |CC )?Attribution\s*-\s*Non-?Commercial\s*-\s*Share\s?Alike"),
    ("cc-by-nd", "noderiv", r"(?:Creative Commons |CC )?Attribution\s*-\s*NoDeriv(?:ative)?s"),
    ("cc-by-sa", "attribution", r"(?:Creative Commons |CC )?Attribution\s*-\s*Share\s?Alike"),
    ("gfdl", "gfdl", r"(?:GNU )?GFDL(?:[-\s]?v?\d(?:\.\d)?)?"),
    ("gpl", "gpl", r"(?:GNU GPL|GPL(?=[-\s]?v?\d))(?:[-\s]?v?\d(?:\.\d)?)?"),
    ("lgpl", "lgpl", r"(?:GNU )?LGPL(?:[-\s]?v?\d(?:\.\d)?)?"),
    ("mpl", "mpl", r"MPL[-\s]?v?\d(?:\.\d)?"),
]

#: Names too short to tell a licence, unless a text says "licensed under" before them.
SHORT_NAMES = [
    ("apache", "apache", r"Apache(?:[-\s]v?\d(?:\.\d)?)?"),
    ("bsd", "bsd", "BSD"),
    ("gpl", "gpl", "GPL"),
    ("isc", "isc", "ISC"),
    ("mit", "mit", "MIT"),
]

#: Opening words of licence texts: label, keyword, and words between which comment marks may stand.
OPENING_WORDS = [
    ("bsd", "redistribution", "Redistribution and use in source and binary forms,? with or without modification,? are permitted"),
    ("bsl", "hereby", "Permission is hereby granted,? free of charge,? to any person or organization obtaining a copy of the software"),
    ("cc0", "waived", "has waived all copyright and related or neighbou?ring rights"),
    ("isc", "hereby", "Permission to use,? copy,? modify,? and(?:/or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("mit", "hereby", "Permission is hereby granted,? free of charge,? to any person obtaining a copy of this software"),
    ("postgresql", "hereby", "Permission to use,? copy,? modify,? and distribute this software and its documentation for any purpose,? without fee,? and without a written agreement is hereby granted"),
    ("unlicense", "unencumbered", "This is free and unencumbered software released into the public domain"),
    ("zlib", "warranty", "This software is provided .as-is.,? without any express or implied warranty\\. In no event will the authors be held liable"),
]

#: Web addresses of licences: label and how the address goes on after "http://" and "www.".
ADDRESSES = [
    ("agpl", "gnu.org/licenses/agpl"),
    ("apache", "apache.org/licenses/license-2.0"),
    ("bsd", "opensource.org/licenses/bsd"),
    ("bsl", "boost.org/license_1_0"),
    ("cc-by", "creativecommons.org/licenses/by/"),
    ("cc-by-nc", "creativecommons.org/licenses/by-nc/"),
    ("cc-by-nc-nd", "creativecommons.org/licenses/by-nc-nd/"),
    ("cc-by-nc-sa", "creativecommons.org/licenses/by-nc-sa/"),
    ("cc-by-nd", "creativecommons.org/licenses/by-nd/"),
    ("cc-by-sa", "creativecommons.org/licenses/by-sa/"),
    ("cc0", "creativecommons.org/publicdomain/zero/"),
    ("epl", "eclipse.org/legal/epl"),
    ("gfdl", "gnu.org/licenses/fdl"),
    ("gpl", "gnu.org/licenses/gpl"),
    ("gpl", "gnu.org/licenses/old-licenses/gpl"),
    ("lgpl", "gnu.org/licenses/lgpl"),
    ("mit", "opensource.org/licenses/mit"),
    ("mpl", "mozilla.org/mpl"),
    ("odbl", "opendatacommons.org/licenses/odbl"),
    ("ofl", "scripts.sil.org/ofl"),
    ("public-domain", "creativecommons.org/publicdomain/mark/"),
]

#: Phrases counted word by word in every text, and the label each gives.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Words without which no rule and no phrase can match.
SPEAKS_OF_LICENSES = (
    r"licen[cs]e|spdx|gpl|gfdl|cc0|wtfpl|cecill|0bsd|clause|public\s+domain|all\s+rights\s+reserved|attribution"
    r"|creativecommons|sil\.org/ofl|legal/epl|mozilla\.org/mpl|mpl[-\s]?v?\d|apache-2"
    r"|hereby|redistribution|unencumbered|has[\s*#/;]+waived|implied[\s*#/;]+warranty"
    r"|(?<![a-z0-9])cc[\x00-\x2F\x3A-\x60\x7B-\x7F]+by"
)


def _flat(text: str) -> str:
    """A keyword as it stands in texts whose blanks and hyphens are single blanks."""
    return re.sub(r"[\s-]+", " ", text.lower())


def signature_rules() -> list[tuple]:
    """The rule table: keyword, label, rule, priority, confidence, pattern."""
    rules = []

    def add(keyword: str, label: str, form: str, priority: int, confidence: float, pattern: str) -> None:
        whole = r"(?i)(?<![\w-])" + pattern + r"(?!\w)"
        rules.append((_flat(keyword), label, f"{label}/{form}", priority, confidence, whole))

    names = [*LICENSES, *((label, None, keyword, name) for label, keyword, name in OTHER_NAMES)]
    for label, tag, keyword, name in names:
        for priority, confidence, form, statement in FORMS:
            if form != "tag":
                add(keyword, label, form, priority, confidence, statement.replace("{name}", name.replace(" ", r"\s+")))
            elif tag:
                # A tag is written with hyphens, so its keyword is the tag line's own.
                add("spdx", label, form, priority, confidence, statement.replace("{tag}", tag))
    for label, keyword, name in SHORT_NAMES:
        add(keyword, label, "short", 2, 0.85, r"licen[cs]ed\s+under\s+(?:the\s+)?" + name)
    for label, keyword, words in OPENING_WORDS:
        add(keyword, label, "text", 1, 0.95, words.replace(" ", r"[\s*#/;]+"))
    for label, address in ADDRESSES:
        add(address, label, "address", 2, 0.9, r"(?:https?://)?(?:www\.)?" + re.escape(address) + r"[\w./-]*")
    return rules


def match_spans(text: Column, pattern: Column, found: Column) -> Column:
    """The places of ``found``, all matches of ``pattern``: structs of start (from 0) and end."""
    between = F.split(text, pattern, -1)
    both = F.arrays_zip(found.alias("match"), between.alias("before"))
    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(done: Column, piece: Column) -> Column:
        begin = done["end"] + F.length(piece["before"])
        end = begin + F.length(piece["match"])
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("end"), F.concat(done["spans"], span).alias("spans"))

    return F.aggregate(F.filter(both, lambda b: b["match"].isNotNull()), start, step)["spans"]


def license_detections(docs: DataFrame) -> DataFrame:
    """Detections that no better one contains: doc_id, rule, label, confidence, start, end."""
    rows = signature_rules()
    keywords = sorted({keyword for keyword, *_ in rows})
    rules = docs.sparkSession.createDataFrame(
        rows, "keyword string, label string, rule string, priority int, confidence double, pattern string"
    )
    lower = ascii_lower(F.col("text"))
    spoken = docs.where(F.col("doc_id").isNotNull() & lower.rlike(SPEAKS_OF_LICENSES))
    flat = F.regexp_replace(lower, r"[\s-]+", " ")
    # Written, so that the many keyword tests below read a stored text and run for these rows only.
    spoken = staged(spoken.select("doc_id", "text", flat.alias("flat")), "license_texts")
    present = F.array_compact(F.array(*[F.when(F.contains("flat", F.lit(k)), k) for k in keywords]))
    hits = (
        spoken.select("doc_id", "text", F.explode(present).alias("keyword"))
        .join(F.broadcast(rules), "keyword")
        .withColumn("found", F.regexp_extract_all("text", F.col("pattern"), F.lit(0)))
        .where(F.size("found") > 0)
        .withColumn("spans", match_spans(F.col("text"), F.col("pattern"), F.col("found")))
        .select("doc_id", "rule", "label", "priority", "confidence", F.explode("spans").alias("s"))
        .select("doc_id", "rule", "label", "priority", "confidence", "s.start", "s.end")
        .distinct()
    )
    # A better detection that starts no later and ends no earlier stands before this one in the order.
    order = Window.partitionBy("doc_id").orderBy("start", F.desc("end"), "priority", "rule")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    levels = sorted({priority for priority, *_ in FORMS})
    reach = F.coalesce(
        *[
            F.when(F.col("priority") == level, F.max(F.when(F.col("priority") <= level, F.col("end"))).over(before))
            for level in levels
        ],
        F.lit(-1),
    )
    return hits.withColumn("reach", reach).where("reach < end").drop("reach", "priority")


def _places_of(words: Column, phrase: list[str], label: str) -> Column:
    starts = F.sequence(F.lit(0), F.size(words) - len(phrase))
    wanted = F.array(*map(F.lit, phrase))
    found = F.filter(starts, lambda i: F.slice(words, i + 1, len(phrase)) == wanted)
    labelled = F.transform(found, lambda i: F.struct(i.alias("at"), F.lit(label).alias("label")))
    return F.when(F.size(words) >= len(phrase), labelled).otherwise(F.array().cast("array<struct<at:int,label:string>>"))


def phrase_places(words: Column) -> Column:
    """Every place of a known phrase in an array of words: structs of at and label."""
    return F.concat(*[_places_of(words, phrase.split(), label) for phrase, label in PHRASES.items()])


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licence phrases and labels of all documents of a folder of tables."""
    docs = spark.read.parquet(table_path(tables, "documents")).select("doc_id", "text")
    speaks = ascii_lower(F.col("text")).rlike(SPEAKS_OF_LICENSES)
    places = F.when(speaks, phrase_places(F.col("words")))
    counted = docs.withColumn("words", plain_words(F.col("text"))).select(
        "doc_id", F.size("words").cast("long").alias("n_words"), places.alias("places")
    )
    scanned = (
        license_detections(docs)
        .groupBy("doc_id")
        .agg(F.collect_set("label").alias("detected"), F.max("confidence").alias("confidence"))
    )
    base = F.coalesce("places.label", F.array().cast("array<string>"))
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return counted.join(scanned, "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min("places.at").cast("long").alias("first_word"),
        F.array_max("places.at").cast("long").alias("last_word"),
        listed(base).alias("base_labels"),
        listed(F.concat(base, F.coalesce("detected", F.array().cast("array<string>")))).alias("labels"),
        F.coalesce("confidence", F.when(F.size(base) > 0, 0.5), F.lit(0.0)).alias("score"),
    )
