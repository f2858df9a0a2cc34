"""Quality rules that compare a document's make-up with its language.

Each document is counted into two histograms: classes of characters, and the
most common words of the known languages. The same counts over all documents
of a language form its reference. A document whose histograms are far from
every reference, by Jensen-Shannon distance, is no running text: lists of
symbols, shouting, or one word over and over. Short documents have histograms
that say little and pass unjudged.

Repetition is measured too: words that lie in eight-word windows found twice
or more, repeated lines, and symbols. All steps are built-in expressions.

Common words differ by language, the make-up of characters hardly does. So a
document of a null language, or of one without a reference, is compared by its
characters alone, with the nearest reference; its distance of words is null.

Null texts count as empty. Repeated rows are judged alike. Without documents
there are no references and an empty result; a reference without words is
left out. Extra columns are left out.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.words import ascii_lower
from orderlens.sources.tables import table_path
from orderlens.sources.workspace import staged

BLANKS = "\t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

#: The most common words of each language.
COMMON_WORDS = {
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das"],
    "en": ["the", "of", "and", "to", "a", "in", "is", "that"],
    "es": ["de", "la", "que", "el", "en", "y", "los", "se"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un"],
}
#: Classes of ASCII characters; every other character is counted as a letter.
CHARACTER_CLASSES = {
    "A": string.ascii_uppercase,
    "0": string.digits,
    "_": " " + BLANKS,
    ".": ".,;:'\"()-",
    "!": "!?",
    "#": "#$%&*+/<=>@[\\]^_`{|}~",
}
#: Distances above which a document is rejected, and the words it needs to be judged.
CHARACTER_LIMIT = 0.3
WORD_LIMIT = 0.28
JUDGED_WORDS = 50


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def blank_separated(text: Column) -> Column:
    """Words of ``text`` between ASCII white space."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), BLANKS, " " * len(BLANKS)), " "), "")


def _joined(hashes: Column, step: int) -> Column:
    """Hashes of runs twice as long: each with the one ``step`` places on."""
    later = F.slice(hashes, step + 1, F.greatest(F.size(hashes), F.lit(1)))
    return F.zip_with(hashes, later, lambda a, b: F.xxhash64(a, b))


def words_in_repeats(words: Column) -> Column:
    """How many words lie in eight-word windows that ``words`` has twice or more."""
    no_windows = F.array().cast("array<bigint>")

    def covered(windows: Column) -> Column:
        """Words under the windows that have an equal one."""
        placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))

        def count(ordered: Column) -> Column:
            again = F.filter(
                ordered,
                lambda w, i: (F.get(ordered, i - 1)["h"] == w["h"]) | (F.get(ordered, i + 1)["h"] == w["h"]),
            )
            starts = F.array_sort(F.transform(again, lambda w: w["at"]))
            return F.aggregate(
                starts,
                F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
                lambda done, at: F.struct(
                    (done["words"] + at + 8 - F.greatest(at, done["end"])).alias("words"), (at + 8).alias("end")
                ),
            )["words"]

        return let(placed, count)

    def windows_of(hashes: Column) -> Column:
        pairs = lambda h2: let(_joined(h2, 2), lambda h4: _joined(h4, 4))
        eights = let(_joined(hashes, 1), pairs)
        return F.when(F.size(hashes) >= 8, F.slice(eights, 1, F.greatest(F.size(hashes) - 7, F.lit(1)))).otherwise(no_windows)

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = let(hashes, windows_of)
    return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    full = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(full, lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))


def character_counts(text: Column) -> Column:
    """Characters per class, letters last."""
    text = F.coalesce(text, F.lit(""))
    letters = string.ascii_lowercase
    members = "".join(CHARACTER_CLASSES.values())
    codes = "".join(code * len(m) for code, m in CHARACTER_CLASSES.items())
    # Lower-case letters are dropped by the translation, other characters stay as they are.
    coded = F.translate(text, members + letters, codes)
    each = lambda c: [F.length(c) - F.length(F.replace(c, F.lit(code), F.lit(""))) for code in CHARACTER_CLASSES]
    return let(coded, lambda c: F.array(*each(c), F.length(text) - sum(each(c), F.lit(0))))


def common_word_counts(words: Column) -> Column:
    """How often each common word occurs, all other words last."""
    common = sorted({w for own in COMMON_WORDS.values() for w in own})
    known = F.filter(F.transform(words, lambda w: F.lower(w)), lambda w: w.isin(common))
    each = lambda k: [F.size(k) - F.size(F.array_remove(k, w)) for w in common]
    return let(known, lambda k: F.array(*each(k), F.size(words) - F.size(k)))


def language_references(counts: DataFrame) -> dict[str, tuple[list[float], list[float]]]:
    """The summed histograms of each known language, as shares."""
    sums = counts.where(F.col("lang").isin(list(COMMON_WORDS))).groupBy("lang")
    width = len(CHARACTER_CLASSES) + 1, len({w for own in COMMON_WORDS.values() for w in own}) + 1
    added = [F.sum(F.col(c)[i]) for c, n in zip(("characters", "common"), width) for i in range(n)]
    references = {}
    for lang, *totals in sums.agg(*added).collect():
        parts = totals[: width[0]], totals[width[0] :]
        if all(map(sum, parts)):
            references[lang] = tuple([n / sum(part) for n in part] for part in parts)
    return references


def divergence(counts: Column, reference: list[float]) -> Column:
    """Jensen-Shannon distance (0 to 1) between a histogram and shares; 1 for an empty one."""
    add = lambda a, b: a + b

    def term(p: Column, q: Column) -> Column:
        part = lambda x: F.when(x > 0, x * F.log2(2 * x / (p + q))).otherwise(0.0)
        return part(p) + part(q)

    def distance(total: Column) -> Column:
        shares = F.transform(counts, lambda c: c / total)
        terms = F.zip_with(shares, F.array(*map(F.lit, reference)), term)
        return F.when(total > 0, F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), add) / 2, F.lit(0.0)))).otherwise(1.0)

    return let(F.aggregate(counts, F.lit(0.0), add), distance)


def judge_documents(docs: DataFrame) -> DataFrame:
    """Counts, distances to the nearest language, and verdict of each document.

    ``docs`` has doc_id, text and lang.
    """
    words = docs.withColumn("words", blank_separated(F.col("text")))
    counted = words.select(
        "doc_id",
        "lang",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size(F.split(F.coalesce("text", F.lit("")), r"[#*$%&|<>]", -1)) - 1).cast("long").alias("n_symbols"),
        repeated_lines(F.col("text")).cast("long").alias("n_dup_lines"),
        words_in_repeats(F.col("words")).cast("long").alias("n_repeat_words"),
        character_counts(F.col("text")).alias("characters"),
        common_word_counts(F.col("words")).alias("common"),
    )
    counted = staged(counted, "language_rule_counts")
    references = language_references(counted)
    nearest = lambda column, part: F.least(
        F.lit(1.0), F.lit(1.0), *[divergence(F.col(column), r[part]) for r in references.values()]
    )
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    usual_words = F.col("word_distance").isNull() | (F.col("word_distance") <= WORD_LIMIT)
    usual = (F.col("character_distance") <= CHARACTER_LIMIT) & usual_words
    return counted.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        nearest("characters", 0).alias("character_distance"),
        F.when(F.col("lang").isin(list(references)), nearest("common", 1)).alias("word_distance"),
    ).withColumn("kept", ~F.col("base_failed") & (usual | (F.col("n_words") < JUDGED_WORDS)))


def document_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Rule counts and verdicts of all documents of a folder of tables."""
    judged = judge_documents(spark.read.parquet(table_path(tables, "documents")).select("doc_id", "text", "lang"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, "character_distance", "word_distance")
