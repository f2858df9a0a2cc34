"""Benchmark passages inside documents, found by a prefix-filtered set join.

A benchmark item is cut into windows of ten consecutive words; a shorter item
is one window. A document is contaminated where a window's words stand in it
consecutively. Testing every window against every document is avoided as
follows:

1. The two-word shingles of all windows are counted in the corpus. Full
   containment needs every shingle of a window, so its rarest one suffices as
   the prefix to join on (one-word items use their word).
2. A document position that holds a prefix gives one possible start of the
   window. Starts before the text or too close to its end are discarded.
3. The words of the window are compared with those of the document at the
   remaining starts, so only exact occurrences count.

All steps are built-in expressions. Null texts have no words, and null items
no windows. Items with equal texts are all reported. Repeated item ids count
once. Rows that repeat a document id count as one document when its occurrences
are looked for. Rows without a document id are reported as clean. Without benchmark items
every document is clean; without documents the result is empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.words import neighbours, plain_words
from orderlens.sources.tables import table_path
from orderlens.sources.workspace import staged

WINDOW = 10


def item_windows(items: DataFrame, size: int = WINDOW) -> DataFrame:
    """Distinct windows of all items: ``window`` (words) and ``items`` (their ids)."""
    words = items.select("item_id", plain_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    return (
        words.withColumn("start", F.explode(starts))
        .select(F.slice("words", F.col("start"), size).alias("window"), "item_id")
        .groupBy("window")
        .agg(F.collect_set("item_id").alias("items"))
    )


def _shingles(words: Column) -> Column:
    """Pairs of neighbouring words; the last word stands alone."""
    return neighbours(words, 2)


def _positions(docs: DataFrame) -> DataFrame:
    """Every word position of every document with its word and the next one."""
    words = docs.select("doc_id", plain_words(F.col("text")).alias("words"))
    return words.select("doc_id", F.size("words").alias("n_words"), F.posexplode(_shingles(F.col("words"))).alias("at", "s"))


def _matching(positions: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Positions that hold a prefix shingle of two words, or of one word."""
    pairs = positions.withColumn("key", F.xxhash64("s.w0", "s.w1")).join(prefixes, "key")
    if prefixes.where("single").isEmpty():
        return pairs
    words = positions.withColumn("key", F.xxhash64("s.w0", F.lit(""))).join(prefixes.where("single"), "key")
    return pairs.where("not single").unionByName(words)


def window_occurrences(docs: DataFrame, items: DataFrame, size: int = WINDOW) -> DataFrame:
    """Per contaminated document: ``n_hit`` (words inside occurrences) and ``items``.

    ``docs`` has doc_id and text, ``items`` item_id and text.
    """
    windows = staged(item_windows(items, size).withColumn("window_id", F.xxhash64("window")), "benchmark_windows")
    inner = F.when(F.size("window") == 1, _shingles(F.col("window"))).otherwise(
        F.slice(_shingles(F.col("window")), 1, F.greatest(F.size("window") - 1, F.lit(1)))
    )
    shingles = windows.select(
        "window_id", F.size("window").alias("length"), F.posexplode(inner).alias("offset", "s")
    ).select(
        "window_id",
        "length",
        "offset",
        (F.col("length") == 1).alias("single"),
        F.xxhash64("s.w0", F.coalesce("s.w1", F.lit(""))).alias("key"),
    )
    shingles = staged(shingles, "benchmark_shingles")
    positions = _positions(docs.where(F.col("doc_id").isNotNull()))
    counted = _matching(positions.select("s"), shingles.select("key", "single").distinct())
    rarity = staged(counted.groupBy("key").agg(F.count("*").alias("places")), "benchmark_rarity")
    prefixes = (
        shingles.join(rarity, "key")
        .groupBy("window_id", "length", "single")
        .agg(F.count("*").alias("found"), F.min(F.struct("places", "offset", "key")).alias("rarest"))
        .where(F.col("found") == F.greatest(F.col("length") - 1, F.lit(1)))
        .select("window_id", "length", "single", "rarest.offset", "rarest.key")
    )
    candidates = (
        _matching(positions, staged(prefixes, "benchmark_prefixes"))
        .withColumn("start", F.col("at") - F.col("offset"))
        .where("start >= 0 and start + length <= n_words")
        .join(windows.select("window_id", "window"), "window_id")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "window", "window_id")).alias("candidates"))
    )
    texts = docs.select("doc_id", plain_words(F.col("text")).alias("words"))
    holds = lambda c: F.slice("words", c["start"] + 1, F.size(c["window"])) == c["window"]
    real = (
        texts.join(staged(candidates, "benchmark_candidates"), "doc_id")
        .select("doc_id", F.filter("candidates", holds).alias("real"))
        .select(
            "doc_id",
            F.array_sort(
                F.transform("real", lambda c: F.struct(c["start"], (c["start"] + F.size(c["window"])).alias("end")))
            ).alias("spans"),
            F.array_distinct("real.window_id").alias("window_ids"),
        )
    )
    real = staged(real.where(F.size("spans") > 0).dropDuplicates(["doc_id"]), "benchmark_occurrences")
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
        lambda done, s: F.struct(
            (done["words"] + F.greatest(s["end"] - F.greatest(s["start"], done["end"]), F.lit(0))).alias("words"),
            F.greatest(s["end"], done["end"]).alias("end"),
        ),
    )["words"]
    found = (
        real.select("doc_id", F.explode("window_ids").alias("window_id"))
        .join(windows.select("window_id", "items"), "window_id")
        .select("doc_id", F.explode("items").alias("item_id"))
        .groupBy("doc_id")
        .agg(F.collect_set("item_id").alias("items"))
    )
    return real.select("doc_id", covered.cast("long").alias("n_hit")).join(found, "doc_id")


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Per document of a folder of tables the words and items of benchmark passages in it."""
    docs = spark.read.parquet(table_path(tables, "documents")).select("doc_id", "text")
    items = spark.read.parquet(table_path(tables, "benchmark")).select("item_id", "text")
    ids = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return (
        docs.select("doc_id", F.size(plain_words(F.col("text"))).cast("long").alias("n_words"))
        .join(window_occurrences(docs, items), "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
            F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
            F.sha2(F.coalesce(ids, F.lit("")), 256).alias("items_sha256"),
            F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"),
        )
    )
