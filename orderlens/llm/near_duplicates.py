"""Groups of near-duplicate documents, found with bottom-k sketches.

A document is the set of its distinct five-word shingles. Two documents are
linked when their sets' Jaccard similarity is at least 0.75; a group is
everything reachable over links. The steps:

1. One hash function orders all shingles; a document's sketch is its smallest
   hashes. Documents with equal sets collapse into a class at once, so a
   group of thousands of exact copies becomes one row.
2. Two neighbouring retained values form a key. Documents that share a key
   stand in one inverted list.
3. Every list compares its members with its first one. The share of common
   values in the smallest hashes of both sketches together estimates the
   similarity and drops hopeless pairs; the full sets decide.
4. Lists whose members are then still in several groups are compared in full:
   short lists as pairs, long ones in tiles of bounded size whose tasks
   return links only. No list ever becomes rows for all of its pairs.

A pair at similarity 0.75 shares no key with a probability under 0.0001, and
less the more alike it is; documents of up to twenty shingles are never missed.

Null texts and texts without words have an empty set and stay alone. Rows
without an id form no links and come back with null group. Repeated ids are
treated as one document. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.graph import connected
from orderlens.llm.shingles import shingle_set
from orderlens.sources.tables import table_path
from orderlens.sources.workspace import staged

SKETCH = 64
KEYED = 20
SHORT_LIST = 24
TILE = 512
#: Four standard errors below the limit, for an estimate from SKETCH values.
SLACK = 4 * (0.75 * 0.25 / SKETCH) ** 0.5


def _signatures(words: int):
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(t, words) for t in batch["text"]]
            yield pd.DataFrame(
                {
                    "id": batch["id"],
                    "n": [len(s) for s in sets],
                    "sum_print": [int(s.sum(dtype=np.uint64).astype(np.int64)) for s in sets],
                    "xor_print": [int(np.bitwise_xor.reduce(s * s, initial=0).astype(np.int64)) for s in sets],
                    "sketch": [s[:SKETCH].astype(np.int64) for s in sets],
                }
            )

    return sign


def _full_sets(words: int):
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(
                {"id": batch["id"], "members": [shingle_set(t, words).tobytes() for t in batch["text"]]}
            )

    return build


def similar_enough(common: np.ndarray | int, a: np.ndarray | int, b: np.ndarray | int, percent: int):
    """Whether sets of sizes ``a`` and ``b`` with ``common`` members reach ``percent``."""
    return 100 * common >= percent * (a + b - common)


def _estimated(percent: int):
    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            kept = []
            for a, b in zip(batch["sketch_a"], batch["sketch_b"]):
                both = np.concatenate([a, b]).view(np.uint64)
                values, counts = np.unique(both, return_counts=True)
                kept.append((counts[:SKETCH] == 2).mean() >= percent / 100 - SLACK)
            yield batch.loc[np.array(kept, bool), ["a", "b"]]

    return keep


def _confirmed(percent: int):
    def confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            kept = []
            for a, b in zip(batch["set_a"], batch["set_b"]):
                a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
                common = len(np.intersect1d(a, b, assume_unique=True))
                kept.append(similar_enough(common, len(a), len(b), percent))
            yield batch.loc[np.array(kept, bool), ["a", "b"]]

    return confirm


def _verify(pairs: DataFrame, classes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    side = lambda table, s, **columns: table.select(F.col("id").alias(s), *[F.col(c).alias(n) for n, c in columns.items()])
    sketched = (
        pairs.distinct()
        .join(side(classes, "a", n_a="n", sketch_a="sketch"), "a")
        .join(side(classes, "b", n_b="n", sketch_b="sketch"), "b")
        .where(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
    )
    likely = sketched.select("a", "b", "sketch_a", "sketch_b").mapInPandas(_estimated(percent), "a long, b long")
    full = likely.join(side(sets, "a", set_a="members"), "a").join(side(sets, "b", set_b="members"), "b")
    return full.select("a", "b", "set_a", "set_b").mapInPandas(_confirmed(percent), "a long, b long")


def _tile_links(percent: int):
    """Links between the parts of one tile, a spanning set of them at most."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(m, np.uint64) for m in rows["members"]]
        sizes = np.array([len(s) for s in sets])
        values, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        owner = np.repeat(np.arange(len(sets)), sizes)
        shared = counts[codes] > 1
        owner, codes = owner[shared], np.unique(codes[shared], return_inverse=True)[1]
        common = np.zeros((len(sets), len(sets)), np.float32)
        for start in range(0, int(codes.max(initial=-1)) + 1, 4096):
            here = (codes >= start) & (codes < start + 4096)
            block = np.zeros((len(sets), 4096), np.float32)
            block[owner[here], codes[here] - start] = 1
            common += block @ block.T
        group = rows["group_id"].to_numpy().copy()
        linked = similar_enough(common, sizes[:, None], sizes[None, :], percent) & (group[:, None] != group[None, :])
        ids, found = rows["id"].to_numpy(), []
        for i, j in np.argwhere(np.triu(linked, 1)):
            if group[i] != group[j]:
                found.append((ids[i], ids[j]))
                group[group == group[j]] = group[i]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return compare


def duplicate_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, percent: int = 75
) -> DataFrame:
    """One row per row of ``docs``: id, number of shingles, ``component_id``
    (the smallest id of its group) and ``kept`` (true for that document)."""
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signed = staged(
        texts.mapInPandas(
            _signatures(words), "id long, n long, sum_print long, xor_print long, sketch array<long>"
        ),
        "near_duplicate_signatures",
    )
    prints = ["n", "sum_print", "xor_print"]
    filled = signed.where(F.col("id").isNotNull() & (F.col("n") > 0))
    heads = staged(filled.groupBy(prints).agg(F.min("id").alias("head")), "near_duplicate_classes")
    classes = filled.join(heads.select(F.col("head").alias("id"), *prints), ["id", *prints]).dropDuplicates(["id"])

    keyed = F.slice("sketch", 1, KEYED)
    runs = F.arrays_zip(keyed.alias("x"), F.slice(keyed, 2, KEYED).alias("y"))
    entries = staged(
        classes.select("id", F.explode(F.transform(runs, lambda r: F.xxhash64(r))).alias("key")).distinct(),
        "near_duplicate_keys",
    )
    lists = staged(
        entries.groupBy("key").agg(F.count("*").alias("size"), F.min("id").alias("first")).where("size > 1"),
        "near_duplicate_lists",
    )
    listed = entries.join(lists, "key")
    wanted = listed.select("id").distinct()
    sets = staged(
        texts.join(wanted, "id").dropDuplicates(["id"]).mapInPandas(_full_sets(words), "id long, members binary"),
        "near_duplicate_sets",
    )

    stars = listed.where("id <> first").select(F.col("first").alias("a"), F.col("id").alias("b"))
    links = staged(_verify(stars, classes, sets, percent), "near_duplicate_links")
    groups = connected(links)

    grouped = listed.join(groups, "id", "left").withColumn("group_id", F.coalesce("group_id", "id"))
    still_open = grouped.groupBy("key").agg(F.min("group_id").alias("low"), F.max("group_id").alias("high"))
    rest = staged(
        grouped.join(still_open.where("low <> high").select("key"), "key").where("size > 2"),
        "near_duplicate_open_lists",
    )
    short = rest.where(F.col("size") <= SHORT_LIST).select("key", "id", "group_id")
    other = short.select("key", F.col("id").alias("b"), F.col("group_id").alias("other_group"))
    pairs = short.join(other, "key").where("id < b and group_id <> other_group").select(F.col("id").alias("a"), "b")
    tiles = F.ceil(F.col("size") / TILE).cast("int")
    long = (
        rest.where(F.col("size") > SHORT_LIST)
        .withColumn("part", F.pmod(F.xxhash64("id"), tiles).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), tiles - 1)))
        .select("key", F.least("part", "other").alias("p"), F.greatest("part", "other").alias("q"), "id", "group_id")
        .join(sets, "id")
    )
    in_tiles = long.groupBy("key", "p", "q").applyInPandas(_tile_links(percent), "a long, b long")
    late = staged(_verify(pairs, classes, sets, percent).unionByName(in_tiles), "near_duplicate_late_links")
    groups = connected(links.unionByName(late))

    heads = heads.join(groups.withColumnRenamed("id", "head"), "head", "left")
    of_class = heads.select(*prints, F.coalesce("group_id", "head").alias("group_id"))
    return (
        signed.select("id", *prints)
        .join(of_class, prints, "left")
        .select(
            F.col("id").alias(id_column),
            F.col("n").alias("n_shingles"),
            F.when(F.col("id").isNotNull(), F.coalesce("group_id", "id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True)))
    )


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all documents of a folder of tables."""
    return duplicate_groups(spark.read.parquet(table_path(tables, "documents")))
