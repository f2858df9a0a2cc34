"""Groups of documents joined by the Jaccard similarity of their word n-grams.

A document is the set of its distinct five-word shingles. Two documents are
linked when their sets' similarity is at least 0.80, and a group is everything
reachable over links. No link is missed:

1. Documents with equal sets collapse into one class, so thousands of exact
   copies become one row.
2. All shingles are put in one order, in which common ones, say of a passage that
   many texts quote, come last. If two sets are similar enough, they share a
   shingle among the first fifth of each. The classes that share such a shingle
   are the members of one tree; most shingles have one member and no tree, and
   are dropped in the only shuffle that sees them.
3. Each tree first compares its members with one of them. That joins most
   copies of a text at once.
4. A tree whose members then still belong to several groups is traversed against
   itself. Its nodes hold the combined bitmap of their members' shingles and the
   range of their sizes, which bound the overlap of any two members below two
   nodes. Node pairs that cannot reach the similarity, or whose members are all
   in one group already, are dropped with all that is below them. Large trees
   are cut into branches, and pairs of branches are traversed in separate tasks.
   What remains is compared with one possible partner each, then in full.

Bitmaps only exclude; every link is confirmed on the full sets. Shingles are
compared by 64-bit hashes.

Null texts and texts without words have an empty set and stay alone. Rows
without an id form no links and come back with a null group. Rows that repeat an
id are one document. An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.graph import connected
from orderlens.llm.shingles import shingle_set
from orderlens.sources.tables import table_path
from orderlens.sources.workspace import staged

#: Documents above which a shingle counts as common.
COMMON = 128
#: Common shingles sent to all tasks at most, the most common first: 8 MB.
COMMON_SHINGLES = 1_000_000
#: Members of a branch on average.
BRANCH = 256
#: Rows of small trees that one task looks through together.
BUNDLE = 20_000
#: Nodes of a tree's top layer at most; a traversal starts with all pairs of them.
TOP = 16
#: Ratio of set sizes within one branch of a large tree.
SIZE_STEP = 1.1
#: Bytes of bitmaps that a traversal compares at once.
COMPARED_AT_ONCE = 1 << 25

CLASS = ["n", "sum_print", "xor_print"]
BRANCH_COLUMNS = ["root", "p", "q", "branch", "id", "n", "group_id", "bits"]
BRANCH_SCHEMA = "root long, p long, q long, branch long, id long, n long, group_id long, bits binary, partner long"


def least_overlap(a, b, percent: int):
    """The fewest common members with which sets of sizes ``a`` and ``b`` reach ``percent``."""
    return -(-percent * (a + b) // (100 + percent))


def bitmap_size(n: int) -> int:
    """A power of two and at least four times the set's size, so that a bitmap is at most a quarter full."""
    return max(64, 1 << (4 * n - 1).bit_length())


def bitmap(members: np.ndarray, bits: int) -> np.ndarray:
    """A bitmap of ``bits`` positions with a bit for each hash. Folding it in half gives the next smaller one."""
    positions = np.zeros(bits, np.uint8)
    positions[members & np.uint64(bits - 1)] = 1
    return np.packbits(positions).view(np.uint64)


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
                    "bits": [bitmap(s, bitmap_size(len(s))).tobytes() for s in sets],
                    "repeated": [_repeated(sets), *[None] * (len(sets) - 1)],
                }
            )

    return sign


def least_members(n: int, percent: int) -> int:
    """The fewest members that a set of size ``n`` has in common with a similar enough one."""
    return -(-percent * n // 100)


def _full_sets(words: int):
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(t, words).astype(np.int64) for t in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "members": sets})

    return build


def _may_be_similar(percent: int):
    """Keeps pairs whose bitmaps leave room for the overlap they need."""

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            kept = []
            for bits_a, bits_b, n_a, n_b in zip(batch["bits_a"], batch["bits_b"], batch["n_a"], batch["n_b"]):
                a, b = np.frombuffer(bits_a, np.uint64), np.frombuffer(bits_b, np.uint64)
                width = min(len(a), len(b))
                a, b = (np.bitwise_or.reduce(x.reshape(-1, width)) for x in (a, b))
                common, in_a, in_b = (int(np.bitwise_count(x).sum()) for x in (a & b, a, b))
                kept.append(common + min(n_a - in_a, n_b - in_b) >= least_overlap(n_a, n_b, percent))
            yield batch.loc[np.array(kept, bool), ["a", "b"]]

    return keep


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sets reach the similarity."""
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common >= least_overlap(len(a), len(b), percent)


def _are_similar(percent: int):
    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            kept = [similar(a, b, percent) for a, b in zip(batch["set_a"], batch["set_b"])]
            yield batch.loc[np.array(kept, bool), ["a", "b"]]

    return keep


@dataclass
class Layer:
    """Nodes of one depth: combined bitmaps, and the ranges of what lies below each."""

    bits: np.ndarray
    #: How often each bitmap stands in ``bits``, at least.
    repeats: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    #: Members of a set that share their bit with another one, at most.
    hidden: np.ndarray
    low_group: np.ndarray
    high_group: np.ndarray

    def parents(self) -> Layer:
        """The layer above, with two nodes below each of its nodes."""
        at = np.arange(0, len(self.bits), 2)
        least, most = np.minimum.reduceat, np.maximum.reduceat
        return Layer(
            np.bitwise_or.reduceat(self.bits, at),
            least(self.repeats, at),
            least(self.smallest, at),
            most(self.largest, at),
            most(self.hidden, at),
            least(self.low_group, at),
            most(self.high_group, at),
        )


def signature_tree(bitmaps: Sequence[bytes], sizes: np.ndarray, groups: np.ndarray, width: int) -> list[Layer]:
    """All layers, from the single sets up to the top. Shorter bitmaps are
    repeated up to ``width`` bytes, since any repeat may be the true place of a bit."""
    repeats = np.array([width // len(m) for m in bitmaps])
    maps = np.frombuffer(b"".join([m * r for m, r in zip(bitmaps, repeats)]), np.uint64).reshape(len(bitmaps), -1)
    hidden = sizes - np.bitwise_count(maps).sum(1, dtype=np.int64) // repeats
    layers = [Layer(maps, repeats, sizes, sizes, hidden, groups, groups)]
    while len(layers[-1].bits) > TOP:
        layers.append(layers[-1].parents())
    return layers


def _open_pairs(a: Layer, b: Layer, i: np.ndarray, j: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of nodes that may have a link below them that joins two groups.

    Groups and sizes exclude many pairs, whose bitmaps are then not compared.
    """
    least = least_overlap(a.smallest[i], b.smallest[j], percent)
    joined = np.minimum(a.low_group[i], b.low_group[j]) == np.maximum(a.high_group[i], b.high_group[j])
    kept = (np.minimum(a.largest[i], b.largest[j]) >= least) & ~joined
    i, j, least = i[kept], j[kept], least[kept]
    if not len(i):
        return i, j
    step = max(1, COMPARED_AT_ONCE * len(a.bits) // a.bits.nbytes)
    common = [np.bitwise_count(a.bits[i[s : s + step]] & b.bits[j[s : s + step]]).sum(1) for s in range(0, len(i), step)]
    common = np.concatenate(common) // np.minimum(a.repeats[i], b.repeats[j]).astype(np.uint64)
    kept = common.astype(np.int64) + np.minimum(a.hidden[i], b.hidden[j]) >= least
    return i[kept], j[kept]


def traverse(a: list[Layer], b: list[Layer], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of sets, one of each tree, that no node above them excludes.

    A tree traversed against itself gives each pair once, the first position before the second.
    """
    i, j = (side.ravel() for side in np.indices((len(a[-1].bits), len(b[-1].bits))))
    for depth in reversed(range(max(len(a), len(b)))):
        for tree, other in ((0, 1), (1, 0)):
            layers = (a, b)[tree]
            if depth < len(layers) - 1:
                pair = [np.repeat(i, 2), np.repeat(j, 2)]
                pair[tree] = pair[tree] * 2 + np.tile([0, 1], len(i))
                exists = pair[tree] < len(layers[depth].bits)
                i, j = pair[0][exists], pair[1][exists]
        if a is b:
            i, j = i[i <= j], j[i <= j]
        level = [layers[min(depth, len(layers) - 1)] for layers in (a, b)]
        i, j = _open_pairs(*level, i, j, percent)
        if not len(i):
            break
    return i, j


@dataclass
class Branches:
    """The members of one or two branches of a tree, ordered so that groups stay together."""

    columns: dict[str, np.ndarray]

    def open_pairs(self, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions of all pairs of members, one of each branch, that the trees leave open."""
        bits, n, group, branch = (self.columns[c] for c in ("bits", "n", "group_id", "branch"))
        width = max(map(len, bits))
        if self.columns["p"][0] == self.columns["q"][0]:
            tree = signature_tree(bits, n, group, width)
            return traverse(tree, tree, percent)
        sides = [np.flatnonzero(branch == self.columns[s][0]) for s in "pq"]
        i, j = traverse(*[signature_tree(bits[s], n[s], group[s], width) for s in sides], percent)
        return sides[0][i], sides[1][j]


def _columns(rows: pd.DataFrame, by: list[str]) -> dict[str, np.ndarray]:
    rows = rows.sort_values([*by, "group_id", "n", "id"])
    return {c: rows[c].to_numpy() for c in rows.columns}


def _open_members(percent: int):
    """The members of many pairs of branches that have a possible partner in another group, with the first one."""

    def look(bundle: pd.DataFrame) -> pd.DataFrame:
        columns = _columns(bundle, ["root", "p", "q"])
        new = np.any([np.diff(columns[c], prepend=columns[c][0] + 1) != 0 for c in ("root", "p", "q")], axis=0)
        kept, partners, starts = [np.empty(0, np.int64)], [np.empty(0, np.int64)], np.flatnonzero(new)
        for start, end in zip(starts, np.append(starts[1:], len(bundle))):
            i, j = Branches({c: v[start:end] for c, v in columns.items()}).open_pairs(percent)
            order = np.lexsort((np.concatenate([j, i]), np.concatenate([i, j])))
            member, first = np.unique(np.concatenate([i, j])[order], return_index=True)
            kept.append(start + member)
            partners.append(start + np.concatenate([j, i])[order][first])
        rows = pd.DataFrame({c: columns[c][np.concatenate(kept)] for c in BRANCH_COLUMNS})
        return rows.assign(partner=columns["id"][np.concatenate(partners)])

    return look


def _branch_links(percent: int):
    """Links between two branches of a tree, or within one, that join their groups."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        columns = _columns(rows, [])
        ids, groups, sets = (columns[c] for c in ("id", "group_id", "members"))
        joined = {g: g for g in groups}

        def group(g: int) -> int:
            while joined[g] != g:
                g = joined[g]
            return g

        found = []
        for i, j in zip(*Branches(columns).open_pairs(percent)):
            a, b = group(groups[i]), group(groups[j])
            if a != b and similar(sets[i], sets[j], percent):
                found.append((ids[i], ids[j]))
                joined[b] = a
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return compare


def _repeated(sets: list[np.ndarray]) -> list[dict[str, int]]:
    """Shingles that several sets hold, and how many do."""
    values, holders = np.unique(np.concatenate(sets).astype(np.int64), return_counts=True)
    found = holders > 1
    return [{"shingle": v, "holders": h} for v, h in zip(values[found].tolist(), holders[found].tolist())]


def _first_members(words: int, percent: int, common: np.ndarray):
    """The shingles of which similar enough sets share one: the first ones when common shingles (sorted) come last."""

    def first(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text in batch["text"]:
                members = shingle_set(text, words).astype(np.int64)
                n = len(members) - least_members(len(members), percent) + 1 if len(members) else 0
                if len(common):
                    late = common[np.searchsorted(common[:-1], members)] == members
                    members = np.concatenate([members[~late], members[late]])
                found.append(members[:n])
            yield pd.DataFrame({"id": batch["id"], "first": found})

    return first


def _trees(texts: DataFrame, signed: DataFrame, classes: DataFrame, words: int, percent: int) -> DataFrame:
    """The members of all trees: root, id and n, with the tree's size and pivot, its first member.

    How common a shingle is, is counted in batches of documents and leaves out
    what no batch repeats. Any choice gives the same links; a poor one only makes
    larger trees.
    """
    holders = signed.select(F.inline("repeated")).groupBy("shingle").agg(F.sum("holders").alias("holders"))
    most = holders.where(F.col("holders") > COMMON).orderBy(F.desc("holders"), "shingle").limit(COMMON_SHINGLES)
    common = np.sort(np.array([r.shingle for r in most.collect()], np.int64))
    first = texts.where("id is not null").mapInPandas(_first_members(words, percent, common), "id long, first array<long>")
    root = Window.partitionBy("root")
    shared = (
        first.select(F.explode("first").alias("root"), "id")
        .select("root", "id", F.min("id").over(root).alias("low"), F.max("id").over(root).alias("high"))
        .where("low <> high")
        .select("root", "id")
    )
    shared = staged(shared, "signature_tree_shared")
    members = shared.join(classes.select("id", "n"), "id").distinct()
    roots = members.groupBy("root").agg(F.count("*").alias("size"), F.min(F.struct("id", "n")).alias("pivot")).where("size > 1")
    return staged(members.join(roots, "root"), "signature_tree_members")


def _sizes_allow(a: str, b: str, percent: int) -> Column:
    """Whether sets of these sizes can reach the similarity; null if one is missing."""
    a, b = F.col(a), F.col(b)
    return F.when(a < b, b * percent <= a * 100).when(a >= b, a * percent <= b * 100)


def _sets(texts: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """The full sets of some documents. The ids are written first, so that their true number decides how they are joined."""
    ids = staged(ids.distinct(), "signature_tree_ids")
    return staged(texts.join(ids, "id").mapInPandas(_full_sets(words), "id long, members array<long>"), "signature_tree_sets")


def _similar_pairs(pairs: DataFrame, classes: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) that are similar enough."""
    pairs = pairs.distinct()
    for s in "ab":
        pairs = pairs.join(classes.select(F.col("id").alias(s), F.col("n").alias(f"n_{s}"), F.col("bits").alias(f"bits_{s}")), s)
    pairs = pairs.where(_sizes_allow("n_a", "n_b", percent))
    pairs = staged(pairs.mapInPandas(_may_be_similar(percent), "a long, b long"), "signature_tree_pairs")
    sets = _sets(texts, pairs.select(F.explode(F.array("a", "b")).alias("id")), words)
    for s in "ab":
        pairs = pairs.join(sets.select(F.col("id").alias(s), F.col("members").alias(f"set_{s}")), s)
    return staged(pairs.mapInPandas(_are_similar(percent), "a long, b long"), "signature_tree_links")


def _with_groups(members: DataFrame, groups: DataFrame) -> DataFrame:
    """``members`` with the group that each is in so far."""
    return members.join(groups, "id", "left").withColumn("group_id", F.coalesce("group_id", "id"))


def _still_open(members: DataFrame, key: list[str]) -> DataFrame:
    """Members of trees or pairs of branches that several groups have a part in, equal ones once."""
    spread = members.groupBy(key).agg(F.min("group_id").alias("low"), F.max("group_id").alias("high"))
    return _one_of_equals(members.join(spread.where("low <> high").select(key), key), key)


def _one_of_equals(members: DataFrame, key: list[str]) -> DataFrame:
    """``members`` without the groups of ``key`` whose ids another one has as well."""
    ids = {"size": F.count("*"), "sum": F.sum(F.xxhash64("id").cast("decimal(20,0)")), "xor": F.bit_xor(F.xxhash64("id", F.lit(1)))}
    prints = members.groupBy(key).agg(*[print_.alias(f"{name} of ids") for name, print_ in ids.items()])
    kept = prints.groupBy(*[f"{name} of ids" for name in ids]).agg(F.min(F.struct(*key)).alias("key")).select("key.*")
    return members.join(kept, key)


def _branch_pairs(members: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Members of trees that may still have a link between two groups, once for
    each pair of branches (p, q) in which their bitmaps allow one."""
    layer = F.when(F.col("size") > BRANCH, F.floor(F.log("n") / math.log(SIZE_STEP))).otherwise(0)
    by_size = Window.partitionBy("root").orderBy("n", "id")
    rest = _still_open(members.where("size > 2"), ["root"])
    rest = rest.withColumns({"smaller": F.lag("n").over(by_size), "larger": F.lead("n").over(by_size)})
    partner = F.coalesce(_sizes_allow("smaller", "n", percent), F.lit(False)) | _sizes_allow("n", "larger", percent)
    rest = staged(rest.where(partner).withColumn("layer", layer), "signature_tree_open")
    parts = rest.groupBy("root", "layer").agg(F.ceil(F.count("*") / BRANCH).alias("parts"))
    placed = rest.join(parts, ["root", "layer"]).withColumn(
        "branch", F.xxhash64("layer", F.pmod(F.xxhash64("id"), "parts"))
    )
    placed = staged(placed.select("root", "branch", "id", "n", "group_id"), "signature_tree_branches")
    nodes = placed.groupBy("root", "branch").agg(
        F.min("n").alias("smallest"), F.max("n").alias("largest"), F.min("group_id").alias("low"), F.max("group_id").alias("high")
    )
    other = nodes.select("root", *[F.col(c).alias(f"other_{c}") for c in nodes.columns[1:]])
    pairs = (
        nodes.join(other, "root")
        .where("branch <= other_branch and least(low, other_low) <> greatest(high, other_high)")
        .where(F.greatest("smallest", "other_smallest") * percent <= F.least("largest", "other_largest") * 100)
        .select("root", F.col("branch").alias("p"), F.col("other_branch").alias("q"))
    )
    sides = pairs.withColumn("branch", F.explode(F.array_distinct(F.array("p", "q"))))
    bundles = F.lit(max(1, math.ceil(placed.count() / BUNDLE)))
    bundled = sides.join(placed, ["root", "branch"]).join(classes.select("id", "bits"), "id").groupBy(F.pmod(F.xxhash64("root", "p", "q"), bundles))
    return staged(bundled.applyInPandas(_open_members(percent), BRANCH_SCHEMA), "signature_tree_open_branches")


def _classes_with_groups(signed: DataFrame, heads: DataFrame, groups: DataFrame) -> DataFrame:
    grouped = heads.join(groups.withColumnRenamed("id", "head"), "head", "left")
    return signed.select("id", *CLASS).join(
        grouped.select(*CLASS, F.coalesce("group_id", "head").alias("group_id")), CLASS, "left"
    )


def similarity_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """One row per row of ``docs``: id, number of shingles and ``component_id``,
    the smallest id of its group."""
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signed = staged(
        texts.mapInPandas(
            _signatures(words),
            "id long, n long, sum_print long, xor_print long, bits binary, "
            "repeated array<struct<shingle:long,holders:long>>",
        ),
        "signature_tree_documents",
    )
    filled = signed.where(F.col("id").isNotNull() & (F.col("n") > 0))
    heads = staged(filled.groupBy(CLASS).agg(F.min("id").alias("head")), "signature_tree_classes")
    of_heads = heads.select(F.col("head").alias("id"), *[F.col(c).alias(f"head_{c}") for c in CLASS])
    same_set = " and ".join(f"{c} = head_{c}" for c in CLASS)
    classes = filled.join(of_heads, "id").where(same_set).dropDuplicates(["id"])
    classes = staged(classes.select("id", "n", "bits"), "signature_tree_representatives")

    members = _trees(texts, signed, classes, words, percent)
    verified = lambda pairs: _similar_pairs(pairs, classes, texts, words, percent)
    near = members.where(F.col("id") != F.col("pivot.id")).where(_sizes_allow("n", "pivot.n", percent))
    links = verified(near.select(F.col("pivot.id").alias("a"), F.col("id").alias("b")))
    groups = connected(links)
    branches = _branch_pairs(_with_groups(members, groups), classes, percent)
    partners = verified(branches.select(F.least("id", "partner").alias("a"), F.greatest("id", "partner").alias("b")))
    if not partners.isEmpty():
        links = links.unionByName(partners)
        groups = connected(links)
    branches = staged(
        _still_open(_with_groups(branches.drop("group_id", "partner"), groups), ["root", "p", "q"]), "signature_tree_rest"
    )
    rest = branches.join(_sets(texts, branches.select("id"), words), "id").groupBy("root", "p", "q")
    late = staged(rest.applyInPandas(_branch_links(percent), "a long, b long"), "signature_tree_late_links")
    if not late.isEmpty():
        groups = connected(links.unionByName(late))
    return _classes_with_groups(signed, heads, groups).select(
        F.col("id").alias(id_column),
        F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("group_id", "id")).alias("component_id"),
    )


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of similar documents of a folder of tables."""
    return similarity_groups(spark.read.parquet(table_path(tables, "documents")))
