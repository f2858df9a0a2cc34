"""Ranked search for words over a corpus, with an index layered by text length.

A document's score for a query sums, over the query's terms, the term's weight
times its impact. Rare terms weigh more; the impact grows with the term's
occurrences ``tf`` in the document and falls with the document's length, which
enters only through one whole number, the normaliser ``m``. This shapes the
index:

1. Documents with equal ``m`` form a stratum. Large strata are split into
   shards of bounded size by a hash of the document's id.
2. A shard keeps its postings ordered by ``tf``. As ``m`` is the same for all of
   them, an impact is computed once for each ``tf``, not for each posting.
3. The highest ``tf`` of each term bounds what a shard can score for a query.
   Each query first visits its most promising shard. The score of its last
   place there is the threshold that every other shard's bound must reach, and
   tasks visit promising shards first to raise it further.

Scores are whole numbers, so results do not depend on how the work is divided.
Terms are kept as 64-bit hashes; with a million query terms and a billion
different terms in the corpus, a mix-up has a chance of one in ten thousand.

Null texts and texts without terms match nothing and do not count as documents.
Rows without an id are left out. Repeated rows count and are ranked one by one.
A query id that stands on several rows gets the first of their texts in
alphabetical order. Without documents or without queries the result is empty.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.shingles import word_hashes
from orderlens.sources.tables import table_path
from orderlens.sources.workspace import staged

#: For each byte whether it separates terms: all of ASCII but digits and letters.
SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: Terms, repeats included, and documents of a shard on average; one document may alone have more terms.
SHARD_TERMS = 1 << 18
SHARD_DOCS = 1024
#: Terms whose impacts a task spreads out at once.
TERM_BLOCK = 4096
#: Queries answered in one pass over the index.
QUERY_BLOCK = 256

SHARD_SCHEMA = (
    "m long, shard long, docs binary, terms binary, holders binary, highest binary, "
    "tf binary, tf_postings binary, term_at binary, doc_at binary"
)


def _lengths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        raw = [np.frombuffer((t or "").encode("utf-8", "replace"), np.uint8) for t in batch["text"]]
        blank = [np.concatenate([[True], SEPARATORS[r]]) for r in raw]
        yield pd.DataFrame({"n": [np.count_nonzero(b[:-1] & ~b[1:]) for b in blank]})


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each text's distinct terms and how often each stands there."""
    for batch in (b[at : at + SHARD_DOCS] for b in batches for at in range(0, len(b), SHARD_DOCS)):
        found = [np.unique(word_hashes(t or "", SEPARATORS), return_counts=True) for t in batch["text"]]
        yield pd.DataFrame(
            {
                "id": batch["id"],
                "n": [int(tf.sum()) for _, tf in found],
                "terms": [terms.tobytes() for terms, _ in found],
                "tf": [tf.astype(np.int32).tobytes() for _, tf in found],
            }
        )


def _shard(rows: pd.DataFrame) -> pd.DataFrame:
    """One index row for documents of one stratum."""
    terms = np.frombuffer(b"".join(rows["terms"]), np.uint64)
    tf = np.frombuffer(b"".join(rows["tf"]), np.int32)
    doc_at = np.repeat(np.arange(len(rows), dtype=np.int32), [len(t) // 8 for t in rows["terms"]])
    names, term_at, holders = np.unique(terms, return_inverse=True, return_counts=True)
    highest = np.zeros(len(names), np.int32)
    np.maximum.at(highest, term_at, tf)
    by_tf = np.argsort(tf, kind="stable")
    levels, postings = np.unique(tf, return_counts=True)
    columns = {
        "docs": rows["id"].to_numpy(np.int64),
        "terms": names,
        "holders": holders.astype(np.int32),
        "highest": highest,
        "tf": levels,
        "tf_postings": postings.astype(np.int32),
        "term_at": term_at[by_tf].astype(np.int32),
        "doc_at": doc_at[by_tf],
    }
    return pd.DataFrame(
        [{"m": rows["m"].iloc[0], "shard": rows["shard"].iloc[0], **{k: v.tobytes() for k, v in columns.items()}}]
    )


@dataclass(frozen=True)
class StratifiedIndex:
    """The shards of a corpus and the number of its documents with terms."""

    shards: DataFrame
    documents: int


def build_index(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> StratifiedIndex:
    """Index the whole texts of ``docs``. Their lengths are counted first,
    since a document's stratum depends on the mean length."""
    texts = docs.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")
    )
    lengths = staged(
        texts.select("text").mapInPandas(_lengths, "n long").where("n > 0").groupBy("n").agg(F.count("*").alias("docs")),
        "search_lengths",
    )
    documents, total = lengths.agg(F.sum("docs"), F.sum(F.col("n") * F.col("docs"))).first()
    m = F.expr(f"25 + (75L * n * {documents or 0}L) div {total or 1}L")
    terms = F.sum(F.col("n") * F.col("docs"))
    strata = lengths.groupBy(m.alias("m")).agg(
        F.ceil(F.greatest(terms / SHARD_TERMS, F.sum("docs") / SHARD_DOCS)).alias("of")
    )
    placed = (
        texts.mapInPandas(_counted, "id long, n long, terms binary, tf binary")
        .where("n > 0")
        .select("id", m.alias("m"), "terms", "tf")
        .join(strata, "m")
        .withColumn("shard", F.pmod(F.xxhash64("id"), "of"))
    )
    shards = placed.groupBy("m", "shard").applyInPandas(_shard, SHARD_SCHEMA)
    return StratifiedIndex(staged(shards, "search_index"), documents or 0)


@dataclass
class QueryBlock:
    """Queries as a sparse table: query ``row[i]`` has ``vocabulary[column[i]]`` ``times[i]`` times."""

    ids: np.ndarray
    vocabulary: np.ndarray
    row: np.ndarray
    column: np.ndarray
    times: np.ndarray
    weight: np.ndarray

    @classmethod
    def of(cls, rows: list) -> QueryBlock:
        terms = np.frombuffer(b"".join(r["terms"] for r in rows), np.uint64)
        vocabulary, column = np.unique(terms, return_inverse=True)
        times = np.frombuffer(b"".join(r["tf"] for r in rows), np.int32)
        row = np.repeat(np.arange(len(rows)), [len(r["terms"]) // 8 for r in rows])
        return cls(np.array([r["id"] for r in rows]), vocabulary, row, column, times, np.zeros(len(vocabulary), np.int64))

    def places(self, shard) -> np.ndarray:
        """For each word of the vocabulary its place among the shard's terms, or -1."""
        terms = np.frombuffer(shard.terms, np.uint64)
        at = np.minimum(np.searchsorted(terms, self.vocabulary), len(terms) - 1)
        return np.where(terms[at] == self.vocabulary, at, -1)

    def bounds(self, shard) -> np.ndarray:
        """For each query a score that no document of the shard exceeds."""
        at = self.places(shard)
        best = np.where(at >= 0, impact(np.frombuffer(shard.highest, np.int32)[at], shard.m), 0) * self.weight
        return np.bincount(self.row, self.times * best[self.column].astype(float), len(self.ids))

    def scores(self, shard, queries: np.ndarray) -> np.ndarray:
        """Scores of all documents of the shard for some of the queries."""
        at = self.places(shard)
        present = np.flatnonzero(at >= 0)
        column_of = np.full(len(shard.terms) // 8, -1)
        column_of[at[present]] = np.arange(len(present))
        levels = impact(np.frombuffer(shard.tf, np.int32), shard.m)
        impacts = np.repeat(levels, np.frombuffer(shard.tf_postings, np.int32))
        column = column_of[np.frombuffer(shard.term_at, np.int32)]
        asked = column >= 0
        column, doc = column[asked], np.frombuffer(shard.doc_at, np.int32)[asked]
        impacts = impacts[asked]
        row_of = np.full(len(self.ids), -1)
        row_of[queries] = np.arange(len(queries))
        column_in = np.full(len(self.vocabulary), -1)
        column_in[present] = np.arange(len(present))
        row, entry = row_of[self.row], column_in[self.column]
        value = self.times * self.weight[self.column]
        # Doubles hold these whole numbers exactly up to 2**53; longer queries take the slower integers.
        exact = np.float64 if np.bincount(self.row, value * 1e6).max() < 2**53 else np.int64
        scores = np.zeros((len(queries), len(shard.docs) // 8), exact)
        for start in range(0, len(present), TERM_BLOCK):
            width = min(TERM_BLOCK, len(present) - start)
            here = (column >= start) & (column < start + width)
            spread = np.zeros((width, scores.shape[1]), exact)
            spread[column[here] - start, doc[here]] = impacts[here]
            wanted = (row >= 0) & (entry >= start) & (entry < start + width)
            weights = np.zeros((len(queries), width), exact)
            weights[row[wanted], entry[wanted] - start] = value[wanted]
            scores += weights @ spread
        return scores.astype(np.int64)


def impact(tf: np.ndarray, m: int) -> np.ndarray:
    """What ``tf`` occurrences of a term add per unit of its weight, below a million."""
    tf = tf.astype(np.int64)
    return 1_000_000_000 * tf // (1000 * tf + 8 * m)


def term_weight(documents: int, holders: int) -> int:
    """Weight of a term that stands in ``holders`` of ``documents`` documents."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))


def _holder_counts(queries: QueryBlock):
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(queries.vocabulary), np.int64)
        for batch in batches:
            for shard in batch.itertuples():
                at = queries.places(shard)
                total += np.where(at >= 0, np.frombuffer(shard.holders, np.int32)[at], 0)
        yield pd.DataFrame({"term": np.flatnonzero(total), "holders": total[total > 0]})

    return count


def _best_bounds(queries: QueryBlock):
    def bound(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best, where = np.zeros(len(queries.ids)), np.zeros((len(queries.ids), 2), np.int64)
        for batch in batches:
            for shard in batch.itertuples():
                bounds = queries.bounds(shard)
                better = bounds > best
                best[better], where[better] = bounds[better], (shard.m, shard.shard)
        yield pd.DataFrame(
            {"query": np.arange(len(best)), "bound": best, "m": where[:, 0], "shard": where[:, 1]}
        )[best > 0]

    return bound


def _visit(queries: QueryBlock, thresholds: np.ndarray, places: int):
    """The best documents of a task's shards for every query whose threshold they reach."""

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        least = thresholds.copy()
        query, doc, score = (np.empty(0, np.int64) for _ in range(3))
        for batch in batches:
            shards = [(queries.bounds(s), s) for s in batch.itertuples()]
            for bounds, shard in sorted(shards, key=lambda s: -s[0].max()):
                open_queries = np.flatnonzero(bounds >= least)
                if not len(open_queries):
                    continue
                scores = queries.scores(shard, open_queries)
                q, d = np.nonzero(scores >= least[open_queries][:, None])
                query = np.concatenate([query, open_queries[q]])
                doc = np.concatenate([doc, np.frombuffer(shard.docs, np.int64)[d]])
                score = np.concatenate([score, scores[q, d]])
                order = np.lexsort((doc, -score, query))
                query, doc, score = query[order], doc[order], score[order]
                place = np.arange(len(query)) - np.searchsorted(query, query)
                last = place == places - 1
                least[query[last]] = score[last]
                query, doc, score = (column[place < places] for column in (query, doc, score))
        yield pd.DataFrame({"query": query, "item_id": queries.ids[query], "doc_id": doc, "score": score})

    return visit


def _ranked(found: DataFrame, places: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= places)


def _answers(index: StratifiedIndex, queries: QueryBlock, places: int) -> DataFrame:
    counts = index.shards.select("terms", "holders").mapInPandas(_holder_counts(queries), "term long, holders long")
    for term, holders in counts.groupBy("term").agg(F.sum("holders")).collect():
        queries.weight[term] = term_weight(index.documents, holders)
    bounds = index.shards.select("m", "shard", "terms", "highest").mapInPandas(
        _best_bounds(queries), "query long, bound double, m long, shard long"
    )
    first = bounds.groupBy("query").agg(F.max(F.struct("bound", "m", "shard")).alias("best")).select("best.*")
    promising = {(r.m, r.shard) for r in first.collect()}
    answer = "query long, item_id long, doc_id long, score long"
    thresholds = np.ones(len(queries.ids), np.int64)
    if promising:
        chosen = F.concat_ws(" ", "m", "shard").isin([f"{m} {shard}" for m, shard in promising])
        visited = index.shards.where(chosen).mapInPandas(_visit(queries, thresholds, places), answer)
        for r in _ranked(visited, places).where(F.col("rank") == places).collect():
            thresholds[r.query] = r.score
    return _ranked(index.shards.mapInPandas(_visit(queries, thresholds, places), answer), places)


def search(
    index: StratifiedIndex, queries: DataFrame, places: int = 10, id_column: str = "item_id", text_column: str = "text"
) -> DataFrame:
    """The best ``places`` documents for each query: item_id, rank, doc_id, score.

    Equal scores rank by document id. Queries are answered in blocks of about
    QUERY_BLOCK; only a block's terms ever pass through the Spark driver.
    """
    texts = (
        queries.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
        .where("id is not null")
        .groupBy("id")
        .agg(F.min("text").alias("text"))
    )
    asked = staged(
        texts.mapInPandas(_counted, "id long, n long, terms binary, tf binary").where("n > 0"), "search_queries"
    )
    blocks = math.ceil(asked.count() / QUERY_BLOCK)
    result = queries.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in range(blocks if index.documents else 0):
        rows = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).orderBy("id").collect()
        if rows:
            found = _answers(index, QueryBlock.of(rows), places).select("item_id", "rank", "doc_id", "score")
            result = result.unionByName(staged(found, "search_answers"))
    return result


def benchmark_search(spark: SparkSession, tables: str) -> DataFrame:
    """The ten best documents of a folder of tables for every benchmark item."""
    index = build_index(spark.read.parquet(table_path(tables, "documents")))
    return search(index, spark.read.parquet(table_path(tables, "benchmark")))
