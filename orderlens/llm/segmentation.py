"""Sampled SentencePiece encodings, several distinct ones per text.

A text can be cut into vocabulary pieces in many ways. The ways form a lattice
whose edges are pieces. This operator draws ``samples`` different paths
through it without replacement, each with the probability the piece model
gives it, which is what subword regularisation feeds to a model in training.

The draw is the Gumbel top-k trick, run as a best-first search. Every set of
paths carries a Gumbel-perturbed log mass, the maximum over its members. The
search starts with all paths, follows the best one edge by edge, and at each
step puts the remaining edges aside as a set with its own perturbed mass,
which is bounded by that of the path left. The best set put aside yields the
next sample. Sums of masses over words are exact, because no piece spans two
words. A sample's score is the probability that it is drawn at all, given the
perturbed mass of the first path left out.

Many texts are searched at once: their distinct words share one lattice, and
array operations take a step in every word together.

Byte-pair vocabularies hold merge ranks instead of probabilities; pieces then
weigh as Zipf's law has it, by one over their rank. Characters outside the
vocabulary are spelled in byte pieces. Draws depend on the row key and places
in the text alone, so a rerun or a recomputed partition gives the same samples.

Null and empty texts have one encoding, without pieces. Texts with fewer
segmentations than asked for give all of them. Repeated rows give equal
samples. Rows with a null key are seeded alike. Spaces at a text's ends and
repeated spaces survive the round trip; the vocabulary's own space mark (U+2581)
reads back as a space. Every encoding is decoded again and compared with its text.
"""

from __future__ import annotations

import math
import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import cache
from math import exp, log
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from orderlens.sources.tables import table_path

SPACE = "▁"
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
MODEL_FILE = "piece_bpe_32k.model"
#: Characters whose branches are kept as a table.
FREQUENT = 127
#: Texts are searched together until they have this many characters.
BATCH_CHARACTERS = 1 << 20
#: Log probabilities are summed in these units, so that sums do not depend on their order.
UNIT = 2.0**-28
STEP = np.uint64(0x9E3779B97F4A7C15)


class Lattice(NamedTuple):
    """Word lattices as flat arrays. Node 0 is the end of every word; the edges
    of node n are ``first_edge[n]`` up to ``first_edge[n + 1]``."""

    root: np.ndarray
    first_edge: np.ndarray
    #: Running probability of edges in units of 2**-32; node n holds the numbers from n * 2**32.
    cut: np.ndarray
    log_share: np.ndarray
    target: np.ndarray
    #: Vocabulary ids; a character to be spelled in bytes is -1 minus its code point.
    piece: np.ndarray


class Draw(NamedTuple):
    """A path of one text: its edges, its log probability and its inclusion score."""

    edges: np.ndarray
    log_p: float
    inclusion: float


class Aside(NamedTuple):
    """Paths not taken: all that follow ``path`` up to edge ``at`` and then leave
    the node there by another edge than those ``taken``."""

    value: float
    path: np.ndarray
    at: int
    taken: list[int]
    reached: float


class PieceModel:
    """The pieces of a vocabulary as a tree of characters, with their weights."""

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        self.bytes = {}
        branches, pieces, unknown = {}, {0: -1}, model.unk_id()
        for i in range(model.get_piece_size()):
            name = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[int(name[3:-1], 16)] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                node = 0
                for char in name:
                    node = branches.setdefault(node << 21 | ord(char), len(branches) + 1)
                pieces[node] = i
        self.bytes = np.array([self.bytes.get(b, unknown) for b in range(256)], np.int32)
        # Branches by frequent characters are also kept as a table, which is faster than a search.
        frequent = [char for char, _ in Counter(b & 0x1FFFFF for b in branches).most_common(FREQUENT)]
        self.column = np.zeros(0x110000, np.uint8)
        self.column[frequent] = np.arange(1, len(frequent) + 1)
        self.table = np.zeros((len(branches) + 1, FREQUENT + 1), np.int32)
        self.branches = np.array(sorted(branches), np.int64)
        self.children = np.array([branches[b] for b in self.branches.tolist()], np.int32)
        self.table[self.branches >> 21, self.column[self.branches & 0x1FFFFF]] = self.children
        self.table[:, 0] = 0
        self.branches = np.append(self.branches, np.iinfo(np.int64).max)
        self.piece_at = np.array([pieces.get(n, -1) for n in range(len(branches) + 1)], np.int32)
        scores = np.array([model.get_score(i) for i in range(model.get_piece_size())])
        self.weight = -np.log(2.0 - scores) if scores.min(initial=0.0) < -1000 else scores

    def _follow(self, branch: np.ndarray, chars: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Where characters lead from nodes of the tree of pieces; 0 is nowhere."""
        found = self.table[branch, columns]
        rare = np.flatnonzero(columns == 0)
        wanted = branch[rare].astype(np.int64) << 21 | chars[rare]
        slot = np.searchsorted(self.branches, wanted)
        known = self.branches[slot] == wanted
        found[rare[known]] = self.children[slot[known]]
        return found

    def lay_out(self, words: list[str]) -> Lattice:
        """The lattices of ``words``, none of them empty."""
        chars = np.frombuffer("".join(words).encode("utf-32-le", "replace"), np.int32)
        columns = self.column[chars]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        stops = np.cumsum(sizes)
        # Nodes are numbered by their distance from the word's end, so that masses are summed level by level.
        left = (np.repeat(stops, sizes) - np.arange(len(chars))).astype(np.int32)
        order = np.argsort(left, kind="stable")
        node = np.empty(len(chars), np.int32)
        node[order] = np.arange(1, len(chars) + 1, dtype=np.int32)

        fan_out = np.zeros(len(chars), np.int32)
        place, branch, found = np.arange(len(chars), dtype=np.int32), np.zeros(len(chars), np.int32), []
        for length in range(1, int(sizes.max(initial=0)) + 1):
            at = place + (length - 1)
            branch = self._follow(branch, chars[at], columns[at])
            known = branch > 0
            place, branch = place[known], branch[known]
            piece = self.piece_at[branch]
            whole = piece >= 0
            start = place[whole]
            rank = fan_out[start]
            fan_out[start] = rank + 1
            found.append((start, length, rank, piece[whole]))
            longer = left[place] > length
            place, branch = place[longer], branch[longer]
            if not len(place):
                break
        spelled = np.flatnonzero(fan_out == 0)
        fan_out[spelled] = 1
        found.append((spelled, 1, 0, -1 - chars[spelled]))

        degree = np.concatenate([[0], fan_out[order]])
        first_edge = np.concatenate([[0], np.cumsum(degree)])
        edge_of = first_edge[node]
        # A node's number, or 0 where the word before it ends.
        after = np.append(node, 0)
        after[stops] = 0
        target, pieces = np.empty(first_edge[-1], np.int32), np.empty(first_edge[-1], np.int32)
        for start, length, rank, piece in found:
            edge = edge_of[start] + rank
            target[edge] = after[start + length]
            pieces[edge] = piece
        log_share = np.where(pieces >= 0, self.weight[pieces.clip(0)], 0.0)
        mass = np.zeros(len(chars) + 1)
        levels = np.concatenate([[1], 1 + np.cumsum(np.bincount(left)[1:])]) if len(chars) else [1]
        for low, high in zip(levels[:-1], levels[1:]):
            edges = slice(first_edge[low], first_edge[high])
            groups, fan = first_edge[low:high] - first_edge[low], degree[low:high]
            weight = log_share[edges] + mass[target[edges]]
            top = np.maximum.reduceat(weight, groups)
            mass[low:high] = top + np.log(np.add.reduceat(np.exp(weight - np.repeat(top, fan)), groups))
            log_share[edges] = np.minimum(weight - np.repeat(mass[low:high], fan), 0.0)
        cut = np.cumsum((np.exp(log_share) * 2.0**32).astype(np.int64))
        # The last edge of a node takes what rounding down has left over.
        parts = np.diff(cut, prepend=0)
        last = first_edge[2:] - 1
        parts[last] += (1 << 32) - np.diff(cut[last], prepend=0)
        return Lattice(node[stops - sizes], first_edge, np.cumsum(parts) + (1 << 32), log_share, target, pieces)

    def spell(self, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``pieces`` with characters spelled in bytes, and the number of ids that each gave."""
        counts = np.ones(len(pieces), np.int64)
        odd = np.flatnonzero(pieces < 0)
        if not len(odd):
            return pieces.astype(np.int32), counts
        spelled = [chr(-1 - p).encode("utf-8", "replace") for p in pieces[odd].tolist()]
        counts[odd] = list(map(len, spelled))
        ids = np.repeat(pieces, counts).astype(np.int32)
        ids[np.repeat(pieces < 0, counts)] = self.bytes[np.frombuffer(b"".join(spelled), np.uint8)]
        return ids, counts


def _mixed(numbers: np.ndarray) -> np.ndarray:
    """Random 64-bit numbers, each a function of the one given."""
    numbers = (numbers ^ (numbers >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    numbers = (numbers ^ (numbers >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return numbers ^ (numbers >> np.uint64(31))


def _uniform(numbers: np.ndarray) -> np.ndarray:
    """Random numbers between 0 and 1, without either, each a function of the one given."""
    return ((_mixed(numbers) >> np.uint64(12)).astype(np.float64) + 0.5) * 2.0**-52


def _walk(nodes: np.ndarray, seeds: np.ndarray, lattice: Lattice) -> tuple[np.ndarray, np.ndarray]:
    """A random path from each of ``nodes`` to its word's end: all edges in order, and their number per node."""
    word = np.flatnonzero(nodes)
    nodes, seeds, lengths, steps = nodes[word], seeds[word], np.zeros(len(nodes), np.int64), []
    while len(word):
        seeds = seeds + STEP
        random = (_mixed(seeds) >> np.uint64(32)).astype(np.int64)
        random += nodes.astype(np.int64) << 32
        edge = lattice.first_edge[nodes]
        passed = np.flatnonzero(lattice.cut[edge] <= random)
        while len(passed):
            edge[passed] += 1
            passed = passed[lattice.cut[edge[passed]] <= random[passed]]
        steps.append((word, edge))
        lengths[word] += 1
        nodes = lattice.target[edge]
        more = nodes > 0
        word, nodes, seeds = word[more], nodes[more], seeds[more]
    first = np.cumsum(lengths) - lengths
    path = np.empty(lengths.sum(), np.int64)
    for n, (word, edge) in enumerate(steps):
        path[first[word] + n] = edge
    return path, lengths


def _bounded_gumbel(mass, bound, uniform):
    """Gumbel values at ``mass``, given that none exceeds ``bound``."""
    return -np.logaddexp(-bound, np.log(-np.log(uniform)) - mass)


def _branch(aside: Aside, random: float, again: float, lattice: Lattice) -> tuple[np.ndarray, float, Aside | None]:
    """Leave a set's node by one of its open edges: the path so far, its log
    probability, and what is still open there."""
    node = int(np.searchsorted(lattice.first_edge, aside.path[aside.at], side="right")) - 1
    edges = range(int(lattice.first_edge[node]), int(lattice.first_edge[node + 1]))
    left = [e for e in edges if e not in aside.taken]
    shares = lattice.log_share[left].tolist()
    top = max(shares)
    sizes = [exp(s - top) for s in shares]
    random *= sum(sizes)
    chosen = 0
    while chosen < len(left) - 1 and random >= sizes[chosen]:
        random -= sizes[chosen]
        chosen += 1
    edge = left[chosen]
    path = np.append(aside.path[: aside.at], edge)
    rest = sum(sizes[:chosen]) + sum(sizes[chosen + 1 :])
    still_open = None
    if rest > 0.0:
        value = float(_bounded_gumbel(aside.reached + top + log(rest), aside.value, again))
        still_open = Aside(value, path, aside.at, [*aside.taken, edge], aside.reached)
    return path, aside.reached + round(shares[chosen] / UNIT) * UNIT, still_open


def sample_paths(
    words: np.ndarray, first_word: np.ndarray, seeds: np.ndarray, lattice: Lattice, samples: int
) -> list[list[Draw]]:
    """Up to ``samples`` distinct paths through each text.

    ``words`` are the first nodes of all texts' words; text i has those from
    ``first_word[i]`` up to ``first_word[i + 1]``.
    """
    drawn = [[] for _ in seeds]
    aside: list[list[Aside]] = [[] for _ in seeds]
    bounds = -np.log(-np.log(_uniform(seeds)))
    texts = np.arange(len(seeds))
    heads, reached = [np.empty(0, np.int64)] * len(seeds), np.zeros(len(seeds))
    nodes, sizes = words, np.diff(first_word)
    for turn in range(1, samples + 1):
        turn_seeds = _mixed(seeds[texts] + np.uint64(turn))
        number = np.arange(len(nodes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        path, lengths = _walk(nodes, _mixed(np.repeat(turn_seeds, sizes) + number.astype(np.uint64)), lattice)
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.cumsum(sizes)]
        starts = np.concatenate([[0], ends[:-1]])
        edges = ends - starts
        shares = lattice.log_share[path]
        run = np.concatenate([[0.0], np.cumsum(np.rint(shares / UNIT) * UNIT)])
        before = run[:-1] + np.repeat(reached - run[starts], edges)
        totals = reached + run[ends] - run[starts]
        number = (np.arange(len(path)) - np.repeat(starts, edges)).astype(np.uint64)
        with np.errstate(divide="ignore"):
            mass = before + np.log(-np.expm1(shares))
            uniform = _uniform(np.repeat(~turn_seeds, edges) + number * STEP)
            values = _bounded_gumbel(mass, np.repeat(bounds[texts], edges), uniform)
        # Only the best few sets of a path can be among the next samples.
        wanted = samples + 1 - turn
        for n, (text, low, high) in enumerate(zip(texts.tolist(), starts.tolist(), ends.tolist())):
            head, own = heads[n], values[low:high]
            whole = np.concatenate([head, path[low:high]])
            drawn[text].append((whole, float(totals[n])))
            best = np.argpartition(-own, wanted)[:wanted] if len(own) > wanted else np.arange(len(own))
            for i in best.tolist():
                if own[i] > -math.inf:
                    at = len(head) + i
                    aside[text].append(Aside(float(own[i]), whole, at, [int(whole[at])], float(before[low + i])))
        random, again = _uniform(turn_seeds + STEP), _uniform(turn_seeds - STEP)
        heads, following, going, reached = [], [], [], []
        for n, text in enumerate(texts.tolist()):
            if not aside[text]:
                bounds[text] = -math.inf
                continue
            best = max(range(len(aside[text])), key=lambda i: aside[text][i].value)
            bounds[text] = aside[text][best].value
            if turn == samples:
                continue
            head, log_p, still_open = _branch(aside[text].pop(best), random[n], again[n], lattice)
            if still_open:
                aside[text].append(still_open)
            targets = lattice.target[head]
            next_word = first_word[text] + np.count_nonzero(targets[:-1] == 0) + 1
            following.append(np.concatenate([targets[-1:], words[next_word : first_word[text + 1]]]))
            heads.append(head)
            reached.append(log_p)
            going.append(text)
        if not going:
            break
        texts, reached = np.array(going), np.array(reached)
        nodes, sizes = np.concatenate(following), np.fromiter(map(len, following), np.int64, len(following))
    score = lambda log_p, bound: 1.0 if bound == -math.inf else -math.expm1(-exp(min(log_p - bound, 50.0)))
    return [[Draw(path, p, score(p, bound)) for path, p in paths] for paths, bound in zip(drawn, bounds.tolist())]


def encode_texts(texts: list[str], keys: list, model: PieceModel, samples: int, seed: int) -> pa.RecordBatch:
    """Sampled encodings of non-empty texts; column ``text`` is the text's number."""
    found = [WORD.findall(SPACE + text.replace(" ", SPACE)) for text in texts]
    first_word = np.concatenate([[0], np.cumsum([len(words) for words in found])]).astype(np.int64)
    codes, words = pd.factorize(np.array([word for words in found for word in words], object))
    lattice = model.lay_out(words.tolist())
    seeds = np.array([xxhash.xxh64_intdigest(f"{key}", seed) for key in keys], np.uint64)
    drawn = sample_paths(lattice.root[codes], first_word, seeds, lattice, samples)
    paths = [draw for draws in drawn for draw in draws]
    ids, counts = model.spell(lattice.piece[np.concatenate([draw.edges for draw in paths])])
    stops = np.cumsum([len(draw.edges) for draw in paths])
    offsets = np.concatenate([[0], np.cumsum(counts)[stops - 1]]).astype(np.int32)
    return pa.RecordBatch.from_pydict(
        {
            "text": np.repeat(np.arange(len(texts)), [len(draws) for draws in drawn]),
            "sample": np.array([n for draws in drawn for n in range(1, len(draws) + 1)], np.int32),
            "pieces": pa.ListArray.from_arrays(offsets, ids),
            "log_probability": [draw.log_p for draw in paths],
            "inclusion": [draw.inclusion for draw in paths],
        }
    )


def without_pieces(texts: int) -> pa.RecordBatch:
    """The one encoding of each of so many empty texts."""
    return pa.RecordBatch.from_pydict(
        {
            "text": np.arange(texts),
            "sample": np.ones(texts, np.int32),
            "pieces": pa.array([[]] * texts, pa.list_(pa.int32())),
            "log_probability": np.zeros(texts),
            "inclusion": np.ones(texts),
        }
    )


@cache
def piece_model(model_file: str) -> PieceModel:
    """The model of a file, read once per worker process."""
    return PieceModel(model_file)


@cache
def piece_bytes(model_file: str) -> pa.Array:
    """What each vocabulary id spells, read once per worker process."""
    model = SentencePieceProcessor(model_file=model_file)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    spelled = [
        bytes([int(name[3:-1], 16)]) if model.is_byte(i) else name.replace(SPACE, " ").encode()
        for i, name in enumerate(names)
    ]
    return pa.array(spelled, pa.binary())


def read_back(pieces: pa.Array, names: pa.Array) -> pa.Array:
    """The text that each list of vocabulary ids spells."""
    joined = pc.binary_join(pa.ListArray.from_arrays(pieces.offsets, names.take(pieces.values)), b"")
    try:
        texts = joined.cast(pa.string())
    except pa.ArrowInvalid:
        texts = pa.array([t.decode("utf-8", "replace") for t in joined.to_pylist()], pa.string())
    return pc.utf8_slice_codeunits(texts, 1)


def _encoder(model_file: str, samples: int, seed: int):
    def with_rows(encoded: pa.RecordBatch, rows: pa.Array, texts: list[str]) -> pa.RecordBatch:
        # Decoded here, since a second worker per task would need memory of its own.
        decoded = read_back(encoded["pieces"], piece_bytes(model_file))
        hashes = np.array([xxhash.xxh64_intdigest(t.as_py(), 42) for t in decoded], np.uint64).view(np.int64)
        same = pc.equal(decoded, pa.array(texts, pa.string()).take(encoded["text"]))
        columns = [rows.take(encoded["text"]), *encoded.columns[1:], pa.array(hashes), same]
        return pa.RecordBatch.from_arrays(columns, ["row", *encoded.schema.names[1:], "decoded_hash", "round_trip"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(model_file)
        for batch in batches:
            waiting, size = [], 0
            for i, text in enumerate(batch["text"]):
                text = text.as_py()
                if text:
                    waiting.append((i, text))
                    size += len(text)
                if waiting and (size >= BATCH_CHARACTERS or i == len(batch) - 1):
                    places, texts = zip(*waiting)
                    keys = batch["key"].take(pa.array(places)).to_pylist()
                    yield with_rows(encode_texts(texts, keys, model, samples, seed), batch["row"].take(pa.array(places)), texts)
                    waiting, size = [], 0
            empty = batch["row"].filter(pc.fill_null(pc.equal(batch["text"], ""), True))
            if len(empty):
                yield with_rows(without_pieces(len(empty)), empty, [""] * len(empty))

    return encode


def sample_segmentations(
    docs: DataFrame, model_file: str, key: str = "doc_id", text: str = "text", samples: int = 2, seed: int = 0
) -> DataFrame:
    """One row per sampled encoding: the key, ``sample`` (1 is the first drawn),
    ``pieces`` (vocabulary ids), ``log_probability``, ``inclusion``,
    ``decoded_hash`` (xxhash64 of the text that the pieces spell) and
    ``round_trip`` (whether that is the row's text; null counts as empty)."""
    named = docs.select(F.col(key).cast("string").alias("key"), F.col(key).alias("row"), F.col(text).alias("text"))
    kind = named.schema["row"].dataType.simpleString()
    schema = f"row {kind}, sample int, pieces array<int>, log_probability double, inclusion double"
    schema += ", decoded_hash bigint, round_trip boolean"
    return named.mapInArrow(_encoder(model_file, samples, seed), schema).withColumnRenamed("row", key)


def decode_pieces(pieces: Column, model_file: str) -> Column:
    """The text that an array of vocabulary ids spells."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = piece_bytes(model_file)
        for batch in batches:
            yield read_back(batch, names)

    return decode(pieces)


def default_model_file() -> str:
    """The piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def document_segmentations(spark: SparkSession, tables: str) -> DataFrame:
    """Two sampled encodings of every document of a folder of tables."""
    return sample_segmentations(spark.read.parquet(table_path(tables, "documents")), default_model_file())
