"""Token counts of a text's sections, from one encoding of the whole text.

Encoding sections one by one gives other tokens than a model sees, because
tokens may cross a border. Here each text is encoded once; the tokens' places
in the text are then matched with the sections' spans. A token that crosses a
border counts for the section it starts in (``rule="start"``) or for the one
that holds most of its bytes, the earlier one of equals (``rule="most"``).
Each token counts exactly once, so the counts of sections that cover a text
add up to its length in tokens.

Null texts count as empty. An empty section has no tokens. Places outside all
sections count for none. Repeated rows are counted alike, an empty table gives
an empty result, and extra columns are left out.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sources.tables import table_path

RANK_FILE = "byte_bpe_50k.tiktoken"
#: How the vocabulary splits a text before merging bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: A run of one blank character whose length is a multiple of that of every token made of it.
LONG_RUN = re.compile(r"(\s)\1{16383}(?=\1)")


def load_encoding(rank_file: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The tokenizer and the number of bytes of each of its tokens."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        sizes[rank] = len(token)
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), sizes


def encode(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Tokens of ``text``. Very long runs of one blank character would overflow
    the splitter's stack, so they are encoded in parts that hold whole tokens."""
    parts, start = [], 0
    for found in LONG_RUN.finditer(text):
        parts += encoding.encode_ordinary(text[start : found.end()])
        start = found.end()
    return parts + encoding.encode_ordinary(text[start:])


def line_starts(text: str) -> np.ndarray:
    """Where the lines of ``text`` start."""
    return np.array([0, *(found.end() for found in re.finditer("\n", text))], np.int64)


def byte_places(text: str, places: np.ndarray) -> np.ndarray:
    """The UTF-8 byte offsets of character offsets ``places`` in ``text``."""
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    starts = np.flatnonzero((raw & 0xC0) != 0x80)
    return np.append(starts, len(raw))[np.minimum(places, len(starts))]


def tokens_by_section(ends: np.ndarray, starts: np.ndarray, stops: np.ndarray, rule: str) -> np.ndarray:
    """Tokens of each section [start, stop), all in bytes. ``ends`` are the tokens' ends;
    sections are in order and do not overlap."""
    if not len(starts) or not len(ends):
        return np.zeros(len(starts), np.int64)
    begins = np.concatenate([[0], ends[:-1]])
    if rule == "start":
        return np.searchsorted(begins, stops) - np.searchsorted(begins, starts)
    filled = np.flatnonzero(stops > starts)
    if not len(filled):
        return np.zeros(len(starts), np.int64)
    left, right = starts[filled], stops[filled]
    first = np.searchsorted(right, begins, side="right")
    last = np.searchsorted(left, ends, side="left") - 1
    owner = np.where(first <= last, first, -1)
    for token in np.flatnonzero(first < last):
        parts = np.arange(first[token], last[token] + 1)
        held = np.minimum(right[parts], ends[token]) - np.maximum(left[parts], begins[token])
        owner[token] = parts[np.argmax(held)]
    counts = np.zeros(len(starts), np.int64)
    counts[filled] = np.bincount(owner[owner >= 0], minlength=len(filled))
    return counts


def _counter(rank_file: str, rule: str):
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding, sizes = load_encoding(rank_file)
        for batch in batches:
            totals, counts, spans = [], [], []
            for text, starts, stops in zip(batch["text"], batch["starts"], batch["stops"]):
                text = text or ""
                if starts is None or stops is None:
                    starts = line_starts(text)
                    stops = np.append(starts[1:], len(text))
                tokens = np.array(encode(encoding, text), np.int64)
                places = byte_places(text, np.concatenate([starts, stops]).astype(np.int64))
                half = len(places) // 2
                totals.append(len(tokens))
                spans.append((starts, stops))
                counts.append(tokens_by_section(np.cumsum(sizes[tokens]), places[:half], places[half:], rule))
            yield pd.DataFrame(
                {
                    "row": batch["row"],
                    "n_tokens": totals,
                    "tokens": counts,
                    "starts": [s[0] for s in spans],
                    "stops": [s[1] for s in spans],
                }
            )

    return count


def attribute_tokens(
    docs: DataFrame,
    rank_file: str,
    starts: Column | None = None,
    stops: Column | None = None,
    key: str = "doc_id",
    text: str = "text",
    rule: str = "start",
) -> DataFrame:
    """One row per section of every text: the key, ``section`` (from 0), its
    character span, ``tokens``, and ``n_tokens`` of the whole text.

    ``starts`` and ``stops`` are arrays of character offsets, in order and
    without overlaps. Without them, or where one is null, a text's lines are its
    sections, each with its line break.
    """
    if rule not in ("start", "most"):
        raise ValueError(f"unknown rule for tokens that cross a border: {rule}")
    named = docs.select(
        F.col(key).alias("row"),
        F.col(text).alias("text"),
        (F.lit(None) if starts is None else starts).cast("array<int>").alias("starts"),
        (F.lit(None) if stops is None else stops).cast("array<int>").alias("stops"),
    )
    kind = named.schema["row"].dataType.simpleString()
    schema = f"row {kind}, n_tokens long, tokens array<long>, starts array<int>, stops array<int>"
    sections = F.posexplode(F.arrays_zip("starts", "stops", "tokens")).alias("section", "s")
    counted = named.mapInPandas(_counter(rank_file, rule), schema).select("row", "n_tokens", sections)
    return counted.select(F.col("row").alias(key), "section", "s.starts", "s.stops", "s.tokens", "n_tokens").withColumnsRenamed(
        {"starts": "start", "stops": "stop"}
    )


def document_line_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens of every line of every document of a folder of tables."""
    docs = spark.read.parquet(table_path(tables, "documents")).select("doc_id", "text")
    return attribute_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
