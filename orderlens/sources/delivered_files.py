"""Loading whole CSV files that a table holds as text, one file per row.

Quoted fields may span lines, so a file is read as a whole, by the task that
holds its row. Values stay text there and are typed by Spark expressions.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.parsing import is_bad, parse_date, parse_profit
from orderlens.operators.cleaning import typed_columns
from orderlens.schema import BUSINESS_COLUMNS, CSV_HEADERS, OPTIONAL_CSV_HEADERS
from orderlens.sources.workspace import staged

_FIELDS = "line_no long, record_no long, problem string, fields array<string>"
_FIELD_TYPES = (pa.int64(), pa.int64(), pa.string(), pa.list_(pa.string()))
#: Records that a task holds at once.
RECORDS_AT_ONCE = 5_000


def csv_records(text: str) -> Iterator[tuple[int, int, str | None, list[str | None] | None]]:
    """Line number, record number, problem and business columns of each record of a file.

    Record 0 stands for the header, so a file without records has a row too.
    """
    csv.field_size_limit(2**31 - 1)
    rows = csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
    places, width, line, number = None, 0, 1, 0
    for row in rows:
        start, line = line, rows.line_num + 1
        if not row or (len(row) == 1 and row[0].isspace()):
            continue
        if places is None:
            width = len(row)
            places = [row.index(name) if name in row else -1 for name in CSV_HEADERS]
            absent = [n for n, at in zip(CSV_HEADERS, places) if at < 0 and n not in OPTIONAL_CSV_HEADERS]
            yield start, 0, f"missing column {', '.join(absent)}" if absent else None, None
            continue
        number += 1
        problem = "more fields than the header" if len(row) > width else None
        yield start, number, problem, [row[at] if 0 <= at < len(row) else None for at in places]
    if places is None:
        yield 1, 0, "no header", None


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The records of all files. Only one file's text is unpacked at a time, and its records leave in parts."""
    names = ["delivery_id", "file_name", "sent_at", "line_no", "record_no", "problem", "fields"]
    for batch in batches:
        texts = batch.column("file_text")
        found = ((at, *record) for at in range(len(texts)) for record in csv_records(texts[at].as_py() or ""))
        for part in batched(found, RECORDS_AT_ONCE):
            rows, *columns = zip(*part)
            keys = [batch.column(name).take(pa.array(rows)) for name in names[:3]]
            yield pa.RecordBatch.from_arrays([*keys, *map(pa.array, columns, _FIELD_TYPES)], names)


def read_records(files: DataFrame) -> DataFrame:
    """One row per header (``record_no`` 0) and record, its business columns as text."""
    wanted = files.select("delivery_id", "file_name", "sent_at", "file_text")
    keys = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in wanted.schema.fields[:3])
    parsed = wanted.mapInArrow(_records, f"{keys}, {_FIELDS}")
    names = list(CSV_HEADERS.values())
    return parsed.select(
        "delivery_id",
        "file_name",
        "sent_at",
        "line_no",
        "record_no",
        "problem",
        *[F.get("fields", F.lit(names.index(c))).alias(c) for c in BUSINESS_COLUMNS],
    )


def load_delivered_files(files: DataFrame, target: str) -> DataFrame:
    """Load the files that are sound throughout; refuse all others as a whole.

    Accepted records go, typed, to ``<target>/orders``, refused files with
    their reasons to ``<target>/refused``. A file is refused if it lacks a
    required column, a record has more fields than the header or no readable
    profit, or an order date is unreadable. Returns the loaded table.
    """
    reason = F.coalesce(
        F.col("problem"),
        F.when((F.col("record_no") > 0) & parse_profit("profit").isNull(), F.lit("missing or unreadable profit")),
        F.when(is_bad("order_date", parse_date("order_date")), F.lit("unreadable order date")),
    )
    columns = [F.col(c) for c in ("delivery_id", "file_name", "line_no", "record_no")]
    records = staged(read_records(files).select(*columns, reason.alias("reason"), *typed_columns()), "delivered_records")
    faults = records.where(F.col("reason").isNotNull())
    refused = faults.groupBy("delivery_id", "file_name").agg(
        F.min("line_no").alias("line_no"), F.min_by("reason", "line_no").alias("reason")
    )
    refused.write.mode("overwrite").parquet(f"{target}/refused")
    accepted = records.where(F.col("record_no") > 0).join(refused.select("delivery_id"), "delivery_id", "left_anti")
    orders = accepted.select("delivery_id", "line_no", *BUSINESS_COLUMNS)
    orders.write.mode("overwrite").parquet(f"{target}/orders")
    return files.sparkSession.read.schema(orders.schema).parquet(f"{target}/orders")
