"""Loading delivered order CSV files, bound by header name, with line numbers.

A delivered file has a header line of column names ('Order ID', ...) followed
by order lines; files may order or omit columns. Quoted fields may hold commas,
doubled quotes and line breaks. The loader keeps each record's file name and the
number of its first line, so that a typed row can always be traced back.

How it works, all in Spark and without holding a file in one task:

1. the folder is read as text once, one row per physical line, with the file
   path, the start of its split and a position that increases within a task
   (``monotonically_increasing_id``), and written to the shared folder. Folders of
   many small files are slow to open, so all later steps read this table;
2. lines are counted per file split (one small row per split), and a
   running sum over the splits of each file gives the number of lines
   before every split; a line's number is that offset plus its place in its
   split. The split table is written before it is joined back, so that adaptive
   execution knows its size and broadcasts it when it is small;
3. a line with an odd number of quotes opens a field that goes on in the next
   line, or closes one. Such lines are counted per split as well and the count is
   carried over the splits, so that each knows which of both it does. Lines from
   an opening to its closing one become one record, also across splits;
4. every record is parsed once with ``from_csv``. The first record of each file is
   its header; each business column of the others is taken from the position its
   header names in that file.

A quote inside an unquoted field counts like any other. A field that is never
closed reaches to the end of its file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.operators.cleaning import typed_columns, with_calendar
from orderlens.schema import BUSINESS_COLUMNS, CSV_HEADERS, OPTIONAL_CSV_HEADERS
from orderlens.sources.workspace import staged

# A small input buffer: each call parses one line, and the parser's default
# buffer (about a million characters) would be allocated for every line.
_CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE", "inputBufferSize": "4096", "multiLine": "true"}


def numbered_lines(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Every physical line of the files in ``folder`` with file name, path, line
    number and whether it has an odd number of quotes."""
    odd = (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))) % 2 == 1
    text = spark.read.option("pathGlobFilter", pattern).text(folder, lineSep="\n")
    raw = staged(
        text.select(
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_name").alias("source_file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("pos"),
            F.col("value"),
            odd.alias("odd"),
        ),
        "csv_lines",
    )
    splits = raw.groupBy("file_path", "block").agg(F.min("pos").alias("first_pos"), F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(
        Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    )
    splits = splits.select("file_path", "block", "first_pos", F.coalesce(before, F.lit(0)).alias("lines_before"))
    splits = staged(splits, "csv_splits")
    return raw.join(splits, ["file_path", "block"]).select(
        "file_path",
        "source_file",
        "block",
        (F.col("lines_before") + F.col("pos") - F.col("first_pos") + 1).cast("bigint").alias("line_no"),
        "value",
        "odd",
    )


def _continued_lines(lines: DataFrame) -> DataFrame:
    """Lines of records that span several (file_path, line_no), with the record's ``first_line``."""
    odd = F.col("odd")
    splits = lines.groupBy("file_path", "block").agg(
        F.sum(odd.cast("int")).alias("odd"), F.min(F.when(odd, F.col("line_no"))).alias("first"), F.max("line_no").alias("last")
    )
    by_split = Window.partitionBy("file_path").orderBy("block")
    later = by_split.rowsBetween(1, Window.unboundedFollowing)
    splits = splits.select(
        "file_path",
        "block",
        F.coalesce(F.sum("odd").over(by_split.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("odd_before"),
        F.first("first", ignorenulls=True).over(later).alias("next_odd"),
        F.max("last").over(Window.partitionBy("file_path")).alias("end_of_file"),
    )
    here = Window.partitionBy("file_path", "block").orderBy("line_no")
    borders = (
        lines.where(odd)
        .select("file_path", "block", "line_no", F.row_number().over(here).alias("n"), F.lead("line_no").over(here).alias("next"))
        .join(splits, ["file_path", "block"])
    )
    opening = borders.where((F.col("odd_before") + F.col("n")) % 2 == 1)
    closing = F.coalesce("next", "next_odd", "end_of_file")
    return opening.select(
        "file_path", F.col("line_no").alias("first_line"), F.explode(F.sequence("line_no", closing)).alias("line_no")
    )


def csv_records(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Every record of the files in ``folder`` as text, with the number of its first line."""
    lines = numbered_lines(spark, folder, pattern)
    # Written first, so that its true size decides how it is joined.
    continued = staged(_continued_lines(lines), "csv_continued_lines")
    placed = lines.join(continued, ["file_path", "line_no"], "left")
    parts = F.array_sort(F.collect_list(F.struct("line_no", "value")))
    joined = placed.where("first_line is not null").groupBy("file_path", "source_file", "first_line").agg(parts.alias("parts"))
    columns = ["file_path", "source_file", "line_no"]
    records = placed.where("first_line is null").select(*columns, "value").unionByName(
        joined.withColumnRenamed("first_line", "line_no").select(*columns, F.array_join("parts.value", "\n").alias("value"))
    )
    return records.withColumn("value", F.rtrim("value", F.lit("\r"))).where(~F.col("value").rlike(r"^\s*$"))


def read_order_csv(spark: SparkSession, folder: str, pattern: str = "*.csv", strict: bool = True) -> DataFrame:
    """Order lines of the delivered files as text, bound by header name.

    Returns ``source_file, line_no`` and the fifteen business columns as
    text; absent columns are NULL. With ``strict`` only the display-only columns
    may be absent, and a file that lacks another one raises.
    """
    lines = csv_records(spark, folder, pattern)
    # A file's first record is its header; the widest one sets how many fields are read.
    header = lines.groupBy("file_path").agg(F.min(F.struct("line_no", "value")).alias("header"))
    header = staged(header.select("file_path", "header.line_no", "header.value"), "csv_headers")
    width = header.agg(F.max(F.size(F.split("value", ",")))).first()[0] or 1
    kinds = T.StructType([T.StructField(f"f{i}", T.StringType()) for i in range(width)])
    parsed = F.from_csv(F.col("value"), kinds.simpleString(), _CSV_OPTIONS).alias("_f")
    fields = [F.col("_f").getField(f"f{i}") for i in range(width)]

    # A byte-order mark some tools write before the first header is not part of its name.
    first = F.regexp_replace(fields[0], "^\ufeff", "")
    headers = header.select("file_path", F.col("line_no").alias("_header"), parsed)
    headers = headers.select("file_path", "_header", F.array(first, *fields[1:]).alias("_names"))
    positions = headers.select(
        "file_path",
        "_header",
        # NULL where the file has no such column
        *[F.nullif(F.array_position("_names", F.lit(h)).cast("int"), F.lit(0)).alias(f"_at_{c}") for h, c in CSV_HEADERS.items()],
    )

    required = [c for h, c in CSV_HEADERS.items() if strict and h not in OPTIONAL_CSV_HEADERS]
    missing = required and positions.agg(
        *[F.sum(F.when(F.col(f"_at_{c}").isNull(), 1).otherwise(0)).alias(c) for c in required]
    ).first()
    if missing:
        lacking = [c for c in required if missing[c]]
        if lacking:
            names = [h for h, c in CSV_HEADERS.items() if c in lacking]
            raise ValueError(f"delivered files lack required headers: {names}")

    body = lines.select("file_path", "source_file", "line_no", parsed)
    body = body.select("file_path", "source_file", "line_no", F.array(*fields).alias("_values"))
    joined = body.join(positions, "file_path").where(F.col("line_no") > F.col("_header"))
    return joined.select(
        "source_file",
        "line_no",
        *[F.try_element_at("_values", F.col(f"_at_{c}")).alias(c) for c in BUSINESS_COLUMNS],
    )


def load_order_csv(
    spark: SparkSession, folder: str, target: str, pattern: str = "*.csv", strict: bool = True
) -> DataFrame:
    """Read delivered CSV files, clean them into typed order lines with year and
    month, write them to ``target`` as Parquet and return the table read back.
    Unreadable values become NULL; see :func:`read_order_csv` for ``strict``."""
    text = read_order_csv(spark, folder, pattern, strict)
    typed = with_calendar(text.select("source_file", "line_no", *typed_columns()))
    typed.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


__all__ = ["numbered_lines", "csv_records", "read_order_csv", "load_order_csv"]
