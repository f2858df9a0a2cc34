"""Writers: report export, year-partitioned order storage and the quarantine split.

Each writer overwrites its target folder (a rerun replaces, never appends)
and returns the folder read back with an explicit schema, so a caller sees
exactly what a later reader will see.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.calendar import order_year
from orderlens.operators.cleaning import validate_lines
from orderlens.operators.compare import kpi_yoy, report_tables
from orderlens.operators.filters import order_records
from orderlens.schema import CLEAN_ORDER_ROWS_SCHEMA, ORDER_ROWS_SCHEMA
from orderlens.sources.workspace import staged

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("metric", T.StringType()),
        T.StructField("current_value", T.DoubleType()),
        T.StructField("previous_value", T.DoubleType()),
        T.StructField("pct_change", T.DoubleType()),
    ]
)
FORMATS = ("csv", "parquet")
REPORT_DIMENSIONS = ("month", "state", "region", "category", "segment", "ship_mode")

ORDERS_BY_YEAR_SCHEMA = T.StructType(ORDER_ROWS_SCHEMA.fields + [T.StructField("year", T.IntegerType())])

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("bad_columns", T.ArrayType(T.StringType())),
        T.StructField("raw_text", T.ArrayType(T.StringType())),
    ]
)


#: Stands for a missing value while a CSV file is read; no text holds it.
NO_TEXT = "\0missing\0"


def plain_decimal_text(c: Column) -> Column:
    """A double as text that reads back as the same double.

    Values that ``decimal(38,18)`` holds exactly are written plainly
    ('2193746.19', not '2.19374619E6') without trailing zeros, all others in
    their shortest exponent form.
    """
    decimal = c.try_cast(T.DecimalType(38, 18))
    text = F.when(decimal.cast("double") == c, decimal.cast("string")).otherwise(c.cast("string"))
    text = F.regexp_replace(text, r"^([^E]*\.[0-9]*?)0+$", "$1")
    return F.regexp_replace(text, r"\.$", "")


def export_report(sales: DataFrame, year: int, path: str, fmt: str = "csv") -> DataFrame:
    """Write the KPI comparison of ``year`` to ``path`` as CSV (with header) or Parquet.

    The report has four rows, so it is written as a single file. Returns the
    folder read back.
    """
    if fmt not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}")
    report = kpi_yoy(sales, year).select(*[f.name for f in REPORT_SCHEMA.fields]).coalesce(1)
    spark = sales.sparkSession
    if fmt == "parquet":
        report.write.mode("overwrite").parquet(path)
        return spark.read.schema(REPORT_SCHEMA).parquet(path)
    text = report.select(
        "metric",
        *[plain_decimal_text(F.col(c)).alias(c) for c in ("current_value", "previous_value", "pct_change")],
    )
    text.write.mode("overwrite").option("header", True).csv(path)
    return spark.read.schema(REPORT_SCHEMA).option("header", True).csv(path)


def export_records(sales: DataFrame, year: int, path: str) -> DataFrame:
    """Write every order line of ``year`` to ``path`` as CSV files; see :func:`export_table`."""
    return export_table(order_records(sales, year), path)


def export_table(table: DataFrame, path: str, fmt: str = "csv") -> DataFrame:
    """Write any table of plain columns to ``path`` and return the folder read back, with exact values.

    CSV files have a header. Quotes are doubled and backslashes are plain
    characters, blanks and line breaks stay, and an empty text is written in
    quotes to tell it from a missing one. An earlier export is replaced.
    """
    if fmt not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}")
    reader = table.sparkSession.read.schema(table.schema)
    if fmt == "parquet":
        table.write.mode("overwrite").parquet(path)
        return reader.parquet(path)
    exact = {"header": True, "quote": '"', "escape": '"', "lineSep": "\n", "emptyValue": '""'}
    kept = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    table.write.mode("overwrite").options(**exact, **kept, maxRecordsPerFile=1_000_000).csv(path)
    # Spark reads a field that equals nullValue as NULL, so quoted empty text needs another one than "".
    reader = reader.options(**exact | {"emptyValue": ""}, **kept).option("nullValue", NO_TEXT)
    return reader.options(multiLine=True, maxCharsPerColumn=-1).csv(path)


def export_all_reports(sales: DataFrame, year: int, path: str, fmt: str = "csv") -> DataFrame:
    """Write every report table of ``year`` to a folder of its own under ``path``.

    The reports are ``total`` and one for each of REPORT_DIMENSIONS, with one
    row per member and metric. Order lines are aggregated once for all of them.
    Returns all folders read back, ``report`` naming the folder.
    """
    reports = staged(report_tables(sales, year, REPORT_DIMENSIONS), "report_tables")
    exported = None
    for name in ("total", *REPORT_DIMENSIONS):
        table = reports.where(F.col("report") == name).drop("report").coalesce(1)
        read = export_table(table, f"{path}/{name}", fmt)
        read = read.select(F.lit(name).alias("report"), *read.columns)
        exported = read if exported is None else exported.unionByName(read)
    return exported


def write_orders_by_year(sales: DataFrame, path: str) -> DataFrame:
    """Store order lines in a Parquet folder partitioned by order year.

    Lines without an order date go to the NULL-year partition. The
    ``rebalance`` hint lets adaptive execution size output partitions by
    year: a year holding a large share of rows is split over several tasks
    and small years are combined, so files stay evenly sized. Writing again
    replaces the folder.
    """
    with_year = sales.withColumn("year", order_year())
    with_year.hint("rebalance", "year").write.mode("overwrite").partitionBy("year").parquet(path)
    return read_orders_by_year(sales.sparkSession, path)


def read_orders_by_year(spark: SparkSession, path: str, years: tuple[int, int] | None = None) -> DataFrame:
    """Read year-partitioned order lines; with ``years`` only those partitions are listed."""
    df = spark.read.schema(ORDERS_BY_YEAR_SCHEMA).parquet(path)
    if years is not None:
        df = df.where(F.col("year").between(years[0], years[1]))
    return df


def write_quarantine_split(raw: DataFrame, target: str) -> DataFrame:
    """Validate every raw line once and write both outcomes in one pass.

    Lines with an unreadable value go to ``<target>/outcome=quarantined`` with
    the failing columns and their text; all other lines go, typed, to
    ``<target>/outcome=clean``. Each folder is a Parquet table of its own
    (see :func:`read_quarantine` and :func:`read_clean_lines`). Rerunning
    replaces both. Returns the quarantine table read back.
    """
    checked = validate_lines(raw)
    outcome = F.when(F.col("quarantined"), F.lit("quarantined")).otherwise(F.lit("clean"))
    checked.withColumn("outcome", outcome).drop("quarantined").write.mode("overwrite").partitionBy("outcome").parquet(
        target
    )
    return read_quarantine(raw.sparkSession, target)


def _read_outcomes(spark: SparkSession, target: str) -> DataFrame:
    """Both outcomes, with their schema given, since either may have no files."""
    fields = {f.name: f for f in [*CLEAN_ORDER_ROWS_SCHEMA.fields, *QUARANTINE_SCHEMA.fields]}
    schema = T.StructType([*fields.values(), T.StructField("outcome", T.StringType())])
    return spark.read.schema(schema).parquet(target)


def read_quarantine(spark: SparkSession, target: str) -> DataFrame:
    """Quarantined lines: file, line, failing columns and their text."""
    rows = _read_outcomes(spark, target).where(F.col("outcome") == "quarantined")
    return rows.select(*[f.name for f in QUARANTINE_SCHEMA.fields])


def read_clean_lines(spark: SparkSession, target: str) -> DataFrame:
    """Lines that passed validation, as typed order lines."""
    rows = _read_outcomes(spark, target).where(F.col("outcome") == "clean")
    return rows.select(*[f.name for f in CLEAN_ORDER_ROWS_SCHEMA.fields])


__all__ = [
    "REPORT_SCHEMA",
    "FORMATS",
    "export_all_reports",
    "export_records",
    "export_report",
    "export_table",
    "plain_decimal_text",
    "write_orders_by_year",
    "read_orders_by_year",
    "write_quarantine_split",
    "read_quarantine",
    "read_clean_lines",
]
