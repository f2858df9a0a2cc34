"""Cleaning of delivered order text into typed order lines, with the checks a
load needs: quarantine of unreadable values, per-file quality counts and
removal of lines read twice or sent again.

Every job here is row-parallel except the per-file counts and the copy
removal, which are ordinary aggregations with map-side combining: a file or a
group of copies holding a large share of the rows is reduced within each
task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.calendar import order_month, order_year
from orderlens.functions.parsing import (
    is_bad,
    is_null_marker,
    null_if_marker,
    parse_date,
    parse_profit,
    parse_quantity,
    parse_revenue,
)
from orderlens.schema import BUSINESS_COLUMNS, LOAD_COLUMNS

# Columns whose text must parse, in the order failures are reported.
CHECKED_COLUMNS = ("order_date", "ship_date", "revenue", "quantity", "profit")

_PARSERS = {
    "order_date": parse_date,
    "ship_date": parse_date,
    "revenue": parse_revenue,
    "quantity": parse_quantity,
    "profit": parse_profit,
}


def clean_revenue(raw: DataFrame) -> DataFrame:
    """Revenue text beside its value; parentheses and junk give NULL, rows stay."""
    return raw.select("source_file", "line_no", F.col("revenue").alias("revenue_text"),
                      parse_revenue("revenue").alias("revenue"))


def clean_profit(raw: DataFrame) -> DataFrame:
    """Profit text beside its signed value; a value in parentheses is a loss."""
    return raw.select("source_file", "line_no", F.col("profit").alias("profit_text"),
                      parse_profit("profit").alias("profit"))


def parse_order_dates(raw: DataFrame) -> DataFrame:
    """Order and ship date text beside the dates read from it."""
    return raw.select(
        "source_file",
        "line_no",
        F.col("order_date").alias("order_date_text"),
        F.col("ship_date").alias("ship_date_text"),
        parse_date("order_date").alias("order_date"),
        parse_date("ship_date").alias("ship_date"),
    )


def typed_columns() -> list[Column]:
    """The fifteen business columns of a raw line as typed values, in order."""
    cols = []
    for c in BUSINESS_COLUMNS:
        if c in _PARSERS:
            cols.append(_PARSERS[c](c).alias(c))
        else:
            cols.append(null_if_marker(c).alias(c))
    return cols


def with_calendar(typed: DataFrame) -> DataFrame:
    return typed.withColumns({"year": order_year(), "month": order_month()})


def clean_raw_order_rows(raw: DataFrame) -> DataFrame:
    """Every raw line as a typed order line with year and month; repeats kept.

    Text columns only lose null markers; they are not trimmed or recased.
    """
    present_load = [c for c in LOAD_COLUMNS if c in raw.columns]
    return with_calendar(raw.select(*present_load, *typed_columns()))


def bad_value_flags(raw: DataFrame) -> DataFrame:
    """Adds ``_bad_<column>`` for each checked column of a raw line."""
    return raw.withColumns({f"_bad_{c}": is_bad(c, _PARSERS[c](c)) for c in CHECKED_COLUMNS})


def validate_lines(raw: DataFrame) -> DataFrame:
    """Every distinct ``(source_file, line_no)`` typed, with what failed to parse.

    Adds ``bad_columns`` (names of columns whose text was given yet does not
    parse, in the order order_date, ship_date, revenue, quantity, profit),
    ``raw_text`` (their text, same order) and ``quarantined`` (any failed).
    Copies of a line are identical, so keeping one per key loses nothing.
    """
    # Whole equal rows combine by hash; keeping one row per key would sort the table.
    lines = raw.distinct()
    present_load = [c for c in LOAD_COLUMNS if c in raw.columns]
    # Parse once; the text of the checked columns rides along so a value can
    # be judged bad (given, yet NULL after parsing) without parsing it again.
    typed = lines.select(
        *present_load, *typed_columns(), *[F.col(c).alias(f"_text_{c}") for c in CHECKED_COLUMNS]
    )
    bad = {c: ~is_null_marker(f"_text_{c}") & F.col(c).isNull() for c in CHECKED_COLUMNS}
    any_bad = F.lit(False)
    for c in CHECKED_COLUMNS:
        any_bad = any_bad | bad[c]
    names = F.filter(F.array(*[F.when(bad[c], F.lit(c)) for c in CHECKED_COLUMNS]), lambda x: x.isNotNull())
    texts = F.array_compact(F.array(*[F.when(bad[c], F.col(f"_text_{c}")) for c in CHECKED_COLUMNS]))
    return with_calendar(
        typed.select(
            *present_load,
            *BUSINESS_COLUMNS,
            names.alias("bad_columns"),
            texts.alias("raw_text"),
            any_bad.alias("quarantined"),
        )
    )


QUARANTINE_COLUMNS = ("source_file", "line_no", "bad_columns", "raw_text")


def quarantine_bad_rows(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw lines into (quarantined, clean).

    ``quarantined`` has one row per ``(source_file, line_no)`` with at least
    one value that was given yet does not parse, naming the failing columns
    and their text. ``clean`` holds every other line once, typed as by
    :func:`clean_raw_order_rows`.
    """
    checked = validate_lines(raw)
    quarantined = checked.where(F.col("quarantined")).select(*QUARANTINE_COLUMNS)
    typed = [c for c in checked.columns if c not in ("bad_columns", "raw_text", "quarantined")]
    clean = checked.where(~F.col("quarantined")).select(*typed)
    return quarantined, clean


def raw_load_quality(raw: DataFrame) -> DataFrame:
    """Per delivered file: lines, repeated lines, unreadable values per column,
    missing customers and the load time span.

    Two aggregations: one per ``(file, line)`` that collapses copies, then one
    per file; both combine map-side, so a file read many times stays cheap.
    """
    flagged = bad_value_flags(raw).withColumn("_missing_customer", is_null_marker("customer_id"))
    per_line = flagged.groupBy("source_file", "line_no").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
        *[F.max(F.col(f"_bad_{c}").cast("int")).alias(f"bad_{c}") for c in CHECKED_COLUMNS],
        F.max(F.col("_missing_customer").cast("int")).alias("missing_customer"),
    )
    out = per_line.groupBy("source_file").agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_lines"),
        *[F.sum(f"bad_{c}").cast("bigint").alias(f"bad_{c}") for c in CHECKED_COLUMNS],
        F.sum("missing_customer").cast("bigint").alias("missing_customer"),
        F.min("first_loaded").alias("first_loaded"),
        F.max("last_loaded").alias("last_loaded"),
    )
    return out.select(
        "source_file",
        "rows",
        "distinct_lines",
        (F.col("rows") - F.col("distinct_lines")).alias("repeated_rows"),
        *[f"bad_{c}" for c in CHECKED_COLUMNS],
        "missing_customer",
        "first_loaded",
        "last_loaded",
    )


def dedupe_raw_rows(raw: DataFrame) -> DataFrame:
    """One row per group of copies: the first loaded, then least file, then least line.

    Copies are rows whose fifteen business columns are equal as text (NULLs
    equal). A ``min`` over ``(loaded_at, source_file, line_no)`` per group is
    combined map-side, so a group holding a large share of all rows is
    reduced inside each task before the shuffle. Running it again changes
    nothing.
    """
    first = F.min(F.struct("loaded_at", "source_file", "line_no")).alias("_first")
    kept = raw.groupBy(*BUSINESS_COLUMNS).agg(first)
    return kept.select(
        F.col("_first.source_file").alias("source_file"),
        F.col("_first.line_no").alias("line_no"),
        F.col("_first.loaded_at").alias("loaded_at"),
        *BUSINESS_COLUMNS,
    )


__all__ = [
    "CHECKED_COLUMNS",
    "clean_revenue",
    "clean_profit",
    "parse_order_dates",
    "typed_columns",
    "with_calendar",
    "clean_raw_order_rows",
    "bad_value_flags",
    "validate_lines",
    "QUARANTINE_COLUMNS",
    "quarantine_bad_rows",
    "raw_load_quality",
    "dedupe_raw_rows",
]
