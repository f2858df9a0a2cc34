"""Calendar helpers: year ranges that reach the Parquet scan, month names.

Selecting a year with ``year(order_date) = Y`` cannot be pushed into the
Parquet reader, while a half-open date range can, so every year filter here
is written as ``start <= order_date < end`` with literal bounds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONTH_ABBR = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)


def year_start(year: int) -> dt.date:
    return dt.date(year, 1, 1)


def _first_day(year: int) -> Column:
    """The first day of ``year`` as a literal; written as text, which also holds years below 1000."""
    return F.lit(year_start(year).isoformat()).cast("date")


def in_years(first: int, last: int, column: str = "order_date") -> Column:
    """``column`` lies in calendar years ``first`` .. ``last`` (both included).

    Years outside what a date can hold select nothing instead of failing.
    """
    c = F.col(column)
    first, last = max(int(first), 1), int(last)
    if first > min(last, 9999):
        return F.lit(False)
    if last >= 9999:
        # No date can name the day after the last year, so the year itself is compared.
        return (c >= _first_day(first)) & (F.year(c) <= last)
    return (c >= _first_day(first)) & (c < _first_day(last + 1))


def in_year(year: int, column: str = "order_date") -> Column:
    return in_years(year, year, column)


def where_years(sales: DataFrame, first: int, last: int) -> DataFrame:
    """Rows of ``sales`` whose order date lies in years ``first`` .. ``last``.

    The date range reaches the Parquet scan. When the rows carry the order
    year as a ``year`` column, as a year-partitioned table does, the same
    range is also put on that column, so only those partitions are listed
    and read.
    """
    cond = in_years(first, last)
    if "year" in sales.columns:
        cond = cond & F.col("year").between(int(first), int(last))
    return sales.where(cond)


def order_year(column: str = "order_date") -> Column:
    return F.year(F.col(column)).cast("int")


def order_month(column: str = "order_date") -> Column:
    return F.month(F.col(column)).cast("int")


def month_abbr(month: Column) -> Column:
    """'Jan' .. 'Dec' for a month number."""
    return F.date_format(F.make_date(F.lit(2000), month, F.lit(1)), "MMM")


def month_name(month: Column) -> Column:
    """'January' .. 'December' for a month number."""
    return F.date_format(F.make_date(F.lit(2000), month, F.lit(1)), "MMMM")


def latest_year_value(sales: DataFrame) -> int | None:
    """The greatest order year, as a Python int.

    One scalar comes back to the Spark driver so that later year filters are
    literals Spark can push into the scan.
    """
    row = sales.agg(F.max("order_date").alias("d")).first()
    return None if row is None or row["d"] is None else row["d"].year


def resolve_year(sales: DataFrame, year: int | None) -> int:
    """``year`` or, when it is None, the latest order year (0 for an empty table)."""
    if year is not None:
        return int(year)
    latest = latest_year_value(sales)
    return latest if latest is not None else 0
