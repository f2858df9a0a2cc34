"""Row-level jobs over the typed order lines: calendar columns, year and
category filters, shipping time, and the year choices a report offers.

All of these keep the rows they are given (repeats included) and only add or
select columns, so they run as one narrow, fully pipelined stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.calendar import order_month, order_year, where_years

STANDARD_CATEGORIES = ("Furniture", "Office Supplies", "Technology")


def calendar_columns(sales: DataFrame) -> DataFrame:
    """Every order line with ``year`` and ``month`` of its order date (NULL without one)."""
    return sales.withColumns({"year": order_year(), "month": order_month()})


def filter_year(sales: DataFrame, year: int) -> DataFrame:
    """Order lines whose order date lies in calendar year ``year``."""
    return where_years(sales, year, year)


def filter_year_pair(sales: DataFrame, year: int) -> DataFrame:
    """Order lines of ``year`` ('current') and the whole year before ('previous').

    One date range covers both years, so a single pushed-down filter reads them.
    """
    period = F.when(F.col("order_date") >= F.make_date(F.lit(year), F.lit(1), F.lit(1)), F.lit("current")).otherwise(
        F.lit("previous")
    )
    return where_years(sales, year - 1, year).select(period.alias("period"), *sales.columns)


def filter_categories(sales: DataFrame, members: Sequence[str] = STANDARD_CATEGORIES) -> DataFrame:
    """Order lines whose category equals one of ``members`` exactly (case and blanks matter)."""
    return sales.where(F.col("category").isin(list(members)))


def shipping_days_column() -> F.Column:
    """Whole days from order to shipment; negative when shipped before ordered."""
    return F.datediff(F.col("ship_date"), F.col("order_date")).cast("int")


def shipping_days(sales: DataFrame) -> DataFrame:
    """Order ID, both dates and the days between them for every order line."""
    return sales.select("order_id", "order_date", "ship_date", shipping_days_column().alias("shipping_days"))


def order_records(sales: DataFrame, year: int) -> DataFrame:
    """Every order line of ``year`` with the fields of the records view.

    No sort and no limit: the records stay distributed and callers page or
    sort them as they need.
    """
    return filter_year(sales, year).select(
        "order_id",
        "customer_name",
        "customer_id",
        "order_date",
        "ship_date",
        "state",
        "city",
        "category",
        "sub_category",
        shipping_days_column().alias("shipping_days"),
        "segment",
        "ship_mode",
        "revenue",
        "profit",
    )


def record_count(sales: DataFrame, year: int) -> DataFrame:
    """One row: the number of order lines of ``year`` (not distinct orders)."""
    return filter_year(sales, year).agg(F.count(F.lit(1)).alias("record_count")).select(
        F.lit(int(year)).cast("int").alias("year"), "record_count"
    )


def shipping_time_by_mode(sales: DataFrame, year: int) -> DataFrame:
    """Shipping time per ship mode for the order lines of ``year``.

    One row per non-NULL ship mode with rows in the year: lines, lines with
    both dates, mean / shortest / longest shipping days over those, and lines
    shipped before they were ordered. One aggregation, combined map-side.
    """
    days = shipping_days_column()
    return (
        where_years(sales, year, year)
        .where(F.col("ship_mode").isNotNull())
        .groupBy("ship_mode")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(days).alias("dated_lines"),
            F.avg(days).alias("avg_days"),
            F.min(days).alias("min_days"),
            F.max(days).alias("max_days"),
            F.count(F.when(days < 0, 1)).alias("shipped_before_order"),
        )
        .select(
            "ship_mode",
            F.col("lines").cast("bigint").alias("lines"),
            F.col("dated_lines").cast("bigint").alias("dated_lines"),
            "avg_days",
            F.col("min_days").cast("int").alias("min_days"),
            F.col("max_days").cast("int").alias("max_days"),
            F.col("shipped_before_order").cast("bigint").alias("shipped_before_order"),
        )
    )


def latest_year(sales: DataFrame) -> DataFrame:
    """One row: the greatest order year, NULL when no line has an order date."""
    return sales.agg(F.max(order_year()).alias("latest_year"))


def recent_years(sales: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` greatest order years, newest first, with their position.

    The ranking window runs over the distinct years only, which stay few
    however large the table grows.
    """
    years = sales.where(F.col("order_date").isNotNull()).select(order_year().alias("year")).distinct()
    w = Window.orderBy(F.col("year").desc())
    return (
        years.withColumn("position", F.row_number().over(w).cast("int"))
        .where(F.col("position") <= n)
        .select("position", "year")
    )


__all__ = [
    "STANDARD_CATEGORIES",
    "calendar_columns",
    "filter_year",
    "filter_year_pair",
    "filter_categories",
    "shipping_days",
    "shipping_days_column",
    "shipping_time_by_mode",
    "order_records",
    "record_count",
    "latest_year",
    "recent_years",
]
