"""Single-year aggregates: a metric by one dimension, headline totals,
national averages, the month-of-year profile and approximate customer counts.

Each is one ``groupBy`` (or a global aggregate) over the rows of a year. Sums
are combined map-side before the shuffle, so skewed members (a few states
hold a large share of the rows) cost no more than others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.calendar import order_month, order_year
from orderlens.functions.metrics import METRICS, check_metric, metric_value
from orderlens.operators.filters import STANDARD_CATEGORIES, filter_year


def metric_by(sales: DataFrame, year: int, metric: str, dimension: str) -> DataFrame:
    """``metric`` per non-NULL member of ``dimension`` among the rows of ``year``.

    Returns ``<dimension>, value``; members compare exactly as stored.
    """
    metric = check_metric(metric)
    rows = filter_year(sales, year)
    if dimension == "month":
        rows = rows.withColumn("month", order_month())
    return (
        rows.where(F.col(dimension).isNotNull())
        .groupBy(dimension)
        .agg(metric_value(metric).alias("value"))
    )


def metric_by_state(sales: DataFrame, year: int, metric: str = "revenue") -> DataFrame:
    return metric_by(sales, year, metric, "state")


def metric_by_segment(sales: DataFrame, year: int, metric: str = "revenue") -> DataFrame:
    return metric_by(sales, year, metric, "segment")


def metric_by_ship_mode(sales: DataFrame, year: int, metric: str = "revenue") -> DataFrame:
    return metric_by(sales, year, metric, "ship_mode")


def metric_by_region(sales: DataFrame, year: int, metric: str = "revenue") -> DataFrame:
    return metric_by(sales, year, metric, "region")


def metric_by_month(sales: DataFrame, year: int, metric: str = "revenue") -> DataFrame:
    """``metric`` per month of ``year`` that has rows; months without rows are absent."""
    return metric_by(sales, year, metric, "month")


def member_spine(sales: DataFrame, column: str, members: Sequence[str]) -> DataFrame:
    """One row per listed member, in list order with a 1-based ``position``.

    Built from the parameter list itself (its size is the list's), so it can
    be joined to an aggregate without a size check.
    """
    spark = sales.sparkSession
    entries = F.array(
        *[F.struct(F.lit(i + 1).alias("position"), F.lit(m).alias(column)) for i, m in enumerate(members)]
    )
    return spark.range(1).select(F.inline(entries))


def metric_by_category(
    sales: DataFrame,
    year: int,
    metric: str = "revenue",
    members: Sequence[str] = STANDARD_CATEGORIES,
) -> DataFrame:
    """``metric`` for each listed category of ``year``; a category without rows gets 0."""
    metric = check_metric(metric)
    values = (
        filter_year(sales, year)
        .where(F.col("category").isin(list(members)))
        .groupBy("category")
        .agg(metric_value(metric).alias("value"))
    )
    spine = member_spine(sales, "category", members)
    return (
        spine.join(F.broadcast(values), "category", "left")
        .select("category", F.coalesce("value", F.lit(0.0)).alias("value"))
    )


def kpi_totals(sales: DataFrame, year: int) -> DataFrame:
    """One row of headline totals for ``year``; an empty year gives zeros."""
    return filter_year(sales, year).agg(
        F.coalesce(F.sum("revenue").cast("double"), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity"),
        F.coalesce(F.sum("profit").cast("double"), F.lit(0.0)).alias("profit"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("state").alias("states"),
    ).select(F.lit(int(year)).cast("int").alias("year"), "revenue", "quantity", "profit", "customers", "states")


def month_of_year_profile(sales: DataFrame) -> DataFrame:
    """Calendar months over all years pooled: revenue and distinct orders,
    customers and categories."""
    return (
        sales.where(F.col("order_date").isNotNull())
        .groupBy(order_month().alias("month"))
        .agg(
            F.coalesce(F.sum("revenue").cast("double"), F.lit(0.0)).alias("revenue"),
            F.count_distinct("order_id").alias("orders"),
            F.count_distinct("customer_id").alias("customers"),
            F.count_distinct("category").alias("categories"),
        )
    )


def national_average(sales: DataFrame, year: int) -> DataFrame:
    """Average per state for each metric: the year's total over its distinct states.

    Sums include rows without a state and are rounded to whole numbers,
    halves to even; customers are the year's distinct customers over the
    number of states, unrounded. NULL when the year has no state.
    """
    t = filter_year(sales, year).agg(
        F.sum("revenue").alias("revenue"),
        F.sum("quantity").alias("quantity"),
        F.sum("profit").alias("profit"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("state").alias("states"),
    )
    s = F.col("states").cast("double")

    def avg(c: str, rounded: bool):
        v = F.try_divide(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), s)
        return F.bround(v, 0) if rounded else v

    entries = F.array(
        *[F.struct(F.lit(m).alias("metric"), avg(m, m != "customers").alias("national_average")) for m in METRICS]
    )
    return t.select(F.inline(entries))


def approx_customers_by_state(sales: DataFrame, year: int, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per state of ``year`` (HyperLogLog++).

    ``rsd`` is the relative standard deviation of the sketch; the default
    keeps estimates well within 5% of the exact count, with sketches of a few
    kilobytes per state instead of a shuffle of every distinct customer.
    """
    return (
        filter_year(sales, year)
        .where(F.col("state").isNotNull())
        .groupBy("state")
        .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_estimate"))
    )


def approx_customers_by_month(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers for every (year, month) with rows."""
    return (
        sales.where(F.col("order_date").isNotNull())
        .groupBy(order_year().alias("year"), order_month().alias("month"))
        .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_estimate"))
    )


__all__ = [
    "metric_by",
    "metric_by_state",
    "metric_by_segment",
    "metric_by_ship_mode",
    "metric_by_region",
    "metric_by_month",
    "metric_by_category",
    "member_spine",
    "kpi_totals",
    "month_of_year_profile",
    "national_average",
    "approx_customers_by_state",
    "approx_customers_by_month",
]
