"""The records view and display labels for order lines and reports.

Record jobs stay row-parallel: labels are built per row with built-in
expressions, and the year's line count is attached as a scalar subquery
(computed once and shipped to every task as a value) instead of a global
window, which would pull every record into one partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.calendar import month_abbr, month_name
from orderlens.functions.change import cur, pct_change, prev
from orderlens.functions.labels import (
    count_label,
    date_label,
    days_label,
    metric_label,
    money_label,
    percent_label,
    ranking_money_label,
    thousands_label,
)
from orderlens.functions.metrics import check_metric
from orderlens.operators.compare import dimension_yoy
from orderlens.operators.filters import filter_year, shipping_days_column
from orderlens.operators.rankings import ranked_yoy
from orderlens.operators.summary import year_totals


def _record_money(c: str):
    return F.coalesce(money_label(F.col(c), 2, exact=True), F.lit(""))


def record_labels(sales: DataFrame, year: int) -> DataFrame:
    """Display text for every order line of ``year``."""
    return filter_year(sales, year).select(
        "order_id",
        _record_money("revenue").alias("revenue_label"),
        _record_money("profit").alias("profit_label"),
        date_label(F.col("order_date")).alias("order_date_label"),
        date_label(F.col("ship_date")).alias("ship_date_label"),
        days_label(shipping_days_column()).alias("shipping_days_label"),
    )


def records_report(sales: DataFrame, year: int) -> DataFrame:
    """Every order line of ``year`` with labels and the year's line count on each row."""
    rows = filter_year(sales, year)
    count = rows.select(F.count(F.lit(1))).scalar()
    return rows.select(
        "order_id",
        "customer_name",
        "customer_id",
        date_label(F.col("order_date")).alias("order_date_label"),
        date_label(F.col("ship_date")).alias("ship_date_label"),
        "state",
        "city",
        "category",
        "sub_category",
        shipping_days_column().alias("shipping_days"),
        "segment",
        "ship_mode",
        _record_money("revenue").alias("revenue_label"),
        _record_money("profit").alias("profit_label"),
        count.cast("bigint").alias("record_count"),
    )


def kpi_labels(sales: DataFrame, year: int) -> DataFrame:
    """Headline card text: money in thousands, counts with separators, signed changes."""
    t = year_totals(sales, year)

    def change(m: str):
        return percent_label(pct_change(F.col(f"current_{m}"), F.col(f"previous_{m}"), "zero"))

    return t.select(
        thousands_label(F.col("current_revenue")).alias("revenue_label"),
        count_label(F.col("current_quantity")).alias("quantity_label"),
        thousands_label(F.col("current_profit")).alias("profit_label"),
        count_label(F.col("current_customers")).alias("customers_label"),
        change("revenue").alias("revenue_change_label"),
        change("quantity").alias("quantity_change_label"),
        change("profit").alias("profit_change_label"),
        change("customers").alias("customers_change_label"),
    )


def report_labels(sales: DataFrame, year: int, metric: str = "revenue") -> DataFrame:
    """Month-by-month comparison text: month names, values and signed changes.

    The change label is a single space when the month has no rows the year
    before or its value was 0.
    """
    metric = check_metric(metric)
    d = dimension_yoy(sales, year, metric, "month").where(F.col("current_rows") > 0)
    prev_seen = F.when(F.col("previous_rows") > 0, prev())
    pct = pct_change(cur(), prev_seen, "unguarded")
    month = F.col("member").cast("int")
    return d.select(
        month.alias("month"),
        month_abbr(month).alias("month_abbr"),
        month_name(month).alias("month_name"),
        metric_label(metric, cur()).alias("value_label"),
        F.coalesce(percent_label(pct), F.lit(" ")).alias("pct_label"),
    )


def ranking_labels(sales: DataFrame, year: int, metric: str = "revenue", dimension: str = "state") -> DataFrame:
    """Ranking text: values by metric kind and the signed change."""
    metric = check_metric(metric)
    r = ranked_yoy(sales, year, metric, dimension)

    def value(c: str):
        v = F.col(c)
        return ranking_money_label(v) if metric in ("revenue", "profit") else count_label(v)

    return r.select(
        "rank",
        "member",
        value("current_value").alias("current_label"),
        value("previous_value").alias("previous_label"),
        percent_label(F.col("pct_change")).alias("pct_label"),
    )


__all__ = ["record_labels", "records_report", "kpi_labels", "report_labels", "ranking_labels"]
