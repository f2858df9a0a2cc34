"""Serving a batch of analysts' report requests.

Each request names a view, a year and a metric as typed. They are
validated with column expressions, then answered by joining to a table of
yearly metric values that holds four rows per order year. That table's size
is bounded by the number of distinct years, not by the order lines, so it is
broadcast to the request rows without a shuffle of the requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.calendar import order_year
from orderlens.functions.change import pct_change
from orderlens.functions.metrics import METRICS
from orderlens.operators.summary import breakdown, fold_years, to_long

VIEWS = ("overview", "insights", "records")


def yearly_metric_values(sales: DataFrame) -> DataFrame:
    """``year, metric, current_value, previous_value`` for every year with rows
    in it or the year before (four rows per year)."""
    per_year = breakdown(sales, (), METRICS, years=None, total=True)
    return to_long(fold_years(per_year, METRICS)).select(
        F.col("year").cast("int").alias("year"), "metric", "current_value", "previous_value"
    )


def serve_report_requests(requests: DataFrame, sales: DataFrame) -> DataFrame:
    """Validate each request and give the chosen metric's year-over-year value.

    ``status`` is the first failing check of 'bad_view', 'bad_year',
    'bad_metric', else 'ok'. An empty year means the latest order year and an
    empty metric means revenue. Values are given only for valid requests.
    """
    view = F.lower(F.trim(F.col("view")))
    metric_text = F.lower(F.trim(F.col("metric")))
    metric = F.when(metric_text.isNull() | (metric_text == ""), F.lit("revenue")).otherwise(metric_text)
    year_text = F.trim(F.col("year_text"))
    latest = sales.select(F.max(order_year())).scalar()
    year = (
        F.when(year_text.isNull() | (year_text == ""), latest)
        .when(year_text.rlike(r"^[+-]?[0-9]+$"), year_text.try_cast("int"))
    )
    checked = requests.select(
        "request_id",
        view.alias("_view"),
        year.alias("_year"),
        metric.alias("_metric"),
    )
    view_ok = F.col("_view").isin(*VIEWS)
    year_ok = F.col("_year").isNotNull()
    metric_ok = F.col("_metric").isin(*METRICS)
    status = (
        F.when(~view_ok | F.col("_view").isNull(), F.lit("bad_view"))
        .when(~year_ok, F.lit("bad_year"))
        .when(~metric_ok, F.lit("bad_metric"))
        .otherwise(F.lit("ok"))
    )
    checked = checked.withColumn("status", status)
    values = yearly_metric_values(sales).withColumnsRenamed({"year": "_year", "metric": "_metric"})
    joined = checked.join(
        F.broadcast(values), ["_year", "_metric"], "left"
    )
    ok = F.col("status") == "ok"
    cur = F.when(ok, F.coalesce(F.col("current_value"), F.lit(0.0)))
    prev = F.when(ok, F.coalesce(F.col("previous_value"), F.lit(0.0)))
    return joined.select(
        "request_id",
        F.when(view_ok, F.col("_view")).alias("view"),
        F.when(year_ok, F.col("_year")).cast("int").alias("year"),
        F.when(metric_ok, F.col("_metric")).alias("metric"),
        "status",
        cur.alias("current_value"),
        prev.alias("previous_value"),
        F.when(ok, pct_change(cur, prev, "zero")).alias("pct_change"),
    )


__all__ = ["VIEWS", "yearly_metric_values", "serve_report_requests"]
