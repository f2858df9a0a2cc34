"""Monthly series of a year and the year before: gap filling, pairing by
calendar month or by position, the monthly average and peak and trough
months.

The fact table is aggregated once by ``(year, month)``; everything after
that works on at most 24 rows per metric, so the windows and joins here never
see data that grows with the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.change import cur, pct_change, prev, trend_zero_base_up
from orderlens.functions.metrics import METRICS, check_metric
from orderlens.operators.aggregates import metric_by_month
from orderlens.operators.summary import breakdown



def monthly_series(sales: DataFrame, year: int) -> DataFrame:
    """All four metrics per month for ``year`` and the year before.

    Each year runs from its first to its last month with rows; months inside
    that range without rows are 0. Not padded to twelve months. The months of
    a year (at most twelve) are gathered into one map per year, so the gaps
    are filled without joining the aggregate with itself.
    """
    per_month = breakdown(sales, ["month"], METRICS, years=(year - 1, year)).select(
        "year", F.col("member").cast("int").alias("month"), *METRICS
    )
    per_year = per_month.groupBy("year").agg(
        F.min("month").alias("first"),
        F.max("month").alias("last"),
        F.map_from_entries(F.collect_list(F.struct("month", F.struct(*METRICS)))).alias("by_month"),
    )
    months = per_year.select("year", "by_month", F.explode(F.sequence("first", "last")).alias("month"))
    v = F.try_element_at(F.col("by_month"), F.col("month"))
    return months.select(
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        F.coalesce(v.getField("revenue").cast("double"), F.lit(0.0)).alias("revenue"),
        F.coalesce(v.getField("quantity"), F.lit(0)).cast("bigint").alias("quantity"),
        F.coalesce(v.getField("profit").cast("double"), F.lit(0.0)).alias("profit"),
        F.coalesce(v.getField("customers"), F.lit(0)).cast("bigint").alias("customers"),
    )


def _series_long(sales: DataFrame, year: int) -> DataFrame:
    s = monthly_series(sales, year)
    entries = F.array(
        *[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in METRICS]
    )
    first = F.min("month").over(Window.partitionBy("year"))
    return s.select("year", "month", (F.col("month") - first + 1).cast("int").alias("position"), F.inline(entries))


def _with_change(df: DataFrame) -> DataFrame:
    pct = pct_change(cur(), prev(), "unguarded")
    return df.withColumns({"pct_change": pct, "trend": trend_zero_base_up(pct, cur(), prev())})


def _pair(series: DataFrame, year: int, key: str, *extra: str) -> DataFrame:
    """The two years of a series side by side on ``key``, kept where both have a point.

    A conditional aggregate puts each year in its own column, so the series
    is not joined with itself.
    """

    def pick(y: int, c: str):
        return F.max(F.when(F.col("year") == y, F.col(c)))

    aggs = [pick(year, "value").alias("current_value"), pick(year - 1, "value").alias("previous_value")]
    for c in extra:
        aggs += [pick(year, c).alias(f"current_{c}"), pick(year - 1, c).alias(f"previous_{c}")]
    paired = series.groupBy("metric", key).agg(*aggs)
    return _with_change(paired.where(cur().isNotNull() & prev().isNotNull()))


def sparkline_yoy(sales: DataFrame, year: int) -> DataFrame:
    """The two gap-filled series paired by calendar month, for all four metrics."""
    return _pair(_series_long(sales, year), year, "month").select(
        "metric", "month", "current_value", "previous_value", "pct_change", "trend"
    )


def sparkline_yoy_by_position(sales: DataFrame, year: int) -> DataFrame:
    """The two gap-filled series paired point by point, cut to the shorter one.

    Point ``i`` of the year is paired with point ``i`` of the year before,
    whatever their calendar months, as a chart that plots both series from
    its first point does.
    """
    return _pair(_series_long(sales, year), year, "position", "month").select(
        "metric",
        "position",
        "current_month",
        "previous_month",
        "current_value",
        "previous_value",
        "pct_change",
        "trend",
    )


def monthly_average(sales: DataFrame, year: int, metric: str = "revenue") -> DataFrame:
    """Each month of ``year`` with rows, beside the mean over those months (not over 12)."""
    m = metric_by_month(sales, year, check_metric(metric))
    return m.select(
        F.col("month").cast("int").alias("month"),
        "value",
        F.avg("value").over(Window.partitionBy()).alias("monthly_average"),
    )


def peak_trough_months(sales: DataFrame, year: int, metric: str = "revenue") -> DataFrame:
    """Flags the highest and the lowest month of ``year``; ties go to the earliest month."""
    m = metric_by_month(sales, year, check_metric(metric))
    peak = F.row_number().over(Window.orderBy(F.col("value").desc(), F.col("month").asc()))
    trough = F.row_number().over(Window.orderBy(F.col("value").asc(), F.col("month").asc()))
    return m.select(
        F.col("month").cast("int").alias("month"),
        "value",
        (peak == 1).alias("is_peak"),
        (trough == 1).alias("is_trough"),
    )


__all__ = [
    "monthly_series",
    "sparkline_yoy",
    "sparkline_yoy_by_position",
    "monthly_average",
    "peak_trough_months",
]
