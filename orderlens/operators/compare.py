"""Year-over-year comparisons built on the shared core in :mod:`summary`.

Each job names which members survive, what an absent year counts as and
which change policy and trend rule apply; the aggregation itself is always
:func:`~orderlens.operators.summary.compare_years` or
:func:`~orderlens.operators.summary.year_totals`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.calendar import month_abbr, where_years, year_start
from orderlens.functions.change import (
    cur,
    pct_change,
    prev,
    raw_change,
    trend_strict,
    trend_zero_base_up,
    trend_zero_counts_up,
)
from orderlens.functions.metrics import METRICS, check_metric
from orderlens.operators.aggregates import member_spine
from orderlens.operators.filters import STANDARD_CATEGORIES
from orderlens.operators.summary import (
    breakdown,
    compare_years,
    fold_years,
    to_long,
    year_totals,
)



def _single_metric(wide: DataFrame, metric: str) -> DataFrame:
    return wide.withColumns(
        {"current_value": F.col(f"current_{metric}"), "previous_value": F.col(f"previous_{metric}")}
    )


def kpi_yoy(sales: DataFrame, year: int) -> DataFrame:
    """The four headline metrics of ``year`` against the year before.

    Always four rows. The change is 0 on a zero base; 'up' means above 0.
    """
    t = to_long(year_totals(sales, year))
    pct = pct_change(cur(), prev(), "zero")
    return t.select(
        "metric", "current_value", "previous_value", pct.alias("pct_change"), trend_strict(pct).alias("trend")
    )


def export_summary(sales: DataFrame, year: int, metric: str = "revenue") -> DataFrame:
    """One summary record: four totals of ``year`` and their changes over a positive base."""
    t = year_totals(sales, year)

    def change(m: str):
        return pct_change(F.col(f"current_{m}"), F.col(f"previous_{m}"), "positive_base").alias(f"{m}_change")

    return t.select(
        F.lit(int(year)).cast("int").alias("year"),
        F.lit(metric).alias("metric"),
        F.col("current_customers").cast("bigint").alias("total_customers"),
        F.col("current_revenue").alias("total_revenue"),
        F.col("current_quantity").cast("bigint").alias("total_quantity"),
        F.col("current_profit").alias("total_profit"),
        change("revenue"),
        change("quantity"),
        change("customers"),
        change("profit"),
    )


def kpi_history(sales: DataFrame) -> DataFrame:
    """:func:`kpi_yoy` for every order year at once, from one aggregation."""
    per_year = breakdown(sales, (), METRICS, years=None, total=True)
    wide = fold_years(per_year, METRICS).where(F.col("current_rows") > 0)
    long = to_long(wide)
    return long.select(
        F.col("year").cast("int").alias("year"),
        "metric",
        "current_value",
        "previous_value",
        pct_change(cur(), prev(), "zero").alias("pct_change"),
    )


def dimension_yoy(sales: DataFrame, year: int, metric: str, dimension: str) -> DataFrame:
    """Members of ``dimension`` with rows in ``year`` or the year before, with
    ``current_value`` and ``previous_value`` (0 when absent) and row counts."""
    metric = check_metric(metric)
    wide = compare_years(sales, year, [dimension], [metric])
    return _single_metric(wide, metric).select(
        F.col("member"), "current_rows", "previous_rows", "current_value", "previous_value"
    )


def state_yoy(sales: DataFrame, year: int, metric: str = "revenue") -> DataFrame:
    """Each state of ``year`` or the year before; a year without rows counts 0."""
    return dimension_yoy(sales, year, metric, "state").select(
        F.col("member").alias("state"), "current_value", "previous_value"
    )


def region_yoy(sales: DataFrame, year: int, metric: str = "revenue") -> DataFrame:
    """Each region against the year before; no change on a zero base, and a
    zero change counts as up."""
    pct = pct_change(cur(), prev(), "unguarded")
    return dimension_yoy(sales, year, metric, "region").select(
        F.col("member").alias("region"),
        "current_value",
        "previous_value",
        pct.alias("pct_change"),
        trend_zero_counts_up(pct, cur(), prev()).alias("trend"),
    )


def category_yoy(
    sales: DataFrame,
    year: int,
    metric: str = "revenue",
    members: Sequence[str] = STANDARD_CATEGORIES,
) -> DataFrame:
    """The listed categories in list order against the year before; others are ignored."""
    metric = check_metric(metric)
    rows = sales.where(F.col("category").isin(list(members)))
    wide = _single_metric(compare_years(rows, year, ["category"], [metric]), metric)
    values = wide.select(F.col("member").alias("category"), "current_value", "previous_value")
    spine = member_spine(sales, "category", members)
    joined = spine.join(F.broadcast(values), "category", "left").select(
        "position",
        "category",
        F.coalesce(cur(), F.lit(0.0)).alias("current_value"),
        F.coalesce(prev(), F.lit(0.0)).alias("previous_value"),
    )
    pct = pct_change(cur(), prev(), "unguarded")
    return joined.select(
        F.col("position").cast("int").alias("position"),
        "category",
        "current_value",
        "previous_value",
        pct.alias("pct_change"),
        trend_zero_counts_up(pct, cur(), prev()).alias("trend"),
    )


def pct_change_policies(sales: DataFrame, year: int, metric: str = "revenue") -> DataFrame:
    """Each state's change under the four zero-base policies, side by side."""
    return dimension_yoy(sales, year, metric, "state").select(
        F.col("member").alias("state"),
        "current_value",
        "previous_value",
        pct_change(cur(), prev(), "zero").alias("pct_zero"),
        pct_change(cur(), prev(), "unguarded").alias("pct_unguarded"),
        pct_change(cur(), prev(), "both_nonzero").alias("pct_both_nonzero"),
        pct_change(cur(), prev(), "positive_base").alias("pct_positive_base"),
    )


def trend_rules(sales: DataFrame, year: int, metric: str = "revenue") -> DataFrame:
    """Each region's trend under the strict rule and the rule where no change is up."""
    pct = raw_change(cur(), prev())
    return dimension_yoy(sales, year, metric, "region").select(
        F.col("member").alias("region"),
        "current_value",
        "previous_value",
        trend_zero_base_up(pct, cur(), prev()).alias("trend_strict"),
        trend_zero_counts_up(pct, cur(), prev()).alias("trend_zero_up"),
    )


def monthly_yoy(sales: DataFrame, year: int, metric: str = "revenue") -> DataFrame:
    """Months of ``year`` with rows beside the same month of the year before.

    No fill: a month the year before lacks has a NULL previous value, change
    and a 'down' trend.
    """
    d = dimension_yoy(sales, year, metric, "month").where(F.col("current_rows") > 0)
    prev_seen = F.when(F.col("previous_rows") > 0, prev())
    pct = pct_change(cur(), prev_seen, "unguarded")
    month = F.col("member").cast("int")
    return d.select(
        month.alias("month"),
        month_abbr(month).alias("month_label"),
        "current_value",
        prev_seen.alias("previous_value"),
        pct.alias("pct_change"),
        trend_zero_base_up(pct, cur(), prev_seen).alias("trend"),
    )


def sub_category_yoy(sales: DataFrame, year: int, metric: str = "revenue") -> DataFrame:
    """Each sub-category against the year before; absent side 0, no change on a
    zero base, up when the change is above 0 or the base is 0 and it grew."""
    pct = pct_change(cur(), prev(), "unguarded")
    return dimension_yoy(sales, year, metric, "sub_category").select(
        F.col("member").alias("sub_category"),
        "current_value",
        "previous_value",
        pct.alias("pct_change"),
        trend_zero_base_up(pct, cur(), prev()).alias("trend"),
    )


def customer_retention(sales: DataFrame, year: int) -> DataFrame:
    """Customers of ``year`` split by whether they also ordered the year before.

    One row: customers of the year, of the year before, retained (both),
    new (this year only), lapsed (last year only) and the retained share of
    last year's customers in percent (NULL without customers last year).
    One aggregation per customer (combined map-side, so a customer with a
    large share of rows costs no more), then a global count.
    """
    rows = where_years(sales, year - 1, year).where(F.col("customer_id").isNotNull())
    per_customer = rows.groupBy("customer_id").agg(
        F.max((F.year("order_date") == year).cast("int")).alias("cur"),
        F.max((F.year("order_date") < year).cast("int")).alias("prev"),
    )
    counts = per_customer.agg(
        F.count(F.when(F.col("cur") == 1, 1)).alias("customers"),
        F.count(F.when(F.col("prev") == 1, 1)).alias("previous_customers"),
        F.count(F.when((F.col("cur") == 1) & (F.col("prev") == 1), 1)).alias("retained"),
        F.count(F.when((F.col("cur") == 1) & (F.col("prev") == 0), 1)).alias("new"),
        F.count(F.when((F.col("cur") == 0) & (F.col("prev") == 1), 1)).alias("lapsed"),
    )
    rate = F.try_divide(F.col("retained").cast("double"), F.col("previous_customers").cast("double")) * F.lit(100.0)
    return counts.select(
        F.lit(int(year)).cast("int").alias("year"),
        *[F.col(c).cast("bigint").alias(c) for c in ("customers", "previous_customers", "retained", "new", "lapsed")],
        rate.alias("retention_pct"),
    )


def breakdown_cube(
    sales: DataFrame, year: int, dims: Sequence[str] = ("month", "state", "segment", "ship_mode", "region", "category")
) -> DataFrame:
    """All breakdowns the reports use, for ``year`` and the year before, in one pass.

    One row per year, dimension, non-NULL member and metric.
    """
    per_year = breakdown(sales, dims, METRICS, years=(year - 1, year))
    entries = F.array(
        *[
            F.struct(F.lit(m).alias("metric"), F.coalesce(F.col(m).cast("double"), F.lit(0.0)).alias("value"))
            for m in METRICS
        ]
    )
    return per_year.select(F.col("year").cast("int").alias("year"), "dimension", "member", F.inline(entries))


def report_tables(sales: DataFrame, year: int, dims: Sequence[str]) -> DataFrame:
    """The total and every breakdown of ``year`` against the year before, in exact decimals.

    One row per report ('total' or the dimension), member and metric; the
    total's member is 'all'. The change is 0 on a zero base.
    """
    exact = lambda c: F.coalesce(c.cast("decimal(28,4)"), F.lit(0).cast("decimal(28,4)"))
    per_year = breakdown(sales, dims, METRICS, years=(year - 1, year), total=True)
    entries = F.array(*[F.struct(F.lit(m).alias("metric"), exact(F.col(m)).alias("value")) for m in METRICS])
    values = per_year.select("year", "dimension", F.coalesce("member", F.lit("all")).alias("member"), F.inline(entries))
    of = lambda y: exact(F.max(F.when(F.col("year") == y, F.col("value"))))
    both = values.groupBy(F.col("dimension").alias("report"), "member", "metric").agg(
        of(year).alias("current_value"), of(year - 1).alias("previous_value")
    )
    change = (F.col("current_value") - F.col("previous_value")).cast("double") / F.col("previous_value").cast("double") * 100
    return both.withColumn("pct_change", F.when(F.col("previous_value") != 0, change).otherwise(0.0))


__all__ = [
    "kpi_yoy",
    "report_tables",
    "export_summary",
    "kpi_history",
    "dimension_yoy",
    "state_yoy",
    "region_yoy",
    "category_yoy",
    "pct_change_policies",
    "trend_rules",
    "monthly_yoy",
    "breakdown_cube",
    "sub_category_yoy",
    "customer_retention",
]
