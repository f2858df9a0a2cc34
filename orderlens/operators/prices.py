"""Prices per unit: what changed revenue, and which lines look wrong."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.calendar import order_year, where_years


def explain_revenue_change(sales: DataFrame, year: int) -> DataFrame:
    """Each sub-category's revenue change against the year before, split in two.

    The volume effect is the change in units at last year's average price, the
    price effect the change in average price on this year's units; together they
    are the whole change. Without units in both years all of it is volume.
    Lines that lack the sub-category, revenue or quantity are left out.
    """
    lines = where_years(sales, year - 1, year).where(
        "sub_category is not null and revenue is not null and quantity is not null"
    )
    of = lambda column, y: F.coalesce(F.sum(F.when(order_year() == y, F.col(column))).cast("double"), F.lit(0.0))
    totals = lines.groupBy("sub_category").agg(
        of("revenue", year).alias("current_revenue"),
        of("revenue", year - 1).alias("previous_revenue"),
        of("quantity", year).alias("q1"),
        of("quantity", year - 1).alias("q0"),
    )
    sold_in_both = (F.col("q0") > 0) & (F.col("q1") > 0)
    units_before = F.when(F.col("q0") > 0, F.col("q0"))
    change = F.col("current_revenue") - F.col("previous_revenue")
    volume = (F.col("q1") - F.col("q0")) * F.col("previous_revenue") / units_before
    at_old_price = F.col("q1") * F.col("previous_revenue") / units_before
    return totals.select(
        "sub_category",
        "current_revenue",
        "previous_revenue",
        F.when(sold_in_both, volume).otherwise(change).alias("volume_effect"),
        F.when(sold_in_both, F.col("current_revenue") - at_old_price).otherwise(0.0).alias("price_effect"),
    )


def exact_medians(values: DataFrame, group: str, value: str) -> DataFrame:
    """The exact median of ``value`` in each ``group``, as ``median``.

    Approximate percentiles first fence in the middle, so that only values
    close to it are put in order, even where one group holds most rows.
    """
    fences = values.groupBy(group).agg(
        F.count(value).alias("n"), F.percentile_approx(value, F.array(F.lit(0.49), F.lit(0.51)), 10_000).alias("fence")
    )
    fenced = values.join(fences, group)
    below = F.sum(F.when(F.col(value) < F.col("fence")[0], 1).otherwise(0))
    inside = F.when(F.col(value).between(F.col("fence")[0], F.col("fence")[1]), F.col(value))
    counts = fenced.groupBy(group, inside.alias("value")).agg(F.count(value).alias("times"), below.alias("below"))
    # The row without a value stands for everything outside the fence.
    order = Window.partitionBy(group).orderBy(F.col("value").asc_nulls_first())
    places = counts.withColumn("last", F.sum(F.when(F.col("value").isNull(), F.col("below")).otherwise(F.col("times"))).over(order))
    ranked = places.where("value is not null").join(fences.select(group, "n"), group)
    first, second = F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1
    middle = lambda place: F.min(F.when(F.col("last") >= place, F.col("value")))
    return ranked.groupBy(group).agg(((middle(first) + middle(second)) / 2).alias("median"))


def suspect_order_lines(sales: DataFrame, factor: float = 20) -> DataFrame:
    """Lines whose price per unit is more than ``factor`` times their sub-category's median.

    Lines without a sub-category, revenue or positive quantity are neither
    judged nor counted.
    """
    judged = sales.where("sub_category is not null and revenue is not null and quantity > 0").withColumn(
        "unit_price", F.col("revenue").cast("double") / F.col("quantity")
    )
    medians = exact_medians(judged.select("sub_category", "unit_price"), "sub_category", "unit_price")
    return (
        judged.join(medians.withColumnRenamed("median", "median_price"), "sub_category")
        .where((F.col("median_price") > 0) & (F.col("unit_price") > factor * F.col("median_price")))
        .select("order_id", "order_date", "customer_id", "sub_category", "revenue", "quantity", "unit_price", "median_price")
    )
