"""What customers buy together, and how much of a year's revenue hangs on how few of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.calendar import where_years
from orderlens.sources.workspace import staged


def bought_together(sales: DataFrame) -> DataFrame:
    """Pairs of sub-categories that share an order, with their lift over chance.

    Orders with equal baskets are counted first, so pairs are formed once per
    distinct basket, not once per order. Baskets hold each sub-category once.
    """
    baskets = (
        sales.where(F.col("sub_category").isNotNull())
        .groupBy("order_id")
        .agg(F.sort_array(F.collect_set("sub_category")).alias("basket"))
        .groupBy("basket")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    # A sub-category paired with itself counts its own orders; the pair without names counts all.
    pairs = (
        baskets.select("orders", "basket", F.explode("basket").alias("a"))
        .select("orders", "a", F.explode(F.filter("basket", lambda b: b >= F.col("a"))).alias("b"))
        .unionByName(baskets.select("orders", F.lit(None).cast("string").alias("a"), F.lit(None).cast("string").alias("b")))
        .groupBy("a", "b")
        .agg(F.sum("orders").alias("together"))
    )
    own = F.when(F.col("a") == F.col("b"), F.col("together"))
    counted = pairs.select(
        "a",
        "b",
        "together",
        F.max(own).over(Window.partitionBy("a")).alias("orders_a"),
        F.max(own).over(Window.partitionBy("b")).alias("orders_b"),
        F.max(F.when(F.col("a").isNull(), F.col("together"))).over(Window.partitionBy()).alias("all_orders"),
    )
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return counted.where(F.col("a") < F.col("b")).select(
        F.col("a").alias("sub_category_a"),
        F.col("b").alias("sub_category_b"),
        F.col("together").alias("orders_together"),
        "orders_a",
        "orders_b",
        (F.col("together").cast("double") * F.col("all_orders") / chance).alias("lift"),
    )


def customer_concentration(sales: DataFrame, year: int) -> DataFrame:
    """Every customer of ``year`` ranked by revenue, with the running share of the total.

    Customers are dealt out in ranges of revenue and stored once, so ranks and
    running sums are taken range by range and no task holds all customers.
    """
    order = [F.col("revenue").desc(), F.col("customer_id").asc()]
    zero = F.lit(0).cast("decimal(28,4)")
    customers = (
        where_years(sales, year, year)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.coalesce(F.sum("revenue"), zero).alias("revenue"),
            F.coalesce(F.sum("profit"), zero).alias("profit"),
        )
    )
    ranged = staged(customers.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "customer_ranges")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy("part")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("sum"))
        .select(
            "part",
            F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("ranks_before"),
            F.coalesce(F.sum("sum").over(earlier), zero).alias("revenue_before"),
            F.sum("sum").over(Window.partitionBy()).alias("total"),
        )
    )
    inside = Window.partitionBy("part").orderBy(*order)
    running = F.sum("revenue").over(inside.rowsBetween(Window.unboundedPreceding, 0)) + F.col("revenue_before")
    share = running.cast("double") / F.col("total").cast("double") * 100
    return ranged.join(offsets, "part").select(
        (F.row_number().over(inside) + F.col("ranks_before")).cast("bigint").alias("rank"),
        "customer_id",
        "orders",
        F.col("revenue").cast("double").alias("revenue"),
        F.col("profit").cast("double").alias("profit"),
        F.when(F.col("total") != 0, share).alias("running_share"),
    )
