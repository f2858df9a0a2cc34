"""Approximate distinct customers stay within 5% of the exact counts."""

from pyspark.sql import functions as F

from orderlens.functions.calendar import order_month, order_year
from orderlens.operators.aggregates import approx_customers_by_month, approx_customers_by_state
from orderlens.sources.tables import read_order_rows


def test_by_state_within_bound(spark, data_root):
    sales = read_order_rows(spark, f"{data_root}/sf0.01")
    est = approx_customers_by_state(sales, 2020)
    exact = (
        sales.where(F.year("order_date") == 2020).where(F.col("state").isNotNull())
        .groupBy("state").agg(F.count_distinct("customer_id").alias("exact"))
    )
    rows = est.join(exact, "state", "full").collect()
    assert rows
    for r in rows:
        assert r.customers_estimate is not None and r.exact is not None
        assert abs(r.customers_estimate - r.exact) <= 0.05 * r.exact


def test_by_month_within_bound(spark, data_root):
    sales = read_order_rows(spark, f"{data_root}/odd")
    est = approx_customers_by_month(sales)
    exact = (
        sales.where(F.col("order_date").isNotNull())
        .groupBy(order_year().alias("year"), order_month().alias("month"))
        .agg(F.count_distinct("customer_id").alias("exact"))
    )
    rows = est.join(exact, ["year", "month"], "full").collect()
    assert rows
    for r in rows:
        assert abs(r.customers_estimate - r.exact) <= 0.05 * r.exact
