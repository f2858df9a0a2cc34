"""Breakdowns with distinct customers: customers of any size, lines without one."""

from datetime import date

import pytest

from orderlens.operators import summary


@pytest.mark.parametrize("most", [1, 5, 1000])
def test_customers_of_any_size_are_counted_once(spark, monkeypatch, most):
    # With 5 only the first customer's lines are spread over the tasks, with 1 nearly all are.
    monkeypatch.setattr(summary, "LINES_OF_A_TASK", 7)
    monkeypatch.setattr(summary, "MOST_LINES_OF_A_TASK", most)
    customers = ["A"] * 30 + ["B", "B", "C", None, None, None]
    rows = [
        (date(2019 + i % 2, 1 + i % 3, 1), c, ("North", "South", None)[i % 3 if i % 5 else 0], "Office", i % 4 or None)
        for i, c in enumerate(customers)
    ]
    sales = spark.createDataFrame(
        rows, "order_date date, customer_id string, region string, category string, quantity bigint"
    )
    got = summary.breakdown(sales, ["month", "region", "category"], ["quantity", "customers"], (2019, 2020), total=True)

    groups = {}
    for day, customer, region, category, quantity in rows:
        for key in [("total", None), ("month", str(day.month)), ("region", region), ("category", category)]:
            if key[1] is not None or key[0] == "total":
                groups.setdefault((day.year, *key), []).append((customer, quantity))
    expected = {
        (*key, len(lines), sum(q or 0 for _, q in lines), len({c for c, _ in lines if c})) for key, lines in groups.items()
    }
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, expected))
