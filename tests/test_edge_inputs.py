"""Inputs that loaders and reports must not lose or stumble over; all rows are made up."""

import datetime as dt

import pytest

from orderlens.functions.calendar import in_years
from orderlens.operators.compare import customer_retention
from orderlens.schema import ORDER_ROWS_SCHEMA, RAW_ORDER_ROWS_SCHEMA
from orderlens.sources.csv_files import read_order_csv
from orderlens.sources.sinks import plain_decimal_text, read_clean_lines, write_quarantine_split
from pyspark.sql import functions as F

HEADER = (
    "Order ID,Order Date,Ship Date,Ship Mode,Customer ID,Customer Name,Segment,City,State,Region,Category,"
    "Sub-Category,Revenue,Quantity,Profit"
)


def test_last_year_a_date_can_hold(spark):
    days = spark.createDataFrame([(dt.date(9999, 12, 31),), (dt.date(2020, 1, 1),), (None,)], "order_date date")
    assert days.where(in_years(9999, 9999)).count() == 1
    assert days.where(in_years(1, 9999)).count() == 2
    assert days.where(in_years(10000, 10000)).count() == 0


def test_retention_of_no_orders(spark):
    row = customer_retention(spark.createDataFrame([], ORDER_ROWS_SCHEMA), 0).first()
    assert (row.customers, row.retained, row.retention_pct) == (0, 0, None)


@pytest.mark.parametrize("revenues", [[], ["5.00"], ["tbd"]])
def test_quarantine_with_one_outcome_or_none(spark, scratch, revenues):
    at = dt.datetime(2020, 1, 1)
    given = {"source_file": "f.csv", "loaded_at": at, "order_id": "o"}
    rows = [{**given, "line_no": i, "revenue": r} for i, r in enumerate(revenues)]
    full = [tuple(r.get(f.name) for f in RAW_ORDER_ROWS_SCHEMA.fields) for r in rows]
    bad = write_quarantine_split(spark.createDataFrame(full, RAW_ORDER_ROWS_SCHEMA), f"{scratch}/q")
    assert bad.count() == revenues.count("tbd")
    assert read_clean_lines(spark, f"{scratch}/q").count() == revenues.count("5.00")


def test_blank_first_line_and_header_far_to_the_right(spark, scratch):
    names = HEADER.split(",")
    notes = ",".join(f"Note {i}" for i in range(60))
    with open(f"{scratch}/a.csv", "w") as f:
        f.write(f"\n{notes},{HEADER}\n" + "x," * 60 + ",".join(f"v{i}" for i in range(len(names))) + "\n")
    rows = read_order_csv(spark, scratch).collect()
    assert [(r.line_no, r.order_id, r.profit) for r in rows] == [(3, "v0", "v14")]


def test_exported_doubles_read_back_equal(spark):
    values = [3.299999993436241e-06, 1.5e300, 2193746.19, -0.1, 0.0, 100.0, 1e20, 5e-324]
    text = spark.createDataFrame([(v,) for v in values], "v double").select("v", plain_decimal_text(F.col("v")).alias("t"))
    assert [r.v for r in text.collect()] == [float(r.t) for r in text.collect()]
