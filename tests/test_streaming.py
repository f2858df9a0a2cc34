"""Streaming ingest over a landing folder written by the test, with a repeated
delivery, a line loaded months after its order and a stop between batches.
The order lines are made up for the test."""

import datetime as dt

import pytest

from table_rows import sorted_rows
from orderlens.operators.cleaning import clean_raw_order_rows
from orderlens.schema import RAW_ORDER_ROWS_SCHEMA
from orderlens.streaming import ingest


def line(file, no, loaded, order_id, order_date, customer, revenue, quantity="1", profit="$1.00", state="Texas"):
    return (file, no, loaded, order_id, order_date, "1/20/2020", "First Class", customer, "N", "Consumer", "Town",
            state, "Central", "Furniture", "Chairs", revenue, quantity, profit)


FIRST = [
    line("f1.csv", 2, dt.datetime(2020, 1, 10, 8), "O-1", "1/9/2020", "C1", "$10.00"),
    line("f1.csv", 2, dt.datetime(2020, 1, 10, 8), "O-1", "1/9/2020", "C1", "$10.00"),  # read twice
    line("f1.csv", 3, dt.datetime(2020, 1, 11, 8), "O-2", "1/10/2020", "C2", "($5.00)", profit="($2.00)"),
    line("f1.csv", 4, dt.datetime(2020, 1, 12, 8), "O-3", "tbd", "C3", "$7.00"),
]
SECOND = [
    line("f2.csv", 2, dt.datetime(2020, 6, 1, 8), "O-4", "1/15/2020", "C1", "$4.00"),  # months late
    line("f2.csv", 3, dt.datetime(2020, 6, 2, 8), "O-5", "2020-06-01", None, "$1,000.00", quantity="2.0"),
    line("resend_f1.csv", 2, dt.datetime(2020, 7, 1, 8), "O-1", "1/9/2020", "C1", "$10.00"),
]


@pytest.fixture()
def landing(spark, scratch):
    base = scratch

    def stage(rows, name):
        spark.createDataFrame(rows, RAW_ORDER_ROWS_SCHEMA).write.mode("overwrite").parquet(f"{base}/landing/{name}")

    return base, stage


def run(spark, base, start):
    clean = ingest.clean_order_stream(ingest.read_raw_stream(spark, f"{base}/landing/*"))
    ingest.run_until_caught_up(start(clean))


def test_ingest_restarts_without_loss_or_duplicates(spark, landing):
    base, stage = landing

    def start(clean):
        return ingest.start_order_ingest(clean, f"{base}/table", f"{base}/ckpt")

    stage(FIRST, "b1")
    run(spark, base, start)
    assert ingest.read_order_table(spark, f"{base}/table").count() == 3
    run(spark, base, start)  # a restart with nothing new adds nothing
    stage(SECOND, "b2")
    run(spark, base, start)
    got = ingest.read_order_table(spark, f"{base}/table")
    all_rows = spark.createDataFrame(FIRST + SECOND, RAW_ORDER_ROWS_SCHEMA)
    expected = clean_raw_order_rows(all_rows.dropDuplicates(["source_file", "line_no"]))
    assert sorted_rows(got.collect()) == sorted_rows(expected.collect())


def test_monthly_and_yearly_totals(spark, landing):
    base, stage = landing

    def start(clean):
        return ingest.start_metric_state(clean, f"{base}/state", f"{base}/ckpt")

    stage(FIRST, "b1")
    run(spark, base, start)
    stage(SECOND, "b2")
    run(spark, base, start)
    monthly = {(r.year, r.month): r for r in ingest.monthly_metrics(spark, f"{base}/state").collect()}
    assert set(monthly) == {(2020, 1), (2020, 6)}
    jan = monthly[(2020, 1)]
    # O-1 twice (f1 and its resend), O-2 (revenue unreadable), O-4 late; O-3 has no date.
    assert (jan.revenue, jan.quantity, jan.profit, jan.customers) == (24.0, 4, 1.0, 2)
    june = monthly[(2020, 6)]
    assert (june.revenue, june.quantity, june.customers) == (1000.0, 2, 0)
    yearly = ingest.yearly_totals(spark, f"{base}/state").collect()
    assert [(r.year, r.lines, r.revenue, r.customers) for r in yearly] == [(2020, 5, 1024.0, 2)]


def test_replayed_micro_batch_is_not_counted_twice(spark, scratch):
    state = f"{scratch}/state"
    write = ingest.batch_state_writer(state)
    first = clean_raw_order_rows(spark.createDataFrame(FIRST, RAW_ORDER_ROWS_SCHEMA).dropDuplicates())
    second = clean_raw_order_rows(spark.createDataFrame(SECOND, RAW_ORDER_ROWS_SCHEMA))
    write(first, 0)
    write(second, 1)
    once = sorted_rows(ingest.monthly_metrics(spark, state).collect())
    write(second, 1)  # the same micro-batch again, as after a failure
    assert sorted_rows(ingest.monthly_metrics(spark, state).collect()) == once
    assert [r.lines for r in ingest.yearly_totals(spark, state).collect()] == [5]
