"""Writers and loaders: round trips, reruns, stops and restarts, header binding.
Order lines below are made up for the tests."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from table_rows import sorted_rows
from orderlens.operators.cleaning import clean_raw_order_rows, quarantine_bad_rows
from orderlens.operators.compare import kpi_yoy
from orderlens.schema import RAW_ORDER_ROWS_SCHEMA
from orderlens.sources import incremental, sinks
from orderlens.sources.csv_files import read_order_csv
from orderlens.sources.tables import read_order_rows, read_raw_order_rows


@pytest.fixture(scope="module")
def sales(spark, data_root):
    return read_order_rows(spark, f"{data_root}/odd")


@pytest.fixture(scope="module")
def raw(spark, data_root):
    # The files of 2016 deliveries: enough files for several small batches.
    return read_raw_order_rows(spark, f"{data_root}/sf0.001").where(F.col("source_file").contains("_2016"))


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_export_round_trip(spark, sales, scratch, fmt):
    path = f"{scratch}/report"
    back = sinks.export_report(sales, 2020, path, fmt)
    expected = kpi_yoy(sales, 2020).drop("trend")
    assert sorted_rows(back.collect()) == sorted_rows(expected.collect())
    again = sinks.export_report(sales, 2020, path, fmt)
    assert again.count() == 4
    if fmt == "csv":
        text = "".join(open(p).read() for p in glob.glob(f"{path}/*.csv"))
        assert text.startswith("metric,current_value,previous_value,pct_change")
        assert "E" not in text.replace("metric", "")


def test_orders_by_year_rerun_replaces(spark, sales, scratch):
    path = f"{scratch}/by_year"
    sinks.write_orders_by_year(sales, path)
    back = sinks.write_orders_by_year(sales, path)
    assert back.count() == sales.count()
    one = sinks.read_orders_by_year(spark, path, (2019, 2019))
    expected = sales.where(F.year("order_date") == 2019)
    assert sorted_rows(one.drop("year").collect()) == sorted_rows(expected.collect())
    assert back.where(F.col("year").isNull()).count() == sales.where(F.col("order_date").isNull()).count()


def test_quarantine_split_covers_every_line_once(spark, raw, scratch):
    q = sinks.write_quarantine_split(raw, f"{scratch}/split")
    clean = sinks.read_clean_lines(spark, f"{scratch}/split")
    keys = raw.select("source_file", "line_no").distinct()
    assert q.count() + clean.count() == keys.count()
    assert q.join(clean, ["source_file", "line_no"]).count() == 0
    assert q.where(F.size("bad_columns") == 0).count() == 0
    expected_q, expected_clean = quarantine_bad_rows(raw)
    assert sorted_rows(q.collect()) == sorted_rows(expected_q.collect())
    assert sorted_rows(clean.collect()) == sorted_rows(expected_clean.collect())


def expected_loaded(raw):
    return clean_raw_order_rows(raw.dropDuplicates(["source_file", "line_no"]))


@pytest.mark.parametrize("files_per_run", [3, 1000])
def test_incremental_load_independent_of_batch_size(spark, raw, scratch, files_per_run):
    loaded = incremental.load_all(spark, raw, f"{scratch}/t", files_per_run)
    assert sorted_rows(loaded.collect()) == sorted_rows(expected_loaded(raw).collect())


def test_incremental_load_survives_a_stopped_run(spark, raw, scratch):
    target = f"{scratch}/t"
    incremental.load_next_batch(spark, raw, target, 5)
    # A run that stopped after writing data but before its ledger entry:
    # its rows must not show, and the rerun must not double them.
    ledger = incremental.read_ledger(spark, target)
    batch = incremental.pending_batches(raw, ledger, 1, 5).where("batch = 1")
    lines = raw.join(batch.select("source_file"), "source_file", "left_semi")
    clean_raw_order_rows(lines).write.mode("overwrite").parquet(f"{target}/data/batch=1")
    assert incremental.read_loaded(spark, target).count() == expected_loaded(
        raw.join(ledger.select("source_file"), "source_file", "left_semi")
    ).count()
    loaded = incremental.load_all(spark, raw, target, 5)
    assert sorted_rows(loaded.collect()) == sorted_rows(expected_loaded(raw).collect())
    again = incremental.load_all(spark, raw, target, 5)
    assert again.count() == loaded.count()


HEADER = "Order ID,Order Date,Ship Date,Ship Mode,Customer ID,Customer Name,Segment,City,State,Region,Category,Sub-Category,Revenue,Quantity,Profit"


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)


def test_csv_binds_by_header_name_and_numbers_lines(spark, scratch):
    folder = f"{scratch}/in"
    write(folder, "a.csv", HEADER + "\nA-1,1/2/2020,1/3/2020,First Class,C9,\"Lee, \"\"Jo\"\"\",Consumer,Elm,Texas,Central,Technology,Phones,\"$1,000.00\",2,($3.00)\n\nA-3,,,,,,,,,,,,tbd,x,\n")
    # Columns in another order, optional columns left out.
    write(folder, "b.csv", "Revenue,Order ID,State,Order Date,Ship Date,Ship Mode,Customer ID,Segment,Region,Category,Quantity,Profit\n$5.00,B-1,Ohio,2021-03-04,3/5/2021,Same Day,C1,Corporate,East,Furniture,1,$1.00\n")
    rows = {(r.source_file, r.line_no): r for r in read_order_csv(spark, folder).collect()}
    assert set(rows) == {("a.csv", 2), ("a.csv", 4), ("b.csv", 2)}
    a = rows[("a.csv", 2)]
    assert (a.customer_name, a.revenue, a.profit, a.state) == ('Lee, "Jo"', "$1,000.00", "($3.00)", "Texas")
    b = rows[("b.csv", 2)]
    assert (b.order_id, b.revenue, b.state, b.customer_name, b.city, b.sub_category) == ("B-1", "$5.00", "Ohio", None, None, None)


def test_csv_with_byte_order_mark_and_crlf(spark, scratch):
    folder = f"{scratch}/in"
    text = "\ufeff" + HEADER + "\r\nW-1,1/2/2020,1/3/2020,First Class,C1,Al,Consumer,Elm,Texas,Central,Furniture,Chairs,$2.00,1,$0.50\r\n"
    write(folder, "w.csv", text)
    (row,) = read_order_csv(spark, folder).collect()
    assert (row.line_no, row.order_id, row.profit) == (2, "W-1", "$0.50")


def test_csv_missing_required_header_fails(spark, scratch):
    folder = f"{scratch}/in"
    write(folder, "c.csv", "Order ID,Order Date\nC-1,1/1/2020\n")
    with pytest.raises(ValueError, match="Revenue"):
        read_order_csv(spark, folder)


def test_csv_lines_split_across_partitions(spark, scratch):
    folder = f"{scratch}/in"
    body = "\n".join(f"L-{i},1/1/2020,1/2/2020,First Class,C{i},N,Consumer,T,Texas,Central,Furniture,Chairs,$1.00,1,$0.10" for i in range(2, 4002))
    write(folder, "big.csv", HEADER + "\n" + body + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        df = read_order_csv(spark, folder)
        got = {(r.line_no, r.order_id) for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == {(i, f"L-{i}") for i in range(2, 4002)}


def test_raw_schema_has_load_columns():
    assert [f.name for f in RAW_ORDER_ROWS_SCHEMA.fields][:3] == ["source_file", "line_no", "loaded_at"]
    assert dt.date(2020, 1, 1).year == 2020


def test_reports_on_year_partitions_read_only_the_years_needed(spark, sales, scratch):
    from orderlens.operators.aggregates import metric_by_state
    from orderlens.operators.compare import state_yoy

    path = f"{scratch}/by_year"
    sinks.write_orders_by_year(sales, path)
    stored = sinks.read_orders_by_year(spark, path)
    report = state_yoy(stored, 2020)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "(year#" in plan
    assert sorted_rows(report.collect()) == sorted_rows(state_yoy(sales, 2020).collect())
    assert sorted_rows(metric_by_state(stored, 2019).collect()) == sorted_rows(metric_by_state(sales, 2019).collect())
    # Only the partitions of 2019 and 2020 are scanned.
    scanned = report._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: ")[1].split("]")[0]
    assert ">= 2019" in scanned and "<= 2020" in scanned
