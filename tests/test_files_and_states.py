"""Whole-file loads, exact record export, state drill-down, panel text and forecast."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from orderlens.operators.drilldown import overview_labels, state_drilldown
from orderlens.operators.forecast import forecast_rest_of_year
from orderlens.schema import DELIVERED_FILES_SCHEMA, ORDER_ROWS_SCHEMA
from orderlens.sources.delivered_files import load_delivered_files
from orderlens.sources.sinks import export_records
from orderlens.streaming.corrections import CURRENT_COLUMNS, publish_current, start_file_versions
from orderlens.streaming.ingest import run_until_caught_up

HEADER = "Order ID,Order Date,Ship Date,Ship Mode,Customer ID,Segment,State,Region,Category,Revenue,Quantity,Profit"


def sales(spark, rows):
    """Order lines from dicts; columns that a row leaves out are NULL."""
    names = [f.name for f in ORDER_ROWS_SCHEMA.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], ORDER_ROWS_SCHEMA)


def line(year, revenue, **more):
    given = {"order_id": "o", "order_date": dt.date(year, 3, 5), "revenue": Decimal(revenue), "quantity": 1, "customer_id": "c"}
    return {**given, **more}


def file_rows(spark, rows):
    day = lambda n: dt.datetime(2020, 1, n)
    return spark.createDataFrame([(i, day(a), day(s), name, text) for i, a, s, name, text in rows], DELIVERED_FILES_SCHEMA)


def record(order, profit="1", date="1/2/2020", city=""):
    return f"{order},{date},,Same Day,c,{city or 'Consumer'},Texas,South,Furniture,$5,2.0,{profit}"


def test_files_load_whole_or_not_at_all(spark, scratch):
    # Made-up deliveries, most of them broken on purpose.
    files = [
        (1, "good", f'\r\n{HEADER}\r\n{record("a", city=chr(34) + "x" + chr(10) + "y, " + chr(34) * 2 + "z" + chr(34) * 3)}\n\n{record("NA", "($2.50)")}'),
        (2, "no profit", f"{HEADER}\n{record('a')}\n{record('b', 'n/a')}"),
        (3, "bad date", f"{HEADER}\n{record('a', date='2/30/2020')}"),
        (4, "no date", f"{HEADER}\n{record('a', date='')}"),
        (5, "too wide", f"{HEADER}\n{record('a')},x"),
        (6, "no column", "Order ID,Profit\na,1"),
        (7, "empty", ""),
    ]
    loaded = load_delivered_files(file_rows(spark, [(i, 1, 1, n, t) for i, n, t in files]), scratch)
    rows = sorted((r.delivery_id, r.line_no, r.order_id, r.segment, r.profit, r.quantity) for r in loaded.collect() if r.delivery_id != 4)
    assert rows == [(1, 3, "a", 'x\ny, "z"', Decimal(1), 2), (1, 6, None, "Consumer", Decimal("-2.5"), 2)]
    assert [r.order_date for r in loaded.where("delivery_id = 4").collect()] == [None]
    refused = {r.delivery_id: (r.line_no, r.reason.split()[0]) for r in spark.read.parquet(f"{scratch}/refused").collect()}
    assert refused == {2: (3, "missing"), 3: (2, "unreadable"), 5: (2, "more"), 6: (1, "missing"), 7: (1, "no")}


def test_late_and_repeated_file_versions(spark, scratch):
    text = lambda *orders: "\n".join([HEADER, *map(record, orders)])
    first = [(1, 1, 3, "f", text("new", "new2")), (2, 1, 1, "g", text("g")), (3, 1, 1, "h", text("h"))]
    # An older version that arrives late, a correction with an equal time, and one that empties its file.
    second = [(4, 5, 2, "f", text("old")), (5, 5, 1, "g", text("g2")), (6, 5, 2, "h", HEADER)]
    for part, rows in enumerate((first, second)):
        file_rows(spark, rows).write.parquet(f"{scratch}/landing/{part}")
        stream = spark.readStream.schema(DELIVERED_FILES_SCHEMA).parquet(f"{scratch}/landing/*")
        run_until_caught_up(start_file_versions(stream, f"{scratch}/versions", f"{scratch}/checkpoint"))
    current = publish_current(spark, f"{scratch}/versions", f"{scratch}/table").collect()
    assert sorted((r.file_name, r.record_no, r.order_id) for r in current) == [("f", 1, "new"), ("f", 2, "new2"), ("g", 1, "g2")]


def test_no_file_version_gives_an_empty_table(spark, scratch):
    file_rows(spark, []).write.parquet(f"{scratch}/landing/0")
    stream = spark.readStream.schema(DELIVERED_FILES_SCHEMA).parquet(f"{scratch}/landing/*")
    run_until_caught_up(start_file_versions(stream, f"{scratch}/versions", f"{scratch}/checkpoint"))
    for _ in range(2):
        current = publish_current(spark, f"{scratch}/versions", f"{scratch}/table")
        assert current.count() == 0 and current.columns == list(CURRENT_COLUMNS)


def test_exported_records_read_back_unchanged(spark, scratch):
    # Made-up texts that CSV files often damage.
    odd = ["", None, " a ", "NA", "null", 'say "x"', '"', "\\", '\\"', "a\\", "x,\ny", "x\r\ny", "x\ry", "\r", "#x", "é✓", '""', "\t"]
    rows = [line(2020, "1.2345", order_id=str(i), customer_name=t, city=t) for i, t in enumerate(odd)]
    back = export_records(sales(spark, rows + [line(2019, "1")]), 2020, scratch).collect()
    assert {int(r.order_id): (r.customer_name, r.city, r.revenue) for r in back} == {
        i: (t, t, Decimal("1.2345")) for i, t in enumerate(odd)
    }
    assert len(back) == len(odd)


def test_drilldown_of_one_state(spark):
    rows = [
        line(2020, "30", state="Texas", category="Furniture"),
        line(2019, "20", state="Texas", category="Other", customer_id="d"),
        line(2020, "5", state="Texas", order_date=dt.date(2020, 7, 1)),
        line(2020, "5", state="texas"),
    ]
    states = spark.createDataFrame([("Texas", "TX"), ("Utah", "UT")], "state_name string, state_code string")
    found = {(r.section, r.member, r.metric): tuple(r)[4:] for r in state_drilldown(sales(spark, rows), states, 2020).collect()}
    assert len(found) == 4 * (1 + 2 + 3)
    assert found["kpi", "all", "revenue"] == (35.0, 20.0, 75.0)
    assert found["kpi", "all", "profit"] == (0.0, 0.0, 0.0)
    assert found["kpi", "all", "customers"] == (1.0, 1.0, 0.0)
    assert found["month", "3", "revenue"] == (30.0, 20.0, 50.0)
    assert found["month", "7", "revenue"] == (5.0, None, None)
    assert found["category", "Furniture", "revenue"] == (30.0, 0.0, None)
    assert found["category", "Technology", "quantity"] == (0.0, 0.0, None)


def test_panel_text(spark):
    rows = [
        line(2020, "1500", state="Texas", region="South", category="Furniture"),
        line(2019, "1570.6806", state="Utah", region="South", category="Furniture"),
        line(2020, "11", state="Ohio", region="East", category="Technology"),
        line(2019, "10", state="Ohio", region="East", category="Technology"),
    ]
    found = {(r.panel, r.member): (r.value_label, r.change_label) for r in overview_labels(sales(spark, rows), 2020).collect()}
    assert found == {
        ("category", "Furniture"): ("$1,500", "▼ 4.5%"),
        ("category", "Office Supplies"): ("$0", None),
        ("category", "Technology"): ("$11", "▲ 10.0%"),
        ("region", "South"): ("$1,500", "▼ 4.5%"),
        ("region", "East"): ("$11", "▲ 10.0%"),
        ("best_state", "Texas"): ("Texas ($1,500)", None),
        ("worst_state", "Utah"): ("Utah ($0)", None),
    }


def test_forecast_finds_season_and_growth(spark):
    level = {2016: 100, 2017: 110, 2018: 120, 2019: 130, 2020: 140}
    months = [(y, m) for y in level for m in range(1, 13) if (y, m) <= (2020, 9)]
    rows = [line(y, str(level[y] * m), order_date=dt.date(y, m, 1), quantity=level[y] * m) for y, m in months]
    found = forecast_rest_of_year(sales(spark, rows)).where(F.col("metric") == "quantity").collect()
    assert sorted((r.month_start.month, r.kind) for r in found) == [
        *[(m, "backtest") for m in range(4, 10)],
        *[(m, "forecast") for m in range(10, 13)],
    ]
    for r in found:
        assert abs(r.forecast - 140 * r.month_start.month) < 140 * r.month_start.month - r.last_year
    assert forecast_rest_of_year(sales(spark, [])).count() == 0
