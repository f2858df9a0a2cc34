"""Hand-checked results on a small delivered CSV file with the awkward cases:
month gaps, lapsed and new members, ties, missing keys, bad money text and a
prior-year loss. Names, towns and IDs in the file are made up for the test."""

import os

import pytest
from pyspark.sql import functions as F

from orderlens.operators import aggregates, compare, filters, geo, rankings, series
from orderlens.operators.cleaning import typed_columns
from orderlens.sources.csv_files import read_order_csv
from orderlens.sources.tables import read_state_lookup

GOLDEN_CSV = '''Order ID,Order Date,Ship Date,Ship Mode,Customer ID,Customer Name,Segment,City,State,Region,Category,Sub-Category,Revenue,Quantity,Profit
O-01,6/1/2020,6/3/2020,Standard,C1,Ada Lane,Consumer,Austin,Texas,Central,Furniture,Chairs,$10.00,1,$1.00
O-02,7/1/2021,7/4/2021,Standard,C1,Ada Lane,Consumer,Austin,Texas,Central,Furniture,Chairs,$20.00,1,$2.00
O-03,2/10/2022,2/14/2022,Standard,C1,Ada Lane,Consumer,Austin,Texas,Central,Furniture,Chairs,"$1,000.00",4,($300.00)
O-04,3/5/2022,3/7/2022,Express,C2,Bo Reed,Corporate,Fresno,California,West,Technology,Phones,$500.00,2,$50.00
O-05,5/20/2022,5/25/2022,Standard,C3,Cy Moss,Consumer,Salem,Oregon,West,Office Supplies,Paper,$500.00,4,$50.00
O-06,1/5/2023,1/9/2023,Standard,C1,Ada Lane,Consumer,Austin,Texas,Central,Furniture,Chairs,"$1,200.50",3,$120.00
O-06,1/5/2023,1/9/2023,Standard,C1,Ada Lane,Consumer,Austin,Texas,Central,Technology,Phones,$299.50,1,($20.00)
O-07,2/1/2023,2/1/2023,Express,C2,Bo Reed,Corporate,Fresno,California,West,Technology,Phones,$500.00,2,$100.00
O-08,2/27/2023,3/2/2023,Standard,C1,Ada Lane,Consumer,Washington,District of Columbia,East,Furniture,Tables,$400.00,2,($50.00)
O-09,4/3/2023,4/5/2023,Express,C4,"Fox, ""Di""",Corporate,Albany,New York,East,Technology,Phones,$300.00,1,$30.00
O-10,4/9/2023,4/12/2023,Standard,C5,Ed Park,Consumer,Dayton,Ohio,East,Services,Repair,$150.00,1,$10.00
O-11,4/30/2023,5/2/2023,Standard,C5,Ed Park,Consumer,Provo,Utah,West,Furniture,Chairs,$150.00,1,$10.00
O-12,4/30/2023,,Standard,,,Consumer,,,West,Furniture,Chairs,tbd,4,$0.00
'''

Y = 2023


@pytest.fixture(scope="module")
def sales(spark):
    import tempfile

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "golden.csv"), "w", encoding="utf-8") as f:
        f.write(GOLDEN_CSV)
    text = read_order_csv(spark, folder)
    return text.select(*typed_columns()).cache()


@pytest.fixture(scope="module")
def lookup(spark, data_root):
    return read_state_lookup(spark, f"{data_root}/sf0.001")


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_loaded_from_csv(sales):
    assert sales.count() == 13
    r = sales.where(F.col("customer_name").startswith("Fox")).first()
    assert r["customer_name"] == 'Fox, "Di"'
    assert sales.where(F.col("order_id") == "O-12").first()["revenue"] is None


def test_recent_years(sales):
    assert rows(filters.recent_years(sales).orderBy("position"), "year") == [(2023,), (2022,), (2021,)]


def test_kpi_totals_and_record_count(sales):
    r = aggregates.kpi_totals(sales, Y).first()
    assert (r.revenue, r.quantity, r.profit, r.customers, r.states) == (3000.0, 15, 200.0, 4, 6)
    assert filters.record_count(sales, Y).first().record_count == 8


def test_kpi_yoy_signed_base(sales):
    got = {r.metric: round(r.pct_change, 2) for r in compare.kpi_yoy(sales, Y).collect()}
    assert got == {"revenue": 50.0, "quantity": 50.0, "customers": 33.33, "profit": -200.0}


def test_export_summary_positive_base(sales):
    r = compare.export_summary(sales, Y).first()
    assert round(r.revenue_change, 2) == 50.0 and r.profit_change == 0.0


def test_monthly_yoy_no_fill(sales):
    got = rows(compare.monthly_yoy(sales, Y).orderBy("month"), "month", "current_value", "previous_value", "pct_change")
    assert got == [(1, 1500.0, None, None), (2, 900.0, 1000.0, -10.0), (4, 600.0, None, None)]


def test_customers_by_month_do_not_add_up(sales):
    got = rows(aggregates.metric_by_month(sales, Y, "customers").orderBy("month"), "month", "value")
    assert got == [(1, 1.0), (2, 2.0), (4, 2.0)]


def test_monthly_average_peak_trough(sales):
    m = series.monthly_average(sales, Y).first()
    assert m.monthly_average == 1000.0
    flags = {r.month: (r.is_peak, r.is_trough) for r in series.peak_trough_months(sales, Y).collect()}
    assert flags[1] == (True, False) and flags[4] == (False, True) and flags[2] == (False, False)


def test_monthly_series_inner_gaps(sales):
    got = rows(series.monthly_series(sales, Y).orderBy("year", "month"), "year", "month", "revenue")
    assert got == [
        (2022, 2, 1000.0), (2022, 3, 500.0), (2022, 4, 0.0), (2022, 5, 500.0),
        (2023, 1, 1500.0), (2023, 2, 900.0), (2023, 3, 0.0), (2023, 4, 600.0),
    ]


def test_sparkline_by_month_and_position(sales):
    by_month = series.sparkline_yoy(sales, Y).where("metric = 'revenue'").orderBy("month")
    assert rows(by_month, "month", "current_value", "previous_value", "pct_change") == [
        (2, 900.0, 1000.0, -10.0), (3, 0.0, 500.0, -100.0), (4, 600.0, 0.0, None),
    ]
    by_pos = series.sparkline_yoy_by_position(sales, Y).where("metric = 'revenue'").orderBy("position")
    assert [None if p is None else round(p, 6) for (p,) in rows(by_pos, "pct_change")] == [50.0, 80.0, None, 20.0]


def test_ranked_yoy_ties_by_name(sales):
    got = rows(rankings.ranked_yoy(sales, Y).orderBy("rank"), "member", "current_value", "previous_value", "trend")
    assert got == [
        ("Texas", 1500.0, 1000.0, "up"),
        ("California", 500.0, 500.0, "down"),
        ("District of Columbia", 400.0, 0.0, "down"),
        ("New York", 300.0, 0.0, "down"),
        ("Ohio", 150.0, 0.0, "down"),
    ]
    assert rankings.leader_threshold(sales, Y).first().threshold == pytest.approx(1050.0)


def test_best_worst_counts_lapsed_state_as_zero(sales):
    got = {r.kind: (r.state, r.value) for r in rankings.best_worst_state(sales, Y).collect()}
    assert got == {"best": ("Texas", 1500.0), "worst": ("Oregon", 0.0)}


def test_state_map_and_averages(sales, lookup):
    got = {r.state_code: r.pct_change for r in geo.state_map_yoy(sales, lookup, Y).collect()}
    assert got == {"TX": 50.0, "CA": 0.0, "NY": None, "OH": None, "OR": None, "UT": None}
    assert round(geo.mapped_state_average(sales, lookup, Y).first().mapped_average, 2) == 433.33
    nat = {r.metric: r.national_average for r in aggregates.national_average(sales, Y).collect()}
    assert nat["revenue"] == 500.0 and nat["quantity"] == 2.0


def test_region_yoy_zero_base(sales):
    got = {r.region: (r.current_value, r.previous_value, r.pct_change, r.trend) for r in compare.region_yoy(sales, Y).collect()}
    assert got == {
        "Central": (1500.0, 1000.0, 50.0, "up"),
        "East": (850.0, 0.0, None, "up"),
        "West": (650.0, 1000.0, -35.0, "down"),
    }
    q = {r.region: r.trend for r in compare.region_yoy(sales, Y, "quantity").collect()}
    assert q["Central"] == "up"


def test_category_yoy_fixed_list(sales):
    got = rows(compare.category_yoy(sales, Y).orderBy("position"), "category", "current_value", "previous_value", "pct_change")
    assert [(c, v, p, round(x, 2)) for c, v, p, x in got] == [
        ("Furniture", 1750.5, 1000.0, 75.05),
        ("Office Supplies", 0.0, 500.0, -100.0),
        ("Technology", 1099.5, 500.0, 119.9),
    ]


def test_shipping_days(sales):
    got = dict(rows(filters.shipping_days(sales).where(F.col("order_id").isin("O-07", "O-08", "O-12")), "order_id", "shipping_days"))
    assert got == {"O-07": 0, "O-08": 3, "O-12": None}


@pytest.mark.parametrize("year", [2020, 2030])
def test_years_without_predecessor_or_rows(sales, lookup, year):
    assert len(compare.kpi_yoy(sales, year).collect()) == 4
    compare.region_yoy(sales, year).collect()
    series.monthly_series(sales, year).collect()
    rankings.best_worst_state(sales, year).collect()
    geo.mapped_state_average(sales, lookup, year).collect()
    assert filters.filter_year(sales, year).count() == (1 if year == 2020 else 0)


def test_customer_retention(sales):
    r = compare.customer_retention(sales, Y).first()
    assert (r.customers, r.previous_customers, r.retained, r.new, r.lapsed) == (4, 3, 2, 2, 1)
    assert round(r.retention_pct, 2) == 66.67


def test_sub_category_yoy(sales):
    got = {r.sub_category: (r.current_value, r.previous_value, r.trend) for r in compare.sub_category_yoy(sales, Y).collect()}
    assert got["Chairs"] == (1350.5, 1000.0, "up")
    assert got["Paper"] == (0.0, 500.0, "down")
    assert got["Repair"] == (150.0, 0.0, "up")


def test_overview_of_an_empty_table(spark, lookup):
    from orderlens.plans import overview
    from orderlens.schema import ORDER_ROWS_SCHEMA

    empty = spark.createDataFrame([], ORDER_ROWS_SCHEMA)
    years = overview.recent_year_list(empty)
    assert years == []
    assert overview.overview_recent_years(empty, lookup, years).count() == 0
    assert filters.latest_year(empty).first().latest_year is None


def test_overview_sections(sales, lookup):
    from orderlens.plans import overview

    df = overview.overview_report(sales, lookup, Y, "revenue")
    sections = {r.section for r in df.select("section").distinct().collect()}
    assert sections == {
        "kpi", "sparkline", "months", "states", "state_map", "categories", "regions",
        "national_average", "best_state", "worst_state",
    }
    best = df.where("section = 'best_state'").first()
    assert (best.member, best.current_value) == ("Texas", 1500.0)
    nat = df.where("section = 'national_average' AND metric = 'revenue'").first()
    assert nat.current_value == 500.0


@pytest.mark.parametrize("metric", ["revenue", "customers"])
def test_overview_for_one_metric_equals_the_all_metric_overview(spark, data_root, metric):
    from table_rows import sorted_rows
    from orderlens.plans import overview
    from orderlens.sources.tables import read_order_rows

    tables = f"{data_root}/sf0.001"
    sales = read_order_rows(spark, tables)
    lookup = read_state_lookup(spark, tables)
    one = overview.overview_sections(sales, lookup, [2020, 2021], [metric])
    every = overview.overview_sections(sales, lookup, [2020, 2021]).where(F.col("report_metric") == metric)
    assert sorted_rows(one.collect()) == sorted_rows(every.collect())


def test_shipping_time_by_mode(sales):
    got = {r.ship_mode: r for r in filters.shipping_time_by_mode(sales, Y).collect()}
    assert set(got) == {"Standard", "Express"}
    std = got["Standard"]
    # O-06 twice (4 days), O-08 (3), O-10 (3), O-11 (2); O-12 has no ship date.
    assert (std.lines, std.dated_lines, std.min_days, std.max_days, std.shipped_before_order) == (6, 5, 2, 4, 0)
    assert std.avg_days == pytest.approx(16 / 5)
    exp = got["Express"]
    assert (exp.lines, exp.avg_days, exp.min_days, exp.max_days) == (2, 1.0, 0, 2)
