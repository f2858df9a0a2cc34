"""Properties checked on random small order tables built by the test.

Customer IDs, states and amounts are made up; states include a padded
variant and NULLs on purpose."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderlens.functions.parsing import parse_profit, parse_revenue
from orderlens.operators import aggregates, compare
from orderlens.plans.insights import insights_report
from orderlens.schema import ORDER_ROWS_SCHEMA

Y = 2021
STATES = ["Texas", "Texas ", "Ohio", "Utah", None]
CUSTOMERS = ["C1", "C2", "C3", "C4", None]
money = st.one_of(st.none(), st.integers(-100000, 100000).map(lambda c: Decimal(c).scaleb(-2)))
dates = st.one_of(st.none(), st.dates(dt.date(2019, 11, 1), dt.date(2021, 12, 31)))


@st.composite
def order_row(draw):
    return (
        "O-1", draw(dates), None, draw(st.sampled_from(["First Class", "Same Day", None])),
        draw(st.sampled_from(CUSTOMERS)), None, draw(st.sampled_from(["Consumer", "Corporate", None])), None,
        draw(st.sampled_from(STATES)), draw(st.sampled_from(["East", "West", None])),
        draw(st.sampled_from(["Furniture", "Technology", "Services", None])), None,
        draw(money), draw(st.one_of(st.none(), st.integers(-3, 20))), draw(money),
    )


tables = st.lists(order_row(), min_size=0, max_size=40)
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def brute_state_yoy(rows, year):
    cur, prev, seen = defaultdict(Decimal), defaultdict(Decimal), set()
    for r in rows:
        d, state, revenue = r[1], r[8], r[12]
        if d is None or state is None or d.year not in (year, year - 1):
            continue
        seen.add(state)
        target = cur if d.year == year else prev
        target[state] += revenue or Decimal(0)
    return {s: (float(cur[s]), float(prev[s])) for s in seen}


@SETTINGS
@given(rows=tables)
def test_state_yoy_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, ORDER_ROWS_SCHEMA)
    got = {r.state: (r.current_value, r.previous_value) for r in compare.state_yoy(df, Y).collect()}
    assert got == brute_state_yoy(rows, Y)


@SETTINGS
@given(rows=tables)
def test_additive_breakdowns_add_up_to_totals(spark, rows):
    df = spark.createDataFrame(rows, ORDER_ROWS_SCHEMA)
    cube = compare.breakdown_cube(df, Y).where(F.col("year") == Y)
    totals = aggregates.kpi_totals(df, Y).first()
    year_rows = df.where(F.year("order_date") == Y)
    for dim in ("state", "segment", "ship_mode", "region", "category"):
        for metric in ("revenue", "quantity", "profit"):
            part = cube.where((F.col("dimension") == dim) & (F.col("metric") == metric))
            members = part.agg(F.sum("value")).first()[0] or 0.0
            null_part = year_rows.where(F.col(dim).isNull()).agg(F.sum(metric)).first()[0] or 0
            assert round(members + float(null_part), 4) == round(float(totals[metric]), 4)
    customers_by_month = cube.where("dimension = 'month' AND metric = 'customers'").agg(F.sum("value")).first()[0] or 0
    assert customers_by_month >= totals["customers"]


@SETTINGS
@given(rows=tables)
def test_results_do_not_depend_on_partitioning(spark, rows):
    df = spark.createDataFrame(rows, ORDER_ROWS_SCHEMA)
    a = sorted(map(tuple, insights_report(df.coalesce(1), Y).collect()))
    b = sorted(map(tuple, insights_report(df.repartition(7), Y).collect()))
    assert a == b


def format_money(d: Decimal, style: str) -> str:
    """Money text as delivered files write it."""
    body = f"{abs(d):,.2f}"
    if d < 0:
        return {"minus": f"-${body}", "paren": f"(${body})", "inner": f"$({body})"}[style]
    return f"${body}"


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.integers(-10**12, 10**12).map(lambda c: Decimal(c).scaleb(-2)), min_size=1, max_size=30),
       style=st.sampled_from(["minus", "paren", "inner"]))
def test_money_text_round_trip(spark, values, style):
    texts = [format_money(v, style) for v in values]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [(r.p, r.r) for r in df.select(parse_profit("t").alias("p"), parse_revenue("t").alias("r")).collect()]
    for v, (profit, revenue) in zip(values, got):
        assert profit == v
        assert revenue == (v if v >= 0 or style == "minus" else None)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    days=st.lists(st.dates(dt.date(1900, 1, 1), dt.date(2099, 12, 31)), min_size=1, max_size=30),
    pad=st.booleans(),
)
def test_date_text_round_trip(spark, days, pad):
    from orderlens.functions.parsing import parse_date

    def us(d):
        return f"{d.month:02d}/{d.day:02d}/{d.year}" if pad else f"{d.month}/{d.day}/{d.year}"

    texts = [us(d) for d in days] + [d.isoformat() for d in days]
    # Day 31 of a month that is shorter, written both ways, is not a date.
    texts += [f"{d.month}/31/{d.year}" for d in days if d.month in (2, 4, 6, 9, 11)]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(parse_date("t").alias("d")).collect()]
    expected = days + days + [None for d in days if d.month in (2, 4, 6, 9, 11)]
    assert got == expected


def brute_customers(rows, year, dim_index):
    cur, prev, seen = defaultdict(set), defaultdict(set), set()
    for r in rows:
        d, member, customer = r[1], r[dim_index], r[4]
        if d is None or member is None or d.year not in (year, year - 1):
            continue
        seen.add(member)
        if customer is not None:
            (cur if d.year == year else prev)[member].add(customer)
    return {m: (float(len(cur[m])), float(len(prev[m]))) for m in seen}


@SETTINGS
@given(rows=tables)
def test_distinct_customers_match_brute_force(spark, rows):
    df = spark.createDataFrame(rows, ORDER_ROWS_SCHEMA)
    states = {r.state: (r.current_value, r.previous_value) for r in compare.state_yoy(df, Y, "customers").collect()}
    assert states == brute_customers(rows, Y, 8)
    regions = {r.region: (r.current_value, r.previous_value) for r in compare.region_yoy(df, Y, "customers").collect()}
    assert regions == brute_customers(rows, Y, 9)
    total = aggregates.kpi_totals(df, Y).first().customers
    assert total == len({r[4] for r in rows if r[1] is not None and r[1].year == Y and r[4] is not None})


@SETTINGS
@given(rows=tables)
def test_year_column_never_changes_results(spark, rows):
    from orderlens.operators import filters

    df = spark.createDataFrame(rows, ORDER_ROWS_SCHEMA)
    with_year = filters.calendar_columns(df).drop("month")
    jobs = (compare.state_yoy, compare.customer_retention, aggregates.kpi_totals)
    for job in jobs:
        assert sorted(map(tuple, job(df, Y).collect())) == sorted(map(tuple, job(with_year, Y).collect()))
    assert filters.filter_year(with_year, Y).count() == filters.filter_year(df, Y).count()
