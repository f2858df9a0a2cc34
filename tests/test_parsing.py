"""Text cleaning on hand-made values, including junk seen in delivered files."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlens.functions.parsing import is_bad, parse_date, parse_profit, parse_quantity, parse_revenue

MONEY_CASES = [
    # text, as revenue, as profit
    ("$1,234.50", Decimal("1234.50"), Decimal("1234.50")),
    ("-$5.00", Decimal("-5.00"), Decimal("-5.00")),
    ("($1,005.00)", None, Decimal("-1005.00")),
    ("$(5.00)", None, Decimal("-5.00")),
    ("($20.00)", None, Decimal("-20.00")),
    ("12", Decimal("12"), Decimal("12")),
    ("34.52", Decimal("34.52"), Decimal("34.52")),
    ("1.234,50", Decimal("1.2345"), Decimal("1.2345")),
    (" $7.10 ", Decimal("7.10"), Decimal("7.10")),
    ("tbd", None, None),
    ("N/A", None, None),
    ("NULL", None, None),
    ("--", None, None),
    ("", None, None),
    (None, None, None),
    ("1e5", None, None),
    ("()", None, None),
]


def one_column(spark, values, name="t"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_money(spark):
    df = one_column(spark, [c[0] for c in MONEY_CASES])
    got = df.select("t", parse_revenue("t").alias("r"), parse_profit("t").alias("p")).collect()
    by_text = {r.t: (r.r, r.p) for r in got}
    for text, revenue, profit in MONEY_CASES:
        assert by_text[text] == (revenue, profit), text


def test_huge_money_is_null_not_an_error(spark):
    df = one_column(spark, ["$123,456,789,012,345,678.00"])
    assert df.select(parse_revenue("t").alias("r")).first().r is None


@pytest.mark.parametrize(
    "text,expected",
    [
        ("1/5/2020", dt.date(2020, 1, 5)),
        ("01/05/2020", dt.date(2020, 1, 5)),
        ("12/31/2019", dt.date(2019, 12, 31)),
        ("2020-01-05", dt.date(2020, 1, 5)),
        (" 3/4/2021 ", dt.date(2021, 3, 4)),
        ("2020-02-29", dt.date(2020, 2, 29)),
        ("2021-02-29", None),
        ("2/30/2020", None),
        ("31/12/2019", None),
        ("2019-13-01", None),
        ("1/5/20", None),
        ("tbd", None),
        ("pending", None),
        ("n/a", None),
        ("", None),
        (None, None),
    ],
)
def test_dates(spark, text, expected):
    df = one_column(spark, [text])
    assert df.select(parse_date("t").alias("d")).first().d == expected


def test_quantity(spark):
    cases = {"3": 3, " 3": 3, "2.0": 2, "-1": -1, "+4": 4, "x": None, "2.5": None, "": None, "NA": None}
    df = one_column(spark, list(cases))
    got = {r.t: r.q for r in df.select("t", parse_quantity("t").alias("q")).collect()}
    assert got == cases


def test_bad_means_given_but_unreadable(spark):
    df = one_column(spark, ["tbd", "", None, "NA", "$5.00"])
    got = {r.t: r.b for r in df.select("t", is_bad("t", parse_revenue("t")).alias("b")).collect()}
    assert got == {"tbd": True, "": False, None: False, "NA": False, "$5.00": False}


def test_cleaning_never_uses_python(spark):
    df = one_column(spark, ["$1.00"]).select(parse_profit("t"), parse_date("t"), parse_quantity("t"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert df.select(F.lit(1)).count() == 1
