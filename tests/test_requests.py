"""Validation of analysts' report requests. The requests and user names are
made up for the test."""

import datetime as dt
from decimal import Decimal

from orderlens.plans.requests import serve_report_requests
from orderlens.schema import ORDER_ROWS_SCHEMA, REPORT_REQUESTS_SCHEMA

AT = dt.datetime(2021, 10, 1, 9, 0)


def order(day, revenue, customer):
    return ("O", day, None, None, customer, None, None, None, "Texas", None, None, None, Decimal(revenue), 1, None)


def test_requests_are_validated_in_order(spark):
    sales = spark.createDataFrame(
        [
            order(dt.date(2020, 5, 1), "100.00", "C1"),
            order(dt.date(2021, 5, 1), "150.00", "C1"),
            order(dt.date(2021, 6, 1), "50.00", "C2"),
        ],
        ORDER_ROWS_SCHEMA,
    )
    requests = spark.createDataFrame(
        [
            (1, AT, "ana", " Overview ", "2021", "Revenue"),
            (2, AT, "ana", "insights", " 2020", " customers "),
            (3, AT, "ana", "records", "", None),
            (4, AT, "ana", "map", "2021", "Revenue"),
            (5, AT, "ana", None, "2021", "Revenue"),
            (6, AT, "ana", "overview", "2020.0", "Margin"),
            (7, AT, "ana", "overview", "20x1", "Revenue"),
            (8, AT, "ana", "overview", "2021", "Customer ID"),
            (9, AT, "ana", "overview", "2035", "quantity"),
            (10, AT, "ana", "overview", "2020", "profit"),
        ],
        REPORT_REQUESTS_SCHEMA,
    )
    got = {r.request_id: r for r in serve_report_requests(requests, sales).collect()}
    assert (got[1].view, got[1].year, got[1].metric, got[1].status) == ("overview", 2021, "revenue", "ok")
    assert (got[1].current_value, got[1].previous_value, got[1].pct_change) == (200.0, 100.0, 100.0)
    assert (got[2].year, got[2].metric, got[2].current_value, got[2].previous_value) == (2020, "customers", 1.0, 0.0)
    assert got[2].pct_change == 0.0
    # An empty year means the latest order year; an empty metric means revenue.
    assert (got[3].year, got[3].metric, got[3].current_value) == (2021, "revenue", 200.0)
    assert (got[4].status, got[4].view, got[4].current_value) == ("bad_view", None, None)
    assert got[5].status == "bad_view"
    # The first failing check wins: the year is checked before the metric.
    assert (got[6].status, got[6].year, got[6].metric) == ("bad_year", None, None)
    assert got[7].status == "bad_year"
    assert (got[8].status, got[8].metric) == ("bad_metric", None)
    assert (got[9].status, got[9].current_value, got[9].previous_value, got[9].pct_change) == ("ok", 0.0, 0.0, 0.0)
    assert got[10].status == "ok" and got[10].current_value == 0.0
