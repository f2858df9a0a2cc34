"""Percent change and trend rules of the year-over-year reports.

The change is ``(current - previous) / previous * 100`` with a *signed*
previous value, so a move from -200 to 200 reads -200%. Reports differ only in
what a zero base means, which is the ``policy``:

* ``zero``: 0 when previous is 0;
* ``unguarded``: NULL when previous is 0 (or NULL);
* ``both_nonzero``: NULL when either value is 0;
* ``positive_base``: 0 unless previous is greater than 0.

Division goes through ``try_divide`` so a zero base never raises or produces
infinity or NaN.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POLICIES = ("zero", "unguarded", "both_nonzero", "positive_base")


def cur() -> Column:
    """The ``current_value`` column of a comparison table."""
    return F.col("current_value")


def prev() -> Column:
    """The ``previous_value`` column of a comparison table."""
    return F.col("previous_value")


def raw_change(cur: Column, prev: Column) -> Column:
    """(cur - prev) / prev * 100, NULL when prev is 0 or NULL."""
    return F.try_divide(cur - prev, prev) * F.lit(100.0)


def pct_change(cur: Column, prev: Column, policy: str = "zero") -> Column:
    r = raw_change(cur, prev)
    if policy == "zero":
        return F.when(prev == 0, F.lit(0.0)).otherwise(r)
    if policy == "unguarded":
        return r
    if policy == "both_nonzero":
        return F.when((cur != 0) & (prev != 0), r)
    if policy == "positive_base":
        return F.when(prev > 0, r).otherwise(F.lit(0.0))
    raise ValueError(f"unknown change policy {policy!r}; expected one of {POLICIES}")


def trend_strict(pct: Column) -> Column:
    """'up' when the change is above 0, else 'down' (a missing change is down)."""
    return F.when(pct > 0, F.lit("up")).otherwise(F.lit("down"))


def trend_zero_base_up(pct: Column, cur: Column, prev: Column) -> Column:
    """'up' when the change is above 0, or the base is 0 and the value grew."""
    return F.when((pct > 0) | ((prev == 0) & (cur > 0)), F.lit("up")).otherwise(F.lit("down"))


def trend_zero_counts_up(pct: Column, cur: Column, prev: Column) -> Column:
    """'up' when the change is 0 or more, or the base is 0 and the value grew."""
    return F.when((pct >= 0) | ((prev == 0) & (cur > 0)), F.lit("up")).otherwise(F.lit("down"))
