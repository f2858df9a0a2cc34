"""Display text for report values, written as Spark expressions.

Rounding is half to even and happens before formatting, so
``format_number`` only inserts separators. Money puts the minus sign after
the dollar sign ('$-50').
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _plain_zero(c: Column) -> Column:
    # Adding 0.0 turns a negative zero left by rounding into 0.0, so it never prints as '-0'.
    return c + F.lit(0.0)


def number_label(value: Column, places: int, exact: bool = False) -> Column:
    """The value rounded half to even, with ',' thousands separators.

    With ``exact`` the value keeps its decimal type while rounding, so large
    stored amounts print every cent.
    """
    if exact:
        return F.format_number(F.bround(value, places), places)
    return F.format_number(_plain_zero(F.bround(value.cast("double"), places)), places)


def money_label(value: Column, places: int, exact: bool = False) -> Column:
    """'$' then the rounded value with separators; the minus follows the '$'."""
    return F.concat(F.lit("$"), number_label(value, places, exact))


def thousands_label(value: Column) -> Column:
    """Money in thousands: '$733K', '$-5K'."""
    return F.concat(F.lit("$"), number_label(value.cast("double") / F.lit(1000.0), 0), F.lit("K"))


def count_label(value: Column) -> Column:
    """A whole number with ',' separators: '12,476'."""
    return number_label(value, 0)


def percent_label(pct: Column) -> Column:
    """Signed percent with two decimals and no separators: '-4.67%', '1234.50%'."""
    text = F.translate(number_label(pct, 2), ",", "")
    return F.concat(text, F.lit("%"))


def ranking_money_label(value: Column) -> Column:
    """Money for rankings: whole dollars from 1 up, cents below, so every loss shows cents."""
    v = value.cast("double")
    return F.when(v >= 1, money_label(v, 0)).otherwise(money_label(v, 2))


def metric_label(metric: str, value: Column) -> Column:
    """A metric value to 0 places; '$' for revenue and profit only."""
    if metric in ("revenue", "profit"):
        return money_label(value, 0)
    return number_label(value, 0)


def date_label(d: Column) -> Column:
    """'MM/dd/yyyy' with leading zeros; NULL stays NULL."""
    return F.date_format(d, "MM/dd/yyyy")


def days_label(days: Column) -> Column:
    """'4 days', '0 days', '-2 days'; NULL stays NULL."""
    return F.concat(days.cast("string"), F.lit(" days"))
