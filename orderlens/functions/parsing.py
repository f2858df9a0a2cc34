"""Column expressions that turn delivered order text into typed values.

Every function takes and returns a :class:`~pyspark.sql.Column`, so cleaning
stays inside Spark's generated code: no Python runs per row. Unreadable text
gives NULL instead of failing the job (the session may run in ANSI mode, so
only ``try_*`` conversions are used).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.schema import MONEY

# Text that delivered files use to mean "no value".
NULL_MARKERS = ("NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

# An optionally signed decimal number such as 12, -5.00, +.5 or 1.2345.
_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
_WHOLE = r"[+-]?[0-9]+(\.0+)?"
_US_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
_ISO_DATE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _says_nothing(c: Column) -> Column:
    # One lookup instead of nine comparisons: a line has fifteen values, and Java
    # never compiles a method as long as all these comparisons make it.
    return F.array_contains(F.lit(["", *NULL_MARKERS]), c)


def is_null_marker(c: Column | str) -> Column:
    """True when the text is NULL, empty or one of :data:`NULL_MARKERS`."""
    c = _col(c)
    return c.isNull() | _says_nothing(c)


def null_if_marker(c: Column | str) -> Column:
    """The text unchanged, or NULL when it only says that there is no value."""
    c = _col(c)
    return F.when(~_says_nothing(c), c)


def _money_rest(c: Column) -> Column:
    return F.trim(F.translate(c, "$,", ""))


def parse_revenue(c: Column | str) -> Column:
    """Revenue text to ``decimal(18,4)``.

    Dollar signs and commas are deleted; the trimmed rest must be a plain,
    optionally signed number. Anything else, parentheses included, is NULL.
    """
    rest = _money_rest(null_if_marker(c))
    return F.when(rest.rlike("^" + _NUMBER + "$"), rest.try_cast(MONEY))


def parse_profit(c: Column | str) -> Column:
    """Accounting profit text to ``decimal(18,4)``: ``(20.00)`` is a loss of 20."""
    rest = _money_rest(null_if_marker(c))
    inner = F.trim(F.substring(rest, F.lit(2), F.length(rest) - 2))
    wrapped = rest.startswith("(") & rest.endswith(")") & (F.length(rest) >= 2)
    return (
        F.when(wrapped & inner.rlike("^" + _NUMBER + "$"), -inner.try_cast(MONEY))
        .when(~wrapped & rest.rlike("^" + _NUMBER + "$"), rest.try_cast(MONEY))
    )


def parse_quantity(c: Column | str) -> Column:
    """Quantity text to ``bigint``: a trimmed, optionally signed whole number (``2.0`` too)."""
    t = F.trim(null_if_marker(c))
    whole = F.substring_index(t, ".", 1)
    return F.when(t.rlike("^" + _WHOLE + "$"), whole.try_cast("bigint"))


def parse_date(c: Column | str) -> Column:
    """Date text to ``date``: ``M/d/yyyy`` first, then ``yyyy-MM-dd``, else NULL.

    A pattern check picks the format before parsing, so only four-digit years
    are read and no text is parsed twice. Impossible dates such as
    ``2019-13-01`` or ``2/30/2020`` are NULL.
    """
    t = F.trim(null_if_marker(c))
    return F.when(t.rlike(_US_DATE), F.try_to_date(t, "M/d/yyyy")).when(
        t.rlike(_ISO_DATE), F.try_to_date(t, "yyyy-MM-dd")
    )


def is_bad(text: Column | str, parsed: Column) -> Column:
    """True when a value was given (not NULL, empty or a marker) yet did not parse."""
    return ~is_null_marker(text) & parsed.isNull()
