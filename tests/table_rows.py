"""Row normalisation for comparing results of Spark and DuckDB."""

import datetime
import decimal
import math


def normalise(value):
    """A value in a form that compares equal across Spark and DuckDB results."""
    if value is None:
        return None
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None).isoformat()
    if hasattr(value, "tolist"):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def sorted_rows(rows):
    norm = [tuple(normalise(v) for v in r) for r in rows]
    return sorted(norm, key=lambda r: tuple((v is None, str(v)) for v in r))
