"""The four report metrics and the aggregate expression behind each.

revenue, quantity and profit are sums that skip NULLs; customers is the
exact number of distinct non-NULL customer IDs, which does not add up across
groups. Sums run on the stored decimal and integer types, so the result does
not depend on how rows are split into partitions; values are cast to double
only at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

METRICS = ("revenue", "quantity", "profit", "customers")
ADDITIVE = ("revenue", "quantity", "profit")
MONEY_METRICS = ("revenue", "profit")


def check_metric(metric: str) -> str:
    m = (metric or "revenue").strip().lower()
    if m not in METRICS:
        raise ValueError(f"unknown metric {metric!r}; expected one of {METRICS}")
    return m


def check_metrics(metrics) -> tuple[str, ...]:
    if metrics is None:
        return METRICS
    if isinstance(metrics, str):
        metrics = (metrics,)
    out = tuple(check_metric(m) for m in metrics)
    return tuple(m for m in METRICS if m in out)


def metric_agg(metric: str) -> Column:
    """Native-typed aggregate of one metric (NULL for a sum over no values)."""
    if metric == "customers":
        return F.count_distinct("customer_id")
    return F.sum(metric)


def as_value(c: Column) -> Column:
    """A metric aggregate as a double, 0 where there was nothing to add."""
    return F.coalesce(c.cast("double"), F.lit(0.0))


def metric_value(metric: str) -> Column:
    """The metric as a double value: a sum over no values is 0."""
    return as_value(metric_agg(metric))
