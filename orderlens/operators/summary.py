"""The shared core of every report: metrics by year and dimension, side by side.

Nearly every report has one shape: aggregate a metric by a dimension for a
year and the year before, put the two beside each other, then derive a
change, a rank or a label. This module does the first two steps for any set
of dimensions and metrics in one pass over the order lines:

1. keep the rows of the years needed, with a literal date range that Spark
   pushes into the Parquet scan;
2. group by ``(year, dimension)`` for each dimension at once. Only this step
   shuffles data that grows with the fact table. Without distinct customers,
   partial (map-side) aggregation runs before the shuffle, so a hot state is
   reduced to one row per map task before it moves. With them, and several
   dimensions, lines are dealt out by customer first, in as many tasks as
   their number asks for; very large customers are spread over all tasks;
3. fold the years: each row of the tiny per-year aggregate is emitted twice,
   as its own year and as the year after, and grouped again, which gives each
   target year its own values beside the values of the year before.

Members that are NULL are dropped after grouping, so totals still include
rows that lack a dimension value.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.calendar import order_month, order_year, where_years
from orderlens.functions.metrics import METRICS, as_value, check_metrics, metric_agg

DIMENSIONS = ("month", "state", "segment", "ship_mode", "region", "category", "sub_category")
TOTAL = "total"

# Lines that one task groups by customer and member, at about 0.7 KB of memory each.
LINES_OF_A_TASK = 100_000
MOST_LINES_OF_A_TASK = 1_000_000
# Up to this many partitions Spark writes a shuffle without holding its rows in memory.
UNSORTED_PARTITIONS = 200


def _check_dims(dims: Iterable[str]) -> tuple[str, ...]:
    dims = tuple(dims)
    for d in dims:
        if d not in DIMENSIONS:
            raise ValueError(f"unknown dimension {d!r}; expected one of {DIMENSIONS}")
    return dims


def _source_columns(dims: Sequence[str], metrics: Sequence[str]) -> list[Column]:
    cols = [order_year().alias("year")]
    for d in dims:
        cols.append(order_month().alias("month") if d == "month" else F.col(d))
    for m in metrics:
        cols.append(F.col("customer_id") if m == "customers" else F.col(m))
    return cols


def _customer_sizes(rows: DataFrame) -> tuple[int, list[str]]:
    """The number of lines, and the customers with too many of them for one task."""
    sizes = rows.groupBy("customer_id").agg(F.count(F.lit(1)).alias("lines"))
    large = F.collect_list(F.when(F.col("lines") > MOST_LINES_OF_A_TASK, F.col("customer_id")))
    found = sizes.agg(F.sum("lines").alias("lines"), large.alias("large")).first()
    return found["lines"] or 0, found["large"]


def _tasks_for(lines: int) -> int:
    """Tasks that group ``lines`` lines, so that the size of a task does not grow with the table."""
    return max(1, min(lines // LINES_OF_A_TASK, UNSORTED_PARTITIONS), lines // MOST_LINES_OF_A_TASK)


def _breakdown_by_customer(rows: DataFrame, dims: Sequence[str], metrics: Sequence[str], total: bool) -> DataFrame:
    """:func:`breakdown` over several dimensions with distinct customers.

    A task holds a group for each customer and member it meets. All lines of a
    customer go to one task, which then counts the customer for good: these
    groups are never shuffled, only their sums per member are. Lines without a
    customer and those of very large customers are spread over all tasks; such
    customers are few and are told apart at the end.
    """
    lines, large = _customer_sizes(rows)
    tasks = _tasks_for(lines)
    customer = F.col("customer_id")
    part = F.when(customer.isNull() | customer.isin(large), F.pmod(F.xxhash64(*rows.columns), F.lit(tasks)))
    dealt = rows.withColumn("_part", part).repartition(tasks, "customer_id", "_part")

    sums = [m for m in metrics if m != "customers"]
    members = [F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("member")) for d in dims]
    if total:
        members.append(F.struct(F.lit(TOTAL).alias("dimension"), F.lit(None).cast("string").alias("member")))
    per_customer = (
        dealt.select("year", "customer_id", "_part", *sums, F.inline(F.array(*members)))
        .where((F.col("dimension") == TOTAL) | F.col("member").isNotNull())
        .groupBy("year", "dimension", "member", "customer_id", "_part")
        .agg(F.count(F.lit(1)).alias("rows"), *[metric_agg(m).alias(m) for m in sums])
    )
    spread = F.col("_part").isNotNull()
    values = {m: F.sum(m).cast(per_customer.schema[m].dataType) for m in sums}
    values["customers"] = F.count(F.when(~spread, customer)) + F.count_distinct(F.when(spread, customer))
    return per_customer.groupBy("year", "dimension", "member").agg(
        F.sum("rows").alias("rows"), *[values[m].alias(m) for m in metrics]
    )


def breakdown(
    sales: DataFrame,
    dims: Iterable[str] = (),
    metrics=None,
    years: tuple[int, int] | None = None,
    total: bool = False,
) -> DataFrame:
    """Metrics per ``(year, dimension, member)`` in one aggregation.

    Returns ``year, dimension, member, rows`` plus one native-typed column per
    metric (NULL for a sum of nothing but NULLs). ``member`` is text (months
    as '1' .. '12'). With ``total`` a row with dimension 'total' and a NULL
    member holds each year's totals. ``years`` is an inclusive
    ``(first, last)`` range of order years; rows without an order date never
    belong to a year.
    """
    dims = _check_dims(dims)
    metrics = check_metrics(metrics)
    if years is None:
        rows = sales.where(F.col("order_date").isNotNull())
    else:
        rows = where_years(sales, years[0], years[1])
    rows = rows.select(*_source_columns(dims, metrics))
    aggs = [F.count(F.lit(1)).alias("rows")] + [metric_agg(m).alias(m) for m in metrics]

    sets = ([["year"]] if total else []) + [["year", d] for d in dims]
    if not sets:
        raise ValueError("breakdown needs at least one dimension or total=True")
    if len(sets) > 1 and "customers" in metrics:
        return _breakdown_by_customer(rows, dims, metrics, total)
    if len(sets) == 1:
        grouped = rows.groupBy(*sets[0]).agg(*aggs)
        if dims:
            dimension, member = F.lit(dims[0]), F.col(dims[0]).cast("string")
        else:
            dimension, member = F.lit(TOTAL), F.lit(None).cast("string")
    else:
        flags = [F.grouping(d).alias(f"_g_{d}") for d in dims]
        grouped = rows.groupingSets(sets, "year", *dims).agg(*aggs, *flags)
        dimension, member = F.lit(TOTAL), F.lit(None).cast("string")
        for d in reversed(dims):
            grouped_by_d = F.col(f"_g_{d}") == 0
            dimension = F.when(grouped_by_d, F.lit(d)).otherwise(dimension)
            member = F.when(grouped_by_d, F.col(d).cast("string")).otherwise(member)

    out = grouped.select(
        F.col("year"),
        dimension.alias("dimension"),
        member.alias("member"),
        F.col("rows"),
        *[F.col(m) for m in metrics],
    )
    return out.where((F.col("dimension") == TOTAL) | F.col("member").isNotNull())


def fold_years(per_year: DataFrame, metrics=None, targets: Sequence[int] | None = None) -> DataFrame:
    """Put each target year's values beside those of the year before.

    ``per_year`` is the output of :func:`breakdown`. The result has one row
    per ``(year, dimension, member)`` present in the target year or the year
    before: ``current_rows`` / ``previous_rows`` (0 when absent) and
    ``current_<metric>`` / ``previous_<metric>`` as doubles (0 when absent).
    With ``targets`` None every year with rows in either role is kept.
    """
    metrics = check_metrics(metrics)
    # Each per-year row serves twice: as the current values of its own year
    # and as the previous values of the next year. A generator emits both
    # roles in one pass, so the aggregate below is computed once.
    roles = F.array(
        F.struct(F.col("year").alias("target"), F.lit(0).alias("role")),
        F.struct((F.col("year") + 1).alias("target"), F.lit(1).alias("role")),
    )
    both = per_year.select("dimension", "member", "rows", *metrics, F.explode(roles).alias("_r")).select(
        F.col("_r.target").alias("year"), F.col("_r.role").alias("_role"), "dimension", "member", "rows", *metrics
    )
    if targets is not None:
        both = both.where(F.col("year").isin([int(t) for t in targets]))

    def pick(role: int, c: str) -> Column:
        return F.max(F.when(F.col("_role") == role, F.col(c)))

    aggs = [
        F.coalesce(pick(0, "rows"), F.lit(0)).alias("current_rows"),
        F.coalesce(pick(1, "rows"), F.lit(0)).alias("previous_rows"),
    ]
    for m in metrics:
        aggs.append(as_value(pick(0, m)).alias(f"current_{m}"))
        aggs.append(as_value(pick(1, m)).alias(f"previous_{m}"))
    return both.groupBy("year", "dimension", "member").agg(*aggs)


def compare_years(
    sales: DataFrame,
    year: int,
    dims: Iterable[str] = (),
    metrics=None,
    total: bool = False,
) -> DataFrame:
    """Members of ``year`` or ``year - 1`` with both years' metrics (wide form)."""
    per_year = breakdown(sales, dims, metrics, years=(year - 1, year), total=total)
    return fold_years(per_year, metrics, targets=[year])


def to_long(wide: DataFrame, metrics=None, keep: Sequence[str] = ()) -> DataFrame:
    """Wide ``current_<m>`` / ``previous_<m>`` columns to one row per metric."""
    metrics = check_metrics(metrics)
    entries = F.array(
        *[
            F.struct(
                F.lit(m).alias("metric"),
                F.col(f"current_{m}").alias("current_value"),
                F.col(f"previous_{m}").alias("previous_value"),
            )
            for m in metrics
        ]
    )
    keys = [c for c in ("year", "dimension", "member", "current_rows", "previous_rows") if c in wide.columns]
    return wide.select(*keys, *keep, F.inline(entries))


def compare_long(
    sales: DataFrame,
    year: int,
    dims: Iterable[str] = (),
    metrics=None,
    total: bool = False,
) -> DataFrame:
    """:func:`compare_years` with one row per metric."""
    return to_long(compare_years(sales, year, dims, metrics, total), metrics)


def year_totals(sales: DataFrame, year: int, metrics=None) -> DataFrame:
    """Exactly one row with ``current_<m>`` and ``previous_<m>`` totals.

    Empty years give zeros. Rows are grouped by year first (one distinct
    aggregate), then a global aggregate over at most two rows folds them, so
    the result exists even when both years are empty.
    """
    metrics = check_metrics(metrics)
    per_year = breakdown(sales, (), metrics, years=(year - 1, year), total=True)

    def pick(y: int, c: str) -> Column:
        return F.max(F.when(F.col("year") == y, F.col(c)))

    aggs = [
        F.coalesce(pick(year, "rows"), F.lit(0)).alias("current_rows"),
        F.coalesce(pick(year - 1, "rows"), F.lit(0)).alias("previous_rows"),
    ]
    for m in metrics:
        aggs.append(as_value(pick(year, m)).alias(f"current_{m}"))
        aggs.append(as_value(pick(year - 1, m)).alias(f"previous_{m}"))
    return per_year.agg(*aggs)


__all__ = [
    "DIMENSIONS",
    "METRICS",
    "TOTAL",
    "breakdown",
    "fold_years",
    "compare_years",
    "compare_long",
    "to_long",
    "year_totals",
]
