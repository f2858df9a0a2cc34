"""Rankings of states, segments and ship modes, their leaders and benchmarks,
best and worst states, and bar lengths relative to the largest member.

Ranking order is always value descending, ties broken by member name in
code-point order, so every rank is unique. Windows run over one aggregated
row per member, never over order lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.change import cur, pct_change, prev, trend_strict
from orderlens.functions.metrics import check_metric
from orderlens.operators.aggregates import member_spine, metric_by
from orderlens.operators.compare import dimension_yoy
from orderlens.operators.filters import STANDARD_CATEGORIES
from orderlens.operators.summary import compare_years

RANKED_DIMENSIONS = ("state", "segment", "ship_mode")
# Rankings of states show the first five; other dimensions show every member.
STATE_RANK_LIMIT = 5


def _rank(value: str, member: str) -> F.Column:
    return F.row_number().over(Window.orderBy(F.col(value).desc(), F.col(member).asc())).cast("int")


def ranked(sales: DataFrame, year: int, metric: str, dimension: str) -> DataFrame:
    """Every member of ``dimension`` in ``year`` with its value and rank."""
    m = metric_by(sales, year, metric, dimension)
    return m.select(_rank("value", dimension).alias("rank"), dimension, "value")


def top_states(sales: DataFrame, year: int, metric: str = "revenue", k: int = 5) -> DataFrame:
    """The ``k`` states with the highest value; ties at the cut are cut."""
    return ranked(sales, year, metric, "state").where(F.col("rank") <= k)


def ranked_segments(sales: DataFrame, year: int, metric: str = "revenue") -> DataFrame:
    return ranked(sales, year, metric, "segment")


def ranked_ship_modes(sales: DataFrame, year: int, metric: str = "revenue") -> DataFrame:
    return ranked(sales, year, metric, "ship_mode")


def rank_limit(dimension: str) -> int | None:
    return STATE_RANK_LIMIT if dimension == "state" else None


def ranked_yoy(sales: DataFrame, year: int, metric: str = "revenue", dimension: str = "state") -> DataFrame:
    """Members ranked in ``year`` beside their value the year before.

    Members present only the year before are absent; a new member has a
    previous value of 0, a change of 0 and is 'down'. States are cut to five.
    """
    if dimension not in RANKED_DIMENSIONS:
        raise ValueError(f"ranked dimension must be one of {RANKED_DIMENSIONS}")
    d = dimension_yoy(sales, year, metric, dimension).where(F.col("current_rows") > 0)
    out = d.select(_rank("current_value", "member").alias("rank"), "member", "current_value", "previous_value")
    limit = rank_limit(dimension)
    if limit is not None:
        out = out.where(F.col("rank") <= limit)
    pct = pct_change(cur(), prev(), "zero")
    return out.select(
        "rank", "member", "current_value", "previous_value", pct.alias("pct_change"), trend_strict(pct).alias("trend")
    )


def leader_flag(sales: DataFrame, year: int, metric: str = "revenue", dimension: str = "state") -> DataFrame:
    """Every member with its value; ``is_leader`` marks the top of the ranking."""
    r = ranked(sales, year, metric, dimension)
    return r.select(F.col(dimension).alias("member"), "value", (F.col("rank") == 1).alias("is_leader"))


def leader_threshold(sales: DataFrame, year: int, metric: str = "revenue", dimension: str = "state") -> DataFrame:
    """Every member beside a benchmark of 70% of the leader's value."""
    m = metric_by(sales, year, metric, dimension)
    threshold = F.lit(0.7) * F.max("value").over(Window.partitionBy())
    return m.select(F.col(dimension).alias("member"), "value", threshold.alias("threshold")).withColumn(
        "above", F.col("value") >= F.col("threshold")
    )


def best_worst_state(sales: DataFrame, year: int, metric: str = "revenue") -> DataFrame:
    """The best and the worst state of ``year``.

    Candidates are states with rows in the year or the year before; a state
    without rows in the year counts 0. Ties go to the name first in
    code-point order. Two ``min_by`` aggregates over one row per state pick
    both without a sort.
    """
    d = dimension_yoy(sales, year, metric, "state")
    picked = d.agg(
        F.min_by(F.struct(F.col("member"), cur()), F.struct(-cur(), F.col("member"))).alias("best"),
        F.min_by(F.struct(F.col("member"), cur()), F.struct(cur(), F.col("member"))).alias("worst"),
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(kind).alias("kind"),
                F.col(f"{kind}.member").alias("state"),
                F.col(f"{kind}.current_value").alias("value"),
            )
            for kind in ("best", "worst")
        ]
    )
    return picked.select(F.inline(entries)).where(F.col("state").isNotNull())


def share_of_max(
    sales: DataFrame,
    year: int,
    metric: str = "revenue",
    dimensions: Sequence[str] = ("category", "region"),
    categories: Sequence[str] = STANDARD_CATEGORIES,
) -> DataFrame:
    """Bar length of each category or region: its value over 1.2 times the largest.

    Categories are the listed ones (0 when absent); regions are those with
    rows in the year or the year before. NULL when the largest value is 0.
    One aggregation serves both dimensions; the listed categories are added
    by an outer join with the (parameter-sized) list.
    """
    metric = check_metric(metric)
    dims = [dimensions] if isinstance(dimensions, str) else list(dimensions)
    for d in dims:
        if d not in ("category", "region"):
            raise ValueError("share_of_max works on category or region")
    wide = compare_years(sales, year, dims, [metric])
    keep = F.col("dimension") == "region"
    if "category" in dims:
        keep = keep | ((F.col("dimension") == "category") & F.col("member").isin(list(categories)))
    values = wide.where(keep).select("dimension", "member", F.col(f"current_{metric}").alias("current_value"))
    if "category" in dims:
        listed = member_spine(sales, "member", categories).select(F.lit("category").alias("dimension"), "member")
        values = listed.join(values, ["dimension", "member"], "full")
    out = values.select("dimension", "member", F.coalesce(cur(), F.lit(0.0)).alias("current_value"))
    top = F.max(cur()).over(Window.partitionBy("dimension"))
    share = F.when(top != 0, F.try_divide(cur(), F.lit(1.2) * top))
    return out.select("dimension", "member", "current_value", share.alias("share"))


__all__ = [
    "RANKED_DIMENSIONS",
    "ranked",
    "top_states",
    "ranked_segments",
    "ranked_ship_modes",
    "ranked_yoy",
    "rank_limit",
    "leader_flag",
    "leader_threshold",
    "best_worst_state",
    "share_of_max",
]
