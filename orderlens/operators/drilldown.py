"""The overview of every state at once, and the text of the overview's side panels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.calendar import order_month, order_year, where_years
from orderlens.functions.labels import metric_label
from orderlens.functions.metrics import ADDITIVE, METRICS, check_metric
from orderlens.operators.compare import category_yoy, region_yoy
from orderlens.operators.filters import STANDARD_CATEGORIES
from orderlens.operators.rankings import best_worst_state

PERIODS = ("current", "previous")


def state_drilldown(sales: DataFrame, states: DataFrame, year: int) -> DataFrame:
    """Headline totals, months and categories of each mapped state, against the year before.

    One aggregation by grouping sets gives all states and sections. The
    standard categories are always listed; months only where the state has
    rows in ``year``, without a previous value where it had none then.
    """
    mapped = where_years(sales, year - 1, year).join(
        states.select(F.col("state_name").alias("state")), "state", "left_semi"
    )
    rows = mapped.select("state", "category", order_month().alias("month"), "customer_id", *ADDITIVE, order_year().alias("y"))
    inside = {"current": F.col("y") == year, "previous": F.col("y") == year - 1}
    totals = [F.count(F.when(inside[p], 1)).alias(f"rows_{p}") for p in PERIODS]
    for p in PERIODS:
        totals += [F.coalesce(F.sum(F.when(inside[p], F.col(m))).cast("double"), F.lit(0.0)).alias(f"{m}_{p}") for m in ADDITIVE]
        totals.append(F.count_distinct(F.when(inside[p], F.col("customer_id"))).cast("double").alias(f"customers_{p}"))
    state, month, category = F.col("state"), F.col("month"), F.col("category")
    grouped = rows.groupingSets([[state], [state, month], [state, category]], state, month, category).agg(
        F.grouping(month).alias("no_month"), F.grouping(category).alias("no_category"), *totals
    )

    def entry(section: str, member: Column, filled: bool = True) -> Column:
        values = [(F.col(f"{m}_{p}") if filled else F.lit(0.0)).alias(f"{m}_{p}") for p in PERIODS for m in METRICS]
        return F.struct(F.lit(section).alias("section"), member.alias("member"), F.col("rows_previous"), *values)

    entries = (
        F.when(
            (F.col("no_month") == 1) & (F.col("no_category") == 1),
            F.array(entry("kpi", F.lit("all")), *[entry("category", F.lit(c), False) for c in STANDARD_CATEGORIES]),
        )
        .when((F.col("no_month") == 0) & (F.col("rows_current") > 0), F.array(entry("month", month.cast("string"))))
        .when((F.col("no_category") == 0) & category.isin(*STANDARD_CATEGORIES), F.array(entry("category", category)))
    )
    members = (
        grouped.select("state", F.inline(entries))
        .groupBy("state", "section", "member")
        .agg(*[F.sum(f"{m}_{p}").alias(f"{m}_{p}") for p in PERIODS for m in METRICS], F.max("rows_previous").alias("rows_previous"))
    )
    known = (F.col("section") != "month") | (F.col("rows_previous") > 0)
    values = F.array(
        *[
            F.struct(
                F.lit(m).alias("metric"),
                F.col(f"{m}_current").alias("current_value"),
                F.when(known, F.col(f"{m}_previous")).alias("previous_value"),
            )
            for m in METRICS
        ]
    )
    current, previous = F.col("current_value"), F.col("previous_value")
    change = F.when(previous != 0, (current - previous) / previous * 100).when(
        (previous == 0) & (F.col("section") == "kpi"), F.lit(0.0)
    )
    return members.select("state", "section", "member", F.inline(values)).select(
        "state", "section", "metric", "member", "current_value", "previous_value", change.alias("pct_change")
    )


def bar_change_label(current: Column, previous: Column) -> Column:
    """An arrow and the unsigned change: '▼ 4.5%', '▲ 10.0%'; NULL on a zero base."""
    change = F.when(previous != 0, (current - previous) / previous * 100)
    size = F.regexp_replace(F.format_string("%.2f", F.bround(F.abs(change), 2)), "0$", "")
    return F.when(change.isNotNull(), F.concat(F.when(change >= 0, "▲ ").otherwise("▼ "), size, F.lit("%")))


def overview_labels(sales: DataFrame, year: int, metric: str = "revenue") -> DataFrame:
    """Text of the overview's bars by category and region, and its best and worst state."""
    metric = check_metric(metric)
    current = F.col("current_value")
    bars = [
        compared.select(
            F.lit(panel).alias("panel"),
            F.col(panel).alias("member"),
            metric_label(metric, current).alias("value_label"),
            bar_change_label(current, F.col("previous_value")).alias("change_label"),
        )
        for panel, compared in (("category", category_yoy(sales, year, metric)), ("region", region_yoy(sales, year, metric)))
    ]
    states = best_worst_state(sales, year, metric).select(
        F.concat("kind", F.lit("_state")).alias("panel"),
        F.col("state").alias("member"),
        F.concat("state", F.lit(" ("), metric_label(metric, F.col("value")), F.lit(")")).alias("value_label"),
        F.lit(None).cast("string").alias("change_label"),
    )
    return bars[0].unionByName(bars[1]).unionByName(states)
