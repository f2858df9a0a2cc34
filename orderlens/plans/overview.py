"""The overview view as one long table, and its precomputation for recent years.

Sections (``section`` column):

* ``kpi``: the four headline metrics against the year before (change 0 on a
  zero base);
* ``sparkline``: the gap-filled monthly series of all four metrics paired
  by calendar month (no change on a zero base);
* ``months``: months of the year with the chosen metric beside the same
  month of the year before, without fill;
* ``states``: every state of the year or the year before, absent side 0;
* ``state_map``: mapped states with their postal code in ``label`` and a
  change only where both years are non-zero;
* ``categories``: the three standard categories in fixed order;
* ``regions``: every region, a zero change counting as up;
* ``national_average``: the year's total over its number of states;
* ``best_state`` / ``worst_state``: highest and lowest state value.

All sections come from grouping-sets aggregations by year and month, state,
category and region (plus totals): one when every metric is chosen, else one
for the four headline metrics by total and month and one for the chosen
metric by state, category and region. The result is small (one row per
member, year and metric) and is checkpointed to the shared folder before the
sections are cut from it, so the order lines are read by those aggregations
only, however many sections are built.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.calendar import month_abbr
from orderlens.functions.change import (
    cur,
    pct_change,
    prev,
    trend_strict,
    trend_zero_base_up,
    trend_zero_counts_up,
)
from orderlens.functions.metrics import METRICS, check_metrics
from orderlens.operators.filters import STANDARD_CATEGORIES, recent_years
from orderlens.operators.summary import breakdown, fold_years, to_long
from orderlens.sources.workspace import checkpointed

OVERVIEW_DIMENSIONS = ("month", "state", "category", "region")


OVERVIEW_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("report_metric", T.StringType()),
        T.StructField("section", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("current_value", T.DoubleType()),
        T.StructField("previous_value", T.DoubleType()),
        T.StructField("pct_change", T.DoubleType()),
        T.StructField("trend", T.StringType()),
    ]
)


def _shape(df: DataFrame, section: str, **cols: Column) -> DataFrame:
    defaults = {
        "year": F.col("year").cast("int"),
        "report_metric": F.col("metric"),
        "section": F.lit(section),
        "metric": F.col("metric"),
        "member": F.col("member"),
        "label": F.lit(None).cast("string"),
        "position": F.lit(None).cast("int"),
        "current_value": cur(),
        "previous_value": prev(),
        "pct_change": F.lit(None).cast("double"),
        "trend": F.lit(None).cast("string"),
    }
    defaults.update(cols)
    return df.select(*[defaults[f.name].cast(f.dataType).alias(f.name) for f in OVERVIEW_SCHEMA.fields])


def _for_report_metrics(df: DataFrame, report_metrics: Sequence[str]) -> DataFrame:
    return df.withColumn("report_metric", F.explode(F.array(*[F.lit(m) for m in report_metrics])))


def _sparkline(long: DataFrame) -> DataFrame:
    """Gap-filled monthly series of both years paired by calendar month.

    The months of a year and metric (at most twelve) are gathered into one
    map with the range each year covers, so the common range is expanded and
    filled without joining the months back.
    """
    months = long.where(F.col("dimension") == "month").withColumn("month", F.col("member").cast("int"))
    per_metric = months.groupBy("year", "metric").agg(
        F.min(F.when(F.col("current_rows") > 0, F.col("month"))).alias("cur_first"),
        F.max(F.when(F.col("current_rows") > 0, F.col("month"))).alias("cur_last"),
        F.min(F.when(F.col("previous_rows") > 0, F.col("month"))).alias("prev_first"),
        F.max(F.when(F.col("previous_rows") > 0, F.col("month"))).alias("prev_last"),
        F.map_from_entries(F.collect_list(F.struct("month", F.struct(cur(), prev())))).alias("by_month"),
    )
    lo = F.greatest("cur_first", "prev_first")
    hi = F.least("cur_last", "prev_last")
    spine = per_metric.where(lo <= hi).select(
        "year", "metric", "by_month", F.explode(F.sequence(lo, hi)).alias("month")
    )
    v = F.try_element_at(F.col("by_month"), F.col("month"))
    return spine.select(
        "year",
        "metric",
        F.col("month").cast("string").alias("member"),
        F.col("month").alias("position"),
        F.coalesce(v.getField("current_value"), F.lit(0.0)).alias("current_value"),
        F.coalesce(v.getField("previous_value"), F.lit(0.0)).alias("previous_value"),
    )


def overview_sections(
    sales: DataFrame,
    lookup: DataFrame,
    years: Sequence[int],
    report_metrics=None,
) -> DataFrame:
    """Overview tables for every year in ``years`` and every metric in ``report_metrics``."""
    years = sorted({int(y) for y in years})
    report_metrics = check_metrics(report_metrics)
    if not years:
        return sales.sparkSession.createDataFrame([], OVERVIEW_SCHEMA)
    span = (years[0] - 1, years[-1])
    if set(report_metrics) == set(METRICS):
        per_year = breakdown(sales, OVERVIEW_DIMENSIONS, METRICS, years=span, total=True)
        long = to_long(fold_years(per_year, METRICS, targets=years))
    else:
        # Only the KPI and sparkline sections need all four metrics, and only
        # over totals and months; the other sections need just the chosen
        # metrics, so distinct customers are not counted per state, category
        # and region unless customers is chosen.
        kpis = breakdown(sales, ["month"], METRICS, years=span, total=True)
        chosen_dims = [d for d in OVERVIEW_DIMENSIONS if d != "month"]
        members = breakdown(sales, chosen_dims, report_metrics, years=span)
        long = to_long(fold_years(kpis, METRICS, targets=years)).unionByName(
            to_long(fold_years(members, report_metrics, targets=years), report_metrics)
        )
    long = checkpointed(long)
    chosen = long.where(F.col("metric").isin(list(report_metrics)))
    dim = F.col("dimension")

    kpi_pct = pct_change(cur(), prev(), "zero")
    kpi = _for_report_metrics(long.where(dim == "total"), report_metrics)
    kpi = _shape(kpi, "kpi", report_metric=F.col("report_metric"), pct_change=kpi_pct, trend=trend_strict(kpi_pct))

    spark_pct = pct_change(cur(), prev(), "unguarded")
    sparklines = _for_report_metrics(_sparkline(long), report_metrics)
    sparklines = _shape(
        sparklines,
        "sparkline",
        report_metric=F.col("report_metric"),
        position=F.col("position"),
        pct_change=spark_pct,
        trend=trend_zero_base_up(spark_pct, cur(), prev()),
    )

    prev_month = F.when(F.col("previous_rows") > 0, prev())
    month_pct = pct_change(cur(), prev_month, "unguarded")
    month_no = F.col("member").cast("int")
    months = _shape(
        chosen.where((dim == "month") & (F.col("current_rows") > 0)),
        "months",
        label=month_abbr(month_no),
        position=month_no,
        previous_value=prev_month,
        pct_change=month_pct,
        trend=trend_zero_base_up(month_pct, cur(), prev_month),
    )

    states_long = chosen.where(dim == "state")
    states = _shape(states_long, "states")

    codes = lookup.select(F.col("state_name").alias("member"), F.col("state_code"))
    map_pct = pct_change(cur(), prev(), "both_nonzero")
    state_map = _shape(
        states_long.join(codes, "member", "inner"),
        "state_map",
        label=F.col("state_code"),
        pct_change=map_pct,
        trend=trend_strict(map_pct),
    )

    listed = [
        F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("member")) for i, c in enumerate(STANDARD_CATEGORIES)
    ]
    spine = F.inline(F.array(*listed))
    year_metric = chosen.where(dim == "total").select("year", "metric")
    cats = year_metric.select("year", "metric", spine).join(
        chosen.where(dim == "category").select("year", "metric", "member", "current_value", "previous_value"),
        ["year", "metric", "member"],
        "left",
    )
    cats = cats.withColumns(
        {"current_value": F.coalesce(cur(), F.lit(0.0)), "previous_value": F.coalesce(prev(), F.lit(0.0))}
    )
    cat_pct = pct_change(cur(), prev(), "unguarded")
    categories = _shape(
        cats,
        "categories",
        position=F.col("position"),
        pct_change=cat_pct,
        trend=trend_zero_counts_up(cat_pct, cur(), prev()),
    )

    region_pct = pct_change(cur(), prev(), "unguarded")
    regions = _shape(
        chosen.where(dim == "region"),
        "regions",
        pct_change=region_pct,
        trend=trend_zero_counts_up(region_pct, cur(), prev()),
    )

    # One aggregation over the states gives the number of states of the year
    # and the best and worst state.
    per_states = states_long.groupBy("year", "metric").agg(
        F.sum(F.when(F.col("current_rows") > 0, 1).otherwise(0)).alias("n_states"),
        F.min_by(F.struct("member", "current_value"), F.struct(-cur(), F.col("member"))).alias("best"),
        F.min_by(F.struct("member", "current_value"), F.struct(cur(), F.col("member"))).alias("worst"),
    )
    n_states = per_states.select("year", "metric", "n_states")
    totals = chosen.where(dim == "total").join(n_states, ["year", "metric"], "left")
    avg = F.try_divide(cur(), F.col("n_states").cast("double"))
    avg = F.when(F.col("metric") == "customers", avg).otherwise(F.bround(avg, 0))
    national = _shape(
        totals,
        "national_average",
        member=F.lit(None).cast("string"),
        current_value=avg,
        previous_value=F.lit(None).cast("double"),
    )

    best = _shape(
        per_states,
        "best_state",
        member=F.col("best.member"),
        current_value=F.col("best.current_value"),
        previous_value=F.lit(None).cast("double"),
    )
    worst = _shape(
        per_states,
        "worst_state",
        member=F.col("worst.member"),
        current_value=F.col("worst.current_value"),
        previous_value=F.lit(None).cast("double"),
    )

    out = kpi
    for part in (sparklines, months, states, state_map, categories, regions, national, best, worst):
        out = out.unionByName(part)
    return out


def overview_report(sales: DataFrame, lookup: DataFrame, year: int, metric: str = "revenue") -> DataFrame:
    """The overview of one year for one chosen metric (KPIs and sparklines cover all four)."""
    return overview_sections(sales, lookup, [year], [metric])


def overview_recent_years(sales: DataFrame, lookup: DataFrame, years: Sequence[int]) -> DataFrame:
    """Overviews for each given year and every metric, from a single aggregation,
    so dashboards read stored results instead of recomputing them."""
    return overview_sections(sales, lookup, years, METRICS)


def recent_year_list(sales: DataFrame, n: int = 3) -> list[int]:
    """The ``n`` latest order years as Python ints (at most ``n`` values come back)."""
    return [r["year"] for r in recent_years(sales, n).collect()]


__all__ = ["OVERVIEW_SCHEMA", "overview_sections", "overview_report", "overview_recent_years", "recent_year_list"]
