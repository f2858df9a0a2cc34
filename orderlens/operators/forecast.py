"""A forecast of the months still missing from the latest year.

A month is forecast as its usual share of a year, the mean over up to three
years, times the latest twelve months' total with half of a year's growth added.
Averaging shares removes most of a single year's noise, which is what makes last
year's month alone a poor guide. A year counts if all its months have rows and
its total is positive; without such a year the forecast is last year's month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.metrics import ADDITIVE

YEARS = 3
BACKTEST_MONTHS = 6


def forecast_rest_of_year(sales: DataFrame) -> DataFrame:
    """Monthly revenue, quantity and profit: the last six months forecast from
    the rows before them, beside what they were, then the rest of the year."""
    last = sales.agg(F.max("order_date")).first()[0] or dt.date(1, 12, 1)
    latest = last.year * 12 + last.month - 1
    dated = sales.where(F.col("order_date").isNotNull())
    month = (F.year("order_date") * 12 + F.month("order_date") - 1).alias("at")
    monthly = dated.groupBy(month).agg(*[F.coalesce(F.sum(m).cast("double"), F.lit(0.0)).alias(m) for m in ADDITIVE])
    # Each target month with the first month that its forecast may not see.
    targets = [(latest - i, latest - BACKTEST_MONTHS + 1, "backtest") for i in range(BACKTEST_MONTHS)]
    targets += [(m, latest + 1, "forecast") for m in range(latest + 1, last.year * 12 + 12)]
    asked = F.array(*[F.struct(F.lit(t).alias("target"), F.lit(c).alias("cutoff"), F.lit(k).alias("kind")) for t, c, k in targets])
    values = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in ADDITIVE])
    at, target, cutoff, value = F.col("at"), F.col("target"), F.col("cutoff"), F.col("value")
    total = lambda rows: F.coalesce(F.sum(F.when(rows, value)), F.lit(0.0))
    shares, sizes, whole = [], [], []
    for back in range(1, YEARS + 1):
        inside = (at < cutoff - 12 * (back - 1)) & (at >= cutoff - 12 * back)
        sizes.append(total(inside))
        whole.append((F.count(F.when(inside, 1)) == 12) & (sizes[-1] > 0))
        shares.append(F.when(whole[-1], total(at == target - 12 * back) / sizes[-1]))
    known = sum((F.when(w, 1).otherwise(0) for w in whole), F.lit(0))
    share = sum((F.coalesce(s, F.lit(0.0)) for s in shares), F.lit(0.0)) / known
    growth = F.when(whole[1] & whole[2], (sizes[0] - sizes[2]) / 2).when(whole[1], sizes[0] - sizes[1]).otherwise(0.0)
    last_year = total(at == target - 12)
    expected = F.when(whole[0], share * (sizes[0] + growth / 2)).otherwise(last_year)
    return (
        monthly.select("at", F.inline(values), asked.alias("asked"))
        .select("at", "metric", "value", F.inline("asked"))
        .groupBy("metric", "target", "kind")
        .agg(
            total(at == target).alias("actual"),
            last_year.alias("last_year"),
            expected.alias("forecast"),
        )
        .select(
            "metric",
            F.make_date(F.floor(target / 12).cast("int"), (target % 12 + 1).cast("int"), F.lit(1)).alias("month_start"),
            "kind",
            F.when(F.col("kind") == "backtest", F.col("actual")).alias("actual"),
            "last_year",
            "forecast",
        )
    )
