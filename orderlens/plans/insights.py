"""The insights view: twelve rankings of a year against the year before.

For each of state, segment and ship mode and each of the four metrics, the
members of the year are ranked, states cut to five, and shown beside the
year before with change, trend, leader and a benchmark at 70% of the leader.
One grouping-sets aggregation over the fact rows feeds all twelve; the
rankings are windows over the few aggregated members.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.change import cur, pct_change, prev, trend_strict
from orderlens.functions.metrics import METRICS
from orderlens.operators.rankings import RANKED_DIMENSIONS, STATE_RANK_LIMIT
from orderlens.operators.summary import compare_long



def insights_report(sales: DataFrame, year: int, k: int = STATE_RANK_LIMIT) -> DataFrame:
    long = compare_long(sales, year, RANKED_DIMENSIONS, METRICS).where(F.col("current_rows") > 0)
    ranking = Window.partitionBy("dimension", "metric").orderBy(cur().desc(), F.col("member").asc())
    ranked = long.withColumn("rank", F.row_number().over(ranking).cast("int")).where(
        (F.col("dimension") != "state") | (F.col("rank") <= k)
    )
    leader = F.max(cur()).over(Window.partitionBy("dimension", "metric"))
    pct = pct_change(cur(), prev(), "zero")
    return ranked.select(
        "dimension",
        "metric",
        "rank",
        "member",
        "current_value",
        "previous_value",
        pct.alias("pct_change"),
        trend_strict(pct).alias("trend"),
        (F.col("rank") == 1).alias("is_leader"),
        (F.lit(0.7) * leader).alias("threshold"),
    )


__all__ = ["insights_report"]
