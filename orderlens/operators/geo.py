"""The state map: postal codes, states that can be drawn, and their values.

The lookup is a small reference table (one row per state). It is joined
without a hint: Spark's planner broadcasts it because its measured size is
far below ``spark.sql.autoBroadcastJoinThreshold``, and falls back to a
shuffle join on its own should a much larger lookup ever be passed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.change import cur, pct_change, prev, trend_strict
from orderlens.operators.compare import dimension_yoy



def state_codes(sales: DataFrame, lookup: DataFrame) -> DataFrame:
    """Every distinct non-NULL state with its postal code (NULL when the name is
    not exactly a state name of the lookup)."""
    states = sales.where(F.col("state").isNotNull()).select("state").distinct()
    codes = lookup.select(F.col("state_name").alias("state"), "state_code")
    return states.join(codes, "state", "left").select("state", "state_code")


def mapped_states_only(sales: DataFrame, lookup: DataFrame) -> DataFrame:
    """Order lines whose state has a postal code; each line at most once (semi join)."""
    names = lookup.select(F.col("state_name").alias("state"))
    return sales.join(names, "state", "left_semi").select(*sales.columns)


def state_map_yoy(sales: DataFrame, lookup: DataFrame, year: int, metric: str = "revenue") -> DataFrame:
    """Mapped states of ``year`` or the year before with both values (0 when
    absent); a change only where both years are non-zero."""
    d = dimension_yoy(sales, year, metric, "state")
    codes = lookup.select(F.col("state_name").alias("member"), "state_code")
    pct = pct_change(cur(), prev(), "both_nonzero")
    return d.join(codes, "member", "inner").select(
        "state_code",
        F.col("member").alias("state"),
        "current_value",
        "previous_value",
        pct.alias("pct_change"),
        trend_strict(pct).alias("trend"),
    )


def mapped_state_average(sales: DataFrame, lookup: DataFrame, year: int, metric: str = "revenue") -> DataFrame:
    """Mean current value over the mapped states, zero-valued states included."""
    m = state_map_yoy(sales, lookup, year, metric)
    return m.agg(
        F.count(F.lit(1)).cast("bigint").alias("map_states"),
        F.avg("current_value").alias("mapped_average"),
    )


__all__ = ["state_codes", "mapped_states_only", "state_map_yoy", "mapped_state_average"]
