"""One spelling for each member of a text column.

States, regions and the like are compared exactly by the reports, so `Texas`,
`texas` and `Texas ` count as three. Spellings that differ only in case or outer
white space are united under the one that most rows hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.sources.workspace import staged

MEMBER_COLUMNS = ("ship_mode", "segment", "city", "state", "region", "category", "sub_category")


def _trimmed(value: Column) -> Column:
    return F.regexp_replace(value, r"^\s+|\s+$", "")


def member_spellings(sales: DataFrame) -> DataFrame:
    """Every stored value of the member columns beside its repaired spelling.

    The spelling that most rows hold wins, the first in code-point order among
    equals. Values of white space only become NULL.
    """
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("stored_value")) for c in MEMBER_COLUMNS])
    stored = sales.select(F.inline(values)).where("stored_value is not null")
    stored = stored.groupBy("column_name", "stored_value").agg(F.count("*").alias("lines"))
    spelled = stored.withColumn("spelling", _trimmed(F.col("stored_value")))
    by_spelling = Window.partitionBy("column_name", "spelling")
    by_member = Window.partitionBy("column_name", F.lower("spelling")).orderBy(F.desc("held"), "spelling")
    best = F.first("spelling").over(by_member)
    return spelled.withColumn("held", F.sum("lines").over(by_spelling)).select(
        "column_name", "stored_value", F.when(best != "", best).alias("repaired_value"), "lines"
    )


def repair_member_spellings(sales: DataFrame, target: str) -> DataFrame:
    """Write ``sales`` with repaired spellings to ``target``; returns all spellings."""
    spellings = staged(member_spellings(sales), "member_spellings")
    # Only values that change are looked up; they are few, and every other value stays as it is.
    changed = staged(spellings.where("not stored_value <=> repaired_value"), "changed_spellings")
    repaired = sales
    for column in MEMBER_COLUMNS:
        new = changed.where(F.col("column_name") == column).select(
            F.col("stored_value").alias(column), F.struct("repaired_value").alias("_new")
        )
        value = F.when(F.col("_new").isNotNull(), F.col("_new.repaired_value")).otherwise(F.col(column))
        repaired = repaired.join(new, column, "left").withColumn(column, value).drop("_new")
    repaired.select(*sales.columns).write.mode("overwrite").parquet(target)
    return spellings
