"""A stored report table that each load keeps current.

The table holds revenue, quantity, profit and distinct customers for every month
and every year with order lines: in total, and by state, segment, ship mode,
region and category. After a load only the months and years that its lines
belong to are computed again. They are added up from sums per customer, which
every load stores for its own lines, so no order line is read twice:

* ``<target>/sums/load=<n>``: the load's lines added up by month, member and customer;
* ``<target>/lines/load=<n>``: which file lines the load brought;
* ``<target>/reports/load=<n>``: the months and years as they are after the load;
* ``<target>/loads/load=<n>``: the names of these months and years.

The last folder is one small file and written last. A load counts only once it
is there, so a stopped load leaves the table as before, and the next one
replaces what it left. A file line that is delivered again changes nothing,
however the deliveries are cut into loads. Lines without a readable order date
belong to no month and are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from orderlens.operators.cleaning import clean_raw_order_rows
from orderlens.sources.workspace import staged

DIMENSIONS = ("state", "segment", "ship_mode", "region", "category")
#: Month of the rows that hold a whole year.
WHOLE_YEAR = 0

_MEMBER = "month int, dimension string, member string"
SUMS_SCHEMA = f"{_MEMBER}, customer_id string, revenue decimal(28,4), quantity bigint, profit decimal(28,4), load int, year int"
LINES_SCHEMA = "source_file string, line_no bigint, load int, year int"
REPORTS_SCHEMA = (
    f"year int, {_MEMBER}, revenue decimal(28,4), quantity bigint, profit decimal(28,4), customers bigint, load int"
)
LOADS_SCHEMA = "year int, month int, load int"


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, empty before the first load."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _sums() -> list:
    """Sums of the additive metrics, NULL over nothing but NULLs."""
    money = {m: F.sum(m).cast("decimal(28,4)") for m in ("revenue", "profit")}
    return [money["revenue"].alias("revenue"), F.sum("quantity").alias("quantity"), money["profit"].alias("profit")]


def _sums_by_customer(lines: DataFrame) -> DataFrame:
    """Dated lines added up by month, member of each dimension and customer."""
    members = F.array(
        F.struct(F.lit("all").alias("dimension"), F.lit("all").alias("member")),
        *[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("member")) for d in DIMENSIONS],
    )
    # The lines of one customer in a month are few, so they are added up before they are multiplied.
    combined = lines.groupBy("year", "month", "customer_id", *DIMENSIONS).agg(*_sums())
    spread = combined.select("year", "month", "customer_id", "revenue", "quantity", "profit", F.inline(members))
    return spread.where("member is not null").groupBy("year", "month", "dimension", "member", "customer_id").agg(*_sums())


def _period_reports(sums: DataFrame, months: list[tuple[int, int]]) -> DataFrame:
    """Report rows of some months and of their whole years, from sums of all months of these years."""
    renewed = (F.col("year") * 100 + F.col("month")).isin([100 * y + m for y, m in months])
    periods = F.array_compact(F.array(F.lit(WHOLE_YEAR), F.when(renewed, F.col("month"))))
    metrics = [F.coalesce(total, F.lit(0)).cast(kind).alias(name) for total, kind, name in (
        (F.sum("revenue"), "decimal(28,4)", "revenue"),
        (F.sum("quantity"), "bigint", "quantity"),
        (F.sum("profit"), "decimal(28,4)", "profit"),
    )]
    return (
        sums.withColumn("month", F.explode(periods))
        .groupBy("year", "month", "dimension", "member")
        .agg(*metrics, F.count_distinct("customer_id").alias("customers"))
    )


def refresh_reports(raw: DataFrame, target: str) -> list[tuple[int, int]]:
    """Bring the reports at ``target`` up to date with newly delivered raw lines.

    Returns the months it renewed; their years are renewed as well.
    """
    spark = raw.sparkSession
    last = _read(spark, f"{target}/loads", LOADS_SCHEMA).agg(F.max("load")).first()[0] or 0
    load = last + 1
    columns = ["source_file", "line_no", "year", "month", "customer_id", *DIMENSIONS, "revenue", "quantity", "profit"]
    # Copies of a file line are equal, so whole rows combine by hash.
    arrived = staged(clean_raw_order_rows(raw).where("year is not null").select(*columns).distinct(), "arrived_lines")
    years = [r.year for r in arrived.select("year").distinct().collect()]
    known = _read(spark, f"{target}/lines", LINES_SCHEMA).where(F.col("year").isin(years) & (F.col("load") <= last))
    lines = staged(arrived.join(known, ["source_file", "line_no"], "left_anti"), "new_lines") if last else arrived
    months = sorted((r.year, r.month) for r in lines.select("year", "month").distinct().collect())
    if not months:
        return []
    _sums_by_customer(lines).write.mode("overwrite").partitionBy("year").parquet(f"{target}/sums/load={load}")
    keys = lines.select("source_file", "line_no", "year")
    keys.write.mode("overwrite").partitionBy("year").parquet(f"{target}/lines/load={load}")
    touched = F.col("year").isin(sorted({y for y, _ in months})) & (F.col("load") <= load)
    reports = _period_reports(_read(spark, f"{target}/sums", SUMS_SCHEMA).where(touched), months)
    reports.write.mode("overwrite").parquet(f"{target}/reports/load={load}")
    renewed = sorted({*months, *((y, WHOLE_YEAR) for y, _ in months)})
    done = spark.createDataFrame(renewed, "year int, month int").coalesce(1)
    done.write.mode("overwrite").parquet(f"{target}/loads/load={load}")
    return months


def stored_reports(spark: SparkSession, target: str) -> DataFrame:
    """The report table: each month and year as its latest load left it."""
    latest = _read(spark, f"{target}/loads", LOADS_SCHEMA).groupBy("year", "month").agg(F.max("load").alias("load"))
    reports = _read(spark, f"{target}/reports", REPORTS_SCHEMA)
    return reports.join(latest, ["year", "month", "load"]).drop("load")


def refresh_by_month(raw: DataFrame, target: str, months: int = 2) -> DataFrame:
    """Load a backlog of raw lines: all but the last ``months`` months of deliveries
    at once, then month by month. Returns the report table."""
    month = F.trunc("loaded_at", "month")
    last = raw.agg(F.max(month)).first()[0]
    newest = [F.add_months(F.lit(last), -i) for i in reversed(range(months))]
    for part in [month < newest[0], *[month == m for m in newest]]:
        refresh_reports(raw.where(part), target)
    return stored_reports(raw.sparkSession, target)
