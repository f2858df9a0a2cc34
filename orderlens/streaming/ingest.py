"""Structured Streaming ingest of delivered order lines.

Delivered raw lines land as Parquet files in a landing folder, in the order
they were loaded. Two streaming queries read them:

* :func:`start_order_ingest` cleans each line and appends it to the typed
  order table through the file sink, whose commit log together with the
  checkpoint makes every micro-batch land exactly once, across stops and
  restarts;
* :func:`start_metric_state` keeps what monthly and yearly totals need:
  per micro-batch, the partial sums per ``(year, month)`` and the distinct
  ``(year, month, customer)`` pairs, each written to a folder named by the
  batch id. A replayed batch overwrites its own folder, so the totals are
  exact however often a batch is retried. Distinct customers are counted
  when the totals are read, over the stored pairs, so no distinct count is
  kept in streaming state.

Repeated delivery of the same file line is removed: copies of a line carry the
same load time, so the key ``(source_file, line_no, loaded_at)`` identifies a
line. Keys are kept for good unless a delay is given; then a watermark on the
load time, not the order date, forgets older ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from orderlens.operators.cleaning import clean_raw_order_rows
from orderlens.schema import CLEAN_ORDER_ROWS_SCHEMA, RAW_ORDER_ROWS_SCHEMA

PARTIALS_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("lines", T.LongType()),
        T.StructField("revenue", T.DecimalType(28, 4)),
        T.StructField("quantity", T.LongType()),
        T.StructField("profit", T.DecimalType(28, 4)),
    ]
)
PAIRS_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("customer_id", T.StringType()),
    ]
)


def read_raw_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """Raw delivered lines from ``landing`` as a stream.

    By default each micro-batch takes every file that arrived since the
    last one, so the lines of one delivery are processed together.
    ``files_per_trigger`` caps the files per micro-batch (oldest first) when
    deliveries are very large.
    """
    reader = spark.readStream.schema(RAW_ORDER_ROWS_SCHEMA)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing)


def clean_order_stream(raw: DataFrame, delay: str | None = None) -> DataFrame:
    """Remove repeated deliveries of a file line, then clean each line into a typed row.

    Every line's key is remembered for good by default, so a delivery is kept
    however late it arrives; on a large stream the keys belong in the RocksDB
    state store. Where deliveries are known to arrive in load order up to
    some ``delay``, giving it forgets older keys, and drops lines later than it.
    """
    if delay is not None:
        raw = raw.withWatermark("loaded_at", delay)
    deduped = raw.dropDuplicates(["source_file", "line_no", "loaded_at"])
    return clean_raw_order_rows(deduped)


def start_order_ingest(clean: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append cleaned lines to the Parquet table at ``table`` (exactly once)."""
    writer = clean.writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.outputMode("append").start()


def read_order_table(spark: SparkSession, table: str) -> DataFrame:
    """The typed table written by :func:`start_order_ingest` (committed files only)."""
    return spark.read.schema(CLEAN_ORDER_ROWS_SCHEMA).parquet(table)


def batch_state_writer(state: str):
    """The ``foreachBatch`` function that stores one micro-batch's partial totals.

    Writing is keyed by the batch id and overwrites, so a micro-batch that is
    replayed after a failure replaces its own output instead of adding to it.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        columns = ["year", "month", "revenue", "quantity", "profit", "customer_id"]
        # Kept for both writes, so that the lines are read and deduplicated once.
        dated = batch.where(F.col("order_date").isNotNull()).select(*columns).persist()
        partials = dated.groupBy("year", "month").agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("revenue").alias("revenue"),
            F.sum("quantity").alias("quantity"),
            F.sum("profit").alias("profit"),
        )
        pairs = dated.where(F.col("customer_id").isNotNull()).select("year", "month", "customer_id").distinct()
        try:
            partials.write.mode("overwrite").parquet(f"{state}/partials/batch_id={batch_id}")
            pairs.write.mode("overwrite").parquet(f"{state}/customers/batch_id={batch_id}")
        finally:
            dated.unpersist()

    return write


def start_metric_state(clean: DataFrame, state: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep per-batch partial totals and customer pairs under ``state``."""
    writer = clean.writeStream.foreachBatch(batch_state_writer(state)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _read_state(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def monthly_metrics(spark: SparkSession, state: str) -> DataFrame:
    """Current totals of all four metrics per ``(year, month)`` of order date."""
    partials = _read_state(spark, f"{state}/partials", PARTIALS_SCHEMA)
    pairs = _read_state(spark, f"{state}/customers", PAIRS_SCHEMA)
    sums = partials.groupBy("year", "month").agg(
        F.sum("lines").alias("lines"),
        F.sum("revenue").alias("revenue"),
        F.sum("quantity").alias("quantity"),
        F.sum("profit").alias("profit"),
    )
    customers = pairs.groupBy("year", "month").agg(F.count_distinct("customer_id").alias("customers"))
    return sums.join(customers, ["year", "month"], "left").select(
        "year",
        "month",
        F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.col("quantity"), F.lit(0)).cast("bigint").alias("quantity"),
        F.coalesce(F.col("profit").cast("double"), F.lit(0.0)).alias("profit"),
        F.coalesce(F.col("customers"), F.lit(0)).cast("bigint").alias("customers"),
    )


def yearly_totals(spark: SparkSession, state: str) -> DataFrame:
    """Current headline totals per year of order date, with the number of lines."""
    partials = _read_state(spark, f"{state}/partials", PARTIALS_SCHEMA)
    pairs = _read_state(spark, f"{state}/customers", PAIRS_SCHEMA)
    sums = partials.groupBy("year").agg(
        F.sum("lines").alias("lines"),
        F.sum("revenue").alias("revenue"),
        F.sum("quantity").alias("quantity"),
        F.sum("profit").alias("profit"),
    )
    customers = pairs.groupBy("year").agg(F.count_distinct("customer_id").alias("customers"))
    return sums.join(customers, "year", "left").select(
        "year",
        F.col("lines").cast("bigint").alias("lines"),
        F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.col("quantity"), F.lit(0)).cast("bigint").alias("quantity"),
        F.coalesce(F.col("profit").cast("double"), F.lit(0.0)).alias("profit"),
        F.coalesce(F.col("customers"), F.lit(0)).cast("bigint").alias("customers"),
    )


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an available-now query to process everything and stop; re-raise its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


__all__ = [
    "read_raw_stream",
    "clean_order_stream",
    "start_order_ingest",
    "read_order_table",
    "start_metric_state",
    "batch_state_writer",
    "monthly_metrics",
    "yearly_totals",
    "run_until_caught_up",
]
