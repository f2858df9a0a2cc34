"""An order table kept current from a stream of CSV files that correct each other.

Each delivered row is a version of a file. A micro-batch stores the records of
its versions in a folder named by its batch id, so a replayed batch replaces
its own output and a late version is as good as an early one. The current table
holds, of every file, the version sent last; :func:`publish_current` replaces it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlens.operators.cleaning import typed_columns
from orderlens.schema import DELIVERED_FILES_SCHEMA
from orderlens.sources.delivered_files import read_records

CURRENT_COLUMNS = (
    "file_name",
    "record_no",
    "delivery_id",
    "order_id",
    "order_date",
    "customer_id",
    "state",
    "category",
    "revenue",
    "quantity",
    "profit",
)


def _typed_records(files: DataFrame) -> DataFrame:
    return read_records(files).select("file_name", "sent_at", "delivery_id", "record_no", *typed_columns())


def _stored_records(spark: SparkSession, store: str) -> DataFrame:
    """All stored versions; none while no file has arrived, since then no batch was written."""
    schema = _typed_records(spark.createDataFrame([], DELIVERED_FILES_SCHEMA)).schema
    try:
        return spark.read.schema(schema).parquet(store)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def start_file_versions(files: DataFrame, store: str, checkpoint: str) -> StreamingQuery:
    """Store the records of all file versions that have arrived, then stop."""

    def write(batch: DataFrame, batch_id: int) -> None:
        _typed_records(batch).write.mode("overwrite").parquet(f"{store}/batch_id={batch_id}")

    return files.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def publish_current(spark: SparkSession, store: str, table: str) -> DataFrame:
    """Replace the table at ``table`` by the records of every file's latest version.

    The latest is the one sent last, of equals the one with the greatest
    delivery id. A latest version without records leaves none of its file.
    Before the first file has arrived the table is empty.
    """
    records = _stored_records(spark, store)
    # Every version has one row for its header.
    latest = (
        records.where(F.col("record_no") == 0)
        .groupBy("file_name")
        .agg(F.max(F.struct("sent_at", "delivery_id")).alias("latest"))
        .select(F.col("latest.delivery_id").alias("delivery_id"))
    )
    current = records.where(F.col("record_no") > 0).join(latest, "delivery_id", "left_semi").select(*CURRENT_COLUMNS)
    current.write.mode("overwrite").parquet(table)
    return spark.read.schema(current.schema).parquet(table)
