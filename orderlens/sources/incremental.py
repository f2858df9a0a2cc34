"""Incremental loading of delivered files into the typed order table.

Each run takes the next batch of whole files that the target does not hold
yet, in order of their first load time, cleans their lines and appends them.
Reruns and restarts after a stop never lose or double a line:

* the target is ``<target>/data/batch=<n>`` (typed rows) plus
  ``<target>/ledger/batch=<n>`` (the files of batch ``n``);
* a run writes its data folder first (overwriting whatever a stopped run
  left there) and its ledger entry last; only batches with a ledger entry
  are part of the table, so a stopped run leaves the table as before;
* the next batch is chosen from the ledger alone, so a rerun after a stop
  picks the same files and the same batch number again.

Within a batch each ``(source_file, line_no)`` is kept once; a file lies in
exactly one batch, so the table holds each file line once whatever the
batch size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from orderlens.operators.cleaning import clean_raw_order_rows
from orderlens.schema import CLEAN_ORDER_ROWS_SCHEMA
from orderlens.sources.workspace import staged

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("first_loaded", T.TimestampType()),
        T.StructField("batch", T.IntegerType()),
    ]
)
DATA_SCHEMA = T.StructType(CLEAN_ORDER_ROWS_SCHEMA.fields + [T.StructField("batch", T.IntegerType())])


def _ledger_path(target: str) -> str:
    return f"{target}/ledger"


def _data_path(target: str) -> str:
    return f"{target}/data"


def read_ledger(spark: SparkSession, target: str) -> DataFrame:
    """Files already loaded, with their batch; empty before the first run."""
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(_ledger_path(target))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER_SCHEMA)


def read_loaded(spark: SparkSession, target: str) -> DataFrame:
    """The typed order table: rows of committed batches only."""
    committed = read_ledger(spark, target).select("batch").distinct()
    try:
        data = spark.read.schema(DATA_SCHEMA).parquet(_data_path(target))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        data = spark.createDataFrame([], DATA_SCHEMA)
    return data.join(committed, "batch", "left_semi").select(*[f.name for f in CLEAN_ORDER_ROWS_SCHEMA.fields])


def pending_batches(raw: DataFrame, ledger: DataFrame, first_batch: int, files_per_run: int) -> DataFrame:
    """Files not in the ledger, by first load time then name, with the batch each goes to."""
    files = raw.groupBy("source_file").agg(F.min("loaded_at").alias("first_loaded"))
    pending = files.join(ledger.select("source_file"), "source_file", "left_anti")
    # One row per file, so numbering them in one place stays small.
    place = F.row_number().over(Window.orderBy("first_loaded", "source_file")) - 1
    return pending.withColumn("batch", (F.floor(place / files_per_run) + first_batch).cast("int"))


def load_batches(
    spark: SparkSession, raw: DataFrame, target: str, files_per_run: int = 64, max_runs: int | None = None
) -> int:
    """Load new files into ``target``, up to ``max_runs`` batches; returns the number of files.

    The new files are listed once and written down, so that data and ledger
    name the same files even if more arrive meanwhile. All batches are written
    in one job, each to its own partition, and count only when the ledger,
    written last, names them; a rerun after a stop replaces what it left.
    """
    ledger = read_ledger(spark, target)
    last = ledger.agg(F.max("batch").alias("b")).first()["b"]
    first = 0 if last is None else int(last) + 1
    chosen = pending_batches(raw, ledger, first, files_per_run)
    if max_runs is not None:
        chosen = chosen.where(F.col("batch") < first + max_runs)
    chosen = staged(chosen, "pending_files")
    count = chosen.count()
    if count:
        lines = raw.join(chosen.select("source_file"), "source_file", "left_semi").distinct()
        batched = clean_raw_order_rows(lines).join(chosen.select("source_file", "batch"), "source_file")
        for rows, path in ((batched, _data_path(target)), (chosen, _ledger_path(target))):
            writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            writer.partitionBy("batch").parquet(path)
    return count


def load_next_batch(spark: SparkSession, raw: DataFrame, target: str, files_per_run: int = 64) -> int:
    """Load one batch of new files into ``target``; returns the number of files loaded."""
    return load_batches(spark, raw, target, files_per_run, max_runs=1)


def load_all(
    spark: SparkSession, raw: DataFrame, target: str, files_per_run: int = 64, max_runs: int | None = None
) -> DataFrame:
    """Load all new files (or ``max_runs`` batches of them) and return the typed table."""
    load_batches(spark, raw, target, files_per_run, max_runs)
    return read_loaded(spark, target)


__all__ = ["read_ledger", "read_loaded", "pending_batches", "load_batches", "load_next_batch", "load_all"]
