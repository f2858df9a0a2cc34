"""Readers for the stored order tables.

Each reader selects the expected columns by name and casts them to the
declared types, so a stored table with extra columns or a wider type still
yields the schema the jobs are written against. Nothing is read until an
action runs; filters and column selections made later reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.schema import (
    DELIVERED_FILES_SCHEMA,
    ORDER_ROWS_SCHEMA,
    RAW_ORDER_ROWS_SCHEMA,
    REPORT_REQUESTS_SCHEMA,
    STATE_LOOKUP_SCHEMA,
)


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns by name, cast to its types; fail if one is missing."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {missing}")
    return df.select(
        *[
            (F.col(f.name) if df.schema[f.name].dataType == f.dataType else F.col(f.name).cast(f.dataType)).alias(
                f.name
            )
            for f in schema.fields
        ]
    )


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return conform(spark.read.parquet(path), schema)


def read_order_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed order lines: one row per order line, no key, repeats possible."""
    return read_table(spark, table_path(tables_dir, "order_rows"), ORDER_ROWS_SCHEMA)


def read_raw_order_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines as delivered text, with file name, line number and load time."""
    return read_table(spark, table_path(tables_dir, "raw_order_rows"), RAW_ORDER_ROWS_SCHEMA)


def read_state_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State name to two-letter postal code (a small reference table)."""
    return read_table(spark, table_path(tables_dir, "state_lookup"), STATE_LOOKUP_SCHEMA)


def read_report_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report parameters as typed by analysts."""
    return read_table(spark, table_path(tables_dir, "report_requests"), REPORT_REQUESTS_SCHEMA)


def read_delivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered CSV files as text, each row one version of a file."""
    return read_table(spark, table_path(tables_dir, "delivered_files"), DELIVERED_FILES_SCHEMA)
