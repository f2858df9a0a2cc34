"""Where jobs that write put their output.

Output must land on storage every executor and the Spark driver can reach,
so it goes under the folder the cluster names in ``spark.checkpoint.dir``.
Each run gets a fresh sub-folder, so concurrent or repeated runs never write
into each other's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir``; fails when it is not set."""
    d = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not d:
        d = spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not d:
        raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder shared by the cluster")
    return d.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/orderlens/{job}/{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` materialised once in the shared checkpoint folder, lineage cut.

    Used for small aggregates that several report sections read, so the fact
    table behind them is scanned once. The files live on shared storage, so
    losing an executor does not lose them. Fails when no shared folder is set.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint(eager=True)


def staged(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as Parquet to a new folder under the shared folder
    and read back, so later steps neither recompute it nor guess its size.
    Fails when no shared folder is set."""
    path = run_dir(df.sparkSession, job)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
