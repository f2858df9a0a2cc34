"""From crawled documents to token ids for language-model training.

Each stage takes the documents its predecessor kept and returns documents with
the same columns; the last one returns encodings. ``run`` writes every stage's
result to the shared folder, so a lost executor never repeats finished stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.decontamination import window_occurrences
from orderlens.llm.line_frequency import drop_site_boilerplate
from orderlens.llm.near_duplicates import duplicate_groups
from orderlens.llm.rule_ensemble import quality_scores
from orderlens.llm.segmentation import default_model_file, sample_segmentations
from orderlens.sources.tables import table_path
from orderlens.sources.workspace import staged


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    scored = quality_scores(docs, labels, names=("pipeline held out", "pipeline score"))
    return scored.where(F.col("pipeline score") >= 0.7).select(docs.columns)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that their source repeats on many pages."""
    cleaned = drop_site_boilerplate(docs, F.col("source"), number="pipeline lines")
    length = F.when(F.col("pipeline lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id."""
    dropped = duplicate_groups(docs).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    found = window_occurrences(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))
    return docs.join(found.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def encode_samples(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Two sampled encodings of every document."""
    return sample_segmentations(docs, default_model_file())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_boilerplate_lines),
    ("near-duplicates", keep_one_of_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("SentencePiece encoding", encode_samples),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"corpus_{name.replace(' ', '_')}")
    return docs
