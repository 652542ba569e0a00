"""From raw documents to packed training sequences, in four stages.

Each stage takes (spark, docs, sf_dir), works on all documents that the one
before it kept, and returns documents with their own columns; the last returns
the packed pieces. Stages are written as Parquet, so that none runs twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm import byte_cnn, host_rules, jobs, simhash
from visitlens.workspace import new_run_dir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the rules, and those of hosts that mostly fail."""
    jobs.send_few_rows(spark)
    return host_rules.keep_good(docs, "text", "source")


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality network rejects."""
    jobs.send_few_rows(spark)
    network = jobs.quality_network(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(byte_cnn.quality(F.col("text"), network) >= jobs.GOOD_FROM)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    jobs.send_few_rows(spark)
    return simhash.keep_one(docs, "doc_id", "text")


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into full sequences."""
    jobs.send_few_rows(spark)
    return jobs.packed(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("quality_classifier", quality_classifier),
    ("near_duplicates", near_duplicates),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a data folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
