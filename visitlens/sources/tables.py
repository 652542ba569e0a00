"""Readers of the clickstream tables as stored in Parquet.

Readers are lazy scans; callers select the columns they need so that Catalyst
prunes the Parquet read to them and pushes filters into the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Hidden columns that record where a row sits in storage.
SOURCE_FILE = "_source_file"
SOURCE_ROW = "_source_row"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the data folder, stored as ``<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def with_stored_order(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Adds the file path and row position of every row of a Parquet scan.

    Stored order is (file name, row position within the file). It is read from
    the scan's hidden metadata, so it holds however the files are split into
    tasks. ``df`` must be a direct file scan.
    """
    cols = list(columns) if columns is not None else list(df.columns)
    return df.select(
        *cols,
        F.col("_metadata.file_path").alias(SOURCE_FILE),
        F.col("_metadata.row_index").alias(SOURCE_ROW),
    )


def read_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ga_sessions")


def read_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ga_hits")


def read_segment_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "segment_lists")
