"""Counting and removing repeated keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.schemas import SESSION_COLUMNS
from visitlens.sources.tables import SOURCE_FILE, SOURCE_ROW, with_stored_order


def keep_first(df: DataFrame, key: str, order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per key: the row that comes first by ``order``.

    Written as a grouped minimum of a struct led by the order columns, so Spark
    combines map-side before the shuffle. A key holding a large share of the
    rows is reduced to one row per task instead of landing whole on one
    reducer, as a window partitioned by the key would.
    """
    rest = [c for c in columns if c != key]
    packed = F.struct(*[F.col(c).alias(f"_order{i}") for i, c in enumerate(order)], *[F.col(c) for c in rest])
    first = df.groupBy(key).agg(F.min(packed).alias("_first"))
    return first.select(F.col(key), *[F.col(f"_first.{c}").alias(c) for c in rest]).select(*columns)


def dedup_sessions_keep_first(scan: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """First stored row of every session_id of a sessions scan.

    ``columns`` limits the output (and so the Parquet read) to what the caller
    needs; the chosen row does not depend on it.
    """
    cols = list(columns) if columns is not None else list(SESSION_COLUMNS)
    if "session_id" not in cols:
        cols = ["session_id"] + cols
    ordered = with_stored_order(scan, cols)
    return keep_first(ordered, "session_id", [SOURCE_FILE, SOURCE_ROW], cols)


def duplicate_key_count(df: DataFrame, key: str) -> DataFrame:
    """rows, distinct non-null keys, and rows beyond the first of each key."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.sum("n").cast("long").alias("rows"),
        F.count(F.col(key)).cast("long").alias("distinct_sessions"),
    ).select(
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.col("distinct_sessions"),
        (F.coalesce("rows", F.lit(0)) - F.col("distinct_sessions")).cast("long").alias("duplicate_rows"),
    )
