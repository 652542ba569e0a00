"""Data-quality profiles: shapes, missing values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.functions.columns import round_half_even


def table_shape(df: DataFrame, name: str) -> DataFrame:
    """(table_name, rows, columns) of a table as loaded."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("table_name"), F.col("rows").cast("long"), F.lit(len(df.columns)).alias("columns")
    )


def missing_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, missing_pct) for columns with some nulls, in one pass.

    missing_pct = nulls / rows × 100, rounded to 2 decimals half to even.
    """
    aggs = [F.count(F.lit(1)).alias("_n")] + [
        F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(columns)
    ]
    counts = df.agg(*aggs)
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_null_{i}").alias("nulls"), F.lit(i).alias("pos"))
            for i, c in enumerate(columns)
        ]
    )
    long = counts.select(F.col("_n"), F.explode(pairs).alias("p")).select(
        "p.column_name", "p.pos", (F.col("p.nulls").cast("double") / F.col("_n").cast("double") * 100.0).alias("x")
    )
    return (
        long.select("column_name", "pos", round_half_even(F.col("x"), 2).alias("missing_pct"))
        .where(F.col("missing_pct") > 0)
        .orderBy("pos")
        .drop("pos")
    )
