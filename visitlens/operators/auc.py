"""Exact rank-based ROC AUC (ties count one half), computed from grouped counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def auc_by_group(df: DataFrame, group: str, score: str, label: str) -> DataFrame:
    """(group, auc): P(score of a positive > score of a negative) + ½ P(tie), per group.

    Rows are first reduced to counts per distinct (group, score); running totals
    of negatives then run over the distinct scores of each group, not over rows.
    Null if a group has no positive or no negative row.
    """
    counts = df.groupBy(group, score).agg(
        F.count_if(F.col(label) == 1).cast("double").alias("_pos"),
        F.count_if(F.col(label) == 0).cast("double").alias("_neg"),
    )
    w = Window.partitionBy(group).orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    with_below = counts.select(group, "_pos", "_neg", F.coalesce(F.sum("_neg").over(w), F.lit(0.0)).alias("_neg_below"))
    agg = with_below.groupBy(group).agg(
        F.sum(F.col("_pos") * (F.col("_neg_below") + F.lit(0.5) * F.col("_neg"))).alias("_num"),
        F.sum("_pos").alias("_p"),
        F.sum("_neg").alias("_n"),
    )
    return agg.select(group, F.try_divide(F.col("_num"), F.col("_p") * F.col("_n")).alias("auc"))


def auc(df: DataFrame, score: str, label: str) -> DataFrame:
    """One-row (auc) over the whole DataFrame."""
    return auc_by_group(df.withColumn("_all", F.lit(1)), "_all", score, label).select("auc")
