"""Counts, top-k lists and conversion breakdowns by one dimension.

Null dimension values are left out before grouping, so breakdowns need not add
up to the total. Every grouping is one partial-plus-final aggregate; top-k is a
``TakeOrderedAndProject`` that never sorts the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitlens.functions.columns import fraction, percent


def value_counts(df: DataFrame, dim: str, name: str = "visits") -> DataFrame:
    """(dim, visits) for every non-null value, most frequent first."""
    return (
        df.where(F.col(dim).isNotNull())
        .groupBy(dim)
        .agg(F.count(F.lit(1)).alias(name))
        .orderBy(F.desc(name), F.asc(dim))
    )


def top_k(df: DataFrame, by: str, dim: str, k: int) -> DataFrame:
    """The k rows with the largest ``by``, ties broken by ``dim`` ascending."""
    return df.orderBy(F.desc(by), F.asc(dim)).limit(k)


def top_k_share(df: DataFrame, dim: str, k: int) -> DataFrame:
    """Top-k values by visits with each one's share of those k rows in percent."""
    top = top_k(value_counts(df, dim), "visits", dim, k)
    # The window runs over at most k rows, after the limit.
    total = F.sum("visits").over(Window.partitionBy())
    return top.select(dim, "visits", percent(F.col("visits"), total).alias("share_pct"))


def conversion_breakdown(labelled: DataFrame, dim: str) -> DataFrame:
    """(dim, visits, conversions, cr) per non-null value; cr = 100 × conversions / visits."""
    return (
        labelled.where(F.col(dim).isNotNull())
        .groupBy(dim)
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.count_if(F.col("converted")).alias("conversions"),
        )
        .select(dim, "visits", "conversions", percent("conversions", "visits").alias("cr"))
    )


def conversion_by_flag(labelled: DataFrame, flag: Column, true_label: str, false_label: str) -> DataFrame:
    """(segment, visits, conversions) with segments named by the flag's value."""
    segment = F.when(flag, F.lit(true_label)).otherwise(F.lit(false_label))
    return (
        labelled.select(segment.alias("segment"), "converted")
        .groupBy("segment")
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.count_if(F.col("converted")).alias("conversions"),
        )
    )


def segment_rates(labelled: DataFrame, flag: Column, true_label: str, false_label: str) -> DataFrame:
    """(segment, visits, cr) with cr = 100 × (conversions / visits)."""
    seg = conversion_by_flag(labelled, flag, true_label, false_label)
    return seg.select(
        "segment", "visits", (F.lit(100.0) * fraction("conversions", "visits")).alias("cr")
    ).orderBy("segment")


def social_comparison(labelled: DataFrame, is_social: Column) -> DataFrame:
    """Social against other traffic, with one recommendation repeated on every row.

    More social presence is advised only if both segments exist and social
    traffic converts strictly better.
    """
    seg = conversion_by_flag(labelled, is_social, "social", "other").select(
        "segment", "visits", "conversions", percent("conversions", "visits").alias("cr")
    )
    # At most two rows reach this window.
    everything = Window.partitionBy()
    social_cr = F.max(F.when(F.col("segment") == "social", F.col("cr"))).over(everything)
    other_cr = F.max(F.when(F.col("segment") == "other", F.col("cr"))).over(everything)
    recommend = F.coalesce(social_cr > other_cr, F.lit(False))
    return seg.select("segment", "visits", "conversions", "cr", recommend.alias("recommend_more_social"))
