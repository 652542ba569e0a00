"""Correlation matrix and 2×2 tests of conversion, each in one aggregate pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlens.functions.columns import fraction
from visitlens.functions.stats import chi2_upper_tail, chi2_yates, cramers_v, pearson


def correlation_matrix(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Long-form Pearson matrix (a, b, r) over every ordered pair of variables.

    Each unordered pair is computed once over its pairwise-complete rows and
    emitted in both orders, so the matrix is exactly symmetric. The diagonal is
    1 unless the variable is constant. A constant variable gives null.
    """
    names = list(variables)
    aggs = []
    for i, a in enumerate(names):
        aggs.append(F.regr_sxx(F.col(a).cast("double"), F.col(a).cast("double")).alias(f"_v{i}"))
        for j in range(i + 1, len(names)):
            aggs.append(pearson(names[i], names[j]).alias(f"_r{i}_{j}"))
    one = df.agg(*aggs)
    cells = []
    for i, a in enumerate(names):
        for j, b in enumerate(names):
            if i == j:
                r = F.when(F.col(f"_v{i}") > 0, F.lit(1.0)).otherwise(F.lit(None).cast("double"))
            else:
                lo, hi = min(i, j), max(i, j)
                r = F.col(f"_r{lo}_{hi}")
            cells.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), r.alias("r")))
    return one.select(F.explode(F.array(*cells)).alias("c")).select("c.a", "c.b", "c.r")


def contingency_tables(df: DataFrame, flags: Sequence[tuple[str, Column]], outcome: str = "converted") -> DataFrame:
    """One 2×2 table per (name, flag): a, b, c, d, n1, n2, cr1, cr2.

    a = outcome with flag, b = no outcome with flag, c = outcome without flag,
    d = neither. All tables come from a single aggregate over the input.
    """
    y = F.col(outcome)
    aggs = []
    for i, (_, flag) in enumerate(flags):
        aggs += [
            F.count_if(flag & y).alias(f"_a{i}"),
            F.count_if(flag & ~y).alias(f"_b{i}"),
            F.count_if(~flag & y).alias(f"_c{i}"),
            F.count_if(~flag & ~y).alias(f"_d{i}"),
        ]
    one = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("hypothesis"),
                F.lit(i).alias("pos"),
                F.col(f"_a{i}").alias("a"),
                F.col(f"_b{i}").alias("b"),
                F.col(f"_c{i}").alias("c"),
                F.col(f"_d{i}").alias("d"),
            )
            for i, (name, _) in enumerate(flags)
        ]
    )
    t = one.select(F.explode(rows).alias("t")).select("t.*")
    return t.select(
        "hypothesis",
        "pos",
        *[F.col(x).cast("long").alias(x) for x in "abcd"],
        (F.col("a") + F.col("b")).cast("long").alias("n1"),
        (F.col("c") + F.col("d")).cast("long").alias("n2"),
        fraction("a", F.col("a") + F.col("b")).alias("cr1"),
        fraction("c", F.col("c") + F.col("d")).alias("cr2"),
    )


def chi_square_tests(tables: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Yates-corrected chi-square test of each 2×2 table.

    chi2, p_value and cramers_v are null, and significant is false, when a
    margin is empty. There is no multiple-test correction.
    """
    chi2 = chi2_yates("a", "b", "c", "d")
    n = F.col("a") + F.col("b") + F.col("c") + F.col("d")
    with_chi = tables.select("*", chi2.alias("chi2"), n.alias("_n"))
    p = chi2_upper_tail(F.col("chi2"))
    return with_chi.select(
        *[F.col(c) for c in tables.columns],
        "chi2",
        p.alias("p_value"),
        cramers_v(F.col("chi2"), F.col("_n")).alias("cramers_v"),
        F.coalesce(p < F.lit(alpha), F.lit(False)).alias("significant"),
    )
