"""Exact, reproducible sampling and splitting that do not depend on partitioning.

Every row gets a pseudo-random number from a hash of its key and the seed, so
the same rows are drawn however the data is split into files or tasks. Taking
exactly the k smallest numbers per group never sorts the rows globally: rows
are counted per (group, hash bucket), running totals over that small table
find the one bucket where the cut falls, and only that bucket's rows are ranked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Hash buckets per group. The plan of a cut has at most one row per (group,
# bucket), a bound fixed in advance, so it is broadcast without measuring it.
# At ten billion rows a bucket holds about 150,000 rows: only one such bucket
# per group is ever ranked.
BUCKETS = 1 << 16


def uniform(key: Column | str, seed: int) -> Column:
    """A number in [0, 1) from the key and the seed, uniform over keys."""
    k = F.col(key) if isinstance(key, str) else key
    h = F.xxhash64(F.lit(seed).cast("long"), k)
    return (F.abs(h % F.lit(1 << 53)).cast("double")) / F.lit(float(1 << 53))


def smallest_per_group(
    df: DataFrame, group: Sequence[str], score: str, tiebreak: str, quotas: DataFrame, flag: str = "chosen"
) -> DataFrame:
    """Adds ``flag``: the row is among the ``k`` smallest (score, tiebreak) of its group.

    ``quotas`` holds (group..., k), one row per group; callers keep the number
    of groups small (one for a sample, one per class for a split). Rows of
    groups without a quota are not chosen.
    """
    group = list(group)
    buckets = BUCKETS
    b = F.least(F.floor(F.col(score) * F.lit(buckets)).cast("long"), F.lit(buckets - 1))
    keyed = df.withColumn("_bucket", b)
    counts = keyed.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    cum = counts.select(*group, "_bucket", "_n", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_before"))
    plan = cum.join(quotas, group, "inner").select(
        *group,
        "_bucket",
        F.when(F.col("_before") + F.col("_n") <= F.col("k"), F.lit("all"))
        .when(F.col("_before") < F.col("k"), F.lit("part"))
        .otherwise(F.lit("none"))
        .alias("_take"),
        (F.col("k") - F.col("_before")).alias("_need"),
    ).where(F.col("_take") != "none")
    # At most one row per (group, bucket) of the quotas: a fixed bound.
    tagged = keyed.join(F.broadcast(plan), group + ["_bucket"], "left")
    rank = F.row_number().over(Window.partitionBy(*group, "_bucket").orderBy(score, tiebreak))
    full = tagged.where(F.col("_take") == "all").withColumn(flag, F.lit(True))
    part = (
        tagged.where(F.col("_take") == "part")
        .withColumn(flag, rank <= F.col("_need"))
    )
    rest = tagged.where(F.col("_take").isNull()).withColumn(flag, F.lit(False))
    cols = list(df.columns) + [flag]
    return full.select(*cols).unionByName(part.select(*cols)).unionByName(rest.select(*cols))


def sample_exact(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Exactly min(n, rows) distinct rows, each equally likely, reproducible for the seed."""
    spark = df.sparkSession
    scored = df.withColumn("_u", uniform(key, seed))
    quotas = spark.createDataFrame([(1, int(n))], "_g int, k long")
    chosen = smallest_per_group(scored.withColumn("_g", F.lit(1)), ["_g"], "_u", key, quotas)
    return chosen.where(F.col("chosen")).drop("_u", "_g", "chosen")


def stratified_quotas(class_counts: DataFrame, label: str, test_share: float) -> DataFrame:
    """Test rows per class: floor(t · n_c / n) with t = ceil(share · n); a leftover row
    goes to the class with the larger fractional part, the positive class on a tie."""
    w = Window.partitionBy()
    n = F.sum("n_c").over(w)
    t = F.ceil(F.lit(test_share) * n)
    # The product of two counts needs more digits than a long has.
    shares = class_counts.select(
        label, "n_c", (t.cast("decimal(19,0)") * F.col("n_c").cast("decimal(18,0)")).alias("_product"), n.alias("_n"), t.alias("_t")
    )
    base = shares.select(
        label, "n_c", "_t", F.expr("_product div _n").alias("_floor"), F.expr("_product % _n").alias("_frac")
    )
    left = F.col("_t") - F.sum("_floor").over(w)
    # Two rows at most reach these windows (one per class).
    pick = F.row_number().over(Window.orderBy(F.desc("_frac"), F.desc(F.col(label).cast("int"))))
    return base.select(
        label, "n_c", (F.col("_floor") + F.when((pick <= left), F.lit(1)).otherwise(F.lit(0))).cast("long").alias("k")
    )


def stratified_split(df: DataFrame, key: str, label: str, test_share: float, seed: int) -> DataFrame:
    """Adds ``split`` ('train' or 'test'), keeping each class's share in the test rows."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n_c"))
    quotas = stratified_quotas(counts, label, test_share).select(label, "k")
    scored = df.withColumn("_u", uniform(key, seed))
    chosen = smallest_per_group(scored, [label], "_u", key, quotas, flag="_test")
    return chosen.withColumn("split", F.when(F.col("_test"), F.lit("test")).otherwise(F.lit("train"))).drop("_u", "_test")
