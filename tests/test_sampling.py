"""Exact sampling and stratified splitting: sizes, reproducibility, partition independence."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from visitlens.operators import sampling
from visitlens.plans import modeling


def _keys(n):
    return [(f"k{i}", i % 7 == 0) for i in range(n)]


def test_sample_is_exact_and_independent_of_partitioning(spark):
    df = spark.createDataFrame(_keys(5000), "session_id string, converted boolean")
    a = {r.session_id for r in sampling.sample_exact(df, "session_id", 1234, 42).collect()}
    b = {r.session_id for r in sampling.sample_exact(df.repartition(13), "session_id", 1234, 42).collect()}
    assert len(a) == 1234 and a == b
    c = {r.session_id for r in sampling.sample_exact(df, "session_id", 1234, 7).collect()}
    assert c != a


def test_sample_takes_the_smallest_hashes(spark):
    df = spark.createDataFrame(_keys(3000), "session_id string, converted boolean")
    u = {r.session_id: r.u for r in df.select("session_id", sampling.uniform("session_id", 42).alias("u")).collect()}
    expected = set(sorted(u, key=lambda k: (u[k], k))[:500])
    got = {r.session_id for r in sampling.sample_exact(df, "session_id", 500, 42).collect()}
    assert got == expected


def test_sample_larger_than_population_returns_all(spark):
    df = spark.createDataFrame(_keys(50), "session_id string, converted boolean")
    assert sampling.sample_exact(df, "session_id", 200_000, 42).count() == 50


def test_stratified_split_quotas(spark):
    df = spark.createDataFrame(_keys(1001), "session_id string, converted boolean")
    out = sampling.stratified_split(df, "session_id", "converted", 0.2, 42)
    counts = {(r.converted, r.split): r["count"] for r in out.groupBy("converted", "split").count().collect()}
    n = 1001
    n1 = sum(1 for i in range(n) if i % 7 == 0)
    t = math.ceil(0.2 * n)
    k1, k0 = math.floor(t * n1 / n), math.floor(t * (n - n1) / n)
    left = t - k1 - k0
    frac1, frac0 = t * n1 / n - k1, t * (n - n1) / n - k0
    if left:
        if frac1 >= frac0:
            k1 += 1
        else:
            k0 += 1
    assert counts[(True, "test")] == k1 and counts[(False, "test")] == k0
    again = sampling.stratified_split(df.repartition(9), "session_id", "converted", 0.2, 42)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.collect()))


def test_split_job_keeps_class_counts(spark, sf001):
    out = modeling.stratified_split(spark, sf001)
    n = out.count()
    test = out.where(F.col("split") == "test").count()
    assert test == math.ceil(0.2 * n)
    assert out.select("session_id").distinct().count() == n


def test_quotas_are_exact_for_very_large_classes(spark):
    counts = spark.createDataFrame([(0, 9_700_000_001), (1, 300_000_002)], "label int, n_c long")
    quotas = {r.label: r.k for r in sampling.stratified_quotas(counts, "label", 0.2).collect()}
    assert quotas == {0: 1_940_000_001, 1: 60_000_000}
