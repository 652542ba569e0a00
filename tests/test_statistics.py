"""Correlation, contingency tables, AUC and profiles on hand-made rows."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from visitlens.operators.auc import auc_by_group
from visitlens.operators.profile import missing_profile
from visitlens.operators.stats import chi_square_tests, contingency_tables, correlation_matrix


def test_correlation_is_pairwise_complete_and_null_on_constants(spark):
    rows = [(1.0, 1.0, 3.0), (None, 9.0, 3.0), (2.0, 3.0, 3.0), (4.0, 4.0, 3.0)]
    df = spark.createDataFrame(rows, "x double, y double, k double")
    got = {(r.a, r.b): r.r for r in correlation_matrix(df, ["x", "y", "k"]).collect()}
    assert got[("x", "y")] == pytest.approx(0.928571, abs=1e-6)
    assert got[("y", "x")] == got[("x", "y")]
    assert got[("x", "x")] == 1.0
    assert got[("k", "x")] is None and got[("k", "k")] is None
    assert len(got) == 9


def test_contingency_and_tests_take_one_pass(spark):
    rows = [(True, True)] * 10 + [(True, False)] * 20 + [(False, True)] * 30 + [(False, False)] * 25
    df = spark.createDataFrame(rows, "g boolean, converted boolean")
    t = contingency_tables(df, [("h", F.col("g"))])
    r = t.first()
    assert (r.a, r.b, r.c, r.d, r.n1, r.n2) == (10, 20, 30, 25, 30, 55)
    assert r.cr1 == pytest.approx(1 / 3) and r.cr2 == pytest.approx(30 / 55)
    s = chi_square_tests(t).first()
    assert s.chi2 == pytest.approx(2.706155, abs=1e-6) and s.significant is False


def _brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    if not pos or not neg:
        return None
    wins = sum((p > n) + 0.5 * (p == n) for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def test_auc_matches_pairwise_count_with_ties(spark):
    pairs = [(1.0, 1), (1.0, 0), (2.0, 1), (0.5, 0), (2.0, 0), (3.0, 1), (0.5, 1), (None, 0)]
    df = spark.createDataFrame([("f", s, y) for s, y in pairs], "feature string, value double, label int")
    got = auc_by_group(df, "feature", "value", "label").first()["auc"]
    # Null scores sort first, as the lowest value.
    expected = _brute_auc([(-1e9 if s is None else s, y) for s, y in pairs])
    assert got == pytest.approx(expected)


def test_auc_is_null_without_both_classes(spark):
    df = spark.createDataFrame([("f", 1.0, 1), ("f", 2.0, 1)], "feature string, value double, label int")
    assert auc_by_group(df, "feature", "value", "label").first()["auc"] is None


def test_missing_profile_counts_only_nulls(spark):
    df = spark.createDataFrame(
        [("a", None, ""), ("b", None, "(not set)"), ("c", "x", None), ("d", "y", "z"), ("e", "y", "z"), ("f", "y", "z"), ("g", "y", "z"), ("h", "y", "z")],
        "k string, m string, w string",
    )
    got = {r.column_name: r.missing_pct for r in missing_profile(df, ["k", "m", "w"]).collect()}
    assert got == {"m": 25.0, "w": 12.5}
