"""Row-level expressions on small hand-made inputs."""

from __future__ import annotations

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from visitlens.config import SegmentLists
from visitlens.functions.columns import (
    device_code,
    encode_by_vocabulary,
    in_list,
    page_type,
    round_half_even,
    visit_hour,
    weekday_monday0,
)
from visitlens.functions.stats import chi2_upper_tail, chi2_yates, cramers_v


def test_round_half_even_scales_first(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (2.5,), (None,)], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 2)).collect()]
    assert got[:2] == [0.12, 1.01]
    assert got[2] == 2.5 and got[3] is None


def test_visit_hour_accepts_unpadded_and_defaults_to_noon(spark):
    values = ["14:30:00", "9:5:0", "25:00:00", "23:59:60", "12h30", "", "bad", None, "00:00:00", "7:60:00"]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(visit_hour("t")).collect()]
    assert got == [14, 9, 12, 12, 12, 12, 12, 12, 0, 12]


def test_weekday_starts_on_monday(spark):
    df = spark.createDataFrame([(date(2022, 1, 15),), (date(2022, 1, 17),), (date(2022, 1, 16),)], "d date")
    assert [r[0] for r in df.select(weekday_monday0("d")).collect()] == [5, 0, 6]


def test_flags_are_never_null(spark):
    lists = SegmentLists.defaults()
    df = spark.createDataFrame([("organic",), (None,), ("cpc",), (" organic",)], "m string")
    got = [r[0] for r in df.select(in_list("m", lists.organic_medium)).collect()]
    assert got == [True, False, False, False]


def test_device_code(spark):
    df = spark.createDataFrame([("desktop",), ("mobile",), ("tablet",), ("tv",), (None,)], "d string")
    assert [r[0] for r in df.select(device_code("d")).collect()] == [0, 1, 2, None, None]


def test_page_type_is_case_sensitive(spark):
    markers = ["/cars/", "/auto/"]
    paths = ["x/cars/1", "x/auto/2", "x/cars?a", "x/CARS/3", "/home", None]
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    got = [r[0] for r in df.select(page_type("p", markers)).collect()]
    assert got == ["car_card", "car_card", "other", "other", "other", None]


def test_scoring_vocabulary_first_match_wins(spark):
    vocab = SegmentLists.defaults().vocabulary("utm_medium")
    df = spark.createDataFrame([("CPC",), ("cp",), ("",), ("xyz",), (None,), ("organic",)], "m string")
    got = [r[0] for r in df.select(encode_by_vocabulary("m", vocab)).collect()]
    assert got == [1, 1, 0, 8, 8, 5]


def test_unknown_column_uses_unknown_vocabulary():
    assert SegmentLists.defaults().vocabulary("device_os") == ["unknown"]


def _chi(spark, a, b, c, d):
    df = spark.createDataFrame([(a, b, c, d)], "a long, b long, c long, d long")
    chi2 = chi2_yates("a", "b", "c", "d")
    row = df.select(
        chi2.alias("chi2"),
        chi2_upper_tail(chi2).alias("p"),
        cramers_v(chi2, F.col("a") + F.col("b") + F.col("c") + F.col("d")).alias("v"),
    ).first()
    return row["chi2"], row["p"], row["v"]


def test_yates_chi_square_small_table(spark):
    chi2, p, v = _chi(spark, 10, 20, 30, 25)
    assert chi2 == pytest.approx(2.706155, abs=1e-6)
    assert p == pytest.approx(0.099962, abs=1e-6)
    assert v == pytest.approx(0.178430, abs=1e-6)
    assert p == pytest.approx(math.erfc(math.sqrt(chi2 / 2)), rel=1e-12)


def test_yates_chi_square_published_mobile_case(spark):
    chi2, p, _ = _chi(spark, 38_379, 1_436_492, 11_935, 373_236)
    assert chi2 == pytest.approx(285.7971, abs=1e-4)
    assert p < 1e-4


def test_chi_square_empty_margin_is_null(spark):
    chi2, p, v = _chi(spark, 0, 0, 5, 7)
    assert chi2 is None and p is None and v is None
