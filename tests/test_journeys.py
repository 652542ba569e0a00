"""Cars viewed, ways to a conversion, and the car-card funnel, on made-up hits."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from visitlens.operators.journeys import conversion_journeys, viewed_cars
from visitlens.plans import analysis
from visitlens.schemas import HIT_SCHEMA


def hits(spark, rows):
    given = spark.createDataFrame(rows, "session_id string, hit_number int, hit_page_path string, event_action string")
    return given.select(*[F.col(f.name) if f.name in given.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in HIT_SCHEMA])


def test_cars_are_read_from_page_paths(spark):
    # Made-up paths for the test.
    paths = ["x/cars/all/astra/astra-12/9f", "x/cars/all/?p=1", "x/cars/all/astra", "x/cars/all/a b/C?q=/cars/all/n/m", "x/cars/all//m", "/c#/cars/all/n/m", None]
    found = viewed_cars(hits(spark, [("s", i, p, None) for i, p in enumerate(paths * 2)])).collect()
    assert sorted((r.brand, r.model) for r in found) == [("a b", "C"), ("astra", "astra-12")]


def test_journeys_end_at_the_first_target_hit(spark):
    rows = [
        ("a", 5, "end", "buy"), ("a", 2, None, "look"), ("a", 2, None, "look"), ("a", 4, "p", None), ("a", 9, "q", "buy"),
        ("b", 1, "only", "buy"), ("c", 1, "x", "look"), (None, 1, "x", "buy"),
    ]
    found = {r.session_id: (r.target_action, r.hits_before, r.entry_page, r.previous_action) for r in conversion_journeys(hits(spark, rows), ["buy"]).collect()}
    assert found == {"a": ("buy", 2, None, None), "b": ("buy", 0, "only", None)}


def test_converting_sessions_pick_their_hits_before_the_shuffle(spark):
    found = conversion_journeys(hits(spark, [("a", 1, "p", "look"), ("a", 2, "q", "buy"), ("b", 1, "x", "look")]), ["buy"])
    assert "strategy=broadcast" in found._jdf.queryExecution().analyzed().toString()
    assert [(r.session_id, r.hits_before) for r in found.collect()] == [("a", 1)]


def test_funnel_splits_all_labelled_sessions(spark, sf0001):
    rows = {r.viewed_car_card: r for r in analysis.hit_funnel_by_page_type(spark, sf0001).collect()}
    labelled = analysis.label_sessions(spark, sf0001)
    assert set(rows) == {True, False}
    assert sum(r.converted for r in rows.values()) == labelled.where("converted").count()
    assert sum(r.converted + r.not_converted for r in rows.values()) == labelled.count()
    assert rows[True].chi2 == pytest.approx(rows[False].chi2)
