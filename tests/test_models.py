"""Model pipelines: metrics with exact references, bundle round trip, score ranges."""

from __future__ import annotations

import pytest
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.sql import functions as F

from visitlens.ml import features as feat
from visitlens.ml import models
from visitlens.plans import modeling
from visitlens.plans.inputs import Inputs
from visitlens.workspace import materialise, new_run_dir


def test_classification_report_on_fixed_scores(spark):
    rows = [(1, 0.9), (1, 0.4), (0, 0.6), (0, 0.1), (0, 0.2), (0, 0.5)]
    df = spark.createDataFrame(rows, "label int, probability double")
    got = {r.row_label: r for r in models.classification_report(df).collect()}
    # tp=1 fn=1 fp=1 tn=3 (0.5 is not above the threshold)
    assert got["1"].precision == pytest.approx(0.5) and got["1"].recall == pytest.approx(0.5)
    assert got["0"].precision == pytest.approx(0.75) and got["0"].recall == pytest.approx(0.75)
    assert got["accuracy"].f1 == pytest.approx(4 / 6) and got["accuracy"].support == 6
    assert got["macro avg"].precision == pytest.approx(0.625)
    assert got["weighted avg"].recall == pytest.approx((0.75 * 4 + 0.5 * 2) / 6)


def test_report_zero_division_gives_zero(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.2)], "label int, probability double")
    got = {r.row_label: r for r in models.classification_report(df).collect()}
    assert (got["1"].precision, got["1"].recall, got["1"].f1, got["1"].support) == (0.0, 0.0, 0.0, 0)


def test_exact_auc_counts_ties_half(spark):
    df = spark.createDataFrame([(1, 0.5), (0, 0.5), (1, 0.9), (0, 0.1)], "label int, probability double")
    assert models.roc_auc(df) == pytest.approx(0.875)


def test_logistic_bundle_round_trip(spark, sf001, scratch):
    train, test = modeling._split_full(Inputs(spark, sf001))
    fitted = models.fit_pipeline(train, feat.FULL_FEATURES, "_encoded", "logistic")
    before = models.conversion_probability(fitted, test).select("session_id", "probability")
    probs = [r.probability for r in before.collect()]
    assert all(0.0 <= p <= 1.0 for p in probs)
    bundle = models.Bundle(fitted, "logistic", feat.FULL_FEATURES, 0.5, "{}")
    bundle.save(spark, f"file:{scratch}/b")
    back = models.Bundle.load(spark, f"file:{scratch}/b")
    after = models.conversion_probability(back.model, test).select("session_id", F.col("probability").alias("p2"))
    joined = before.join(after, "session_id")
    assert joined.count() == test.count()
    assert joined.where(F.col("probability") != F.col("p2")).count() == 0
    assert back.features == feat.FULL_FEATURES


def test_unseen_categories_get_the_extra_code(spark):
    train = spark.createDataFrame(
        [("a", 1, "x", "m", "s", "c", "t"), ("b", 0, "y", "m", "s", "c", "t")],
        "session_id string, label int, device_category string, utm_medium string, utm_source string, geo_country string, geo_city string",
    )
    stages = models.encoder_stages("_enc")
    from pyspark.ml import Pipeline

    model = Pipeline(stages=stages).fit(train)
    new = spark.createDataFrame(
        [("c", 0, "z", "m", "s", "c", "t")],
        "session_id string, label int, device_category string, utm_medium string, utm_source string, geo_country string, geo_city string",
    )
    row = model.transform(new).first()
    assert row.device_category_enc == 2 and row.utm_medium_enc == 0
    field = model.transform(new).schema["device_category_enc"]
    assert not field.metadata.get("ml_attr")


def test_logistic_scores_exactly_the_test_rows_and_refits_identically(spark, sf001):
    first = modeling.train_logistic(spark, sf001)
    again = modeling.train_logistic(spark, sf001)
    split = modeling.stratified_split(spark, sf001).where(F.col("split") == "test")
    a = {r.session_id: r.probability for r in first.collect()}
    b = {r.session_id: r.probability for r in again.collect()}
    assert set(a) == {r.session_id for r in split.collect()}
    assert a == b
    labels = {r.session_id: int(r.converted) for r in split.collect()}
    assert {r.session_id: r.label for r in first.collect()} == labels


def test_forest_does_not_depend_on_partitions(spark, sf001):
    rows = materialise(modeling._full_base(Inputs(spark, sf001)))
    first, again = (
        {r.session_id: r.probability for r in models.conversion_probability(models.fit_pipeline(t, feat.FULL_FEATURES, "_encoded", "forest", 4), rows).collect()}
        for t in (rows, rows.repartition(6))
    )
    assert first == pytest.approx(again)
    assert all(0 <= p <= 1 for p in first.values())


def test_the_earlier_of_equally_good_models_is_best():
    assert modeling.best_model([("a", 1, 0.6), ("b", 2, 0.7), ("c", 3, 0.7)]) == "b"


def test_importances_rank_by_value_then_by_feature_order(spark, monkeypatch):
    values = {name: 0.0 for name in feat.FULL_FEATURES} | {feat.FULL_FEATURES[4]: 0.5, feat.FULL_FEATURES[2]: 0.25, feat.FULL_FEATURES[1]: 0.25}
    monkeypatch.setattr(models, "importances", lambda model, features: [(f, values[f]) for f in features])
    rows = modeling._top_importances(spark, None, 4).collect()
    assert [(r["rank"], r.feature) for r in rows] == [(i, feat.FULL_FEATURES[n]) for i, n in enumerate([4, 1, 2, 0], 1)]


def test_boosting_learns_and_repeats(spark, monkeypatch):
    """Visits that convert just if they come from one source; made up for the test."""
    monkeypatch.setattr(models, "boosting", lambda: GBTClassifier(maxIter=3, maxDepth=2, seed=models.SEED, maxBins=models.MAX_BINS))
    columns = {c: F.lit("x") for c in feat.CATEGORY_COLUMNS if c != "utm_source"}
    rows = spark.range(60).select(F.col("id").cast("string").alias("session_id"), (F.col("id") % 3 == 0).cast("int").alias("label"))
    rows = rows.withColumn("utm_source", F.when(F.col("label") == 1, "good").otherwise("other")).withColumns(columns)
    first, again = (
        {r.session_id: (r.label, r.probability) for r in models.conversion_probability(models.fit_pipeline(t, ["utm_source_encoded"], "_encoded", "boosting"), rows).collect()}
        for t in (rows, rows.repartition(5))
    )
    assert first == again
    assert all((p > 0.5) == (label == 1) for label, p in first.values())


def test_tasks_of_a_training_grow_slowly_and_fill_the_cores():
    assert [models.training_tasks(n) for n in (0, 800_000, 800_001, 24_000_000, 24_000_001)] == [8, 8, 24, 24, 48]


def test_forests_keep_the_nodes_of_rows_between_levels(spark):
    assert models.forest(10).getCacheNodeIds()


def test_reloaded_model_rescores_the_saved_test_rows(spark, sf001, monkeypatch):
    monkeypatch.setattr(models, "boosting", lambda: GBTClassifier(maxIter=2, maxDepth=2, seed=models.SEED, maxBins=models.MAX_BINS))
    monkeypatch.setattr(models, "forest", lambda depth: RandomForestClassifier(numTrees=3, maxDepth=3, seed=models.SEED, maxBins=models.MAX_BINS))
    root = new_run_dir(spark, "models")
    modeling.train_full_model(spark, sf001, root)
    test = {r.session_id for r in modeling.stratified_split(spark, sf001).where("split = 'test'").collect()}
    monkeypatch.setattr(modeling, "_full_root", lambda *_: root)
    monkeypatch.setattr(modeling, "_split_full", lambda *_: pytest.fail("the sessions were split again"))
    rows = modeling.model_roundtrip(spark, sf001).collect()
    assert len(rows) == len(test) and {r.session_id for r in rows} == test
    assert all(r.probability_saved == r.probability_loaded for r in rows)


def test_splitting_does_not_join_the_sessions_with_themselves(spark, sf0001):
    for part in modeling._split_full(Inputs(spark, sf0001)):
        joins = [line for line in part._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join " in line]
        assert joins and not any("session_id" in line for line in joins)


def test_rows_are_encoded_once_for_all_full_models(spark, sf0001, monkeypatch):
    monkeypatch.setattr(models, "boosting", lambda: GBTClassifier(maxIter=1, maxDepth=1, seed=models.SEED, maxBins=models.MAX_BINS))
    monkeypatch.setattr(models, "forest", lambda depth: RandomForestClassifier(numTrees=1, maxDepth=1, seed=models.SEED, maxBins=models.MAX_BINS))
    made, stages = [], models.encoder_stages
    monkeypatch.setattr(models, "encoder_stages", lambda suffix: made.append(suffix) or stages(suffix))
    board = modeling.train_full_model(spark, sf0001, new_run_dir(spark, "models")).collect()
    assert [r.model for r in board] == modeling.FULL_MODELS
    assert made == ["_encoded"]
