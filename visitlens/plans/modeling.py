"""Modelling jobs: category codes, feature matrices, sampling, training, scoring.

Trained models are kept as bundles below the shared folder, one set per state of
a data folder, so that scoring and reporting jobs reuse the models a training job
saved instead of training again.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitlens.ml import features as feat
from visitlens.ml import models
from visitlens.ml.requests import request_features as _request_features
from visitlens.ml.scoring import score_requests
from visitlens.operators import sampling
from visitlens.operators.auc import auc_by_group
from visitlens.operators.labels import attach_hit_totals, target_sessions as _targets
from visitlens.plans.inputs import Inputs
from visitlens.plans.ingest import first_new_sessions
from visitlens.sources import drop_files
from visitlens.sources.tables import read_table, table_path
from visitlens.workspace import files_stamp, materialise, new_run_dir, shared_root

TEST_SHARE = 0.2
SAMPLE_SIZE = 200_000
FULL_MODELS = ["logistic", "forest", "boosting"]
# Layout version of saved bundles; a new layout never reads an old one.
BUNDLE_FORMAT = "bundle-v2"


def models_root(spark: SparkSession, data_dir: str) -> str:
    """Folder of the bundles trained on the present files of one data folder."""
    stamp = files_stamp(spark, [table_path(data_dir, t) for t in ["ga_sessions", "ga_hits", "segment_lists"]])
    digest = hashlib.sha1(f"{data_dir.rstrip('/')} {stamp}".encode()).hexdigest()[:16]
    return f"{shared_root(spark)}/visitlens/models/{BUNDLE_FORMAT}/{digest}"


# Codes and features ---------------------------------------------------------------


def label_encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer codes of the five categorical inputs, in sorted order, null read as 'unknown'."""
    s = Inputs(spark, data_dir).sessions(["session_id"] + feat.CATEGORY_COLUMNS)
    return feat.label_codes(s)


def encode_scoring_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring codes of every distinct category value by the fixed vocabularies."""
    inputs = Inputs(spark, data_dir)
    return feat.scoring_codes(inputs.raw_sessions(), inputs.lists)


def _full_base(inputs: Inputs) -> DataFrame:
    cols = feat.FEATURE_INPUTS
    return feat.full_base(inputs.with_hit_totals(cols), inputs.lists)


def features_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 features and the label of the full model for every labelled session.

    Codes and features come from the same deduplicated sessions, so Spark
    deduplicates once and reuses the exchange for both.
    """
    inputs = Inputs(spark, data_dir)
    sessions = inputs.sessions(feat.FEATURE_INPUTS)
    totals = attach_hit_totals(sessions, inputs.hits(), inputs.lists.target_action)
    codes = feat.label_codes(sessions)
    encoded = feat.encode_with_codes(feat.full_base(totals, inputs.lists), codes, "_encoded")
    return encoded.select("session_id", "label", *feat.FULL_FEATURES)


def _fast_labelled(inputs: Inputs, sessions: DataFrame) -> DataFrame:
    targets = _targets(inputs.hits(), inputs.lists.target_action).select("session_id", F.lit(1).alias("_t"))
    return sessions.join(targets, "session_id", "left").withColumn("label", F.coalesce(F.col("_t"), F.lit(0))).drop("_t")


def features_fast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 12 session-only features and the label of the quick model for every deduplicated session."""
    inputs = Inputs(spark, data_dir)
    sessions = inputs.sessions(feat.FEATURE_INPUTS)
    base = feat.fast_base(_fast_labelled(inputs, sessions), inputs.lists)
    codes = feat.label_codes(sessions)
    return feat.encode_with_codes(base, codes, "_enc").select("session_id", "label", *feat.FAST_FEATURES)


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quick-model features of every raw scoring request, with a validity flag."""
    inputs = Inputs(spark, data_dir)
    return _request_features(read_table(spark, data_dir, "score_requests"), inputs.lists)


# Sampling and splitting -------------------------------------------------------------


def sample_sessions_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly 200,000 deduplicated sessions (all if fewer), uniformly, reproducibly for seed 42."""
    s = Inputs(spark, data_dir).sessions(["session_id"])
    return sampling.sample_exact(s, "session_id", SAMPLE_SIZE, models.SEED)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """80% training and 20% test rows of the labelled sessions, keeping the converted share."""
    labelled = Inputs(spark, data_dir).labelled(["session_id"])
    return sampling.stratified_split(labelled, "session_id", "converted", TEST_SHARE, models.SEED).select(
        "session_id", "converted", "split"
    )


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class weights n / (2 · n_class) from the training rows."""
    train = stratified_split(spark, data_dir).where(F.col("split") == "train")
    counts = train.groupBy("converted").agg(F.count(F.lit(1)).alias("train_rows"))
    total = F.sum("train_rows").over(Window.partitionBy())
    # At most two rows (one per class) reach this window.
    return counts.select(
        "converted", F.col("train_rows").cast("long"), (total / (F.lit(2.0) * F.col("train_rows"))).alias("weight")
    )


def feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of each quick-model feature taken alone as a conversion score."""
    rows = features_fast(spark, data_dir)
    long = rows.select(
        "label",
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in feat.FAST_FEATURES])).alias("x"),
    ).select("x.feature", "x.value", "label")
    return auc_by_group(long, "feature", "value", "label")


# Full models --------------------------------------------------------------------------


def _split_full(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    # The exact split scans its input several times and training scans it
    # again; written once, none of those scans repeats deduplication.
    base = materialise(_full_base(inputs)).withColumn("converted", F.col("label") == 1)
    rows = sampling.stratified_split(base, "session_id", "converted", TEST_SHARE, models.SEED)
    rows = rows.where(F.col("session_id").isNotNull()).drop("converted")
    return rows.where(F.col("split") == "train").drop("split"), rows.where(F.col("split") == "test").drop("split")


def _train_one(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    train, test = _split_full(Inputs(spark, data_dir))
    fitted = models.fit_pipeline(train, feat.FULL_FEATURES, "_encoded", model, depth=10)
    return models.conversion_probability(fitted, test).select("session_id", "label", "probability")


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2 logistic regression (C = 1) on the full features; probabilities of the test rows."""
    return _train_one(spark, data_dir, "logistic")


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balanced random forest (100 trees, depth 10); probabilities of the test rows."""
    return _train_one(spark, data_dir, "forest")


def train_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees (100 rounds, depth 5, rate 0.1); probabilities of the test rows."""
    return _train_one(spark, data_dir, "boosting")


def best_model(board: list[tuple[str, int, float]]) -> str:
    """The model with the highest AUC of (name, position, auc); the earlier one of equals."""
    return max(board, key=lambda r: (r[2], -r[1]))[0]


def train_full_model(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Train the three full models, compare their test AUC, save the best as a bundle.

    Also writes, next to the bundle: every model, the test rows with the scores of
    the best model, its classification report and the forest's top-10 importances.
    """
    root = root or models_root(spark, data_dir)
    inputs = Inputs(spark, data_dir)
    train, test = _split_full(inputs)
    train = train.persist()
    test = test.persist()
    training = models.prepare_training(train, feat.FULL_FEATURES, "_encoded")
    board = []
    fitted = {}
    for pos, name in enumerate(FULL_MODELS, start=1):
        m = models.fit_classifier(training, name, depth=10)
        scored = models.conversion_probability(m, test)
        fitted[name] = m
        board.append((name, pos, models.roc_auc(scored)))
        m.write().overwrite().save(f"{root}/models/{name}")
    best = best_model(board)
    bundle = models.Bundle(fitted[best], best, feat.FULL_FEATURES, dict((n, a) for n, _, a in board)[best], inputs.lists.to_json())
    models.conversion_probability(fitted[best], test).write.mode("overwrite").parquet(f"{root}/full_bundle/test_scores")
    scored = spark.read.parquet(f"{root}/full_bundle/test_scores")
    models.classification_report(scored).write.mode("overwrite").parquet(f"{root}/full_bundle/classification_report")
    _top_importances(spark, fitted["forest"]).write.mode("overwrite").parquet(f"{root}/full_bundle/forest_importances")
    # Last, as its marker says that everything above is there.
    bundle.save(spark, f"{root}/full_bundle")
    train.unpersist()
    test.unpersist()
    rows = [(n, p, a, n == best) for n, p, a in board]
    return spark.createDataFrame(rows, "model string, position int, auc double, is_best boolean")


def _top_importances(spark: SparkSession, forest_model, k: int = 10) -> DataFrame:
    ranked = sorted(
        enumerate(models.importances(forest_model, feat.FULL_FEATURES)), key=lambda t: (-t[1][1], t[0])
    )[:k]
    rows = [(i + 1, f, v) for i, (_, (f, v)) in enumerate(ranked)]
    return spark.createDataFrame(rows, "rank int, feature string, importance double")


def _full_root(spark: SparkSession, data_dir: str) -> str:
    root = models_root(spark, data_dir)
    if not models.Bundle.exists(spark, f"{root}/full_bundle"):
        train_full_model(spark, data_dir, root)
    return root


def score_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion probability and 0/1 prediction of every labelled session by the best full model."""
    root = _full_root(spark, data_dir)
    bundle = models.Bundle.load(spark, f"{root}/full_bundle")
    scored = models.conversion_probability(bundle.model, _full_base(Inputs(spark, data_dir)))
    return scored.select(
        "session_id", "probability", (F.col("probability") > F.lit(0.5)).cast("int").alias("prediction")
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy and averages of the best full model."""
    root = _full_root(spark, data_dir)
    return spark.read.parquet(f"{root}/full_bundle/classification_report")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most important full-model features of the forest, by impurity importance."""
    root = _full_root(spark, data_dir)
    return spark.read.parquet(f"{root}/full_bundle/forest_importances")


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-row scores of the best model before saving and after loading the bundle again."""
    root = _full_root(spark, data_dir)
    bundle = models.Bundle.load(spark, f"{root}/full_bundle")
    # The test rows were saved with their scores, so they needn't be split off again.
    saved = spark.read.parquet(f"{root}/full_bundle/test_scores").withColumnRenamed("probability", "probability_saved")
    return models.conversion_probability(bundle.model, saved).select(
        "session_id", "probability_saved", F.col("probability").alias("probability_loaded")
    )


# Quick model ---------------------------------------------------------------------------


def train_fast_model(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Quick forest on a 200,000-session sample with 12 session-only features; saved for scoring.

    Writes the bundle, the hold-out AUC and the sample's class counts; returns
    the forest's normalised importances in feature order.
    """
    root = root or models_root(spark, data_dir)
    inputs = Inputs(spark, data_dir)
    sample = sampling.sample_exact(inputs.sessions(feat.FEATURE_INPUTS), "session_id", SAMPLE_SIZE, models.SEED)
    base = materialise(feat.fast_base(_fast_labelled(inputs, sample), inputs.lists))
    split = sampling.stratified_split(
        base.select("session_id", (F.col("label") == 1).alias("converted")), "session_id", "converted", TEST_SHARE, models.SEED
    ).select("session_id", "split")
    rows = base.join(split, "session_id").persist()
    train = rows.where(F.col("split") == "train").drop("split")
    test = rows.where(F.col("split") == "test").drop("split")
    fitted = models.fit_pipeline(train, feat.FAST_FEATURES, "_enc", "forest", depth=8)
    auc = models.roc_auc(models.conversion_probability(fitted, test))
    models.Bundle(fitted, "forest", feat.FAST_FEATURES, auc, inputs.lists.to_json()).save(spark, f"{root}/fast_bundle")
    rows.groupBy("label").agg(F.count(F.lit(1)).alias("sessions")).write.mode("overwrite").parquet(
        f"{root}/fast_bundle/class_counts"
    )
    out = [(f, i + 1, v) for i, (f, v) in enumerate(models.importances(fitted, feat.FAST_FEATURES))]
    rows.unpersist()
    return spark.createDataFrame(out, "feature string, position int, importance double")


def fast_bundle(spark: SparkSession, data_dir: str) -> models.Bundle:
    """The saved quick model of a data folder, trained first if absent."""
    root = models_root(spark, data_dir)
    if not models.Bundle.exists(spark, f"{root}/fast_bundle"):
        train_fast_model(spark, data_dir, root)
    return models.Bundle.load(spark, f"{root}/fast_bundle")


def check_model_on_new_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the saved quick model does, month by month, on visits that arrived after its training.

    New visits are the drop-file sessions that the stored table lacks. Their
    scores are written to a table; the report compares them with conversions.
    """
    bundle = fast_bundle(spark, data_dir)
    inputs = Inputs(spark, data_dir)
    verdicts = materialise(drop_files.file_verdicts(read_table(spark, data_dir, "drop_files")).drop("_obj"))
    new = first_new_sessions(drop_files.aligned_records(verdicts, "session", verdicts), inputs.raw_sessions())
    new = new.where(F.col("visit_date").isNotNull()).select(*feat.FEATURE_INPUTS, F.date_format("visit_date", "yyyy-MM").alias("visit_month"))
    actions = inputs.hits().select("session_id", "event_action")
    actions = actions.unionByName(drop_files.aligned_records(verdicts, "hit", verdicts).select("session_id", "event_action"))
    targets = _targets(actions, inputs.lists.target_action).select("session_id", F.lit(1).alias("_t"))
    labelled = new.join(targets, "session_id", "left").withColumn("label", F.coalesce("_t", F.lit(0)))
    scores = models.conversion_probability(bundle.model, feat.fast_base(labelled, inputs.lists, ["visit_month"]))
    out = new_run_dir(spark, "new_visit_scores")
    scores.select("session_id", "visit_month", "label", "probability").write.parquet(out)

    scores = spark.read.parquet(out)
    monthly = scores.groupBy("visit_month").agg(
        F.count(F.lit(1)).alias("visits"),
        F.sum("label").cast("long").alias("conversions"),
        F.count_if(F.col("probability") > 0.5).alias("predicted"),
    )
    return monthly.join(auc_by_group(scores, "visit_month", "probability", "label"), "visit_month")


def score_requests_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the scoring-request table with the saved quick model; scores are written to a table."""
    bundle = fast_bundle(spark, data_dir)
    inputs = Inputs(spark, data_dir)
    scored = score_requests(read_table(spark, data_dir, "score_requests"), bundle, inputs.lists)
    out = new_run_dir(spark, "request_scores")
    scored.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
