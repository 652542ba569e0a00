"""MLlib pipelines of the conversion models, their evaluation and their bundles.

A pipeline holds everything needed to score raw features: the category
encoders fitted on the training rows (null read as 'unknown', codes in sorted
order, one extra code for unseen values), the assembler in the bundle's feature
order, and the classifier. Encoded codes are fed as plain numbers, as the
models were designed, so their category metadata is cleared before assembly.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitlens.ml.features import CATEGORY_COLUMNS
from visitlens.workspace import materialise, path_exists

SEED = 42
# Split candidates per feature for the tree models.
MAX_BINS = 64
# How training rows are spread over tasks: few rows over LEAST_TASKS, more over a
# multiple of TASK_STEP, which the usual numbers of cores divide.
FEW_ROWS, LEAST_TASKS = 800_000, 8
ROWS_PER_TASK, TASK_STEP = 1_000_000, 24


def encoder_stages(suffix: str) -> list:
    """Fitted-on-training category codes, cleared of categorical metadata."""
    indexer = StringIndexer(
        inputCols=CATEGORY_COLUMNS,
        outputCols=[f"{c}_index" for c in CATEGORY_COLUMNS],
        stringOrderType="alphabetAsc",
        handleInvalid="keep",
    )
    # An arithmetic expression yields a plain numeric column without the
    # indexer's nominal attributes.
    casts = ", ".join(f"CAST({c}_index AS INT) + 0 AS {c}{suffix}" for c in CATEGORY_COLUMNS)
    plain = SQLTransformer(statement=f"SELECT *, {casts} FROM __THIS__")
    return [indexer, plain]


def logistic() -> LogisticRegression:
    """L2 logistic regression; regParam is set per fit to 1 / training rows (C = 1)."""
    return LogisticRegression(maxIter=1000, elasticNetParam=0.0, standardization=False, fitIntercept=True)


def forest(depth: int, weighted: bool = True) -> RandomForestClassifier:
    rf = RandomForestClassifier(
        numTrees=100, maxDepth=depth, featureSubsetStrategy="sqrt", seed=SEED, maxBins=MAX_BINS
    )
    # Rows keep their node in every tree, instead of finding it from the root at each
    # level. A forest has few levels, so their lineage needs no checkpoint.
    rf = rf.setCacheNodeIds(True).setCheckpointInterval(-1)
    if weighted:
        rf = rf.setWeightCol("weight")
    return rf


def boosting() -> GBTClassifier:
    return GBTClassifier(maxIter=100, maxDepth=5, stepSize=0.1, seed=SEED, maxBins=MAX_BINS, lossType="logistic")


def balanced_weights(train: DataFrame, label: str = "label") -> DataFrame:
    """Adds ``weight`` = n / (2 · n_class) from the training rows' class counts."""
    w = train.groupBy(label).agg(F.count(F.lit(1)).alias("_nc"))
    total = F.sum("_nc").over(Window.partitionBy())
    weights = w.select(label, (total / (F.lit(2.0) * F.col("_nc"))).alias("weight"))
    # Two rows at most: one per class.
    return train.join(F.broadcast(weights), label, "left")


def training_tasks(count: int) -> int:
    """Tasks for ``count`` training rows.

    Every task sends its statistics of all tree nodes at each level, so there are
    no more tasks than memory asks for. Their number depends on the rows alone.
    """
    if count <= FEW_ROWS:
        return LEAST_TASKS
    return TASK_STEP * -(-count // (TASK_STEP * ROWS_PER_TASK))


def in_fixed_order(rows: DataFrame, count: int, key: str) -> DataFrame:
    """The same rows in the same tasks and order, however they were partitioned before.

    Tree models draw their samples task by task, so their result depends on it.
    """
    return rows.repartition(training_tasks(count), key).sortWithinPartitions(key)


@dataclass
class TrainingRows:
    """Training rows as every classifier reads them: encoded, weighted and in fixed order."""

    rows: DataFrame
    count: int
    encoders: list


def prepare_training(train: DataFrame, features: list[str], suffix: str, key: str = "session_id") -> TrainingRows:
    """Fit the encoders on rows with a unique ``key`` and write the encoded rows once.

    A fit reads its rows several times; written, they aren't shuffled, sorted and
    encoded again for each reading, nor for each model.
    """
    n = train.count()
    encoders = Pipeline(stages=encoder_stages(suffix) + [VectorAssembler(inputCols=features, outputCol="features")]).fit(train)
    encoded = encoders.transform(balanced_weights(train)).select(key, "label", "weight", "features")
    return TrainingRows(materialise(in_fixed_order(encoded, n, key)), n, encoders.stages)


def fit_classifier(training: TrainingRows, model: str, depth: int = 10) -> PipelineModel:
    """Fit one classifier ('logistic', 'forest' or 'boosting'); the result scores raw features."""
    if model == "logistic":
        clf = logistic().setRegParam(1.0 / max(training.count, 1))
    elif model == "forest":
        clf = forest(depth)
    elif model == "boosting":
        clf = boosting()
    else:
        raise ValueError(f"unknown model {model!r}")
    fitted = clf.setLabelCol("label").setFeaturesCol("features").fit(training.rows)
    return PipelineModel(stages=[*training.encoders, fitted])


def fit_pipeline(
    train: DataFrame, features: list[str], suffix: str, model: str, depth: int = 10, key: str = "session_id"
) -> PipelineModel:
    """Fit encoders, assembler and one classifier on rows with a unique ``key``."""
    return fit_classifier(prepare_training(train, features, suffix, key), model, depth)


def conversion_probability(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Adds ``probability``: the model's probability of conversion (class 1)."""
    scored = model.transform(df)
    keep = [c for c in df.columns]
    return scored.select(*keep, vector_to_array("probability")[1].alias("probability"))


def roc_auc(scored: DataFrame, score: str = "probability", label: str = "label") -> float:
    """Exact area under the ROC curve (ties count half), computed distributed by MLlib."""
    ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, metricName="areaUnderROC", numBins=0)
    return float(ev.evaluate(scored.select(F.col(score).cast("double").alias(score), F.col(label).cast("double").alias(label))))


def classification_report(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and weighted means.

    prediction = 1 if probability > threshold. 0/0 gives 0.
    """
    pred = (F.col("probability") > F.lit(threshold)).cast("int")
    c = scored.select(F.col("label").cast("int").alias("y"), pred.alias("p")).groupBy().agg(
        F.count_if((F.col("y") == 1) & (F.col("p") == 1)).alias("tp"),
        F.count_if((F.col("y") == 0) & (F.col("p") == 1)).alias("fp"),
        F.count_if((F.col("y") == 1) & (F.col("p") == 0)).alias("fn"),
        F.count_if((F.col("y") == 0) & (F.col("p") == 0)).alias("tn"),
    )

    def div(a, b):
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    def f1(p, r):
        return F.coalesce(F.try_divide(F.lit(2.0) * p * r, p + r), F.lit(0.0))

    tp, fp, fn, tn = F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")
    p1, r1 = div(tp, tp + fp), div(tp, tp + fn)
    p0, r0 = div(tn, tn + fn), div(tn, tn + fp)
    s1, s0 = tp + fn, tn + fp
    n = s1 + s0
    acc = div(tp + tn, n)
    f1_1, f1_0 = f1(p1, r1), f1(p0, r0)

    def wavg(x0, x1):
        return F.coalesce(F.try_divide(x0 * s0 + x1 * s1, n.cast("double")), F.lit(0.0))

    rows = F.array(
        F.struct(F.lit("0").alias("row_label"), p0.alias("precision"), r0.alias("recall"), f1_0.alias("f1"), s0.alias("support")),
        F.struct(F.lit("1").alias("row_label"), p1.alias("precision"), r1.alias("recall"), f1_1.alias("f1"), s1.alias("support")),
        F.struct(F.lit("accuracy").alias("row_label"), acc.alias("precision"), acc.alias("recall"), acc.alias("f1"), n.alias("support")),
        F.struct(
            F.lit("macro avg").alias("row_label"),
            ((p0 + p1) / 2).alias("precision"),
            ((r0 + r1) / 2).alias("recall"),
            ((f1_0 + f1_1) / 2).alias("f1"),
            n.alias("support"),
        ),
        F.struct(
            F.lit("weighted avg").alias("row_label"),
            wavg(p0, p1).alias("precision"),
            wavg(r0, r1).alias("recall"),
            wavg(f1_0, f1_1).alias("f1"),
            n.alias("support"),
        ),
    )
    return c.select(F.explode(rows).alias("r")).select(
        "r.row_label", "r.precision", "r.recall", "r.f1", F.col("r.support").cast("long").alias("support")
    )


def importances(model: PipelineModel, features: list[str]) -> list[tuple[str, float]]:
    """Impurity importances of the pipeline's tree model, in feature order."""
    clf = model.stages[-1]
    vec = clf.featureImportances.toArray()
    return [(f, float(v)) for f, v in zip(features, vec)]


@dataclass
class Bundle:
    """A saved model with what scoring needs: pipeline, feature order, AUC and business lists."""

    model: PipelineModel
    name: str
    features: list[str]
    auc: float
    segment_lists: str

    def save(self, spark: SparkSession, path: str) -> None:
        self.model.write().overwrite().save(f"{path}/model")
        meta = json.dumps(
            {"name": self.name, "features": self.features, "auc": self.auc, "segment_lists": json.loads(self.segment_lists)}
        )
        spark.createDataFrame([(meta,)], "value string").coalesce(1).write.mode("overwrite").text(f"{path}/meta")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "Bundle":
        meta = json.loads(spark.read.text(f"{path}/meta").first()["value"])
        return Bundle(
            model=PipelineModel.load(f"{path}/model"),
            name=meta["name"],
            features=meta["features"],
            auc=float(meta["auc"]),
            segment_lists=json.dumps(meta["segment_lists"]),
        )

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        return path_exists(spark, f"{path}/meta/_SUCCESS")
