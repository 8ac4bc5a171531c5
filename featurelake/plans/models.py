"""Classifiers over prepared passenger rows: logistic models, grid search, trees.

Model fitting is MLlib's distributed optimisers (L-BFGS / OWL-QN for the
logistic model, histogram-based gradient-boosted trees); folds and splits come
from keyed draws so that they do not depend on partitioning.  Inputs to the
many fits of a grid search are persisted once and released afterwards.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import time
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.operators.metrics import auc_both, auc_roc as auc_roc_of
from featurelake.operators.sampling import assign_folds, random_split as keyed_split
from featurelake.plans import layers
from featurelake.plans.passengers import ROW_ID, fit_feature_model, prepared_rows
from featurelake.plans.tracking import RunLog
from featurelake.session import run_folder
from featurelake.sources.tables import manifest

# The grid searched by the tuned classifier: regParam outer, elasticNetParam inner.
REG_PARAMS = [0.01, 0.1]
ELASTIC_NETS = [0.0, 0.5, 1.0]
N_FOLDS = 3
SPLIT_SEED = 0


@contextlib.contextmanager
def persisted(*dfs: DataFrame):
    """Keep DataFrames in memory (spilling to disk) for the block, then release them."""
    for df in dfs:
        df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield dfs
    finally:
        for df in dfs:
            df.unpersist()


def logistic(reg: float = 0.01, enet: float = 0.0) -> LogisticRegression:
    """Binary elastic-net logistic model on standardised coefficients.

    The tolerance is tighter than MLlib's default so that the fit reaches the
    objective's minimum closely.
    """
    return LogisticRegression(
        featuresCol="features",
        labelCol="label",
        regParam=reg,
        elasticNetParam=enet,
        standardization=True,
        fitIntercept=True,
        maxIter=1000,
        tol=1e-8,
        family="binomial",
    )


def coefficient_rows(spark: SparkSession, model: LogisticRegressionModel) -> DataFrame:
    """One row per slot with its coefficient; slot -1 is the intercept."""
    coefs = [(i, float(v)) for i, v in enumerate(model.coefficients.toArray())]
    coefs.append((-1, float(model.intercept)))
    return spark.createDataFrame(coefs, "slot int, coefficient double")


def split_passengers(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared passenger rows, about 75% of them marked ``in_train``."""
    return keyed_split(prepared_rows(spark, folder), ROW_ID, 0.75, SPLIT_SEED)


def labelled_features(passengers: DataFrame, fit_on: str = "all"):
    """Split passengers with a ``features`` vector and a double label.

    ``fit_on="train"`` fits the preparation on the training side of the
    split only, so test rows never shape the medians, indexes or scales.
    Fitting reads ``passengers`` several times.
    Returns (rows with in_train, fitted preparation).
    """
    fit_rows = passengers.where("in_train") if fit_on == "train" else passengers
    model = fit_feature_model(fit_rows)
    out = model.transform(passengers).select(
        *ROW_ID, "features", F.col("label").cast("double").alias("label"), "in_train"
    )
    return out, model


def logistic_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients of the logistic model (regParam 0.01, elasticNetParam 0) on all rows."""
    rows, _ = labelled_features(split_passengers(spark, folder))
    model = logistic(0.01, 0.0).fit(rows)
    return coefficient_rows(spark, model)


def batch_scores(model: LogisticRegressionModel, rows: DataFrame) -> DataFrame:
    """Margin, probability of label 1, and the 0/1 prediction per row."""
    scored = model.transform(rows)
    return scored.select(
        *ROW_ID,
        F.get(vector_to_array("rawPrediction"), 1).alias("margin"),
        F.get(vector_to_array("probability"), 1).alias("probability"),
        F.col("prediction").cast("int").alias("prediction"),
    )


def batch_score(spark: SparkSession, folder: str) -> DataFrame:
    """Score every prepared row with the logistic model fitted on all rows."""
    rows, _ = labelled_features(split_passengers(spark, folder))
    with persisted(rows):
        model = logistic(0.01, 0.0).fit(rows)
        return _materialise(batch_scores(model, rows))


def _materialise(df: DataFrame) -> DataFrame:
    """Write a result to the shared root and read it back, cutting its lineage."""
    path = f"{run_folder(df.sparkSession, 'results')}/table"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def cross_validate(train: DataFrame, parallelism: int = 4, keys: list[str] = ROW_ID):
    """3-fold grid search by ROC AUC, folds drawn by ``keys``; returns (CrossValidatorModel, grid)."""
    lr = logistic()
    grid = (
        ParamGridBuilder()
        .addGrid(lr.regParam, REG_PARAMS)
        .addGrid(lr.elasticNetParam, ELASTIC_NETS)
        .build()
    )
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="rawPrediction", labelCol="label", metricName="areaUnderROC", numBins=0
    )
    folded = assign_folds(train, keys, N_FOLDS, SPLIT_SEED)
    cv = CrossValidator(
        estimator=lr,
        estimatorParamMaps=grid,
        evaluator=evaluator,
        foldCol="fold",
        parallelism=parallelism,
    )
    return cv.fit(folded), grid


def grid_table(spark: SparkSession, cv_model, grid) -> DataFrame:
    """One row per grid point: parameters, mean fold AUC and the winner flag."""
    metrics = list(cv_model.avgMetrics)
    best = max(range(len(metrics)), key=lambda i: (metrics[i], -i))
    rows = []
    for i, point in enumerate(grid):
        params = {p.name: v for p, v in point.items()}
        rows.append(
            (float(params["regParam"]), float(params["elasticNetParam"]), float(metrics[i]), i == best)
        )
    return spark.createDataFrame(
        rows, "reg_param double, elastic_net double, mean_auc_roc double, is_best boolean"
    )


def _tuned(passengers: DataFrame, fit_on: str = "all"):
    rows, prep = labelled_features(passengers, fit_on)
    train = rows.where("in_train")
    return rows, train, prep


def grid_cross_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Mean 3-fold ROC AUC of each grid point on the training side."""
    _, train, _ = _tuned(split_passengers(spark, folder))
    with persisted(train):
        cv_model, grid = cross_validate(train)
    return grid_table(spark, cv_model, grid)


def best_model_report(spark: SparkSession, folder: str) -> DataFrame:
    """The grid winner refitted on all training rows: parameters, AUC, coefficients."""
    _, train, _ = _tuned(split_passengers(spark, folder))
    with persisted(train):
        cv_model, grid = cross_validate(train)
    best = grid_table(spark, cv_model, grid).where("is_best").first()
    return coefficient_rows(spark, cv_model.bestModel).select(
        F.lit(best["reg_param"]).alias("reg_param"),
        F.lit(best["elastic_net"]).alias("elastic_net"),
        F.lit(best["mean_auc_roc"]).alias("mean_auc_roc"),
        "slot",
        "coefficient",
    )


def tuned_classifier(spark: SparkSession, folder: str, fit_on: str = "train", log: RunLog | None = None):
    """Job A end to end; returns (one-row result, run id).

    Preparation is fitted (on training rows by default), the grid is searched
    on training rows, the winner is scored on test rows, and the run is
    appended to the run log.
    """
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    t0 = time.perf_counter()
    passengers = split_passengers(spark, folder)
    # The cleaned rows are kept rather than all features: they are smaller, and fitting the preparation needs them too.
    with persisted(passengers):
        rows, train, prep = _tuned(passengers, fit_on)
        with persisted(train):
            cv_model, grid = cross_validate(train)
        best = cv_model.bestModel
        test = rows.where(~F.col("in_train"))
        scored = best.transform(test).select(
            F.get(vector_to_array("probability"), 1).alias("score"), "label"
        )
        with persisted(scored):
            aucs = auc_both(scored).first()
        counts = passengers.agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(F.col("in_train"), 1)).alias("n_train"),
        ).first()
    seconds = time.perf_counter() - t0
    reg, enet = float(best.getRegParam()), float(best.getElasticNetParam())
    result = (
        int(counts["n_rows"]),
        int(counts["n_train"]),
        int(counts["n_rows"] - counts["n_train"]),
        reg,
        enet,
        float(aucs["auc_roc"]),
        float(aucs["auc_pr"]),
    )
    log = log or RunLog(spark)
    run_id = log.append(
        "tuned_classifier",
        started,
        seconds,
        {"regParam": reg, "elasticNetParam": enet},
        {"auc_roc": result[5], "auc_pr": result[6]},
        [],
    )
    df = spark.createDataFrame(
        [result],
        "n_rows bigint, n_train bigint, n_test bigint, best_reg_param double, "
        "best_elastic_net double, auc_roc double, auc_pr double",
    )
    return df, run_id


def tuned_classifier_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out ROC and PR AUC of the cross-validated logistic model."""
    return tuned_classifier(spark, folder)[0]


def run_log_append(spark: SparkSession, folder: str) -> DataFrame:
    """Run the tuned classifier once against a fresh run log and return the log."""
    log = RunLog(spark, f"{run_folder(spark, 'tracking')}")
    tuned_classifier(spark, folder, log=log)
    return log.runs("tuned_classifier")


# ---------------------------------------------------------------------------
# Gradient-boosted trees on gold


def gbt() -> GBTClassifier:
    """Boosted trees with MLlib's defaults (20 rounds, depth 5, step 0.1, 32 bins)."""
    return GBTClassifier(
        featuresCol="features",
        labelCol="label",
        maxIter=20,
        maxDepth=5,
        stepSize=0.1,
        maxBins=32,
        lossType="logistic",
        seed=SPLIT_SEED,
    )


class TreeModel(NamedTuple):
    """Boosted trees with the medians and category ranks that their features were made with."""

    trees: GBTClassificationModel
    medians: dict[str, float]
    vocabulary: DataFrame

    def save(self, path: str) -> None:
        """Store all parts under ``path``, which also loads as the trees alone."""
        spark = self.vocabulary.sparkSession
        self.trees.write().overwrite().save(path)
        medians = spark.createDataFrame(list(self.medians.items()), "column_name string, median double")
        medians.write.mode("overwrite").parquet(f"{path}/medians")
        self.vocabulary.write.mode("overwrite").parquet(f"{path}/vocabulary")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TreeModel:
        medians = {r["column_name"]: r["median"] for r in spark.read.parquet(f"{path}/medians").collect()}
        return cls(GBTClassificationModel.load(path), medians, spark.read.parquet(f"{path}/vocabulary"))

    def features(self, passengers: DataFrame, keys: list[str]) -> DataFrame:
        """``keys``, features and label of rows with the silver columns; unseen categories count as none."""
        gold = layers.encode_gold(layers.gold_base(passengers, keys), self.vocabulary, "keep", keys)
        return layers.gold_features(gold, keys, self.medians).select(
            *keys, array_to_vector("features").alias("features"), F.col("label").cast("double").alias("label")
        )

    def probabilities(self, passengers: DataFrame, keys: list[str]) -> DataFrame:
        """``keys``, the probability of being transported, and the label, fitting nothing anew."""
        scored = self.trees.transform(self.features(passengers, keys))
        return scored.select(*keys, F.get(vector_to_array("probability"), 1).alias("probability"), "label")


def layered_gbt(spark: SparkSession, folder: str, log: RunLog | None = None) -> dict:
    """Job B: refresh layers, fit trees on gold's training side, store, log AUC."""
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    t0 = time.perf_counter()
    root = run_folder(spark, "layered_gbt")
    raw = manifest(spark, folder)
    tables = layers.refresh_layers(raw, f"{root}/layers")
    gold = tables["gold"]
    medians = layers.gold_medians(gold)
    data = gold_model_rows(gold, medians)
    with persisted(data):
        train = data.where("in_train")
        test = data.where(~F.col("in_train"))
        model_path = f"{root}/model"
        model = gbt().fit(train)
        TreeModel(model, medians, spark.read.parquet(f"{root}/layers/gold_vocabulary")).save(model_path)
        scored = model.transform(test).select(
            F.get(vector_to_array("probability"), 1).alias("score"), "label"
        )
        auc = float(auc_roc_of(scored).first()[0])
        counts = data.agg(
            F.count(F.when(F.col("in_train"), 1)).alias("n_train"),
            F.count(F.when(~F.col("in_train"), 1)).alias("n_test"),
        ).first()
    log = log or RunLog(spark)
    log.append(
        "GBTClassifier",
        started,
        time.perf_counter() - t0,
        {"maxIter": 20, "maxDepth": 5, "stepSize": 0.1},
        {"AUC": auc},
        [model_path],
    )
    return {
        "n_train": int(counts["n_train"]),
        "n_test": int(counts["n_test"]),
        "auc_roc": auc,
        "model_path": model_path,
        "gold": gold,
    }


def gold_model_rows(gold: DataFrame, medians: dict[str, float] | None = None) -> DataFrame:
    """(PassengerId, features vector, double label, in_train) from gold rows."""
    keyed = gold.withColumn("_row_key", F.xxhash64(*[F.col(c) for c in gold.columns]))
    feats = layers.gold_features(keyed, ["_row_key"], medians)
    split = keyed_split(feats, ["_row_key"], 0.75, SPLIT_SEED)
    return split.select(
        "PassengerId",
        array_to_vector("features").alias("features"),
        F.col("label").cast("double").alias("label"),
        "in_train",
    )


def layered_gbt_job(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, hold-out ROC AUC and stored model path of job B."""
    out = layered_gbt(spark, folder)
    return spark.createDataFrame(
        [(out["n_train"], out["n_test"], out["auc_roc"], out["model_path"])],
        "n_train bigint, n_test bigint, auc_roc double, model_path string",
    )


def gbt_scores(model: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    """Summed tree output, probability and 0/1 prediction per row."""
    scored = model.transform(rows)
    return scored.select(
        "PassengerId",
        F.get(vector_to_array("rawPrediction"), 1).alias("raw"),
        F.get(vector_to_array("probability"), 1).alias("probability"),
        F.col("prediction").cast("int").alias("prediction"),
    )


def gbt_batch_score(spark: SparkSession, folder: str) -> DataFrame:
    """Score every gold row with the tree model job B stored, loaded by its path."""
    out = layered_gbt(spark, folder)
    model = GBTClassificationModel.load(out["model_path"])
    return gbt_scores(model, gold_model_rows(out["gold"]))


def split_gain_importance(spark: SparkSession, model_path: str, n_slots: int) -> DataFrame:
    """Each slot's share of the total split gain over all trees of a stored model.

    A split's gain is its impurity decrease times the rows it splits, read
    from the stored tree nodes; summed over all trees without per-tree
    normalisation.
    """
    nodes = spark.read.parquet(f"{model_path}/data").select("nodeData.*")
    splits = nodes.where(F.col("leftChild") >= 0).select(
        F.col("split.featureIndex").alias("slot"),
        (F.col("gain") * F.get("impurityStats", 0)).alias("g"),
    )
    per_slot = splits.groupBy("slot").agg(F.sum("g").alias("g"))
    total = per_slot.agg(F.sum("g")).first()[0] or 0.0
    slots = spark.range(n_slots).select(F.col("id").cast("int").alias("slot"))
    share = F.coalesce(F.col("g"), F.lit(0.0)) / F.lit(total) if total > 0 else F.lit(0.0)
    return slots.join(per_slot, "slot", "left").select("slot", share.alias("importance"))


def gbt_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Split-gain share of every gold feature slot in default boosted trees."""
    root = run_folder(spark, "gbt_importance")
    gold = layers.refresh_layers(manifest(spark, folder), f"{root}/layers")["gold"]
    data = gold_model_rows(gold)
    with persisted(data):
        train = data.where("in_train")
        model = gbt().fit(train)
        n_train = train.count()
    path = f"{root}/model"
    model.write().overwrite().save(path)
    imp = split_gain_importance(spark, path, model.numFeatures)
    return imp.select("slot", "importance", F.lit(n_train).cast("bigint").alias("n_train"))
