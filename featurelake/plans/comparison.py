"""Comparing models: before and after corrections, and one model family with the other."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.functions.passenger import GOLD_CATEGORIES, NUMERIC_COLUMNS
from featurelake.operators.metrics import auc_both
from featurelake.operators.sampling import random_split
from featurelake.plans import layers, passengers, upsert
from featurelake.plans.models import SPLIT_SEED, TreeModel, cross_validate, gbt, layered_gbt, persisted
from featurelake.plans.tracking import RunLog
from featurelake.session import ensure_checkpoint_dir, run_folder
from featurelake.sources.tables import manifest

SCORED_COLUMNS = [*NUMERIC_COLUMNS, *GOLD_CATEGORIES]


def rescore_corrections(model: TreeModel, silver: DataFrame) -> DataFrame:
    """First and last version of every passenger with several, scored with a stored model.

    Versions are distinct (source_file, line_no) in order of landing, file and
    line; passengers are matched by their trimmed id.  Only the two versions
    that count are kept while grouping, whatever the number of corrections.
    """
    order = F.struct("landed_at", "source_file", "line_no")
    row = F.struct(*SCORED_COLUMNS)
    ends = (
        silver.groupBy(F.trim("PassengerId").alias("passenger_id"))
        .agg(
            F.count_distinct("source_file", "line_no").alias("n_versions"),
            F.min_by(row, order).alias("first"),
            F.max_by(row, order).alias("last"),
        )
        .where("n_versions > 1")
    )
    versions = ends.select(
        "passenger_id",
        "n_versions",
        F.explode(F.array(F.struct(F.lit(False).alias("late"), "first.*"), F.struct(F.lit(True).alias("late"), "last.*"))).alias("v"),
    ).select("passenger_id", "n_versions", "v.*", F.col("passenger_id").alias("PassengerId"), F.lit(None).cast("string").alias("Transported"))
    scored = model.probabilities(versions, ["passenger_id", "n_versions", "late"])
    of = lambda late: F.max(F.when(F.col("late") == late, F.col("probability")))
    return (
        scored.groupBy("passenger_id", "n_versions")
        .agg(of(False).alias("probability_first"), of(True).alias("probability_last"))
        .withColumn("changed", (F.col("probability_first") > 0.5) != (F.col("probability_last") > 0.5))
    )


def correction_rescore_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train and store the tree model, load it again, and score corrected passengers before and after."""
    trained = layered_gbt(spark, folder)
    return rescore_corrections(TreeModel.load(spark, trained["model_path"]), layers.silver_rows(manifest(spark, folder)))


def fit_trees(train: DataFrame) -> TreeModel:
    """Boosted trees whose medians and category ranks come from the same training rows."""
    ensure_checkpoint_dir(train.sparkSession)
    base = layers.gold_base(train)
    vocabulary = layers.gold_vocabulary(base).checkpoint()
    model = TreeModel(None, layers.gold_medians(base), vocabulary)
    return model._replace(trees=gbt().fit(model.features(train, ["PassengerId"])))


def fit_logistic(train: DataFrame) -> PipelineModel:
    """The grid search's logistic model, with the feature stages fitted on the same training rows."""
    rows = passengers.prepare(train, ["PassengerId"])
    stages = passengers.fit_feature_model(rows)
    ready = stages.transform(rows).select("PassengerId", "features", F.col("label").cast("double"))
    with persisted(ready):
        search, _ = cross_validate(ready, keys=["PassengerId"])
    return PipelineModel(stages=[*stages.stages, search.bestModel])


def compare_models(current: DataFrame, root: str, log: RunLog) -> DataFrame:
    """Fit both model families on three quarters of the passengers and test them on the rest.

    ``current`` has one row per passenger.  Each model adds a run to the log;
    the one with the larger area under the ROC curve, the logistic one if they
    are equal, is stored with its feature stages in ``<root>/best``.  Categories
    that only test rows hold count as missing or as none.
    """
    spark = current.sparkSession
    split = random_split(current.withColumnRenamed("passenger_id", "PassengerId"), ["PassengerId"], 0.75, SPLIT_SEED)
    split.write.parquet(f"{root}/split")
    split = spark.read.parquet(f"{root}/split")
    train, test = split.where("in_train"), split.where("NOT in_train")
    n_train, n_test = train.count(), test.count()
    results, models = [], {}
    for name, fit in (("logistic", fit_logistic), ("gbt", fit_trees)):
        started, t0 = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), time.perf_counter()
        model = models[name] = fit(train)
        if name == "gbt":
            scored = model.probabilities(test, ["PassengerId"]).select(F.col("probability").alias("score"), "label")
        else:
            scored = model.transform(passengers.prepare(test, ["PassengerId"])).select(
                F.get(vector_to_array("probability"), 1).alias("score"), "label"
            )
        with persisted(scored):
            areas = auc_both(scored).first()
        metrics = {"auc_roc": float(areas["auc_roc"]), "auc_pr": float(areas["auc_pr"])}
        log.append("model_comparison", started, time.perf_counter() - t0, {"model": name}, metrics)
        results.append((name, n_train, n_test, *metrics.values()))
    # max takes the first of equal ones, which is the logistic model.
    best = max(results, key=lambda r: r[3])[0]
    if best == "gbt":
        models[best].save(f"{root}/best")
    else:
        models[best].write().overwrite().save(f"{root}/best")
    return spark.createDataFrame(
        [(*r, r[0] == best) for r in results],
        "model string, n_train bigint, n_test bigint, auc_roc double, auc_pr double, is_best boolean",
    )


def model_comparison_job(spark: SparkSession, folder: str) -> DataFrame:
    """Both model families on the current row of every passenger."""
    root = run_folder(spark, "model_comparison")
    table = upsert.CurrentTable(spark, f"{root}/passengers")
    table.merge(manifest(spark, folder))
    return compare_models(upsert.current_view(table.read()), root, RunLog(spark))
