"""How well a model trained on the past does on each new month's passengers."""

from __future__ import annotations

import datetime as dt
import time
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelake.operators.metrics import auc_roc
from featurelake.plans.comparison import fit_trees
from featurelake.plans.history import MERGE_ORDER, landing_day
from featurelake.plans.models import persisted
from featurelake.plans.tracking import RunLog
from featurelake.plans.upsert import VALUE_COLUMNS
from featurelake.session import run_folder
from featurelake.sources.tables import manifest

EXPERIMENT = "monthly_backtest"
# Months trained side by side: boosting is a long row of short jobs, which leave cores idle.
MONTHS_AT_ONCE = 3


def last_of_each_month(landed: DataFrame) -> DataFrame:
    """Every passenger's last version of each month, with the month it was first seen in."""
    monthly = (
        landed.where("PassengerId IS NOT NULL")
        .groupBy(F.trim("PassengerId").alias("PassengerId"), F.trunc(landing_day(), "month").alias("month"))
        .agg(F.max_by(F.struct(*VALUE_COLUMNS), F.struct(*MERGE_ORDER)).alias("row"))
    )
    first = F.min("month").over(Window.partitionBy("PassengerId"))
    return monthly.select("PassengerId", "month", first.alias("first_month"), "row")


def backtest(landed: DataFrame, root: str, log: RunLog) -> DataFrame:
    """Train before each month with new passengers, test on those; one row and one logged run a month.

    Training sees each earlier passenger as last known before the month began,
    and all medians and category ranks come from those rows.  The earliest
    month has no past and is not tested.
    """
    spark = landed.sparkSession
    last_of_each_month(landed).write.parquet(f"{root}/versions")
    versions = spark.read.parquet(f"{root}/versions")
    months = sorted(r[0] for r in versions.select("first_month").distinct().collect())

    def test_month(month: dt.date):
        started, t0 = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), time.perf_counter()
        past = versions.where(F.col("month") < F.lit(month)).groupBy("PassengerId").agg(F.max_by("row", "month").alias("row"))
        new = versions.where((F.col("month") == F.lit(month)) & (F.col("first_month") == F.lit(month)))
        sides = []
        for name, rows in (("train", past), ("test", new)):
            path = f"{root}/{name}/month={month}"
            rows.select("PassengerId", "row.*").write.parquet(path)
            sides.append(spark.read.parquet(path))
        train, test = sides
        scored = fit_trees(train).probabilities(test, ["PassengerId"]).withColumnRenamed("probability", "score")
        # The curve reads the scores several times.
        with persisted(scored):
            area = float(auc_roc(scored).first()[0])
        return started, time.perf_counter() - t0, (month, train.count(), test.count(), area)

    results = []
    with ThreadPool(MONTHS_AT_ONCE) as pool:
        for started, seconds, result in pool.imap(inheritable_thread_target(spark)(test_month), months[1:]):
            log.append(EXPERIMENT, started, seconds, {"month": result[0]}, {"auc_roc": result[3]})
            results.append(result)
    return spark.createDataFrame(results, "month date, n_train bigint, n_test bigint, auc_roc double")


def monthly_backtest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the boosted trees over all landed months."""
    return backtest(manifest(spark, folder), run_folder(spark, EXPERIMENT), RunLog(spark))
