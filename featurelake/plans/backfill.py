"""Predictions that never reached the topic: found, computed and published once."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.operators import scoring
from featurelake.plans import uploads
from featurelake.plans.topic import decoded_log
from featurelake.session import run_folder, shared_root, ship_package
from featurelake.sources.tables import read_table
from featurelake.streaming.jobs import prediction_messages
from featurelake.streaming.sinks import BatchAppend, finished_batches


def missing_predictions(kept: DataFrame, log: DataFrame, version: int) -> DataFrame:
    """Decoded uploads without an 'ok' record of this weights version in the decoded log."""
    known = log.where((F.col("status") == "ok") & (F.col("model_version") == version)).select("upload_id")
    return kept.join(known, "upload_id", "left_anti")


def publish_once(scored: DataFrame, topic: str) -> int:
    """Append a message for each scored upload that the topic does not hold yet; returns how many.

    A run that was cut off leaves nothing behind that readers or the next run see.
    """
    spark = scored.sparkSession
    sink = BatchAppend(topic, keys=["key"])
    batch = max(finished_batches(spark, topic), default=-1) + 1
    new = sink.new_rows(prediction_messages(scored), batch)
    return 0 if new.isEmpty() else sink.write(new, batch).count()


def missing_prediction_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Score the uploads that lack a prediction of the scoring version, and publish their labels.

    The published topic has one fixed place for each table folder under the
    shared root, so running the job again publishes nothing twice.
    """
    ship_package(spark)
    version = uploads.SCORING_VERSION
    weights = scoring.load_weights(read_table(spark, folder, "cnn_weights"), version)
    kept, _ = uploads.split_decoded(read_table(spark, folder, "image_uploads"))
    missing = missing_predictions(kept, decoded_log(spark, folder), version)
    labelled = uploads.score(spark, missing, weights).select(
        "upload_id", "file_name", F.lit(version).alias("model_version"), "label"
    )
    path = f"{run_folder(spark, 'backfill')}/scored"
    labelled.write.parquet(path)
    scored = spark.read.parquet(path)
    name = hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:16]
    publish_once(scored, f"{shared_root(spark)}/backfilled-topic/{name}")
    return scored
