"""Stream jobs over a table folder: each run gets its own output and checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featurelake.session import run_folder, ship_package
from featurelake.sources.tables import read_table
from featurelake.streaming import jobs


def _path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def bronze_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.bronze_stream(spark, _path(folder, "passenger_manifest"), run_folder(spark, "bronze_stream"))


def topic_raw_landing(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.raw_topic_landing(spark, _path(folder, "prediction_topic"), run_folder(spark, "topic_landing"))


def prediction_log_stream(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.prediction_log_stream(spark, _path(folder, "prediction_topic"), run_folder(spark, "prediction_log"))


def prediction_label_windows(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.label_windows_stream(spark, _path(folder, "prediction_topic"), run_folder(spark, "label_windows"))


def upload_stream_score(spark: SparkSession, folder: str) -> DataFrame:
    ship_package(spark)
    weights = read_table(spark, folder, "cnn_weights")
    return jobs.upload_scoring_stream(spark, _path(folder, "image_uploads"), weights, run_folder(spark, "upload_scoring"))


def stream_upload_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Uploads the scoring stream could not decode: upload_id and file_name, one row per upload."""
    ship_package(spark)
    weights = read_table(spark, folder, "cnn_weights")
    return jobs.upload_quarantine_stream(spark, _path(folder, "image_uploads"), weights, run_folder(spark, "upload_quarantine"))


def prediction_publish(spark: SparkSession, folder: str) -> DataFrame:
    ship_package(spark)
    root = run_folder(spark, "prediction_publish")
    weights = read_table(spark, folder, "cnn_weights")
    jobs.upload_scoring_stream(spark, _path(folder, "image_uploads"), weights, root, publish=True)
    return jobs.published_records(spark, root)


def image_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score uploads as a stream, publish keyed predictions, consume them into the prediction log."""
    ship_package(spark)
    root = run_folder(spark, "image_stream")
    weights = read_table(spark, folder, "cnn_weights")
    jobs.upload_scoring_stream(spark, _path(folder, "image_uploads"), weights, root, publish=True)
    return jobs.consume_published(spark, root)


# Reference SQL (DuckDB, tables as views under their names): the uploads without
# a decoded image, one row per upload id with its least file name.
QUARANTINED_UPLOADS_SQL = """
SELECT upload_id, min(file_name) AS file_name
FROM image_uploads
WHERE NOT coalesce(image.height >= 1
                   AND octet_length(image.data) = image.height * image.width * image.nChannels, false)
GROUP BY upload_id
"""
