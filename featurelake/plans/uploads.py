"""Uploaded images: decode check, quarantine, grey conversion, resizing and scoring.

Scoring is a narrow map over uploads: no shuffle, so the one device that
sends a tenth of all uploads costs no more than its share of rows.  The
Python steps (grey conversion, bicubic resize, the network) run on Arrow
batches; normalising and picking the largest logit stay in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.operators import images as img
from featurelake.operators import scoring
from featurelake.session import run_folder, ship_package
from featurelake.sources.tables import read_table

SCORING_VERSION = 1


def decoded(image: str = "image") -> Column:
    """The image reader produced pixels: a height and exactly h * w * channels bytes."""
    size = F.col(f"{image}.height").cast("bigint") * F.col(f"{image}.width") * F.col(f"{image}.nChannels")
    return F.coalesce((F.col(f"{image}.height") >= 1) & (F.length(f"{image}.data") == size), F.lit(False))


def split_decoded(uploads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(uploads that decoded, the rest as upload_id and file_name)."""
    flagged = uploads.withColumn("_decoded", decoded())
    kept = flagged.where("_decoded").drop("_decoded")
    quarantined = flagged.where(~F.col("_decoded")).select("upload_id", "file_name")
    return kept, quarantined


def upload_image_scan(spark: SparkSession, folder: str) -> DataFrame:
    kept, quarantined = split_decoded(read_table(spark, folder, "image_uploads"))
    quarantined.write.parquet(f"{run_folder(spark, 'upload_scan')}/quarantine")
    return kept.select(
        "upload_id",
        "file_name",
        F.col("image.height").alias("height"),
        F.col("image.width").alias("width"),
        F.col("image.nChannels").alias("n_channels"),
    )


def grey_uploads(kept: DataFrame) -> DataFrame:
    """upload_id, file_name, height, width and 8-bit grey bytes of decoded uploads."""
    return kept.select(
        "upload_id",
        "file_name",
        F.col("image.height").alias("height"),
        F.col("image.width").alias("width"),
        img.grey_bytes(F.col("image.data"), F.col("image.nChannels")).alias("grey"),
    )


def scoring_pixels(kept: DataFrame) -> DataFrame:
    """upload_id, file_name and 784 normalised floats per decoded upload."""
    g = grey_uploads(kept)
    sized = g.select("upload_id", "file_name", img.resized_pixels("grey", "height", "width").alias("pixels"))
    return sized.select("upload_id", "file_name", img.normalized("pixels").alias("values"))


def score(spark: SparkSession, kept: DataFrame, weights) -> DataFrame:
    """upload_id, file_name and predicted label of decoded uploads."""
    px = scoring_pixels(kept)
    lg = px.select("upload_id", "file_name", scoring.logits_column(spark, weights, "values").alias("logits"))
    return lg.select("upload_id", "file_name", scoring.argmax("logits").alias("label"))


def image_grayscale(spark: SparkSession, folder: str) -> DataFrame:
    ship_package(spark)
    kept, _ = split_decoded(read_table(spark, folder, "image_uploads"))
    return grey_uploads(kept).select("upload_id", "height", "width", "grey")


def image_resize(spark: SparkSession, folder: str) -> DataFrame:
    ship_package(spark)
    kept, _ = split_decoded(read_table(spark, folder, "image_uploads"))
    g = grey_uploads(kept)
    return g.select("upload_id", img.resized_pixels("grey", "height", "width").alias("pixels"))


def upload_batch_score(spark: SparkSession, folder: str) -> DataFrame:
    ship_package(spark)
    weights = scoring.load_weights(read_table(spark, folder, "cnn_weights"), SCORING_VERSION)
    kept, _ = split_decoded(read_table(spark, folder, "image_uploads"))
    return score(spark, kept, weights)


# Reference SQL (DuckDB): uploads whose image decoded.
DECODED_UPLOADS_SQL = """
SELECT upload_id, file_name, image.height AS height, image.width AS width, image.nChannels AS n_channels
FROM image_uploads
WHERE image.height >= 1 AND octet_length(image.data) = image.height * image.width * image.nChannels
"""
