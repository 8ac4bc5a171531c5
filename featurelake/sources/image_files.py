"""Folders of image files, decoded in parallel; files that are no image are set aside."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def ingest_images(spark: SparkSession, folder: str, tables: str) -> DataFrame:
    """Decode the files under ``folder`` into the table ``<tables>/decoded`` and return it.

    A file is named by its number and any extension.  Rows hold upload_id,
    height, width, n_channels and data: pixels row by row, channels in the order
    blue, green, red, alpha.  Files that do not decode, or have no number, go to
    ``<tables>/quarantine`` as (upload_id, path).  Damaged files are skipped by
    the scan, so none can stop the job.  A rerun replaces both tables.
    """
    number = lambda path: F.regexp_extract(path, r"/([0-9]{1,18})(\.[^/.]*)?\z", 1).try_cast("bigint")
    (
        spark.read.format("image")
        .option("dropInvalid", True)
        .option("ignoreCorruptFiles", True)
        .option("recursiveFileLookup", True)
        .load(folder)
        .select(
            number("_metadata.file_path").alias("upload_id"),
            "image.height",
            "image.width",
            F.col("image.nChannels").alias("n_channels"),
            "image.data",
            F.col("_metadata.file_path").alias("path"),
        )
        .write.mode("overwrite")
        .parquet(f"{tables}/decoded")
    )
    decoded = spark.read.parquet(f"{tables}/decoded")
    # The scan's own list of files also names the empty ones, which no reader returns.
    names = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder).inputFiles()
    files = spark.createDataFrame(pa.table({"path": pa.array(names, pa.string())}))
    path = F.regexp_replace("path", "^([^/:]+:)/+", "$1/")
    (
        files.select(path.alias("path"))
        .join(decoded.where("upload_id IS NOT NULL").select(path.alias("path")), "path", "left_anti")
        .select(number("path").alias("upload_id"), "path")
        .write.mode("overwrite")
        .parquet(f"{tables}/quarantine")
    )
    return decoded.where("upload_id IS NOT NULL").drop("path")
