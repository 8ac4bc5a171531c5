"""Passenger CSV files with a header line, read as text and landed as the bronze table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurelake.sources.tables import CSV_COLUMNS


def qualified(spark: SparkSession, path: str) -> str:
    """A path with the scheme and authority that Spark reports for the files in it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toString()


def read_passenger_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Every data row of the CSV files under ``folder``, at any depth.

    The thirteen passenger columns stay text exactly as written; an empty
    field, quoted or not, is NULL.  ``source_file`` is the file's path below
    ``folder``.  Quotes inside a quoted field are doubled, backslashes mean
    nothing special, and fields may hold line breaks, so a file is read by one
    task.  A header with other names is an error.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in CSV_COLUMNS])
    rows = (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("recursiveFileLookup", True)
        .option("multiLine", True)
        .option("lineSep", "\n")
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .csv(folder)
    )
    # The reported path has special characters as %XX; a plus sign stands for itself.
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    inside = F.length(F.lit(qualified(spark, folder).rstrip("/"))) + 2
    return rows.select(
        *[F.when(F.col(c) != "", F.col(c)).alias(c) for c in CSV_COLUMNS], F.substring(path, inside, F.length(path)).alias("source_file")
    )


def ingest_passenger_csv(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Replace the bronze table at ``table`` with the rows of all CSV files under ``folder``."""
    read_passenger_csv(spark, folder).write.mode("overwrite").parquet(table)
    return spark.read.parquet(table)
