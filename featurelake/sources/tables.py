"""Landed tables and their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The thirteen passenger CSV columns, in file order.
CSV_COLUMNS = [
    "PassengerId", "HomePlanet", "CryoSleep", "Cabin", "Destination", "Age", "VIP",
    "RoomService", "FoodCourt", "ShoppingMall", "Spa", "Name", "Transported",
]
# Columns the landing process adds to every passenger row.
LANDING_COLUMNS = ["source_file", "line_no", "landed_at"]
MANIFEST_COLUMNS = CSV_COLUMNS + LANDING_COLUMNS

MANIFEST_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in CSV_COLUMNS]
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

# Fixed schema of the prediction topic's records.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The landed passenger manifest, every field text as received."""
    return read_table(spark, folder, "passenger_manifest").select(*MANIFEST_COLUMNS)
