"""Stored versions of the digit network's weights.

The weights table holds one row per (version, tensor name) with the tensor's
shape and row-major values.  Versions are append-only: a new version is one
more than the largest stored one, written as its own ``version=N`` folder,
so storing never rewrites earlier versions and loading one version reads
only its folder.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurelake.operators.network import TENSOR_SHAPES
from featurelake.plans.tracking import _exists
from featurelake.session import run_folder
from featurelake.sources.tables import read_table

WEIGHT_COLUMNS = ["name", "shape", "values"]


def expected_tensors(spark: SparkSession) -> DataFrame:
    """The network's eight tensors: name, shape and value count."""
    rows = [(n, list(s), math.prod(s)) for n, s in TENSOR_SHAPES.items()]
    schema = "name string, expected_shape array<int>, expected_values bigint"
    return spark.createDataFrame(rows, schema)


def validate(spark: SparkSession, weights: DataFrame) -> DataFrame:
    """Per version: tensors found, values held, and whether the set is exactly the network's."""
    expected = expected_tensors(spark)
    n_expected = len(TENSOR_SHAPES)
    # Eight fixed rows: broadcasting them is bounded whatever the table size.
    checked = weights.join(F.broadcast(expected), "name", "left").select(
        "version",
        "name",
        F.size("values").alias("n_values"),
        (
            F.col("expected_shape").isNotNull()
            & (F.col("shape") == F.col("expected_shape"))
            & (F.size("values") == F.col("expected_values"))
            & ~F.exists("values", lambda v: v.isNull() | F.isnan(v))
        ).alias("tensor_ok"),
    )
    per_version = checked.groupBy("version").agg(
        F.count(F.lit(1)).cast("int").alias("n_tensors"),
        F.countDistinct("name").alias("_n_names"),
        F.sum(F.greatest(F.col("n_values"), F.lit(0))).cast("long").alias("n_params"),
        F.min(F.col("tensor_ok").cast("int")).alias("_all_ok"),
    )
    return per_version.select(
        F.col("version").cast("int"),
        "n_tensors",
        "n_params",
        (
            (F.col("n_tensors") == n_expected) & (F.col("_n_names") == n_expected) & (F.col("_all_ok") == 1)
        ).alias("ok"),
    )


def weights_validate(spark: SparkSession, folder: str) -> DataFrame:
    return validate(spark, read_table(spark, folder, "cnn_weights"))


class WeightsStore:
    """An append-only weights table partitioned by version."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def table(self) -> DataFrame | None:
        """All versions, or None for a store without any."""
        if not _exists(self.spark, self.path):
            return None
        return self.spark.read.parquet(self.path)

    def versions(self) -> list[int]:
        t = self.table()
        if t is None:
            return []
        # One row per stored version.
        return sorted(r[0] for r in t.select("version").distinct().collect())

    def load(self, version: int) -> DataFrame:
        """The tensors of one version, chosen by explicit number."""
        t = self.table()
        if t is None or not _exists(self.spark, f"{self.path}/version={version}"):
            raise KeyError(f"no weights version {version} under {self.path}")
        return t.where(F.col("version") == F.lit(version)).select(
            *WEIGHT_COLUMNS, F.col("version").cast("int")
        )

    def append(self, tensors: DataFrame) -> int:
        """Store ``tensors`` (name, shape, values) as the next version and return its number."""
        known = self.versions()
        version = (max(known) + 1) if known else 0
        target = f"{self.path}/version={version}"
        if _exists(self.spark, target):
            raise FileExistsError(f"weights version {version} already stored")
        tensors.select(*WEIGHT_COLUMNS).write.mode("errorifexists").parquet(target)
        return version

    def import_versions(self, weights: DataFrame) -> None:
        """Seed an empty store with an existing weights table, versions unchanged."""
        if self.table() is not None:
            raise FileExistsError(f"weights store {self.path} is not empty")
        weights.select(*WEIGHT_COLUMNS, "version").write.partitionBy("version").parquet(self.path)


def weights_store(spark: SparkSession, folder: str) -> DataFrame:
    """Store version 0's tensors again as a new version and read that version back."""
    given = read_table(spark, folder, "cnn_weights")
    store = WeightsStore(spark, f"{run_folder(spark, 'weights')}/store")
    store.import_versions(given)
    version = store.append(store.load(0).drop("version"))
    return store.load(version).select(
        "name", "version", F.col("shape").cast(T.ArrayType(T.IntegerType())), F.size("values").alias("n_values")
    )


def version_differences(weights: DataFrame) -> DataFrame:
    """The largest absolute difference of each tensor between every two versions.

    One row for each pair of versions and each tensor that at least one of them
    holds.  The difference is NULL if the other lacks the tensor, if shapes or
    numbers of values differ, or if a value is NULL, NaN or infinite; it is 0
    for tensors without values.
    """
    tensors = weights.dropDuplicates(["version", "name"]).select(F.col("version").cast("int").alias("version"), *WEIGHT_COLUMNS)
    versions = tensors.select("version").distinct()
    # As many rows as there are pairs of versions, which the result has as well.
    pairs = versions.select(F.col("version").alias("version_a")).join(
        versions.select(F.col("version").alias("version_b")), F.col("version_a") < F.col("version_b")
    )
    side = lambda x: tensors.select(F.col("version").alias(f"version_{x}"), "name", F.struct("shape", "values").alias(x))
    held = pairs.join(side("a").drop("a"), "version_a").unionByName(pairs.join(side("b").drop("b"), "version_b")).distinct()
    both = held.join(side("a"), ["version_a", "name"], "left").join(side("b"), ["version_b", "name"], "left")
    unusable = lambda x: F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    comparable = (
        F.col("a.shape").eqNullSafe(F.col("b.shape"))
        & (F.size("a.values") == F.size("b.values"))
        & ~unusable("a.values")
        & ~unusable("b.values")
    )
    apart = F.zip_with("a.values", "b.values", lambda x, y: F.abs(x.cast("double") - y.cast("double")))
    largest = F.coalesce(F.array_max(apart), F.lit(0.0))
    return both.select("version_a", "version_b", "name", F.when(comparable, largest).alias("max_abs_diff"))


def weights_version_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Store version 0's tensors again and compare all versions of the store."""
    store = WeightsStore(spark, f"{run_folder(spark, 'weights')}/store")
    store.import_versions(read_table(spark, folder, "cnn_weights"))
    store.append(store.load(0).drop("version"))
    return version_differences(store.table())


# Reference SQL (DuckDB): per stored version, whether it holds exactly the
# network's eight tensors with the right shapes, value counts and no NULL/NaN.
WEIGHTS_CHECK_SQL = """
WITH expected(name, shape, n_values) AS (VALUES
    ('conv1.weight', [32, 1, 3, 3], 288), ('conv1.bias', [32], 32),
    ('conv2.weight', [64, 32, 3, 3], 18432), ('conv2.bias', [64], 64),
    ('fc1.weight', [128, 3136], 401408), ('fc1.bias', [128], 128),
    ('fc2.weight', [10, 128], 1280), ('fc2.bias', [10], 10)),
w AS (
    SELECT version, name, shape, len("values") AS nv,
           coalesce(list_bool_or(list_transform("values", lambda x: x IS NULL OR isnan(x))), false) AS bad
    FROM cnn_weights)
SELECT CAST(version AS INTEGER) AS version, CAST(count(*) AS INTEGER) AS n_tensors,
       CAST(sum(nv) AS BIGINT) AS n_params,
       count(*) = 8 AND count(DISTINCT w.name) = 8
       AND bool_and(e.name IS NOT NULL AND w.shape = e.shape AND w.nv = e.n_values AND NOT w.bad) AS ok
FROM w LEFT JOIN expected e USING (name)
GROUP BY version
"""
