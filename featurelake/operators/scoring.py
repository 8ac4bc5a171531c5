"""Running the digit network over DataFrame columns.

Weights versions are loaded from the weights table by explicit number.  The
network has a fixed architecture, so one version is always eight tensors of
about 420k floats (1.7 MB): a size bound that holds whatever the data size,
which is what makes shipping the weights to every executor as a broadcast
variable safe.  Images flow through Arrow batches; each Python worker runs
the forward pass on chunks of a few dozen images with NumPy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from featurelake.operators.images import IMAGES_AT_ONCE, few_at_once
from featurelake.operators.network import TENSOR_SHAPES, forward

# Images per forward call: patches and activations take about 400 kB per image.
CHUNK = 32
PARAMS_PER_VERSION = sum(int(np.prod(s)) for s in TENSOR_SHAPES.values())


def load_weights(weights: DataFrame, version: int) -> dict[str, np.ndarray]:
    """The tensors of one stored version, by explicit version number."""
    rows = (
        weights.where(F.col("version") == F.lit(version))
        .where(F.col("name").isin(list(TENSOR_SHAPES)))
        .select("name", "shape", "values")
        .dropDuplicates(["name"])
    )
    # Bounded by the architecture: at most eight rows, PARAMS_PER_VERSION values.
    n_values = rows.agg(F.sum(F.size("values"))).first()[0]
    if n_values is None:
        raise KeyError(f"no weights stored under version {version}")
    if n_values > PARAMS_PER_VERSION:
        raise ValueError(f"weights version {version} holds {n_values} values, expected {PARAMS_PER_VERSION}")
    out = {}
    for r in rows.collect():
        out[r["name"]] = np.asarray(r["values"], dtype=np.float32).reshape(TENSOR_SHAPES[r["name"]])
    missing = set(TENSOR_SHAPES) - set(out)
    if missing:
        raise ValueError(f"weights version {version} lacks {sorted(missing)}")
    return out


def stored_versions(weights: DataFrame) -> list[int]:
    """Stored version numbers (a handful of rows: one per version)."""
    return sorted(r[0] for r in weights.select("version").distinct().collect())


def _logits(weights: dict[str, np.ndarray], values: pd.Series) -> np.ndarray:
    imgs = np.stack([np.asarray(v, dtype=np.float32) for v in values]).reshape(-1, 28, 28)
    parts = [forward(weights, imgs[i : i + CHUNK]) for i in range(0, len(imgs), CHUNK)]
    return np.concatenate(parts).astype(np.float64)


def logits_column(spark: SparkSession, weights: dict[str, np.ndarray] | Broadcast, values: str | Column) -> Column:
    """Ten logits (array<double>) per row of 784 normalised floats; ``weights`` may be broadcast already."""
    shared = weights if isinstance(weights, Broadcast) else spark.sparkContext.broadcast(weights)

    @pandas_udf(T.ArrayType(T.DoubleType()))
    def logits(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        return few_at_once(((v,) for v in batches), lambda v: pd.Series(list(_logits(shared.value, v))))

    return logits(F.col(values) if isinstance(values, str) else values)


def argmax(logits: str | Column) -> Column:
    """0-based position of the largest value, the first one on a tie."""
    c = F.col(logits) if isinstance(logits, str) else logits
    return (F.array_position(c, F.array_max(c)) - 1).cast("int")


def softmax_loss(logits: str | Column, label: str | Column) -> Column:
    """log(sum exp(logit_k)) - logit_label, computed around the largest logit."""
    c = F.col(logits) if isinstance(logits, str) else logits
    lab = F.col(label) if isinstance(label, str) else label
    top = F.array_max(c)
    total = F.aggregate(c, F.lit(0.0), lambda acc, v: acc + F.exp(v - top))
    return F.log(total) + top - F.get(c, lab)


def predictions_by_version(
    spark: SparkSession, df: DataFrame, keys: list[str], values: str, weights: dict[int, dict[str, np.ndarray]]
) -> DataFrame:
    """One row per input row and weights version: keys, version, predicted digit.

    All versions are applied in the same pass over the images.
    """
    shared = spark.sparkContext.broadcast(weights)
    key_fields = [df.schema[k] for k in keys]
    schema = T.StructType(key_fields + [T.StructField("version", T.IntegerType()), T.StructField("predicted", T.IntegerType())])

    def score(batches):
        for pdf in batches:
            for at in range(0, len(pdf), IMAGES_AT_ONCE):
                part = pdf.iloc[at : at + IMAGES_AT_ONCE]
                for version, w in shared.value.items():
                    lg = _logits(w, part[values])
                    out = part[keys].copy()
                    out["version"] = np.int32(version)
                    out["predicted"] = lg.argmax(axis=1).astype(np.int32)
                    yield out

    return df.select(*keys, values).mapInPandas(score, schema)
