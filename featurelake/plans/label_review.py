"""Training images whose stored label is probably wrong.

Images are dealt into folds by a hash of their pixels, so that copies of an
image share a fold.  A classifier fitted on the other folds predicts each
fold's digits; where it disagrees with the stored label, people should look.
Images are centred on their mass first, since the same digit can stand anywhere,
and regularisation keeps the classifier from learning the wrong labels.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelake.session import run_folder, ship_package

FOLDS = 5
SIDE = 28
REGULARISATION = 0.01


def centred(images: np.ndarray) -> np.ndarray:
    """Square images moved, by whole pixels, so that their centre of mass is in the middle."""
    n, side = len(images), images.shape[1]
    places, mass = np.arange(side), np.maximum(images.sum(axis=(1, 2), dtype=np.float64), 1)
    for axis in (1, 2):
        middle = (images.sum(axis=3 - axis, dtype=np.float64) * places).sum(axis=1) / mass
        shift = np.rint(middle - (side - 1) / 2).astype(np.int64)
        source = (places[None, :] + shift[:, None]) % side
        images = np.take_along_axis(images, source.reshape((n, side, 1) if axis == 1 else (n, 1, side)), axis=axis)
    return images


def _shades(batches):
    """Each centred image as 14 x 14 means of two by two pixels, 0 to 1."""
    kept = ["shard", "position", "label", "fold"]
    for batch in batches:
        pixels = np.frombuffer(b"".join(batch.column("pixels").to_pylist()), np.uint8).reshape(-1, SIDE, SIDE)
        small = centred(pixels).reshape(-1, SIDE // 2, 2, SIDE // 2, 2).mean(axis=(2, 4)).reshape(batch.num_rows, -1) / 255
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(list(small), pa.list_(pa.float64()))], names=[*kept, "shades"])


def doubtful_labels(images: DataFrame) -> DataFrame:
    """Images whose predicted digit differs from ``label``: shard, position, label, suggested_label.

    ``images`` has one row per shard and position, with 28 x 28 bytes of pixels.
    """
    spark = images.sparkSession
    ship_package(spark)
    root = run_folder(spark, "label_review")
    fold = F.pmod(F.xxhash64("pixels"), F.lit(FOLDS)).cast("int")
    (
        images.select("shard", "position", F.col("label").cast("int"), fold.alias("fold"), "pixels")
        .mapInArrow(_shades, "shard string, position int, label int, fold int, shades array<double>")
        .write.parquet(f"{root}/images")
    )
    ready = spark.read.parquet(f"{root}/images").withColumn("features", array_to_vector("shades")).drop("shades")
    model = LogisticRegression(regParam=REGULARISATION, maxIter=60, family="multinomial", standardization=False)
    for k in range(FOLDS):
        rest, own = ready.where(F.col("fold") != k), ready.where(F.col("fold") == k)
        if rest.isEmpty() or own.isEmpty():
            continue
        model.fit(rest).transform(own).select(
            "shard", "position", "label", F.col("prediction").cast("int").alias("suggested_label")
        ).write.mode("append").parquet(f"{root}/predicted")
    predicted = spark.read.schema("shard string, position int, label int, suggested_label int")
    return predicted.parquet(f"{root}/predicted").where("suggested_label != label")
