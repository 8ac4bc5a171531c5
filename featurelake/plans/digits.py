"""Digit training set: validation, augmentation, replication, splits, batches, scoring.

Images and their labels are stored apart and may repeat.  Both sides are
reduced to one row per (shard, position) by an aggregate that shuffles on
that key, so the join that follows reuses the same partitioning and needs no
further exchange.  Per-image random draws are keyed hashes, so every result
is reproducible for a seed whatever the partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.operators import images as img
from featurelake.operators import sampling, scoring
from featurelake.sources.tables import read_table
from featurelake.session import ship_package

KEY = ["shard", "position"]
SIDE = 28
N_PIXELS = SIDE * SIDE
BATCH_SIZE = 64
REPLICATE_TARGET = 100_000
SEED = 42


def label_per_image(labels: DataFrame) -> DataFrame:
    """(shard, position, label, n_label_rows): label when the rows agree on one value in 0..9."""
    return labels.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_label_rows"),
        F.countDistinct("label").alias("_n_values"),
        F.min("label").alias("_label"),
        F.sum(F.when((F.col("label") < 0) | (F.col("label") > 9), 1).otherwise(0)).alias("n_out_of_range"),
    ).select(
        *KEY,
        F.when((F.col("_n_values") == 1) & F.col("_label").between(0, 9), F.col("_label")).alias("label"),
        "n_label_rows",
        "n_out_of_range",
    )


def image_per_key(images: DataFrame) -> DataFrame:
    """One record per (shard, position); repeated records are identical copies."""
    return images.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_image_rows"),
        F.first("height").alias("height"),
        F.first("width").alias("width"),
        # Measured before the shuffle, so that jobs which need no pixels move none.
        F.first(F.length("pixels")).cast("int").alias("n_bytes"),
        F.first("pixels").alias("pixels"),
    )


def scan(images: DataFrame, labels: DataFrame) -> DataFrame:
    """Every distinct image with its label, byte count and usability flag."""
    joined = image_per_key(images).join(label_per_image(labels), KEY, "left")
    n_bytes = F.col("n_bytes")
    return joined.select(
        *KEY,
        "height",
        "width",
        "n_bytes",
        F.col("label").cast("int").alias("label"),
        (
            (F.col("height") == SIDE)
            & (F.col("width") == SIDE)
            & (n_bytes == N_PIXELS)
            & F.col("label").isNotNull()
        ).alias("valid"),
        "pixels",
        "n_image_rows",
    )


def valid_images(spark: SparkSession, folder: str) -> DataFrame:
    """(shard, position, label, pixels binary) of images usable for training."""
    s = scan(read_table(spark, folder, "digit_images"), read_table(spark, folder, "digit_labels"))
    return s.where("valid").select(*KEY, "label", "pixels")


def with_int_pixels(df: DataFrame, col: str = "pixels") -> DataFrame:
    """Replace the binary pixel bytes with a list of ints 0..255."""
    return df.withColumn(col, img.byte_values(col))


def digit_dataset_scan(spark: SparkSession, folder: str) -> DataFrame:
    s = scan(read_table(spark, folder, "digit_images"), read_table(spark, folder, "digit_labels"))
    return s.select(*KEY, "height", "width", "n_bytes", "label", "valid")


CHECKS = [
    "repeated_image", "not_28x28", "truncated", "no_label",
    "label_out_of_range", "repeated_label", "orphan_label", "valid",
]


def validation_counts(images: DataFrame, labels: DataFrame) -> DataFrame:
    """Defect counts of the training set in one pass over both tables."""
    per_image = image_per_key(images).withColumn("_img", F.lit(True))
    per_label = label_per_image(labels).withColumn("_lab", F.lit(True))
    both = per_image.join(per_label, KEY, "full_outer")
    has_img = F.col("_img").isNotNull()
    has_lab = F.col("_lab").isNotNull()
    n_bytes = F.col("n_bytes")
    valid = (
        has_img & (F.col("height") == SIDE) & (F.col("width") == SIDE)
        & (n_bytes == N_PIXELS) & F.col("label").isNotNull()
    )

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    totals = both.agg(
        F.sum(F.when(has_img, F.col("n_image_rows") - 1).otherwise(0)).cast("long").alias("repeated_image"),
        n(has_img & ((F.col("height") != SIDE) | (F.col("width") != SIDE))).alias("not_28x28"),
        n(has_img & (n_bytes < F.col("height") * F.col("width"))).alias("truncated"),
        n(has_img & ~has_lab).alias("no_label"),
        F.sum(F.when(has_lab, F.col("n_out_of_range")).otherwise(0)).cast("long").alias("label_out_of_range"),
        F.sum(F.when(has_lab, F.col("n_label_rows") - 1).otherwise(0)).cast("long").alias("repeated_label"),
        n(has_lab & ~has_img).alias("orphan_label"),
        n(valid).alias("valid"),
    )
    pairs = ", ".join(f"'{c}', coalesce({c}, 0L)" for c in CHECKS)
    return totals.selectExpr(f"stack({len(CHECKS)}, {pairs}) as (check, n)")


def digit_dataset_validation(spark: SparkSession, folder: str) -> DataFrame:
    return validation_counts(read_table(spark, folder, "digit_images"), read_table(spark, folder, "digit_labels"))


def image_normalize(spark: SparkSession, folder: str) -> DataFrame:
    ship_package(spark)
    v = with_int_pixels(valid_images(spark, folder))
    return v.select(*KEY, img.normalized("pixels").alias("values"))


def image_rotate(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    ship_package(spark)
    v = with_int_pixels(valid_images(spark, folder)).withColumn("angle", img.rotation_angle(seed, KEY))
    return v.select(*KEY, "angle", img.rotated("pixels", F.col("angle")).alias("pixels"))


def image_translate(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    ship_package(spark)
    dx, dy = img.shift_draws(seed, KEY)
    v = with_int_pixels(valid_images(spark, folder)).withColumn("dx", dx).withColumn("dy", dy)
    return v.select(*KEY, "dx", "dy", img.translated("pixels", F.col("dx"), F.col("dy")).alias("pixels"))


def image_resized_crop(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    ship_package(spark)
    v = with_int_pixels(valid_images(spark, folder)).withColumn("_box", img.crop_box(seed, KEY))
    return v.select(
        *KEY,
        F.col("_box.top").alias("top"),
        F.col("_box.left").alias("left"),
        F.col("_box.box_h").alias("box_h"),
        F.col("_box.box_w").alias("box_w"),
        img.resized_crop_pixels("pixels", "_box").alias("pixels"),
    )


def replicated(spark: SparkSession, folder: str, target: int = REPLICATE_TARGET) -> tuple[DataFrame, int]:
    """Valid images repeated in whole copies up to ``target`` rows, with a copy number."""
    return sampling.replicate(valid_images(spark, folder), target, keys=KEY)


def replicate_to(spark: SparkSession, folder: str) -> DataFrame:
    rows, _ = replicated(spark, folder)
    return rows.select(*KEY, F.col("copy").cast("int"))


def image_augment(spark: SparkSession, folder: str, epoch: int = 0, seed: int = SEED) -> DataFrame:
    """Replicated training images, each copy augmented afresh for the epoch."""
    ship_package(spark)
    rows, _ = replicated(spark, folder)
    out = img.augmented(rows.withColumn("epoch", F.lit(epoch)), seed, [*KEY, "copy", "epoch"])
    return out.select(*KEY, "copy", "epoch", "label", "values")


def exact_split(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    v = valid_images(spark, folder).select(*KEY)
    return sampling.exact_split(v, KEY, 0.8, seed)


def assign_batches(spark: SparkSession, folder: str) -> DataFrame:
    v = valid_images(spark, folder).select(*KEY)
    return sampling.ordered_batches(v, KEY, BATCH_SIZE).select(*KEY, "batch")


def batch_counts(spark: SparkSession, folder: str) -> DataFrame:
    # Whole copies: their rows are known without making them.
    n = F.count(F.lit(1))
    n_rows = valid_images(spark, folder).agg((n * F.greatest(F.lit(1), F.ceil(REPLICATE_TARGET / n))).alias("n_rows"))
    return n_rows.select(
        F.col("n_rows").cast("long"),
        F.ceil(F.col("n_rows") / BATCH_SIZE).cast("long").alias("n_batches"),
        ((F.col("n_rows") % BATCH_SIZE) == 0).alias("divides"),
    )


def preview_rows(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    # A top-n report: Spark keeps the n smallest per task, then merges them.
    return valid_images(spark, folder).orderBy(*KEY).limit(n).select(*KEY, "label", "pixels")


def normalized_valid(spark: SparkSession, folder: str) -> DataFrame:
    """Valid images with their label and 784 normalised floats in ``values``."""
    ship_package(spark)
    v = with_int_pixels(valid_images(spark, folder))
    # Scoring costs far more than reading a row: spread the images over the cores.
    n_images = read_table(spark, folder, "digit_images").count()
    v = sampling.spread(v, n_images, KEY)
    return v.select(*KEY, "label", img.normalized("pixels").alias("values"))


def scored_valid(spark: SparkSession, folder: str, version: int = 0) -> DataFrame:
    weights = scoring.load_weights(read_table(spark, folder, "cnn_weights"), version)
    v = normalized_valid(spark, folder)
    return v.select(*KEY, "label", scoring.logits_column(spark, weights, "values").alias("logits"))


def cnn_score(spark: SparkSession, folder: str) -> DataFrame:
    return scored_valid(spark, folder, 0).select(*KEY, "logits")


def argmax_label(spark: SparkSession, folder: str) -> DataFrame:
    return scored_valid(spark, folder, 0).select(*KEY, scoring.argmax("logits").alias("predicted"))


def cross_entropy(spark: SparkSession, folder: str) -> DataFrame:
    s = scored_valid(spark, folder, 0)
    return s.agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.avg(scoring.softmax_loss("logits", "label")).alias("mean_loss"),
    )


def cnn_test_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    weights_table = read_table(spark, folder, "cnn_weights")
    versions = {v: scoring.load_weights(weights_table, v) for v in scoring.stored_versions(weights_table)}
    v = normalized_valid(spark, folder)
    preds = scoring.predictions_by_version(spark, v, [*KEY, "label"], "values", versions)
    return preds.groupBy("version").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.sum(F.when(F.col("predicted") == F.col("label"), 1).otherwise(0)).cast("long").alias("n_correct"),
    ).select("version", "n", "n_correct", (F.col("n_correct") / F.col("n")).alias("accuracy"))


# Reference SQL (DuckDB, tables as views under their names) stating what the
# scan, the defect counts, replication, batches and the preview return.
VALID_IMAGES_SQL = """
WITH img AS (
    SELECT shard, position, any_value(height) AS height, any_value(width) AS width,
           any_value(pixels) AS pixels, count(*) AS n_rows
    FROM digit_images GROUP BY shard, position),
lab AS (
    SELECT shard, position, count(*) AS n_rows, count(DISTINCT label) AS n_values, min(label) AS low
    FROM digit_labels GROUP BY shard, position),
scan AS (
    SELECT i.shard, i.position, i.height, i.width, i.pixels, i.n_rows,
           CAST(octet_length(i.pixels) AS INTEGER) AS n_bytes,
           CAST(CASE WHEN l.n_values = 1 AND l.low BETWEEN 0 AND 9 THEN l.low END AS INTEGER) AS label,
           l.shard IS NOT NULL AS has_label
    FROM img i LEFT JOIN lab l USING (shard, position)),
valid AS (
    SELECT shard, position, label, pixels FROM scan
    WHERE height = 28 AND width = 28 AND n_bytes = 784 AND label IS NOT NULL)
"""

DIGIT_SCAN_SQL = VALID_IMAGES_SQL + """
SELECT shard, position, height, width, n_bytes, label,
       coalesce(height = 28 AND width = 28 AND n_bytes = 784 AND label IS NOT NULL, false) AS valid
FROM scan
"""

DIGIT_DEFECT_COUNTS_SQL = VALID_IMAGES_SQL + """
SELECT 'repeated_image' AS "check", CAST((SELECT count(*) FROM digit_images) - (SELECT count(*) FROM img) AS BIGINT) AS n
UNION ALL SELECT 'not_28x28', (SELECT count(*) FROM img WHERE height <> 28 OR width <> 28)
UNION ALL SELECT 'truncated', (SELECT count(*) FROM scan WHERE n_bytes < height * width)
UNION ALL SELECT 'no_label', (SELECT count(*) FROM scan WHERE NOT has_label)
UNION ALL SELECT 'label_out_of_range', (SELECT count(*) FROM digit_labels WHERE label < 0 OR label > 9)
UNION ALL SELECT 'repeated_label', (SELECT count(*) FROM digit_labels) - (SELECT count(*) FROM lab)
UNION ALL SELECT 'orphan_label', (SELECT count(*) FROM lab l ANTI JOIN img i USING (shard, position))
UNION ALL SELECT 'valid', (SELECT count(*) FROM valid)
"""

REPLICATED_ROWS_SQL = VALID_IMAGES_SQL + """
, copies AS (SELECT greatest(1, CAST(ceil(100000.0 / count(*)) AS INTEGER)) AS k FROM valid)
SELECT shard, position, CAST(unnest(range(k)) AS INTEGER) AS copy FROM valid, copies
"""

REPLICATED_BATCH_COUNTS_SQL = VALID_IMAGES_SQL + """
, rows AS (SELECT count(*) * greatest(1, CAST(ceil(100000.0 / count(*)) AS BIGINT)) AS n_rows FROM valid)
SELECT CAST(n_rows AS BIGINT) AS n_rows, CAST(ceil(n_rows / 64.0) AS BIGINT) AS n_batches,
       n_rows % 64 = 0 AS divides
FROM rows
"""

ORDERED_BATCHES_SQL = VALID_IMAGES_SQL + """
SELECT shard, position, CAST((row_number() OVER (ORDER BY shard, position) - 1) // 64 AS INTEGER) AS batch
FROM valid
"""

FIRST_FIVE_VALID_SQL = VALID_IMAGES_SQL + """
SELECT shard, position, label, pixels FROM valid ORDER BY shard, position LIMIT 5
"""
