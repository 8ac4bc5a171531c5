"""Passenger cleaning and job A's feature preparation, as queries over a folder.

Every function here takes ``(spark, folder)``, reads the landed manifest from
that folder and returns a DataFrame; nothing is collected except fitted
state (medians, vocabularies, scaler statistics).
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.functions.passenger import (
    CATEGORY_COLUMNS,
    NUMERIC_COLUMNS,
    binary_label as label_expr,
    boolean_category,
    cabin_parts,
    filled_category,
    job_a_categories,
    numeric_fields,
)
from featurelake.operators.features import (
    approx_median_imputer,
    exact_medians,
    fit_scaler,
    frequency_index,
    indexer_from_vocabulary,
    indicator_array,
    median_fill_stage,
    pipeline_model,
    vocabulary_sizes,
)
from featurelake.operators.metrics import auc_pr as auc_pr_of, auc_roc as auc_roc_of
from featurelake.session import run_folder, table_folder
from featurelake.sources.tables import manifest

ROW_ID = ["source_file", "line_no"]


def fill_categories(spark: SparkSession, folder: str) -> DataFrame:
    """HomePlanet and Destination with NULL replaced by 'Unknown'."""
    m = manifest(spark, folder)
    return m.select(
        *ROW_ID,
        filled_category("HomePlanet").alias("HomePlanet"),
        filled_category("Destination").alias("Destination"),
    )


def binary_label(spark: SparkSession, folder: str) -> DataFrame:
    """Transported as a 0/1 label; missing or unreadable text is 0."""
    return manifest(spark, folder).select(*ROW_ID, label_expr("Transported").alias("label"))


def boolean_to_category(spark: SparkSession, folder: str) -> DataFrame:
    """CryoSleep and VIP as 'True', 'False' or 'Unknown'."""
    return manifest(spark, folder).select(
        *ROW_ID,
        boolean_category("CryoSleep").alias("CryoSleep"),
        boolean_category("VIP").alias("VIP"),
    )


def split_cabin(spark: SparkSession, folder: str) -> DataFrame:
    """Cabin 'deck/number/side' as three text pieces, NULL where absent."""
    parts = cabin_parts("Cabin")
    return manifest(spark, folder).select(*ROW_ID, *[v.alias(k) for k, v in parts.items()])


def cast_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Age and the four amounts read from text as 32-bit floats."""
    nums = numeric_fields()
    return manifest(spark, folder).select(*ROW_ID, *[v.alias(k) for k, v in nums.items()])


def prepared_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Job A's cleaned columns per manifest row: 7 categories, 5 floats, label."""
    return prepare(manifest(spark, folder), ROW_ID)


def prepare(passengers: DataFrame, keys: list[str]) -> DataFrame:
    """The same columns for any table of passenger text fields, beside its ``keys``."""
    cats = job_a_categories()
    nums = numeric_fields()
    return passengers.select(
        *keys,
        *[v.alias(k) for k, v in cats.items()],
        *[v.alias(k) for k, v in nums.items()],
        label_expr("Transported").alias("label"),
    )


def _median_rows(spark: SparkSession, medians: dict[str, tuple[float, int, int]]) -> DataFrame:
    rows = [(c, float(m), int(missing)) for c, (m, _, missing) in medians.items()]
    return spark.createDataFrame(rows, "column_name string, median double, n_filled bigint")


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    """Exact lower median of each numeric field and how many rows it fills; the filling stage is stored."""
    medians = exact_medians(prepared_rows(spark, folder), NUMERIC_COLUMNS)
    fill = median_fill_stage({c: m for c, (m, _, _) in medians.items()})
    fill.write().overwrite().save(f"{table_folder(spark, 'medians')}/fill_stage")
    return _median_rows(spark, medians)


def impute_median_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate medians (rank error 0.001) from MLlib's imputer, exact fill counts."""
    rows = prepared_rows(spark, folder)
    model = approx_median_imputer(NUMERIC_COLUMNS).fit(rows)
    surrogate = model.surrogateDF.first()
    missing = rows.agg(
        *[F.count(F.when(F.col(c).isNull() | F.isnan(c), 1)).alias(c) for c in NUMERIC_COLUMNS]
    ).first()
    data = [(c, float(surrogate[c]), int(missing[c])) for c in NUMERIC_COLUMNS]
    return spark.createDataFrame(data, "column_name string, median double, n_filled bigint")


def index_keep(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency ranks of job A's seven categories, NULL in one extra index."""
    return frequency_index(prepared_rows(spark, folder), CATEGORY_COLUMNS)


def fit_number_stages(rows: DataFrame) -> list:
    """Median fill, assembling and std scaling of the five numbers."""
    medians = exact_medians(rows, NUMERIC_COLUMNS)
    fill = median_fill_stage({c: m for c, (m, _, _) in medians.items()})
    return [fill, *fit_scaler(fill.transform(rows), [f"{c}_imputed" for c in NUMERIC_COLUMNS])]


def fit_feature_model(rows: DataFrame) -> PipelineModel:
    """Fit job A's preparation: median fill, indexes, std scaling, 12-slot vector."""
    fill, assembler, scaler = fit_number_stages(rows)
    indexer = indexer_from_vocabulary(frequency_index(rows, CATEGORY_COLUMNS), CATEGORY_COLUMNS, "keep")
    final = VectorAssembler(
        inputCols=[f"{c}_index" for c in CATEGORY_COLUMNS] + ["num_scaled"], outputCol="features"
    )
    return pipeline_model([fill, indexer, assembler, scaler, final])


def feature_rows(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Apply a fitted preparation: (source_file, line_no, features vector, label)."""
    return model.transform(rows).select(*ROW_ID, "features", "label")


def standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Median-filled numeric fields divided by their sample standard deviation."""
    rows = prepared_rows(spark, folder)
    model = pipeline_model(fit_number_stages(rows))
    scaled = model.transform(rows).select(*ROW_ID, vector_to_array("num_scaled").alias("v"))
    return scaled.select(*ROW_ID, *[F.col("v")[i].alias(f"{c}_scaled") for i, c in enumerate(NUMERIC_COLUMNS)])


def feature_preparation(spark: SparkSession, folder: str) -> DataFrame:
    """Job A's 12-slot feature list and 0/1 label per manifest row."""
    rows = prepared_rows(spark, folder)
    model = fit_feature_model(rows)
    out = feature_rows(model, rows)
    return out.select(*ROW_ID, vector_to_array("features").alias("features"), "label")


def one_hot_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Indicator lists of job A's seven indexed categories, one row per row and column.

    A column with k values has k + 1 indexes (the extra one for NULL); its
    list has k slots, so the extra index is all zeros.
    """
    rows = prepared_rows(spark, folder)
    vocab = frequency_index(rows, CATEGORY_COLUMNS)
    indexer = indexer_from_vocabulary(vocab, CATEGORY_COLUMNS, "keep")
    sizes = vocabulary_sizes(vocab, CATEGORY_COLUMNS)
    indexed = indexer.transform(rows)
    pairs = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}_index").alias("index"),
                indicator_array(f"{c}_index", sizes[c]).alias("indicator"),
            )
            for c in CATEGORY_COLUMNS
        ]
    )
    return indexed.select(*ROW_ID, F.inline(pairs))


def model_store_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Store the fitted preparation, reload it, and count rows it prepares differently."""
    rows = prepared_rows(spark, folder)
    model = fit_feature_model(rows)
    path = f"{run_folder(spark, 'feature_model')}/model"
    model.write().overwrite().save(path)
    reloaded = PipelineModel.load(path)
    # Each side is reduced to a count per distinct (row, features, label);
    # copies of a row then compare as counts, never as pairs.
    def counted(m: PipelineModel) -> DataFrame:
        out = feature_rows(m, rows).select(*ROW_ID, vector_to_array("features").alias("f"), "label")
        return out.groupBy(*ROW_ID, "f", "label").count()

    a = counted(model).withColumnRenamed("count", "na")
    b = counted(reloaded).withColumnRenamed("count", "nb")
    both = a.join(b, [*ROW_ID, "f", "label"], "full_outer")
    differ = both.select(
        F.greatest(F.coalesce("na", F.lit(0)) - F.coalesce("nb", F.lit(0)), F.lit(0)).alias("d")
    ).agg(F.sum("d")).first()[0]
    n_rows = rows.count()
    n_differing = int(differ or 0)
    return spark.createDataFrame(
        [(path, n_rows, n_differing)], "model_path string, n_rows bigint, n_differing bigint"
    )


def score_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Minus Spa (NULL and NaN as 0) as a score against the 0/1 label."""
    rows = prepared_rows(spark, folder)
    spa = F.col("Spa").cast("double")
    return rows.select(
        F.when(spa.isNull() | F.isnan(spa), F.lit(0.0)).otherwise(-spa).alias("score"), "label"
    )


def auc_roc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ROC AUC of the minus-Spa score."""
    return auc_roc_of(score_rows(spark, folder))


def auc_pr(spark: SparkSession, folder: str) -> DataFrame:
    """Exact precision-recall AUC of the minus-Spa score."""
    return auc_pr_of(score_rows(spark, folder))


def auc_roc_binned(spark: SparkSession, folder: str) -> DataFrame:
    """ROC AUC from a curve of about 1000 equal-count bins."""
    return auc_roc_of(score_rows(spark, folder), bins=1000)


def auc_pr_binned(spark: SparkSession, folder: str) -> DataFrame:
    """Precision-recall AUC from a curve of about 1000 equal-count bins."""
    return auc_pr_of(score_rows(spark, folder), bins=1000)


def split_rows(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Every manifest row with ``in_train``: about 75% training, keyed on the row.

    Copies of a row share (source_file, line_no), so they land on one side.
    """
    from featurelake.operators.sampling import random_split as keyed_split

    return keyed_split(manifest(spark, folder).select(*ROW_ID), ROW_ID, 0.75, seed)


def random_split(spark: SparkSession, folder: str) -> DataFrame:
    """Training or test side of each manifest row, reproducible for seed 0."""
    return split_rows(spark, folder, seed=0)


# Reference SQL (DuckDB) for the row-wise cleaning steps.
FILLED_CATEGORIES_SQL = """
SELECT source_file, line_no, coalesce(HomePlanet, 'Unknown') AS HomePlanet,
       coalesce(Destination, 'Unknown') AS Destination
FROM passenger_manifest
"""

TRANSPORTED_LABEL_SQL = """
SELECT source_file, line_no, CASE WHEN lower(trim(Transported)) = 'true' THEN 1 ELSE 0 END AS label
FROM passenger_manifest
"""

FLAG_CATEGORIES_SQL = """
SELECT source_file, line_no,
       CASE lower(trim(CryoSleep)) WHEN 'true' THEN 'True' WHEN 'false' THEN 'False' ELSE 'Unknown' END AS CryoSleep,
       CASE lower(trim(VIP)) WHEN 'true' THEN 'True' WHEN 'false' THEN 'False' ELSE 'Unknown' END AS VIP
FROM passenger_manifest
"""

CABIN_PARTS_SQL = """
SELECT source_file, line_no, string_split(Cabin, '/')[1] AS Cabin_1,
       string_split(Cabin, '/')[2] AS Cabin_2, string_split(Cabin, '/')[3] AS Cabin_3
FROM passenger_manifest
"""
