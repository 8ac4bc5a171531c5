"""Bronze, silver and gold passenger tables, and checks on the landed manifest.

Each layer is written with ``mode("overwrite")`` under a table root, so a
rerun replaces the tables instead of appending to them, and each layer is
read back from storage to build the next one: the lineage of gold starts at
the silver files, not at the CSV landing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.functions.passenger import (
    AMOUNT_PATTERN,
    CABIN_PATTERN,
    GOLD_CATEGORIES,
    ID_PATTERN,
    NUMERIC_COLUMNS,
    SILVER_REQUIRED,
    binary_label,
    filled_category,
    text_number,
)
from featurelake.operators.features import (
    exact_medians,
    frequency_index,
    indexer_from_vocabulary,
    indicator_array,
    vocabulary_sizes,
)
from featurelake.session import run_folder, table_folder
from featurelake.sources.tables import CSV_COLUMNS, MANIFEST_COLUMNS, manifest

ROW_ID = ["source_file", "line_no"]
GOLD_COLUMNS = (
    ["PassengerId"] + NUMERIC_COLUMNS + ["Transported"] + [f"{c}_ENC" for c in GOLD_CATEGORIES]
)


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the stored table."""
    df.write.format(fmt).mode("overwrite").save(path)
    return df.sparkSession.read.format(fmt).load(path)


def bronze_rows(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The landed rows unchanged: every column as text, landing columns and those in ``keep`` kept."""
    return raw.select(*MANIFEST_COLUMNS, *(keep or []))


def silver_rows(bronze: DataFrame) -> DataFrame:
    """Bronze rows with a passenger id, a name and a cabin; nothing else changes.

    ``isNotNull`` filters (not ``dropna``) so the condition reaches the
    Parquet scan as pushed filters.
    """
    cond = None
    for c in SILVER_REQUIRED:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return bronze.where(cond)


def gold_base(silver: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Gold's typed columns before encoding: floats, 0/1 label, filled categories; and those in ``keep``."""
    return silver.select(
        "PassengerId",
        *[text_number(c).alias(c) for c in NUMERIC_COLUMNS],
        binary_label("Transported").alias("Transported"),
        *[filled_category(c).alias(c) for c in GOLD_CATEGORIES],
        *(keep or []),
    )


def gold_vocabulary(base: DataFrame) -> DataFrame:
    """Frequency ranks of the values of gold's four categories."""
    return frequency_index(base, GOLD_CATEGORIES).where(F.col("value").isNotNull())


def encode_gold(base: DataFrame, vocab: DataFrame, unseen: str = "error", keep: list[str] | None = None) -> DataFrame:
    """Gold rows from typed rows, encoded with a given vocabulary.

    Each category with k values becomes a list of k - 1 indicators; the least
    frequent value is all zeros.  ``unseen="keep"`` gives all zeros for a value
    outside the vocabulary too, which otherwise is an error.
    """
    indexer = indexer_from_vocabulary(vocab, GOLD_CATEGORIES, handle_invalid=unseen)
    sizes = vocabulary_sizes(vocab, GOLD_CATEGORIES)
    return indexer.transform(base).select(
        "PassengerId",
        *NUMERIC_COLUMNS,
        "Transported",
        *[indicator_array(f"{c}_index", sizes[c] - 1).alias(f"{c}_ENC") for c in GOLD_CATEGORIES],
        *(keep or []),
    )


def refresh_layers(raw: DataFrame, root: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """Rebuild bronze, silver and gold under ``root`` in order, each from the one before."""
    bronze = write_table(bronze_rows(raw), f"{root}/bronze", fmt)
    silver = write_table(silver_rows(bronze), f"{root}/silver", fmt)
    base = gold_base(silver)
    # Stored before it is used, so that the categories are counted once.
    vocab = write_table(gold_vocabulary(base), f"{root}/gold_vocabulary", fmt)
    gold = write_table(encode_gold(base, vocab), f"{root}/gold", fmt)
    return {"bronze": bronze, "silver": silver, "gold": gold}


def _layer_root(spark: SparkSession) -> str:
    return run_folder(spark, "layers")


def bronze_landing(spark: SparkSession, folder: str) -> DataFrame:
    """The bronze table: the landed manifest written unchanged."""
    return write_table(bronze_rows(manifest(spark, folder)), f"{_layer_root(spark)}/bronze")


def silver_layer(spark: SparkSession, folder: str) -> DataFrame:
    """The silver table, built from a freshly written bronze table."""
    root = _layer_root(spark)
    bronze = write_table(bronze_rows(manifest(spark, folder)), f"{root}/bronze")
    return write_table(silver_rows(bronze), f"{root}/silver")


def gold_layer(spark: SparkSession, folder: str) -> DataFrame:
    """The gold table, built through bronze and silver."""
    return refresh_layers(manifest(spark, folder), _layer_root(spark))["gold"]


def layered_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh all three layers, replacing those of an earlier run; report each layer's rows."""
    tables = refresh_layers(manifest(spark, folder), table_folder(spark, "layers"))
    counts = [(name, tables[name].count()) for name in ("bronze", "silver", "gold")]
    return spark.createDataFrame(counts, "layer string, n_rows bigint")


def index_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency ranks of gold's four categories over silver rows, no extra index."""
    silver = silver_rows(bronze_rows(manifest(spark, folder)))
    return frequency_index(gold_base(silver), GOLD_CATEGORIES).where(F.col("value").isNotNull())


def vector_first_slot(spark: SparkSession, folder: str) -> DataFrame:
    """The first slot of HomePlanet_ENC as a number; NULL for an empty list."""
    gold = gold_layer(spark, folder)
    return gold.select("PassengerId", F.get("HomePlanet_ENC", 0).alias("home_planet_first"))


def gold_medians(gold: DataFrame) -> dict[str, float]:
    """The exact median of each of gold's numbers."""
    return {c: m for c, (m, _, _) in exact_medians(gold, NUMERIC_COLUMNS).items()}


def gold_features(gold: DataFrame, keep: list[str] | None = None, medians: dict[str, float] | None = None) -> DataFrame:
    """(PassengerId, features, label) from every gold column but the id and the label.

    NULL and NaN numbers are filled with ``medians``, by default those of the
    given rows.  Columns named in ``keep`` are carried along unchanged.
    """
    medians = medians or gold_medians(gold)
    filled = [
        F.when(F.col(c).isNull() | F.isnan(c), F.lit(medians[c])).otherwise(F.col(c).cast("double"))
        for c in NUMERIC_COLUMNS
    ]
    features = F.concat(F.array(*filled), *[F.col(f"{c}_ENC") for c in GOLD_CATEGORIES])
    return gold.select(
        "PassengerId", features.alias("features"), F.col("Transported").alias("label"), *(keep or [])
    )


def assemble_gold_features(spark: SparkSession, folder: str) -> DataFrame:
    """One feature list per gold row: five filled numbers, then four encodings."""
    return gold_features(gold_layer(spark, folder))


# ---------------------------------------------------------------------------
# Checks on the landed manifest


def _inferred_type(c: str) -> Column:
    v = F.col(c)
    is_bool = F.lower(v).isin("true", "false")
    is_int = v.rlike(r"^-?[0-9]+\z") & v.try_cast("int").isNotNull()
    is_double = v.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z") | (v == "NaN")
    # min over the non-NULL values of each test; NULL when the column is all NULL.
    all_bool = F.min(F.when(v.isNotNull(), is_bool))
    all_int = F.min(F.when(v.isNotNull(), is_int))
    all_double = F.min(F.when(v.isNotNull(), is_double))
    return (
        F.when(all_bool, F.lit("boolean"))
        .when(all_int, F.lit("int"))
        .when(all_double, F.lit("double"))
        .otherwise(F.lit("string"))
    )


def manifest_scan_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """The type a headed CSV read with inference would give each column.

    One aggregation pass computes every column's verdict at once.
    """
    row = manifest(spark, folder).agg(*[_inferred_type(c).alias(c) for c in CSV_COLUMNS])
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"), F.col(c).alias("inferred_type"))
            for i, c in enumerate(CSV_COLUMNS)
        ]
    )
    return row.select(F.inline(pairs))


BOOLEAN_FIELDS = ["CryoSleep", "VIP", "Transported"]
TEXT_FIELDS = ["HomePlanet", "Destination", "Name"]


def field_valid(c: str) -> Column:
    """Whether a non-NULL value passes its column's landing rule."""
    v = F.col(c)
    if c in BOOLEAN_FIELDS:
        return v.isin("True", "False")
    if c in NUMERIC_COLUMNS:
        return v.rlike(AMOUNT_PATTERN)
    if c == "Cabin":
        return v.rlike(CABIN_PATTERN)
    if c == "PassengerId":
        return v.rlike(ID_PATTERN)
    return (F.length(v) > 0) & (v == F.trim(v))


def quality_profile(raw: DataFrame) -> DataFrame:
    """Per CSV column: rows, NULLs, values failing the rule, distinct values.

    Values are stacked into (column, value) pairs once; the distinct count is
    a two-level aggregation (group by column and value, then count), so one
    frequent value never funnels rows into a single task.
    """
    pairs = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(c).alias("value"),
                F.when(F.col(c).isNotNull() & ~field_valid(c), 1).otherwise(0).alias("invalid"),
            )
            for c in CSV_COLUMNS
        ]
    )
    stacked = raw.select(F.inline(pairs))
    per_value = stacked.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n"), F.sum("invalid").alias("bad")
    )
    prof = per_value.groupBy("column_name").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("n_null"),
        F.sum("bad").alias("n_invalid"),
        F.count("value").alias("n_distinct"),
    )
    return prof.select(
        "column_name",
        F.col("n_rows").cast("bigint"),
        F.col("n_null").cast("bigint"),
        F.col("n_invalid").cast("bigint"),
        F.col("n_distinct").cast("bigint"),
    )


def manifest_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest's quality profile, written as this run's profile table."""
    path = f"{run_folder(spark, 'quality_profile')}/profile"
    return write_table(quality_profile(manifest(spark, folder)), path)


def quarantine_reason(df: DataFrame) -> Column:
    """The first failed landing rule of a row, NULL when it passes them all."""
    bad_boolean = None
    for c in BOOLEAN_FIELDS:
        t = F.col(c).isNotNull() & ~field_valid(c)
        bad_boolean = t if bad_boolean is None else bad_boolean | t
    bad_number = None
    for c in NUMERIC_COLUMNS:
        t = F.col(c).isNotNull() & ~field_valid(c)
        bad_number = t if bad_number is None else bad_number | t
    return (
        F.when(F.col("PassengerId").isNull(), F.lit("missing_id"))
        .when(~field_valid("PassengerId"), F.lit("bad_id"))
        .when(F.col("Cabin").isNotNull() & ~field_valid("Cabin"), F.lit("bad_cabin"))
        .when(bad_boolean, F.lit("bad_boolean"))
        .when(bad_number, F.lit("bad_number"))
    )


def manifest_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Split landed rows into a clean table and a quarantine table with reasons.

    The checked rows are written once; clean and quarantine tables are then
    filtered from that stored copy, so the rules run a single time.
    """
    root = run_folder(spark, "quarantine")
    raw = manifest(spark, folder)
    checked = write_table(raw.withColumn("reason", quarantine_reason(raw)), f"{root}/checked")
    write_table(checked.where(F.col("reason").isNull()).drop("reason"), f"{root}/clean")
    write_table(checked.where(F.col("reason").isNotNull()), f"{root}/quarantine")
    return checked.select(*ROW_ID, "PassengerId", "reason")


# Reference SQL (DuckDB) for the bronze and silver tables.
BRONZE_ROWS_SQL = """
SELECT PassengerId, HomePlanet, CryoSleep, Cabin, Destination, Age, VIP, RoomService, FoodCourt,
       ShoppingMall, Spa, Name, Transported, source_file, line_no, landed_at
FROM passenger_manifest
"""

SILVER_ROWS_SQL = BRONZE_ROWS_SQL + """
WHERE PassengerId IS NOT NULL AND Name IS NOT NULL AND Cabin IS NOT NULL
"""
