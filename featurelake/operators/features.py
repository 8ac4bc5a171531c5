"""Fitted feature stages: medians, frequency indexes, one-hot codes, scaling.

Fitting is an aggregation (map-side combined, then a small result); applying
is a projection.  Fitted state is kept as standard ``pyspark.ml`` stages so a
``PipelineModel`` can be stored, reloaded and reused for scoring.
"""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.ml.feature import (
    Imputer,
    SQLTransformer,
    StandardScaler,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of one column inside the final exact-median bracket are grouped by
# value and ranked in one task; above this many rows the bracket is narrowed.
MEDIAN_EXACT_ROWS = 2_000_000
_ACCURACY = 10_000


def _usable(c: str) -> Column:
    """The value, with NaN treated as missing."""
    return F.when(~F.isnan(F.col(c)), F.col(c).cast("double"))


def exact_medians(df: DataFrame, cols: list[str]) -> dict[str, tuple[float, int, int]]:
    """Exact lower median of each column: (median, n usable, n NULL or NaN).

    The median is the element at 1-based rank ceil(n/2) of the usable values.
    Approximate quantiles bracket that rank; exact counts below and inside the
    bracket check it; the bracket is narrowed until few rows remain; then the
    bracket's values are grouped and ranked exactly.  No pass holds more than
    a bracket's distinct values in one task.
    """
    first = df.agg(
        *[F.count(_usable(c)).alias(f"n_{c}") for c in cols], F.count(F.lit(1)).alias("n_rows")
    ).first()
    n_rows = first["n_rows"]
    state = {}
    for c in cols:
        n = first[f"n_{c}"]
        if n == 0:
            raise ValueError(f"column {c} has no usable value for a median")
        state[c] = {"k": math.ceil(n / 2), "n": n, "lo": None, "hi": None, "below": 0, "inside": n}
    result: dict[str, float] = {}

    def in_bracket(c: str) -> Column:
        s = state[c]
        cond = _usable(c).isNotNull()
        if s["lo"] is not None:
            cond = cond & (_usable(c) >= F.lit(s["lo"])) & (_usable(c) <= F.lit(s["hi"]))
        return cond

    for _ in range(8):
        pending = [c for c in cols if c not in result and state[c]["inside"] > MEDIAN_EXACT_ROWS]
        if not pending:
            break
        d = 3.0 / _ACCURACY
        qs = df.agg(
            *[
                F.percentile_approx(
                    F.when(in_bracket(c), _usable(c)),
                    [
                        max(0.0, (state[c]["k"] - state[c]["below"]) / state[c]["inside"] - d),
                        min(1.0, (state[c]["k"] - state[c]["below"]) / state[c]["inside"] + d),
                    ],
                    _ACCURACY,
                ).alias(c)
                for c in pending
            ]
        ).first()
        counts = df.agg(
            *[
                x
                for c in pending
                for x in (
                    F.count(F.when(in_bracket(c) & (_usable(c) < F.lit(qs[c][0])), 1)).alias(f"b_{c}"),
                    F.count(
                        F.when(
                            in_bracket(c)
                            & (_usable(c) >= F.lit(qs[c][0]))
                            & (_usable(c) <= F.lit(qs[c][1])),
                            1,
                        )
                    ).alias(f"i_{c}"),
                )
            ]
        ).first()
        for c in pending:
            s = state[c]
            below, inside = s["below"] + counts[f"b_{c}"], counts[f"i_{c}"]
            if not (below < s["k"] <= below + inside):
                continue
            s.update(lo=float(qs[c][0]), hi=float(qs[c][1]), below=below, inside=inside)
            if s["lo"] == s["hi"]:
                result[c] = s["lo"]
    todo = [c for c in cols if c not in result]
    if todo:
        pairs = F.array(
            *[F.struct(F.lit(c).alias("name"), F.when(in_bracket(c), _usable(c)).alias("v")) for c in todo]
        )
        stacked = df.select(F.inline(pairs)).where(F.col("v").isNotNull())
        grouped = stacked.groupBy("name", "v").count()
        run = Window.partitionBy("name").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
        below = F.create_map(*[x for c in todo for x in (F.lit(c), F.lit(state[c]["below"]))])
        target = F.create_map(*[x for c in todo for x in (F.lit(c), F.lit(state[c]["k"]))])
        hits = (
            grouped.withColumn("cum", F.sum("count").over(run) + below[F.col("name")])
            .where(F.col("cum") >= target[F.col("name")])
            .groupBy("name")
            .agg(F.min("v").alias("median"))
            .collect()
        )
        for r in hits:
            result[r["name"]] = float(r["median"])
    return {c: (result[c], state[c]["n"], n_rows - state[c]["n"]) for c in cols}


def median_fill_stage(medians: dict[str, float], suffix: str = "_imputed") -> SQLTransformer:
    """A stored stage that fills NULL and NaN with fitted medians."""
    fills = ", ".join(
        f"CASE WHEN `{c}` IS NULL OR isnan(`{c}`) THEN CAST({m!r} AS DOUBLE) "
        f"ELSE CAST(`{c}` AS DOUBLE) END AS `{c}{suffix}`"
        for c, m in medians.items()
    )
    return SQLTransformer(statement=f"SELECT *, {fills} FROM __THIS__")


def approx_median_imputer(cols: list[str], relative_error: float = 0.001) -> Imputer:
    """MLlib's median imputer: approximate quantiles, for filling at scale."""
    return Imputer(
        strategy="median",
        inputCols=cols,
        outputCols=[f"{c}_imputed" for c in cols],
        relativeError=relative_error,
    )


def category_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, value, n) for every column and value, NULL included."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])
    return df.select(F.inline(pairs)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def frequency_index(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, value, index, n): rank by descending count, ties by text.

    NULL is not ranked; its row carries the number of ranked values, the
    index NULL and unseen values take when kept.
    """
    return ranked_counts(category_counts(df, cols))


def ranked_counts(counts: DataFrame) -> DataFrame:
    """``frequency_index`` of rows that are counted already: (column_name, value, n), no value twice."""
    # NULL comes last, so its place is the number of values before it.
    order = Window.partitionBy("column_name").orderBy(F.col("value").isNull(), F.desc("n"), F.asc("value"))
    index = (F.row_number().over(order) - 1).cast("double")
    return counts.select("column_name", "value", index.alias("index"), "n")


def indexer_from_vocabulary(
    vocab: DataFrame, cols: list[str], handle_invalid: str = "keep", suffix: str = "_index"
) -> PipelineModel:
    """Fitted indexers, one for each column, whose labels follow ``frequency_index``'s ranks.

    One indexer for all columns would not do: built from Python, its shorter
    lists of labels are padded, which moves the extra index of missing values.
    """
    rows = vocab.where(F.col("value").isNotNull()).select("column_name", "value", "index").collect()
    labels: dict[str, list[tuple[float, str]]] = {c: [] for c in cols}
    for r in rows:
        labels[r["column_name"]].append((r["index"], r["value"]))
    return PipelineModel(
        stages=[
            StringIndexerModel.from_labels([v for _, v in sorted(labels[c])], inputCol=c, outputCol=f"{c}{suffix}", handleInvalid=handle_invalid)
            for c in cols
        ]
    )


def indicator_array(index: str | Column, width: int) -> Column:
    """A 0/1 list of ``width`` doubles with a 1 at ``index``; all zeros past the end.

    This is one-hot encoding with the last category dropped: an index equal
    to ``width`` (the last category, or the extra index of missing values)
    gives all zeros.  Built from array expressions, it stays in the JVM.
    """
    idx = F.col(index) if isinstance(index, str) else index
    if width <= 0:
        return F.array().cast("array<double>")
    return F.transform(
        F.sequence(F.lit(0), F.lit(width - 1)),
        lambda i: F.when(i.cast("double") == idx, F.lit(1.0)).otherwise(F.lit(0.0)),
    )


def vocabulary_sizes(vocab: DataFrame, cols: list[str]) -> dict[str, int]:
    """Number of ranked (non-NULL) values of each column in a vocabulary."""
    rows = (
        vocab.where(F.col("value").isNotNull())
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("k"))
        .collect()
    )
    sizes = {r["column_name"]: int(r["k"]) for r in rows}
    return {c: sizes.get(c, 0) for c in cols}


def fit_scaler(df: DataFrame, cols: list[str], vec: str = "num_vec", out: str = "num_scaled"):
    """Assemble numeric columns and fit a std-only scaler (no centring)."""
    assembler = VectorAssembler(inputCols=cols, outputCol=vec)
    scaler = StandardScaler(inputCol=vec, outputCol=out, withMean=False, withStd=True)
    return assembler, scaler.fit(assembler.transform(df))


def pipeline_model(stages: list) -> PipelineModel:
    """Fitted stages as one storable model."""
    return PipelineModel(stages=stages)
