"""Areas under the ROC and precision-recall curves, exact or binned.

The exact areas group rows by distinct score (a map-side combined
aggregation), then take running true/false positive counts over the scores
in descending order.  Each trapezoid only needs a point's running counts and
its own counts, so no lag window is needed and the running counts come from
the bucketed running-total helper, never from a single task.  The binned
areas cut scores into about 1000 bins of similar row counts first, so the
curve they sum has at most that many points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelake.operators.ordered import (
    BUCKET,
    bucket_count,
    running_totals,
    with_quantile_bucket,
)


def _points(df: DataFrame, score: str, label: str, bins: int | None) -> DataFrame:
    """One row per curve point: its key (ascending = descending score), pos, neg."""
    rows = df.select(F.col(score).cast("double").alias("s"), F.col(label).cast("long").alias("y"))
    if bins:
        rows = with_quantile_bucket(rows, "s", bins)
        key = F.col(BUCKET)
    else:
        key = F.col("s")
    pts = rows.groupBy(key.alias("point")).agg(
        F.sum("y").alias("pos"), F.sum(1 - F.col("y")).alias("neg")
    )
    pts = pts.withColumn("k", -F.col("point"))
    if bins:
        return pts.withColumn(BUCKET, F.lit(0.0))
    n = pts.count()
    return with_quantile_bucket(pts, "k", bucket_count(n))


def _curve(df: DataFrame, score: str, label: str, bins: int | None) -> DataFrame:
    pts = _points(df, score, label, bins)
    return running_totals(pts, ["k"], ["pos", "neg"])


def _roc_area(curve: DataFrame) -> Column:
    tp, fp = F.col("cum_pos"), F.col("cum_neg")
    pos_total, neg_total = F.sum("pos"), F.sum("neg")
    # Products of counts pass 64 bits from a few billion rows on.
    whole = lambda c: c.cast("decimal(19,0)")
    area = F.sum(whole(F.col("neg")) * whole(2 * tp - F.col("pos"))).cast("double") / 2
    return (
        F.when(pos_total == 0, F.lit(0.0))
        .when(neg_total == 0, F.lit(1.0))
        .otherwise(area / (pos_total.cast("double") * neg_total.cast("double")))
        .alias("auc_roc")
    )


def _pr_area(curve: DataFrame) -> Column:
    tp, fp = F.col("cum_pos"), F.col("cum_neg")
    prev_tp = tp - F.col("pos")
    prev_all = tp + fp - F.col("pos") - F.col("neg")
    precision = tp / (tp + fp)
    prev_precision = F.when(prev_all == 0, precision).otherwise(prev_tp / prev_all)
    pos_total = F.sum("pos")
    area = F.sum(F.col("pos") * (precision + prev_precision)) / 2
    return F.when(pos_total == 0, F.lit(0.0)).otherwise(area / pos_total).alias("auc_pr")


def auc_roc(df: DataFrame, score: str = "score", label: str = "label", bins: int | None = None) -> DataFrame:
    """One row ``auc_roc``; ``bins`` down-samples the curve to about that many points."""
    curve = _curve(df, score, label, bins)
    return curve.agg(_roc_area(curve))


def auc_pr(df: DataFrame, score: str = "score", label: str = "label", bins: int | None = None) -> DataFrame:
    """One row ``auc_pr``: trapezoids from recall 0 at the first point's precision."""
    curve = _curve(df, score, label, bins)
    return curve.agg(_pr_area(curve))


def auc_both(df: DataFrame, score: str = "score", label: str = "label", bins: int | None = None) -> DataFrame:
    """One row with both areas from a single pass over the curve."""
    curve = _curve(df, score, label, bins)
    return curve.agg(_roc_area(curve), _pr_area(curve))
