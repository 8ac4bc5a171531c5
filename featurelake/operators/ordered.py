"""Running totals in a global order without funnelling rows into one task.

A window over the whole table (``Window.orderBy`` with no partition) moves
every row into a single task.  Instead the rows are cut into buckets whose
order agrees with the sort order; each bucket's total is computed (a small
table, one row per bucket), the running offsets of the buckets are added up,
and the per-row running total is a window *within* each bucket plus that
bucket's offset.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"
# A bucket's rows are sorted within one task; keep them well under memory.
ROWS_PER_BUCKET = 200_000
# Bucket totals are broadcast; this caps their number.
MAX_BUCKETS = 20_000


def bucket_count(n_rows: int) -> int:
    """How many buckets to cut n rows into."""
    return max(1, min(MAX_BUCKETS, math.ceil(n_rows / ROWS_PER_BUCKET)))


def with_quantile_bucket(df: DataFrame, key: str, n_buckets: int) -> DataFrame:
    """Add ``_bucket``: rows cut at approximate quantiles of a numeric key.

    Equal keys always share a bucket, and buckets follow the key's order.
    """
    if n_buckets <= 1:
        return df.withColumn(BUCKET, F.lit(0.0))
    probs = [i / n_buckets for i in range(1, n_buckets)]
    row = df.agg(
        F.percentile_approx(F.col(key).cast("double"), probs, max(10_000, 10 * n_buckets))
    ).first()
    cuts = sorted({float(v) for v in (row[0] or []) if v is not None and not math.isnan(v)})
    splits = [float("-inf")] + cuts + [float("inf")]
    if len(splits) < 3:
        return df.withColumn(BUCKET, F.lit(0.0))
    keyed = df.withColumn("_bucket_key", F.col(key).cast("double"))
    bucketizer = Bucketizer(
        splits=splits, inputCol="_bucket_key", outputCol=BUCKET, handleInvalid="keep"
    )
    return bucketizer.transform(keyed).drop("_bucket_key")


def running_totals(
    df: DataFrame,
    order: list[str | Column],
    sums: list[str],
    bucket: Column | None = None,
) -> DataFrame:
    """Add ``cum_<c>`` for each column in ``sums``: inclusive running sums in ``order``.

    ``df`` must carry ``_bucket`` (or ``bucket`` must be given), monotone in
    ``order``; ties in ``order`` are broken arbitrarily but stably.
    """
    if bucket is not None:
        df = df.withColumn(BUCKET, bucket)
    totals = df.groupBy(BUCKET).agg(*[F.sum(c).alias(f"_tot_{c}") for c in sums])
    before = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        BUCKET,
        *[F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in sums],
    )
    within = Window.partitionBy(BUCKET).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    joined = df.join(F.broadcast(offsets), BUCKET)
    return joined.select(
        *[c for c in df.columns],
        *[(F.sum(c).over(within) + F.col(f"_off_{c}")).alias(f"cum_{c}") for c in sums],
    )
