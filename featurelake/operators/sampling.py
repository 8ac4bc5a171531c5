"""Reproducible sampling: keyed draws, splits, folds, copies and batches.

Every random choice is a hash of (seed, purpose, row key), so it does not
depend on partitioning, ordering or retries, and draws made for different
purposes are independent.  Ranks over the whole table (an exact split, batch
numbers) come from bucketed running counts, never a window over one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurelake.operators.ordered import bucket_count, running_totals
from featurelake.session import ensure_checkpoint_dir

_TWO_53 = float(2**53)


def keyed_uniform(seed: int, purpose: str, *keys: str | Column) -> Column:
    """A uniform draw in [0, 1) fixed by the seed, the purpose and the row key."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(f"{seed}:{purpose}"), *cols)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_53)


def keyed_bits(seed: int, purpose: str, *keys: str | Column) -> Column:
    """A 64-bit hash of the row key, used as a tie-free sort key."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.xxhash64(F.lit(f"{seed}:{purpose}"), *cols)


def random_split(
    df: DataFrame, keys: list[str], weight: float = 0.75, seed: int = 0, col: str = "in_train"
) -> DataFrame:
    """Mark each row for training with probability ``weight``; equal keys agree."""
    return df.withColumn(col, keyed_uniform(seed, "split", *keys) < F.lit(weight))


def assign_folds(df: DataFrame, keys: list[str], k: int = 3, seed: int = 0, col: str = "fold") -> DataFrame:
    """A fold number 0..k-1 per row, uniform and independent of the split draw."""
    u = keyed_uniform(seed, "fold", *keys)
    return df.withColumn(col, F.least(F.floor(u * k), F.lit(k - 1)).cast("int"))


def global_rank(df: DataFrame, order: list[str | Column], bucket: Column, n_rows: int | None = None) -> DataFrame:
    """Add ``rank``, 1-based, in ``order``; ``bucket`` must be monotone in ``order``."""
    ranked = running_totals(df.withColumn("_one", F.lit(1)), order, ["_one"], bucket=bucket)
    return ranked.withColumnRenamed("cum__one", "rank").drop("_one", "_bucket")


def exact_split(
    df: DataFrame, keys: list[str], fraction: float = 0.8, seed: int = 0, col: str = "in_train", keep_rank: bool = False
) -> DataFrame:
    """Exactly floor(fraction * n) rows marked for training, a uniformly random subset.

    Rows are ranked by a keyed draw; the first floor(fraction * n) ranks train.
    The draw is uniform, so equal-width draw ranges make balanced buckets.
    ``keep_rank`` leaves the 1-based ``rank`` in the result.
    """
    n = df.count()
    n_train = math.floor(fraction * n)
    u = keyed_uniform(seed, "exact_split", *keys)
    bits = keyed_bits(seed, "exact_split_tie", *keys)
    nb = bucket_count(n)
    staged = df.withColumn("_u", u).withColumn("_t", bits)
    ranked = global_rank(staged, ["_u", "_t", *keys], F.floor(F.col("_u") * nb).cast("double"), n)
    marked = ranked.withColumn(col, F.col("rank") <= F.lit(n_train)).drop("_u", "_t")
    return marked if keep_rank else marked.drop("rank")


def shuffled_place(number: str | Column, count: int) -> Column:
    """A place 0 .. count - 1 for each row number 0 .. count - 1, none twice, neighbours far apart.

    Numbers are multiplied by one without a common factor with ``count``, so
    rows are dealt anew without being moved.
    """
    factor = max(1, round(count * (math.sqrt(5) - 1) / 2))
    while math.gcd(factor, count) != 1:
        factor += 1
    # Decimals, since the product of two 64-bit numbers may need 128 bits.
    product = (F.col(number) if isinstance(number, str) else number).cast("decimal(19,0)") * F.lit(factor).cast("decimal(19,0)")
    return (product % F.lit(count).cast("decimal(19,0)")).cast("bigint")


# Replicated rows per partition when copies multiply a small table.
ROWS_PER_COPY_PARTITION = 10_000


def replicate(
    df: DataFrame, target: int = 100_000, col: str = "copy", keys: list[str] | None = None
) -> tuple[DataFrame, int]:
    """Whole copies of ``df`` until it has at least ``target`` rows; returns (rows, copies).

    Copies are made where the rows are (a narrow explode).  When that
    multiplies a small table, the copies are spread by a hash of
    (keys, copy) so the work on them is not left to the few tasks that held
    the original rows.
    """
    n = df.count()
    if n == 0:
        raise ValueError("cannot replicate an empty table")
    copies = max(1, math.ceil(target / n))
    out = df.withColumn(col, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    if copies > 1:
        parts = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(n * copies / ROWS_PER_COPY_PARTITION))
        out = out.repartition(parts, *(keys or df.columns[:1]), col)
    return out, copies


# Rows per partition ahead of per-row work that is heavy for its size (network scoring).
ROWS_PER_COMPUTE_PARTITION = 2_000


def spread(df: DataFrame, n_rows: int, keys: list[str], rows_per_partition: int = ROWS_PER_COMPUTE_PARTITION) -> DataFrame:
    """Hash-partition ``df`` by ``keys`` into enough partitions for heavy per-row work.

    ``n_rows`` is an upper bound of the rows (a count of the scanned table).
    Small inputs still get one partition per core, so an input that fits in a
    few megabytes is not left to the one task the shuffle merged it into.
    """
    parts = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(n_rows / rows_per_partition))
    return df.repartition(parts, *keys)


# Rows that one task sorts to give them numbers.
ROWS_PER_RANGE = 100_000


def row_numbers(df: DataFrame, order: list[str], col: str = "row", rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Number all rows from 0 in ``order``, which must have no ties.

    Rows are dealt to ranges of the order and numbered there.  Counting the
    ranges gives each one's first number: one row per range is broadcast.
    """
    ensure_checkpoint_dir(df.sparkSession)
    parts = max(1, math.ceil(df.count() / rows_per_range))
    inside = (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        # The lower 33 bits of this id count a partition's rows; the rest is the partition's number.
        .withColumn("_id", F.monotonically_increasing_id())
        .checkpoint()
        .withColumn("_range", F.shiftright("_id", 33))
    )
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    first = inside.groupBy("_range").count().select("_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first"))
    number = F.col("_first") + F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    return inside.join(F.broadcast(first), "_range").withColumn(col, number).drop("_range", "_first", "_id")


def ordered_batches(df: DataFrame, order: list[str], size: int = 64, col: str = "batch") -> DataFrame:
    """Consecutive batches of ``size`` rows in ``order``, numbered from 0."""
    numbered = row_numbers(df, order, "_row")
    return numbered.withColumn(col, F.floor(F.col("_row") / size).cast("int")).drop("_row")
