"""Connected components of a table of links, in a few shuffles whatever its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelake.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in the columns ``a`` and ``b``; the component is its smallest id.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to the smallest one it knows, then its smaller ones.  Stars
    form quickly, and a step never holds a node's neighbours together.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = (
        links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
        .where("node != low")
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        both = edges.union(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
        lowest = both.groupBy("node").agg(F.min("low").alias("least"))
        large = (
            both.join(lowest, "node")
            .where(F.col("low") > F.col("node"))
            .select(F.col("low").alias("node"), F.least("least", "node").alias("low"))
            .distinct()
        )
        least = large.groupBy("node").agg(F.min("low").alias("least"))
        edges = (
            large.join(least, "node")
            .select(F.when(F.col("low") == F.col("least"), F.col("node")).otherwise(F.col("low")).alias("node"), F.col("least").alias("low"))
            .distinct()
            .checkpoint()
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("node").alias("id"), F.col("low").alias("component")).union(roots)
