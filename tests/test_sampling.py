"""Exact splits, replication and batches on built tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from featurelake.operators import sampling


def test_exact_split_size_and_partition_independence(spark):
    df = spark.range(1037).select(F.lit("s").alias("shard"), F.col("id").cast("int").alias("position"))
    a = sampling.exact_split(df, ["shard", "position"], 0.8, seed=11)
    b = sampling.exact_split(df.repartition(7), ["shard", "position"], 0.8, seed=11)
    assert a.where("in_train").count() == math.floor(0.8 * 1037)
    ja = {r.position for r in a.where("in_train").collect()}
    jb = {r.position for r in b.where("in_train").collect()}
    assert ja == jb
    other = {r.position for r in sampling.exact_split(df, ["shard", "position"], 0.8, seed=12).where("in_train").collect()}
    assert other != ja


def test_replicate_whole_copies_and_empty_is_error(spark):
    df = spark.range(7).select(F.col("id").cast("int").alias("position"))
    rows, copies = sampling.replicate(df, 100)
    assert copies == 15 and rows.count() == 105
    assert rows.groupBy("position").count().where("count != 15").count() == 0
    with pytest.raises(ValueError):
        sampling.replicate(df.where("position < 0"), 100)


def test_ordered_batches_follow_code_point_order(spark):
    # Made-up shard names mixing case and non-ASCII letters.
    names = ["b", "B", "a", "é", "Z"]
    rows = [(s, p) for s in names for p in range(30)]
    df = spark.createDataFrame(rows, "shard string, position int")
    got = sampling.ordered_batches(df.repartition(7), ["shard", "position"], 64).collect()
    order = sorted(rows, key=lambda r: (r[0], r[1]))
    want = {r: i // 64 for i, r in enumerate(order)}
    assert {(r.shard, r.position): r.batch for r in got} == want


def test_row_numbers_go_on_from_range_to_range(spark):
    df = spark.range(1000).select((F.col("id") * 7919 % 1009).alias("k")).repartition(5)
    numbered = sampling.row_numbers(df, ["k"], rows_per_range=90).collect()
    assert [r["row"] for r in sorted(numbered)] == list(range(1000))
    assert sampling.row_numbers(df.where("k < 0"), ["k"]).count() == 0


def test_spread_keeps_every_row_over_at_least_one_partition_per_core(spark):
    df = spark.range(50).select((F.col("id") % 3).alias("k"), F.col("id")).coalesce(1)
    out = sampling.spread(df, 50, ["k", "id"])
    assert out.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    assert sorted(r.id for r in out.collect()) == list(range(50))
    assert sampling.spread(df, 10_001, ["id"], rows_per_partition=100).rdd.getNumPartitions() >= 101
