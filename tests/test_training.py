"""Sharded training on a small built set: averaged weights keep their shapes and learn."""

from __future__ import annotations

import numpy as np

from featurelake.operators import network, sampling
from featurelake.plans import training


def test_sharded_adam_learns_two_made_up_classes(spark, monkeypatch):
    # Made-up images: class 0 is bright on the left half, class 1 on the right half.
    rng = np.random.default_rng(0)
    rows = []
    for i in range(512):
        label = i % 2
        img = rng.normal(-0.8, 0.1, size=(28, 28))
        if label == 0:
            img[:, :14] += 1.5
        else:
            img[:, 14:] += 1.5
        rows.append((i, label, img.astype(np.float32).ravel().tolist()))
    df = spark.createDataFrame(rows[:500], "number int, label int, values array<float>")
    monkeypatch.setattr(training, "BATCHES_PER_SHARD", 2)
    weights, n_batches, loss, losses = training.train_network(spark, df, 500, rounds=2)
    assert n_batches == 8
    shards = sorted((r["round"], r["shard"], r["n_rows"], r["n_batches"]) for r in losses.collect())
    assert shards == [(0, 0, 128, 2), (0, 1, 128, 2), (1, 2, 128, 2), (1, 3, 116, 2)]
    by_round = training.round_losses(losses).orderBy("round").collect()
    assert [r[:3] for r in by_round] == [(0, 2, 256), (1, 2, 244)] and by_round[1]["mean_loss"] < 0.7
    assert loss == losses.where("shard = 3").first()["last_loss"]
    assert np.isfinite(loss) and loss >= 0
    assert {k: v.shape for k, v in weights.items()} == network.TENSOR_SHAPES
    test = np.stack([np.asarray(r[2], dtype=np.float32).reshape(28, 28) for r in rows[:64]])
    pred = network.forward(weights, test).argmax(axis=1)
    assert (pred == np.array([r[1] for r in rows[:64]])).mean() >= 0.9


def test_tensors_are_averaged_by_rows_in_a_tree(spark, monkeypatch):
    monkeypatch.setattr(training, "AVERAGED_TOGETHER", 3)
    rng = np.random.default_rng(1)
    shards = [(i, "fc2.bias", *rng.normal(size=(3, 10)).tolist(), int(rng.integers(1, 99)), 1, 0.0) for i in range(11)]
    means = training.average_shards(spark.createDataFrame(shards, training.SHARD_RESULT), 11)
    for at, column in enumerate(("values", "m", "v"), 2):
        expected = np.average([s[at] for s in shards], axis=0, weights=[s[5] for s in shards])
        assert np.allclose(means[column]["fc2.bias"], expected, atol=1e-5)


def test_shuffled_places_use_every_place_once(spark):
    for count in (1, 2, 64, 1000, 4001):
        places = [r[0] for r in spark.range(count).select(sampling.shuffled_place("id", count)).collect()]
        assert sorted(places) == list(range(count))
    far = spark.range(10**12 - 3, 10**12).select(sampling.shuffled_place("id", 10**12)).collect()
    assert len({r[0] for r in far}) == 3 and all(0 <= r[0] < 10**12 for r in far)


def test_tasks_stay_small_when_no_copies_are_needed(spark, monkeypatch):
    # Made-up images, all alike: there are enough of them without copies.
    images = spark.range(300).selectExpr("'s' AS shard", "cast(id AS int) AS position", "1 AS label", "cast(repeat('a', 784) AS binary) AS pixels")
    monkeypatch.setattr(training.digits, "valid_images", lambda *_: images)
    monkeypatch.setattr(training.digits, "REPLICATE_TARGET", 200)
    monkeypatch.setattr(sampling, "ROWS_PER_COPY_PARTITION", 10)
    rows, n_rows, _, copies = training.training_sets(spark, "")
    assert (n_rows, copies, rows.rdd.getNumPartitions()) == (240, 1, 24)
    assert sorted(r[0] for r in rows.select("number").collect()) == list(range(240))
