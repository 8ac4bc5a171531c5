"""The digit network and its scoring columns against direct loops."""

from __future__ import annotations

import numpy as np
from compare import duck
from conftest import folder
from pyspark.sql import functions as F

from featurelake.operators import network, scoring
from featurelake.plans import digits


def _direct_logits(w, x):
    def conv(inp, wt, b):
        c, h, wd = inp.shape
        pad = np.pad(inp, ((0, 0), (1, 1), (1, 1)))
        out = np.zeros((wt.shape[0], h, wd))
        for o in range(wt.shape[0]):
            acc = np.full((h, wd), float(b[o]))
            for i in range(c):
                for ky in range(3):
                    for kx in range(3):
                        acc += wt[o, i, ky, kx] * pad[i, ky : ky + h, kx : kx + wd]
            out[o] = acc
        return out

    def pool(a):
        c, h, wd = a.shape
        return a.reshape(c, h // 2, 2, wd // 2, 2).max(axis=(2, 4))

    a = pool(np.maximum(conv(x[None], w["conv1.weight"], w["conv1.bias"]), 0))
    a = pool(np.maximum(conv(a, w["conv2.weight"], w["conv2.bias"]), 0))
    h = np.maximum(w["fc1.weight"] @ a.reshape(-1) + w["fc1.bias"], 0)
    return w["fc2.weight"] @ h + w["fc2.bias"]


def test_cnn_score_matches_direct_convolution(spark):
    where = folder("sf0.001")
    got = digits.cnn_score(spark, where).orderBy("shard", "position").limit(3).collect()
    _, rows = duck(digits.VALID_IMAGES_SQL + " SELECT shard, position, pixels FROM valid ORDER BY shard, position LIMIT 3", where)
    w = {k: v.astype(np.float64) for k, v in scoring.load_weights(spark.read.parquet(f"{where}/cnn_weights.parquet"), 0).items()}
    for g, (shard, position, pixels) in zip(got, rows):
        assert (g.shard, g.position) == (shard, position)
        x = (np.frombuffer(pixels, np.uint8).reshape(28, 28) / 255.0 - 0.5) / 0.5
        want = _direct_logits(w, x)
        assert np.allclose(g.logits, want, rtol=1e-4, atol=1e-5)


def test_argmax_takes_first_of_ties_and_loss_matches_numpy(spark):
    df = spark.createDataFrame([([1.0, 3.0, 3.0], 0), ([0.5, -2.0, 0.1], 2)], "logits array<double>, label int")
    got = df.select(scoring.argmax("logits").alias("p"), scoring.softmax_loss("logits", "label").alias("l")).collect()
    assert [r.p for r in got] == [1, 0]
    for r, (lg, lab) in zip(got, [([1.0, 3.0, 3.0], 0), ([0.5, -2.0, 0.1], 2)]):
        lg = np.array(lg)
        assert abs(r.l - (np.log(np.exp(lg).sum()) - lg[lab])) < 1e-12


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    w = network.initial_weights(3)
    x = rng.normal(size=(2, 28, 28)).astype(np.float32)
    y = np.array([3, 7])
    _, g = network.gradients(w, x, y)
    w64 = {k: v.astype(np.float64) for k, v in w.items()}
    for name, idx in (("fc2.bias", (3,)), ("fc1.weight", (5, 100)), ("conv1.weight", (2, 0, 1, 1))):
        eps = 1e-4
        plus = {k: v.copy() for k, v in w64.items()}
        minus = {k: v.copy() for k, v in w64.items()}
        plus[name][idx] += eps
        minus[name][idx] -= eps
        lp, _ = network.softmax_loss(network.forward(plus, x.astype(np.float64)), y)
        lm, _ = network.softmax_loss(network.forward(minus, x.astype(np.float64)), y)
        assert abs((lp - lm) / (2 * eps) - g[name][idx]) < 1e-3


def test_accuracy_per_version_counts_every_valid_image(spark):
    where = folder("sf0.001")
    acc = digits.cnn_test_accuracy(spark, where).collect()
    n_valid = digits.digit_dataset_scan(spark, where).where("valid").count()
    assert sorted(r.version for r in acc) == [0, 1]
    for r in acc:
        assert r.n == n_valid and 0 <= r.n_correct <= r.n
    preds = digits.argmax_label(spark, where).join(digits.valid_images(spark, where), ["shard", "position"])
    n_correct = preds.where(F.col("predicted") == F.col("label")).count()
    assert n_correct == [r.n_correct for r in acc if r.version == 0][0]
