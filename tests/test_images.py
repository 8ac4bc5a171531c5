"""Image operators checked against direct per-pixel computations on small built images."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from featurelake.operators import images as img


def _frame(spark, arrays):
    rows = [(i, [int(v) for v in a.ravel()]) for i, a in enumerate(arrays)]
    return spark.createDataFrame(rows, "id int, pixels array<int>")


def _rotate_direct(a, angle):
    c = 13.5
    out = np.zeros_like(a)
    t = math.radians(angle)
    for y in range(28):
        for x in range(28):
            sx = math.floor(c + (x - c) * math.cos(t) - (y - c) * math.sin(t) + 0.5)
            sy = math.floor(c + (x - c) * math.sin(t) + (y - c) * math.cos(t) + 0.5)
            if 0 <= sx < 28 and 0 <= sy < 28:
                out[y, x] = a[sy, sx]
    return out


def test_rotation_matches_direct_and_zero_is_identity(spark):
    rng = np.random.default_rng(1)
    a = rng.integers(0, 256, size=(28, 28))
    df = _frame(spark, [a])
    for angle in (0.0, 7.5, -10.0):
        got = df.select(img.rotated("pixels", F.lit(angle)).alias("p")).first()["p"]
        assert np.array_equal(np.array(got).reshape(28, 28), _rotate_direct(a, angle))
    same = df.select(img.rotated("pixels", F.lit(0.0)).alias("p")).first()["p"]
    assert same == [int(v) for v in a.ravel()]


def test_rotation_finds_each_source_once_and_keeps_odd_rows(spark):
    a = list(range(1, 785))
    rows = [(0, a, 10.0), (1, None, 0.0), (2, a, None), (3, a[:5], 0.0), (4, [None, *a[1:]], 0.0), (5, a, math.nan)]
    df = spark.createDataFrame(rows, "id int, pixels array<int>, angle double")
    turned = df.select("id", img.rotated("pixels", F.col("angle")).alias("p"))
    got = {r["id"]: r["p"] for r in turned.collect()}
    assert got[0] == [int(v) for v in _rotate_direct(np.array(a).reshape(28, 28), 10.0).ravel()]
    assert got[1] == [None] * 784
    assert got[2] == [0] * 784
    assert got[3] == a[:5] + [None] * 779
    assert got[4] == [None, *a[1:]]
    assert got[5] == [1] * 784
    # One source column and one source row for each pixel.
    assert turned._jdf.queryExecution().optimizedPlan().toString().upper().count("FLOOR(") == 2


def test_translation_matches_direct_and_never_adds_ink(spark):
    rng = np.random.default_rng(2)
    a = rng.integers(0, 256, size=(28, 28))
    df = _frame(spark, [a])
    for dx, dy in ((0, 0), (3, -2), (-3, 3)):
        got = np.array(df.select(img.translated("pixels", F.lit(dx), F.lit(dy)).alias("p")).first()["p"]).reshape(28, 28)
        want = np.zeros_like(a)
        for y in range(28):
            for x in range(28):
                if 0 <= x - dx < 28 and 0 <= y - dy < 28:
                    want[y, x] = a[y - dy, x - dx]
        assert np.array_equal(got, want)
        assert got.sum() <= a.sum()


def test_shift_draws_stay_in_range(spark):
    df = spark.range(2000).select(F.col("id").cast("int").alias("position"))
    dx, dy = img.shift_draws(7, ["position"])
    r = df.select(F.min(dx), F.max(dx), F.min(dy), F.max(dy)).first()
    assert r[0] == -3 and r[1] == 3 and r[2] == -3 and r[3] == 3


def test_normalisation_maps_bytes_to_unit_range(spark):
    df = spark.createDataFrame([([0, 255, 51],)], "pixels array<int>")
    got = df.select(img.normalized("pixels").alias("v")).first()["v"]
    assert got[0] == -1.0 and got[1] == 1.0 and abs(got[2] - (51 / 255 - 0.5) / 0.5) < 1e-6


def test_crop_box_fits_and_whole_box_resamples_to_itself(spark):
    df = spark.range(500).select(F.col("id").cast("int").alias("position"))
    boxes = df.select(img.crop_box(3, ["position"]).alias("b")).select("b.*").collect()
    for b in boxes:
        assert 0 <= b.top and b.top + b.box_h <= 28 and 0 <= b.left and b.left + b.box_w <= 28
        assert 0.9 * 784 - 60 <= b.box_h * b.box_w <= 784
    a = np.random.default_rng(4).integers(0, 256, size=(28, 28))
    assert np.array_equal(img.bilinear_crop(a, 0, 0, 28, 28).reshape(28, 28), a)


def test_grey_weights_and_alpha_ignored():
    # Made-up pixels: (B, G, R, A) of two pixels.
    data = bytes([10, 20, 30, 255, 200, 100, 50, 0])
    grey = img.grey_from_bgr(data, 4)
    want = [(19595 * 30 + 38470 * 20 + 7471 * 10 + 32768) >> 16, (19595 * 50 + 38470 * 100 + 7471 * 200 + 32768) >> 16]
    assert list(grey) == want
    assert img.grey_from_bgr(bytes([7, 8]), 1) == bytes([7, 8])


def _bicubic_direct(a, side=28):
    """Output pixel by output pixel, widened bicubic taps, horizontal pass first."""
    def kernel(x):
        x = abs(x)
        if x < 1:
            return 1.5 * x**3 - 2.5 * x**2 + 1
        if x < 2:
            return -0.5 * x**3 + 2.5 * x**2 - 4 * x + 2
        return 0.0

    def taps(n_in, o):
        scale = n_in / side
        widen = max(scale, 1.0)
        centre = (o + 0.5) * scale
        lo = max(int(centre - 2 * widen + 0.5), 0)
        hi = min(int(centre + 2 * widen + 0.5), n_in)
        w = [kernel((i - centre + 0.5) / widen) for i in range(lo, hi)]
        s = sum(w)
        return lo, [x / s for x in w]

    h, w = a.shape
    mid = np.zeros((h, side))
    for y in range(h):
        for o in range(side):
            lo, ws = taps(w, o)
            mid[y, o] = min(max(math.floor(sum(a[y, lo + k] * ws[k] for k in range(len(ws))) + 0.5), 0), 255)
    out = np.zeros((side, side))
    for o in range(side):
        lo, ws = taps(h, o)
        for x in range(side):
            out[o, x] = min(max(math.floor(sum(mid[lo + k, x] * ws[k] for k in range(len(ws))) + 0.5), 0), 255)
    return out


def test_bicubic_resize_matches_direct_and_keeps_28x28():
    rng = np.random.default_rng(5)
    for h, w in ((64, 40), (20, 33), (128, 128)):
        a = rng.integers(0, 256, size=(h, w)).astype(np.uint8)
        got = img.resize_bicubic(a.tobytes(), h, w).reshape(28, 28)
        assert np.abs(got - _bicubic_direct(a.astype(float))).max() <= 1
    a = rng.integers(0, 256, size=(28, 28)).astype(np.uint8)
    assert np.array_equal(img.resize_bicubic(a.tobytes(), 28, 28), a.ravel())
    flat = np.full((50, 70), 123, dtype=np.uint8)
    assert set(img.resize_bicubic(flat.tobytes(), 50, 70).tolist()) == {123}


def test_numpy_and_column_forms_of_rotation_and_shift_agree(spark):
    rng = np.random.default_rng(6)
    a = rng.integers(0, 256, size=(28, 28))
    df = _frame(spark, [a])
    for angle in (3.3, -9.1):
        col = np.array(df.select(img.rotated("pixels", F.lit(angle)).alias("p")).first()["p"]).reshape(28, 28)
        assert np.array_equal(col, img.rotate_array(a, angle))
    for dx, dy in ((2, -3), (-1, 0)):
        col = np.array(df.select(img.translated("pixels", F.lit(dx), F.lit(dy)).alias("p")).first()["p"]).reshape(28, 28)
        assert np.array_equal(col, img.translate_array(a, dx, dy))


def test_batched_augmentation_steps_equal_single_image_steps():
    rng = np.random.default_rng(8)
    imgs = rng.integers(0, 256, size=(6, 28, 28))
    angles = rng.uniform(-10, 10, 6)
    dx = rng.integers(-3, 4, 6)
    dy = rng.integers(-3, 4, 6)
    tops, lefts = rng.integers(0, 3, 6), rng.integers(0, 3, 6)
    hs, ws = rng.integers(25, 27, 6), rng.integers(25, 27, 6)
    rot = img.rotate_batch(imgs, angles)
    sh = img.translate_batch(imgs, dx, dy)
    cr = img.crop_batch(imgs, tops, lefts, hs, ws)
    for i in range(6):
        assert np.array_equal(rot[i], img.rotate_array(imgs[i], angles[i]))
        assert np.array_equal(sh[i], img.translate_array(imgs[i], dx[i], dy[i]))
        assert np.array_equal(cr[i], img.bilinear_crop(imgs[i], tops[i], lefts[i], hs[i], ws[i]))


def test_crop_boxes_from_draws_fit_and_fall_back_to_whole_image():
    rng = np.random.default_rng(9)
    top, left, h, w = img.boxes_from_uniforms(rng.random((500, 40)))
    assert ((top >= 0) & (top + h <= 28) & (left >= 0) & (left + w <= 28)).all()
    assert (h * w >= 0.9 * 784 - 60).all()
    # Draws whose every try is too large: area share 1.1 at the widest ratio.
    never = np.tile([1.0, 1.0, 0.5, 0.5], 10)[None]
    assert [int(v[0]) for v in img.boxes_from_uniforms(never)] == [0, 0, 28, 28]
