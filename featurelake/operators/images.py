"""Image columns: decoding stored bytes, geometric augmentation, normalisation.

Images travel as row-major ``array<int>`` pixels (grey, one byte each).
Per-image random draws are columns computed from keyed hashes, so they are
reproducible and independent of partitioning.  Rotation, shifting and
normalisation are array expressions that stay in the JVM; the resampling
steps (bilinear crop, bicubic resize, colour decoding) run on Arrow batches
with NumPy, one vectorised call per batch.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from featurelake.operators.sampling import keyed_uniform

SIDE = 28
# Images per NumPy call when augmenting a batch.
AUGMENT_CHUNK = 512
# Images whose results are held at once; an Arrow batch may have thousands.
IMAGES_AT_ONCE = 256


def few_at_once(batches, convert) -> Iterator[pd.Series]:
    """``convert`` on a few rows of each batch at a time; batches are tuples of columns."""
    for columns in batches:
        for at in range(0, len(columns[0]), IMAGES_AT_ONCE):
            yield convert(*(c.iloc[at : at + IMAGES_AT_ONCE] for c in columns))


@pandas_udf(T.ArrayType(T.IntegerType()))
def byte_values(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Binary pixel bytes as a list of ints 0..255."""

    def values(data: pd.Series) -> pd.Series:
        return data.map(lambda b: np.frombuffer(b, dtype=np.uint8).astype(np.int32) if b is not None else None)

    return few_at_once(((data,) for data in batches), values)


def normalized(pixels: str | Column, mean: float = 0.5, std: float = 0.5) -> Column:
    """(p / 255 - mean) / std per pixel, as floats: 0 gives -1 and 255 gives 1."""
    p = F.col(pixels) if isinstance(pixels, str) else pixels
    return F.transform(p, lambda v: ((v / F.lit(255.0) - F.lit(mean)) / F.lit(std)).cast("float"))


def rotated(pixels: str | Column, angle_deg: Column, side: int = SIDE) -> Column:
    """Nearest-neighbour rotation about the centre; positive angles turn counter-clockwise.

    Output pixel (x, y) reads the input at (x, y) rotated by -angle about
    ((side-1)/2, (side-1)/2), with y pointing down; outside positions give 0.
    """
    p = F.col(pixels) if isinstance(pixels, str) else pixels
    c = (side - 1) / 2.0
    rad = F.radians(angle_deg)
    offsets = F.array(*[F.lit(k - c) for k in range(side)])
    # Spark computes an expression anew wherever a lambda mentions it, so what a row
    # of pixels shares, and then each pixel's source, is put into a struct first.
    rows = F.transform(
        offsets,
        lambda y: F.struct(
            F.cos(rad).alias("cos"), F.sin(rad).alias("sin"), (y * F.cos(rad)).alias("y_cos"), (y * F.sin(rad)).alias("y_sin")
        ),
    )

    def pick(source: Column) -> Column:
        inside = (source.x >= 0) & (source.x < side) & (source.y >= 0) & (source.y < side)
        return F.when(inside, F.get(p, source.y * side + source.x)).otherwise(F.lit(0))

    def turned_row(row: Column) -> Column:
        sources = F.transform(
            offsets,
            lambda x: F.struct(
                F.floor(F.lit(c) + x * row.cos - row.y_sin + F.lit(0.5)).cast("int").alias("x"),
                F.floor(F.lit(c) + x * row.sin + row.y_cos + F.lit(0.5)).cast("int").alias("y"),
            ),
        )
        return F.transform(sources, pick)

    return F.flatten(F.transform(rows, turned_row))


def translated(pixels: str | Column, dx: Column, dy: Column, side: int = SIDE) -> Column:
    """Shift by whole pixels: output (x, y) is input (x - dx, y - dy), else 0."""
    p = F.col(pixels) if isinstance(pixels, str) else pixels

    def pick(i: Column) -> Column:
        sx = (i % side) - dx
        sy = F.floor(i / side).cast("int") - dy
        inside = (sx >= 0) & (sx < side) & (sy >= 0) & (sy < side)
        return F.when(inside, F.get(p, sy * side + sx)).otherwise(F.lit(0))

    return F.transform(F.sequence(F.lit(0), F.lit(side * side - 1)), pick)


def rotation_angle(seed: int, keys: list[str | Column], degrees: float = 10.0) -> Column:
    """A uniform angle in [-degrees, degrees] per key."""
    return (keyed_uniform(seed, "rotate", *keys) * 2 - 1) * F.lit(degrees)


def shift_draws(seed: int, keys: list[str | Column], fraction: float = 0.1, side: int = SIDE):
    """Whole-pixel shifts (dx, dy): uniform in [-fraction*side, fraction*side], rounded."""
    limit = fraction * side
    dx = F.round((keyed_uniform(seed, "shift_x", *keys) * 2 - 1) * F.lit(limit)).cast("int")
    dy = F.round((keyed_uniform(seed, "shift_y", *keys) * 2 - 1) * F.lit(limit)).cast("int")
    return dx, dy


def crop_box(
    seed: int,
    keys: list[str | Column],
    scale: tuple[float, float] = (0.9, 1.1),
    ratio: tuple[float, float] = (3 / 4, 4 / 3),
    side: int = SIDE,
    tries: int = 10,
) -> Column:
    """The random resized-crop box as struct(top, left, box_h, box_w).

    Up to ``tries`` draws of area share and log-uniform aspect ratio; the
    first box that fits is placed uniformly; otherwise the whole image.
    """
    area = side * side
    lo, hi = math.log(ratio[0]), math.log(ratio[1])
    first = None
    for t in range(tries):
        share = F.lit(scale[0]) + keyed_uniform(seed, f"crop_area_{t}", *keys) * F.lit(scale[1] - scale[0])
        r = F.exp(F.lit(lo) + keyed_uniform(seed, f"crop_ratio_{t}", *keys) * F.lit(hi - lo))
        w = F.round(F.sqrt(share * F.lit(area) * r)).cast("int")
        h = F.round(F.sqrt(share * F.lit(area) / r)).cast("int")
        fits = (w > 0) & (w <= side) & (h > 0) & (h <= side)
        top = F.floor(keyed_uniform(seed, f"crop_top_{t}", *keys) * (F.lit(side) - h + 1)).cast("int")
        left = F.floor(keyed_uniform(seed, f"crop_left_{t}", *keys) * (F.lit(side) - w + 1)).cast("int")
        box = F.when(fits, F.struct(top.alias("top"), left.alias("left"), h.alias("box_h"), w.alias("box_w")))
        first = box if first is None else F.coalesce(first, box)
    whole = F.struct(
        F.lit(0).alias("top"), F.lit(0).alias("left"), F.lit(side).alias("box_h"), F.lit(side).alias("box_w")
    )
    return F.coalesce(first, whole)


def crop_uniforms(seed: int, keys: list[str | Column], tries: int = 10) -> Column:
    """4 * tries keyed uniform draws per row (area, ratio, top, left per try), one hash each."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]

    def draw(i: Column) -> Column:
        h = F.xxhash64(F.lit(f"{seed}:crop_draw"), i, *cols)
        return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(2**53))

    return F.transform(F.sequence(F.lit(0), F.lit(4 * tries - 1)), draw)


def boxes_from_uniforms(
    u: np.ndarray, scale=(0.9, 1.1), ratio=(3 / 4, 4 / 3), side: int = SIDE
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(top, left, box_h, box_w) per row of draws: the first try that fits, else the whole image."""
    n, k = u.shape
    tries = k // 4
    d = u.reshape(n, tries, 4)
    area = side * side
    share = scale[0] + d[..., 0] * (scale[1] - scale[0])
    r = np.exp(np.log(ratio[0]) + d[..., 1] * (np.log(ratio[1]) - np.log(ratio[0])))
    w = np.floor(np.sqrt(share * area * r) + 0.5).astype(int)
    h = np.floor(np.sqrt(share * area / r) + 0.5).astype(int)
    fits = (w > 0) & (w <= side) & (h > 0) & (h <= side)
    top = np.floor(d[..., 2] * (side - h + 1)).astype(int)
    left = np.floor(d[..., 3] * (side - w + 1)).astype(int)
    first = np.argmax(fits, axis=1)
    rows = np.arange(n)
    any_fit = fits[rows, first]

    def pick(a: np.ndarray, whole: int) -> np.ndarray:
        return np.where(any_fit, a[rows, first], whole)

    return pick(top, 0), pick(left, 0), pick(h, side), pick(w, side)


def bilinear_crop(img: np.ndarray, top: int, left: int, h: int, w: int, out: int = SIDE) -> np.ndarray:
    """Resample the box of a 2-D image to out x out with bilinear weights (pixel centres)."""
    box = img[top : top + h, left : left + w].astype(np.float64)

    def axis(n_in: int):
        pos = (np.arange(out) + 0.5) * (n_in / out) - 0.5
        pos = np.clip(pos, 0, n_in - 1)
        i0 = np.floor(pos).astype(int)
        i1 = np.minimum(i0 + 1, n_in - 1)
        return i0, i1, pos - i0

    y0, y1, fy = axis(h)
    x0, x1, fx = axis(w)
    top_row = box[y0][:, x0] * (1 - fx) + box[y0][:, x1] * fx
    bottom_row = box[y1][:, x0] * (1 - fx) + box[y1][:, x1] * fx
    res = top_row * (1 - fy)[:, None] + bottom_row * fy[:, None]
    return np.clip(np.floor(res + 0.5), 0, 255).astype(np.int32)


@pandas_udf(T.ArrayType(T.IntegerType()))
def resized_crop_pixels(pixels: pd.Series, box: pd.DataFrame) -> pd.Series:
    """Crop each 28x28 image to its box and resample back to 28x28."""
    out = []
    for p, top, left, h, w in zip(pixels, box["top"], box["left"], box["box_h"], box["box_w"]):
        img = np.asarray(p, dtype=np.int32).reshape(SIDE, SIDE)
        out.append(bilinear_crop(img, int(top), int(left), int(h), int(w)).ravel())
    return pd.Series(out)


def rotate_array(img: np.ndarray, angle_deg: float, side: int = SIDE) -> np.ndarray:
    """NumPy form of ``rotated`` for one side x side image."""
    c = (side - 1) / 2.0
    t = math.radians(angle_deg)
    ys, xs = np.mgrid[0:side, 0:side]
    x, y = xs - c, ys - c
    sx = np.floor(c + x * math.cos(t) - y * math.sin(t) + 0.5).astype(int)
    sy = np.floor(c + x * math.sin(t) + y * math.cos(t) + 0.5).astype(int)
    inside = (sx >= 0) & (sx < side) & (sy >= 0) & (sy < side)
    out = np.zeros_like(img)
    out[inside] = img[sy[inside], sx[inside]]
    return out


def translate_array(img: np.ndarray, dx: int, dy: int, side: int = SIDE) -> np.ndarray:
    """NumPy form of ``translated`` for one side x side image."""
    out = np.zeros_like(img)
    ys = slice(max(dy, 0), side + min(dy, 0))
    xs = slice(max(dx, 0), side + min(dx, 0))
    out[ys, xs] = img[max(-dy, 0) : side - max(dy, 0), max(-dx, 0) : side - max(dx, 0)]
    return out


def rotate_batch(imgs: np.ndarray, angles: np.ndarray) -> np.ndarray:
    """``rotate_array`` over a stack (n, side, side), one angle per image."""
    n, side, _ = imgs.shape
    c = (side - 1) / 2.0
    t = np.radians(angles.astype(np.float64))[:, None, None]
    ys, xs = np.mgrid[0:side, 0:side]
    x, y = xs - c, ys - c
    sx = np.floor(c + x * np.cos(t) - y * np.sin(t) + 0.5).astype(int)
    sy = np.floor(c + x * np.sin(t) + y * np.cos(t) + 0.5).astype(int)
    return _gather(imgs, sy, sx)


def translate_batch(imgs: np.ndarray, dx: np.ndarray, dy: np.ndarray) -> np.ndarray:
    """``translate_array`` over a stack, one shift per image."""
    n, side, _ = imgs.shape
    ys, xs = np.mgrid[0:side, 0:side]
    sx = xs[None] - dx.astype(int)[:, None, None]
    sy = ys[None] - dy.astype(int)[:, None, None]
    return _gather(imgs, sy, sx)


def _gather(imgs: np.ndarray, sy: np.ndarray, sx: np.ndarray) -> np.ndarray:
    """imgs[i, sy, sx] where the position lies inside the image, else 0."""
    n, side, _ = imgs.shape
    inside = (sx >= 0) & (sx < side) & (sy >= 0) & (sy < side)
    picked = imgs[np.arange(n)[:, None, None], np.clip(sy, 0, side - 1), np.clip(sx, 0, side - 1)]
    return np.where(inside, picked, 0)


def crop_batch(imgs: np.ndarray, top, left, box_h, box_w, out: int = SIDE) -> np.ndarray:
    """``bilinear_crop`` over a stack, one box per image."""
    n = imgs.shape[0]

    def axis(size, start):
        size = size.astype(np.float64)[:, None]
        pos = (np.arange(out) + 0.5)[None] * (size / out) - 0.5
        pos = np.minimum(np.maximum(pos, 0), size - 1)
        i0 = np.floor(pos).astype(int)
        i1 = np.minimum(i0 + 1, size.astype(int) - 1)
        return i0 + start.astype(int)[:, None], i1 + start.astype(int)[:, None], pos - i0

    y0, y1, fy = axis(box_h, top)
    x0, x1, fx = axis(box_w, left)
    idx = np.arange(n)[:, None, None]
    src = imgs.astype(np.float64)

    def g(yy, xx):
        return src[idx, yy[:, :, None], xx[:, None, :]]

    wx = fx[:, None, :]
    upper = g(y0, x0) * (1 - wx) + g(y0, x1) * wx
    lower = g(y1, x0) * (1 - wx) + g(y1, x1) * wx
    res = upper * (1 - fy)[:, :, None] + lower * fy[:, :, None]
    return np.clip(np.floor(res + 0.5), 0, 255).astype(np.int32)


@pandas_udf(T.ArrayType(T.FloatType()))
def augmented_values(
    pixels: pd.Series, angle: pd.Series, dx: pd.Series, dy: pd.Series, crop_draws: pd.Series
) -> pd.Series:
    """Rotate, shift, crop-resize and normalise a whole Arrow batch of images at once."""
    if len(pixels) == 0:
        return pd.Series([], dtype=object)
    stack = np.frombuffer(b"".join(pixels), dtype=np.uint8).reshape(-1, SIDE, SIDE).astype(np.int32)
    angles, shift_x, shift_y = angle.to_numpy(), dx.to_numpy(), dy.to_numpy()
    draws = np.stack(crop_draws.to_numpy())
    out = []
    # Chunks keep the (n, 28, 28) index arrays small enough to stay in cache.
    for lo in range(0, len(stack), AUGMENT_CHUNK):
        part = slice(lo, lo + AUGMENT_CHUNK)
        imgs = translate_batch(rotate_batch(stack[part], angles[part]), shift_x[part], shift_y[part])
        imgs = crop_batch(imgs, *boxes_from_uniforms(draws[part]))
        out.extend(((imgs.reshape(len(imgs), -1) / 255.0 - 0.5) / 0.5).astype(np.float32))
    return pd.Series(out)


def augmented(df: DataFrame, seed: int, keys: list[str], pixels: str = "pixels") -> DataFrame:
    """Rotation, then shift, then resized crop, then normalisation into ``values``.

    ``pixels`` holds the 784 stored bytes.  The draws are keyed columns on
    ``keys`` (include a copy number and an epoch to draw afresh per copy and
    epoch); the pixel work runs once per image on Arrow batches, since
    chaining the array expressions would recompute each step per pixel.
    """
    dx, dy = shift_draws(seed, keys)
    staged = df.select(
        "*",
        rotation_angle(seed, keys).alias("_angle"),
        dx.alias("_dx"),
        dy.alias("_dy"),
        crop_uniforms(seed, keys).alias("_crop"),
    )
    values = augmented_values(pixels, "_angle", "_dx", "_dy", "_crop")
    return staged.withColumn("values", values).drop("_angle", "_dx", "_dy", "_crop")


def grey_from_bgr(data: bytes, n_channels: int) -> bytes:
    """One grey byte per pixel from interleaved B, G, R (, A) bytes; alpha is ignored."""
    if n_channels == 1:
        return bytes(data)
    px = np.frombuffer(data, dtype=np.uint8).reshape(-1, n_channels).astype(np.uint32)
    grey = (19595 * px[:, 2] + 38470 * px[:, 1] + 7471 * px[:, 0] + 32768) >> 16
    return grey.astype(np.uint8).tobytes()


@pandas_udf(T.BinaryType())
def grey_bytes(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    """8-bit grey pixels of decoded images, row-major."""
    return few_at_once(batches, lambda data, channels: pd.Series([grey_from_bgr(d, int(c)) for d, c in zip(data, channels)]))


def _bicubic(x: np.ndarray, a: float = -0.5) -> np.ndarray:
    x = np.abs(x)
    near = ((a + 2) * x - (a + 3)) * x * x + 1
    far = (((x - 5) * x + 8) * x - 4) * a
    return np.where(x < 1, near, np.where(x < 2, far, 0.0))


@functools.lru_cache(maxsize=512)
def bicubic_weights(n_in: int, n_out: int) -> np.ndarray:
    """(n_out, n_in) resampling matrix: centre-aligned bicubic taps.

    When shrinking, the kernel is widened by the shrink factor; each output
    row's taps are normalised to sum 1.
    """
    scale = n_in / n_out
    widen = max(scale, 1.0)
    support = 2.0 * widen
    w = np.zeros((n_out, n_in))
    for o in range(n_out):
        centre = (o + 0.5) * scale
        lo = max(int(centre - support + 0.5), 0)
        hi = min(int(centre + support + 0.5), n_in)
        taps = _bicubic((np.arange(lo, hi) - centre + 0.5) / widen)
        total = taps.sum()
        w[o, lo:hi] = taps / total if total != 0 else taps
    return w


def _round8(x: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(x + 0.5), 0, 255)


def resize_bicubic(grey: bytes, height: int, width: int, side: int = SIDE) -> np.ndarray:
    """side x side ints: the horizontal pass, rounded to 8 bits, then the vertical pass."""
    img = np.frombuffer(grey, dtype=np.uint8).reshape(height, width).astype(np.float64)
    if height == side and width == side:
        return img.astype(np.int32).ravel()
    rows = _round8(img @ bicubic_weights(width, side).T)
    out = _round8(bicubic_weights(height, side) @ rows)
    return out.astype(np.int32).ravel()


@pandas_udf(T.ArrayType(T.IntegerType()))
def resized_pixels(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    """Grey images resampled to 28x28, as 784 ints 0..255."""
    return few_at_once(batches, lambda *columns: pd.Series([resize_bicubic(g, int(h), int(w)) for g, h, w in zip(*columns)]))
