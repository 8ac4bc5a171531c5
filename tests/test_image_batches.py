"""Image functions hand on the results of a few images at a time, however many a batch has."""

import numpy as np
import pandas as pd
import pytest

from featurelake.operators import images as img

ROWS = 3 * img.IMAGES_AT_ONCE + 1


@pytest.mark.parametrize(
    "function, columns",
    [
        (img.byte_values, [bytes(784)]),
        (img.grey_bytes, [bytes(784 * 3), 3]),
        (img.resized_pixels, [bytes(40 * 30), 40, 30]),
    ],
)
def test_results_come_in_small_parts(function, columns):
    series = tuple(pd.Series([c] * ROWS) for c in columns)
    parts = list(function.func(iter([series if len(series) > 1 else series[0]])))
    assert max(map(len, parts)) <= img.IMAGES_AT_ONCE
    whole = pd.concat(parts)
    assert len(whole) == ROWS
    assert not any(np.any(np.frombuffer(x, np.uint8) if isinstance(x, bytes) else x) for x in whole)
