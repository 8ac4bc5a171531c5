"""Packed hashes and counts come back as they were."""

from __future__ import annotations

import numpy as np
import pytest

from featurelake.llm.elias_fano import decode_sorted, encode_sorted
from featurelake.llm.language_model import pack_counts, unpack_counts


@pytest.mark.parametrize("tight", [False, True])
@pytest.mark.parametrize("bits", [1, 3, 9, 14, 30, 37, 56, 64])
@pytest.mark.parametrize("n", [0, 1, 2, 7, 1000])
def test_sorted_numbers(n, bits, tight):
    rng = np.random.default_rng(n + bits)
    values = np.sort(rng.integers(0, (1 << bits) - 1, n, dtype=np.uint64, endpoint=True))
    assert (decode_sorted(encode_sorted(values, tight)) == values).all()


@pytest.mark.parametrize("counts", [[], [0], [254, 255, 256], [1, 1 << 40, 0, 3, 255]])
def test_counts(counts):
    assert unpack_counts(pack_counts(np.array(counts, np.int64))).tolist() == counts
