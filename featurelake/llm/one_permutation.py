"""MinHash signatures from one permutation, with optimal densification, and their bands."""

from __future__ import annotations

import numpy as np

from featurelake.llm.words import mix, sequence_hash

BINS = 128
BAND_ROWS = 4
_BITS = BINS.bit_length() - 1


def signatures(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of BINS minima per set; sets are sorted hashes, set i from first[i] to first[i + 1].

    One hash per element picks both its bin and its rank there.  An empty bin
    copies a full one, found by a probe sequence that depends only on the bin
    and the attempt, so equal bins stay as likely as the sets are similar.
    Empty sets give rows of zeros.
    """
    sets = len(first) - 1
    out = np.zeros((sets, BINS), np.uint64)
    full = np.zeros((sets, BINS), bool)
    owner = np.repeat(np.arange(sets), np.diff(first))
    bins = (hashes >> np.uint64(64 - _BITS)).astype(np.int64)
    lowest = np.ones(len(hashes), bool)
    lowest[1:] = (owner[1:] != owner[:-1]) | (bins[1:] != bins[:-1])
    out[owner[lowest], bins[lowest]] = hashes[lowest]
    full[owner[lowest], bins[lowest]] = True
    row, bin_ = np.nonzero(~full & (np.diff(first) > 0)[:, None])
    attempt = 0
    while len(row):
        attempt += 1
        donor = (mix((bin_ + attempt * BINS).astype(np.uint64)) % np.uint64(BINS)).astype(np.int64)
        found = full[row, donor]
        out[row[found], bin_[found]] = out[row[found], donor[found]]
        row, bin_ = row[~found], bin_[~found]
    return out


def bands(signature: np.ndarray) -> np.ndarray:
    """A hash per band of BAND_ROWS minima; equal values in one column mean equal bands."""
    sets = len(signature)
    flat = sequence_hash(np.ascontiguousarray(signature).ravel(), BAND_ROWS)
    if not sets:
        return np.zeros((0, BINS // BAND_ROWS), np.uint64)
    starts = np.arange(0, sets * BINS, BAND_ROWS)
    column = np.arange(BINS // BAND_ROWS, dtype=np.uint64)
    return mix(flat[starts].reshape(sets, -1) + column[None, :])
