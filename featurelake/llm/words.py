"""Vectorised words, shingles and 64-bit hashes over the UTF-8 bytes of Arrow text columns.

All functions work on whole Arrow batches.  Temporary arrays are built for
about a megabyte of text at a time, so memory follows the batch, not the
longest document.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20
_ODD = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordRule(NamedTuple):
    """Which bytes belong to words (all non-ASCII bytes do), and a hash value per byte."""

    inside: np.ndarray
    value: np.ndarray


def word_rule(separators: bytes, fold_case: bool) -> WordRule:
    """Words are maximal runs of bytes outside ``separators``; A-Z count as a-z if ``fold_case``."""
    folded = np.arange(256, dtype=np.uint64)
    if fold_case:
        folded[65:91] += np.uint64(32)
    inside = np.ones(256, dtype=bool)
    inside[list(separators)] = False
    value = mix((folded + np.uint64(1)) * np.uint64(_ODD))
    value[~inside] = 0
    return WordRule(inside, value)


WHITE_SPACE = b"\x20" + bytes(range(0x09, 0x0E))
NOT_ALPHANUMERIC = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

SPACED = word_rule(WHITE_SPACE, fold_case=False)
SPACED_FOLDED = word_rule(WHITE_SPACE, fold_case=True)
# A-Z are folded to a-z, so they belong to words although the pattern after folding leaves them out.
ALPHANUMERIC_FOLDED = word_rule(
    bytes(b for b in NOT_ALPHANUMERIC if not 65 <= b <= 90), fold_case=True
)


class Words(NamedTuple):
    """Words of a batch: byte ranges, hashes, and the first word of each text (one more entry at the end)."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text (UTF-8) or binary column and each value's offset; nulls are empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or len(column) == 0 or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


class _Powers:
    """Powers of an odd number and of its inverse, as many as asked for."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            steps = np.full(n, _ODD, np.uint64), np.full(n, pow(_ODD, -1, 1 << 64), np.uint64)
            for x in steps:
                x[0] = 1
            self.up, self.down = (np.cumprod(x, dtype=np.uint64) for x in steps)
        return self.up, self.down


_powers = _Powers()


def _blocks(inside: np.ndarray, data: np.ndarray, offsets: np.ndarray):
    """Byte ranges of about BLOCK bytes that end at a separator or at the end of a text."""
    at, size = 0, len(data)
    while at < size:
        to = min(size, at + BLOCK)
        while to < size:
            ends = np.flatnonzero(~inside[data[to : to + 4096]])
            text_end = int(offsets[np.searchsorted(offsets, to)])
            near = to + int(ends[0]) if len(ends) else to + 4096
            if text_end <= near:
                to = text_end
                break
            to = min(near, size)
            if len(ends):
                break
        yield at, to
        at = to


def find_words(data: np.ndarray, offsets: np.ndarray, rule: WordRule) -> Words:
    """All words of a batch of texts, in order."""
    starts, ends, hashes = [], [], []
    for a, b in _blocks(rule.inside, data, offsets):
        part = data[a:b]
        inside = rule.inside[part]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        stops = inside.copy()
        stops[:-1] &= ~inside[1:]
        cuts = offsets[np.searchsorted(offsets, a) : np.searchsorted(offsets, b)] - a
        cuts = cuts[cuts < b - a]
        begins[cuts] = inside[cuts]
        before = cuts[cuts > 0] - 1
        stops[before] = inside[before]
        start = np.flatnonzero(begins)
        if not len(start):
            continue
        up, down = _powers.upto(b - a)
        sums = np.add.reduceat(rule.value[part] * up[: b - a], start)
        hashes.append(mix(sums * down[start]))
        starts.append(start + a)
        ends.append(np.flatnonzero(stops) + a + 1)
    if not starts:
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    start = np.concatenate(starts)
    return Words(start, np.concatenate(ends), np.concatenate(hashes), np.searchsorted(start, offsets))


def column_words(column: pa.Array, rule: WordRule) -> Words:
    return find_words(*text_bytes(column), rule)


def sequence_hash(hashes: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """A hash of every ``length`` consecutive values; position i covers i .. i + length - 1."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    step = ((_ODD + 2 * seed * 0x632BE59BD9B4E019) | 1) & _MASK
    if length <= 8:
        out = np.full(n, length, np.uint64)
        for j in range(length):
            out = out * np.uint64(step) + hashes[j : j + n]
        return mix(out)
    # Doubling: hashes of 1, 2, 4, ... values joined along the binary digits of the length.
    out, covered, power, width = None, 0, hashes, 1
    while True:
        if length & width:
            piece = power[covered : covered + n]
            factor = np.uint64(pow(step, width, 1 << 64))
            out = piece.copy() if out is None else out * factor + piece
            covered += width
        if covered == length:
            return mix(out + np.uint64(length))
        power = power[:-width] * np.uint64(pow(step, width, 1 << 64)) + power[width:]
        width *= 2


def inside_text(first: np.ndarray, length: int) -> np.ndarray:
    """Positions at which ``length`` consecutive words lie in one text."""
    counts = np.maximum(np.diff(first) - length + 1, 0)
    total = int(counts.sum())
    if not total:
        return np.zeros(0, np.int64)
    shift = first[:-1] - (np.cumsum(counts) - counts)
    return np.arange(total) + np.repeat(shift, counts)


def shingle_sets(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles of ``length`` words, sorted, and where each text's set begins.

    A text with fewer words has its whole sequence as its one shingle; one without words has none.
    """
    counts = np.diff(words.first)
    at = inside_text(words.first, length)
    text = np.repeat(np.arange(len(counts)), np.maximum(counts - length + 1, 0))
    hashes = sequence_hash(words.hash, length)[at] if len(at) else np.zeros(0, np.uint64)
    short = np.flatnonzero((counts > 0) & (counts < length))
    if len(short):
        whole = [sequence_hash(words.hash[words.first[i] : words.first[i + 1]], int(counts[i]))[0] for i in short]
        hashes = np.concatenate([hashes, np.array(whole, np.uint64)])
        text = np.concatenate([text, short])
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    keep = np.ones(len(hashes), bool)
    keep[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[keep], np.searchsorted(text[keep], np.arange(len(counts) + 1))


def text_slices(batches, text: str, size: int = 4 << 20):
    """Cut Arrow batches into runs of rows with about ``size`` bytes of text (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(text))
        row = 0
        while row < batch.num_rows:
            to = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
            yield batch.slice(row, to - row)
            row = to
