"""Sorted whole numbers in little space, and an n-gram trie made of them.

A sorted list keeps the low bytes of each number as they are and the rest as
unary gaps in a bit string.  Long lists are cut into chunks whose first
numbers are kept aside, so a search decodes only chunks that can hold a match.
"""

from __future__ import annotations

import mmap
import struct
import tempfile

import numpy as np

CHUNK = 1 << 16
_HEAD = struct.Struct("<QQB")


def encode_sorted(values: np.ndarray, tight: bool = False) -> bytes:
    """Sorted unsigned 64-bit numbers as bytes; ``tight`` ends low parts at half bytes, which takes more time."""
    n = len(values)
    if not n:
        return _HEAD.pack(0, 0, 0)
    start = values[0]
    rest = values - start
    size = (int(rest[-1]) // n).bit_length()
    halves = (size + 1) // 4 if tight else (size + 7) // 8 * 2
    columns = rest.astype("<u8").view(np.uint8).reshape(n, 8)
    low = columns[:, : halves // 2].tobytes()
    if halves % 2:
        odd = np.zeros(n + n % 2, np.uint8)
        odd[:n] = columns[:, halves // 2] & 15
        low += (odd[::2] | odd[1::2] << 4).tobytes()
    high = (rest >> np.uint64(4 * halves)) if halves < 16 else np.zeros(n, np.uint64)
    bits = np.zeros(int(high[-1]) + n, np.uint8)
    bits[high.astype(np.int64) + np.arange(n)] = 1
    return _HEAD.pack(n, int(start), halves) + low + np.packbits(bits).tobytes()


def decode_sorted(data) -> np.ndarray:
    n, start, halves = _HEAD.unpack_from(data)
    if not n:
        return np.zeros(0, np.uint64)
    at, low_bytes = _HEAD.size, halves // 2
    whole = np.zeros((n, 8), np.uint8)
    whole[:, :low_bytes] = np.frombuffer(data, np.uint8, n * low_bytes, at).reshape(n, low_bytes)
    at += n * low_bytes
    if halves % 2:
        odd = np.frombuffer(data, np.uint8, (n + 1) // 2, at)
        whole[:, low_bytes] = np.stack([odd & 15, odd >> 4], axis=1).ravel()[:n]
        at += len(odd)
    ones = np.flatnonzero(np.unpackbits(np.frombuffer(data, np.uint8, offset=at)))
    values = whole.view("<u8").ravel()
    if halves < 16:
        values = values + ((ones - np.arange(n)).astype(np.uint64) << np.uint64(4 * halves))
    return values + np.uint64(start)


class BigramTrie:
    """Words and their successors, with quantised log probabilities, in one memory-mapped file.

    Words are numbered by rank.  The successors of each word, sorted, follow
    those of the word before, shifted by that word's base; bases and shifted
    successors both only grow.  A pair is found by searching the successor
    list for the word's base plus the successor's number.
    """

    STEP = 1 / 4096

    def __init__(self, words: int, first: np.ndarray, second: np.ndarray, log_word: np.ndarray, log_back: np.ndarray, log_pair: np.ndarray):
        """Pairs (first, second) are sorted; the log arrays give log10 probabilities, at most 0 and above -16."""
        reach = np.zeros(words, np.int64)
        reach[first] = second + 1  # the last, and so the largest, successor of each word stays
        bases = np.concatenate([[0], np.cumsum(reach)])
        pairs = (bases[first] + second).astype(np.uint64)
        parts: list[bytes] = []
        self._where: dict[str, list[tuple[int, int]]] = {}
        at = 0
        levels = {
            "bases": [encode_sorted(bases[i : i + CHUNK].astype(np.uint64)) for i in range(0, words + 1, CHUNK)],
            "pairs": [encode_sorted(pairs[i : i + CHUNK]) for i in range(0, len(pairs), CHUNK)],
        }
        for name, logs in (("log_word", log_word), ("log_back", log_back), ("log_pair", log_pair)):
            levels[name] = [np.round(-logs / self.STEP).astype("<u2").tobytes()]
        for name, pieces in levels.items():
            self._where[name] = []
            for piece in pieces:
                self._where[name].append((at, at + len(piece)))
                parts.append(piece)
                at += len(piece)
        self._heads = pairs[::CHUNK].copy()
        with tempfile.TemporaryFile() as file:  # has no name, so it goes with its last reader
            file.write(b"".join(parts))
            file.flush()
            self._map = memoryview(mmap.mmap(file.fileno(), max(at, 1), access=mmap.ACCESS_READ)) if at else memoryview(b"")

    def _level(self, name: str) -> list[memoryview]:
        return [self._map[a:b] for a, b in self._where[name]]

    def _logs(self, name: str, index: np.ndarray) -> np.ndarray:
        return np.frombuffer(self._level(name)[0], "<u2")[index] * -self.STEP

    def find(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Places of the pairs among all pairs, -1 where there is none."""
        out = np.full(len(first), -1)
        if not len(self._heads) or not len(first):
            return out
        bases = np.concatenate([decode_sorted(x) for x in self._level("bases")]).astype(np.int64)
        target = bases[first] + second
        inside = np.flatnonzero(target < bases[first + 1])
        target = target[inside].astype(np.uint64)
        chunk = np.searchsorted(self._heads, target, side="right") - 1
        order = np.argsort(chunk, kind="stable")
        bounds = np.searchsorted(chunk[order], np.arange(len(self._heads) + 1))
        for k, level in enumerate(self._level("pairs")):
            rows = order[bounds[k] : bounds[k + 1]]
            if len(rows):
                values = decode_sorted(level)
                place = np.minimum(np.searchsorted(values, target[rows]), len(values) - 1)
                hit = values[place] == target[rows]
                out[inside[rows[hit]]] = place[hit] + k * CHUNK
        return out

    def log_probability(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """log10 P(second | first): the pair's own value, or else the word's behind a weight of its context."""
        place = self.find(first, second)
        out = self._logs("log_word", second) + self._logs("log_back", first)
        found = place >= 0
        out[found] = self._logs("log_pair", place[found])
        return out

    def log_word(self, word: np.ndarray) -> np.ndarray:
        return self._logs("log_word", word)
