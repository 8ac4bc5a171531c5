"""Dealing texts into parts of a bounded size, and finding repeated hashes by ranges."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelake.llm.elias_fano import decode_sorted, encode_sorted
from featurelake.llm.words import text_slices

PART_BYTES = 8 << 20
FILTER_BITS = 27
# Bits of a hash that are compared; unequal hashes share these 512 times more rarely than a bit of the filter.
COMPARED_BITS = 36


def deal_texts(texts: DataFrame, part_bytes: int = PART_BYTES) -> tuple[DataFrame, int]:
    """Add ``part`` to rows with the columns id and text, so that parts hold about ``part_bytes`` of text.

    Returns the rows and the number of parts.  One longer text makes its part longer.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // part_bytes
    return texts.withColumn("part", F.pmod(F.xxhash64("id", F.length("text")), F.lit(parts))), parts


def range_cuts(sorted_hashes: np.ndarray, ranges: int, bits: int) -> np.ndarray:
    """Where each of ``ranges`` equal slices of the ``bits``-bit hashes begins, and the end."""
    bounds = np.array([r * (1 << bits) // ranges for r in range(1, ranges)], np.uint64)
    return np.concatenate([[0], np.searchsorted(sorted_hashes, bounds), [len(sorted_hashes)]])


def mark_repeated(texts: DataFrame, hashes_of, ranges: int) -> bytes:
    """A filter of 2 ** FILTER_BITS bits with one set for every hash that occurs twice or more.

    ``hashes_of`` gives the 64-bit hashes of an Arrow batch with the column
    text; the top bits of a hash are its place.  Each range of hashes is
    counted in one task and sends its slice of the filter, so the driver gets
    16 MB at any input size.  Only the top COMPARED_BITS of a hash are kept, and
    unrepeated hashes may share a set bit.
    """
    slots = (1 << FILTER_BITS) // ranges

    def collect(batches):
        for batch in text_slices(batches, "text"):
            distinct, times = np.unique(hashes_of(batch) >> np.uint64(64 - COMPARED_BITS), return_counts=True)
            cuts = range_cuts(distinct, ranges, COMPARED_BITS)
            rows = [
                (r, encode_sorted(distinct[a:b], tight=True), np.packbits(times[a:b] > 1).tobytes())
                for r, (a, b) in enumerate(zip(cuts[:-1], cuts[1:]))
                if b > a
            ]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], names=["range", "hashes", "twice"])

    def mark(table: pa.Table) -> pa.Table:
        found = [decode_sorted(x) for x in table.column("hashes").to_pylist()]
        twice = [np.unpackbits(np.frombuffer(x, np.uint8))[: len(h)] for x, h in zip(table.column("twice").to_pylist(), found)]
        every = np.concatenate(found)
        order = np.argsort(every)
        every, more = every[order], np.concatenate(twice)[order].astype(bool)
        more[1:] |= every[1:] == every[:-1]
        number = table.column("range")[0].as_py()
        bits = np.zeros(slots, bool)
        bits[(every[more] >> np.uint64(COMPARED_BITS - FILTER_BITS)).astype(np.int64) - number * slots] = True
        return pa.table({"range": pa.array([number]), "bits": pa.array([np.packbits(bits).tobytes()])})

    slices = (
        texts.select("text")
        .mapInArrow(collect, "range long, hashes binary, twice binary")
        .groupBy("range")
        .applyInArrow(mark, "range long, bits binary")
        .collect()
    )
    out = bytearray((1 << FILTER_BITS) // 8)
    for row in slices:
        at = row["range"] * slots // 8
        out[at : at + len(row["bits"])] = row["bits"]
    return bytes(out)


def is_marked(marks: bytes, hashes: np.ndarray) -> np.ndarray:
    slot = (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
    bits = np.frombuffer(marks, np.uint8)[slot >> 3]
    return ((bits >> (7 - (slot & 7)).astype(np.uint8)) & 1).astype(bool)


def filter_ranges(parts: int) -> int:
    """As many ranges as parts, rounded up to a power of two, so that each has whole bytes of the filter."""
    return min(1 << (parts - 1).bit_length(), 1 << (FILTER_BITS - 3))
