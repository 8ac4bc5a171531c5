"""Packing tokenised documents into training sequences of a fixed length.

Only the lengths of pieces matter to a packing, and there are at most as many
lengths as a sequence has places.  So Spark counts the pieces of each length,
the plan is made over those counts alone, and Spark hands each piece its place
by its number among the pieces of equal length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelake.llm.tokenizing import PieceEncoder, read_tokenizer, tokenizer_path
from featurelake.llm.words import text_slices
from featurelake.session import ensure_checkpoint_dir, ship_package
from featurelake.sources.tables import read_table

SEQUENCE = 4096
SEPARATOR_ID = 1
# Pieces of one length are numbered in groups of about this many rows at most.
GROUP_ROWS = 20_000


def plan_packing(counts: dict[int, int], capacity: int = SEQUENCE) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length.

    Pieces over a third of the capacity come first, longest first, each with
    the longest other such piece that fits beside it; no sequence holds three.
    The smaller ones then go, longest first, where they leave the least room.
    Each row (length, first, last, sequence, each, offset) places the pieces
    numbered first .. last - 1 of a length: ``each`` to a sequence, from
    ``sequence`` on, starting at ``offset``.
    """
    left = {n: c for n, c in counts.items() if c > 0}
    used = dict.fromkeys(left, 0)
    rows: list[tuple[int, int, int, int, int, int]] = []
    open_at: dict[int, list[tuple[int, int]]] = {}
    gaps: list[int] = []
    sequences = 0

    def put(length: int, pieces: int, sequence: int, each: int, offset: int) -> None:
        rows.append((length, used[length], used[length] + pieces, sequence, each, offset))
        used[length] += pieces
        left[length] -= pieces

    def leave(gap: int, sequence: int, count: int) -> None:
        if gap > 0 and count > 0:
            if gap not in open_at:
                insort(gaps, gap)
            open_at.setdefault(gap, []).append((sequence, count))

    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        a = large[-1]
        if not left[a]:
            large.pop()
            continue
        at = bisect_left(large, capacity - a + 1) - 1
        while at >= 0 and (left[large[at]] == 0 or (large[at] == a and left[a] < 2)):
            at -= 1
        if at < 0:
            n = left[a]
            put(a, n, sequences, 1, 0)
            leave(capacity - a, sequences, n)
        elif large[at] == a:
            n = left[a] // 2
            put(a, 2 * n, sequences, 2, 0)
            leave(capacity - 2 * a, sequences, n)
        else:
            b = large[at]
            n = min(left[a], left[b])
            put(a, n, sequences, 1, 0)
            put(b, n, sequences, 1, a)
            leave(capacity - a - b, sequences, n)
        sequences += n

    for length in sorted((n for n in left if 0 < 3 * n <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                each = capacity // length
                leave(capacity, sequences, -(-left[length] // each))
                sequences += -(-left[length] // each)
                continue
            gap = gaps[at]
            sequence, count = open_at[gap].pop()
            if not open_at[gap]:
                del open_at[gap], gaps[at]
            each = min(gap // length, left[length])
            n = min(count, left[length] // each)
            put(length, n * each, sequence, each, capacity - gap)
            leave(gap - each * length, sequence, n)
            leave(gap, sequence + n, count - n)
    return rows


def tokenize_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Documents as token ids with a separator at the end, cut only where longer than ``capacity``.

    Returns id, piece, start, length and ids_crc32 (of the ids as little-endian
    32-bit numbers).  Null and empty texts give a piece with the separator alone.
    """
    ship_package(docs.sparkSession)
    definition = read_tokenizer(tokenizer_file)

    def pieces(batches):
        encoder = PieceEncoder(definition)
        end = np.array([SEPARATOR_ID], "<u4").tobytes()
        for batch in text_slices(batches, "text"):
            ids, first = encoder.encode(batch.column("text"))
            raw, rows = memoryview(ids.astype("<u4").tobytes()), []
            for i in range(batch.num_rows):
                a, n = int(first[i]), int(first[i + 1] - first[i]) + 1
                for piece, start in enumerate(range(0, n, capacity)):
                    to = min(n, start + capacity)
                    crc = zlib.crc32(raw[4 * (a + start) : 4 * (a + min(to, n - 1))])
                    rows.append((i, piece, start, to - start, zlib.crc32(end, crc) if to == n else crc))
            row, piece, start, length, crc = (np.array(x, np.int64) for x in zip(*rows))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(row)), pa.array(piece.astype(np.int32)), *map(pa.array, (start, length, crc))],
                names=["id", "piece", "start", "length", "ids_crc32"],
            )

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        pieces, f"id {id_type}, piece int, start long, length long, ids_crc32 long"
    ).withColumnRenamed("id", id_column)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE, id_column: str = "doc_id") -> DataFrame:
    """Add sequence_id and offset to rows with a ``length`` from 1 to ``capacity``.

    Pieces of equal length are interchangeable; a hot length is numbered in
    groups, so no task needs all of its pieces together.  An empty table stays empty.
    """
    spark = pieces.sparkSession
    ensure_checkpoint_dir(spark)
    pieces = pieces.checkpoint()
    groups = 1 + pieces.count() // GROUP_ROWS
    salted = pieces.withColumn("_group", F.pmod(F.xxhash64(id_column, "piece"), F.lit(groups)))
    sizes = salted.groupBy("length", "_group").agg(F.count("*").alias("_n"))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    plan = spark.createDataFrame(
        plan_packing(counts, capacity) or [(0, 0, 0, 0, 1, 0)],
        "length long, _first long, _last long, _sequence long, _each long, _offset long",
    )
    by_group = Window.partitionBy("length").orderBy("_group")
    before = sizes.withColumn("_before", F.sum("_n").over(by_group) - F.col("_n")).drop("_n")
    within = Window.partitionBy("length", "_group").orderBy(id_column, "piece")
    number = F.col("_before") + F.col("_place")
    step = F.col("_number") - F.col("_first")
    return (
        salted.withColumn("_place", F.row_number().over(within) - 1)
        .join(before, ["length", "_group"])
        .withColumn("_number", number)
        .join(F.broadcast(plan), "length")
        .where((F.col("_number") >= F.col("_first")) & (F.col("_number") < F.col("_last")))
        .withColumn("sequence_id", (F.col("_sequence") + F.floor(step / F.col("_each"))).cast("long"))
        .withColumn("offset", F.col("_offset") + (step % F.col("_each")) * F.col("length"))
        .select(*pieces.columns, "sequence_id", "offset")
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces with their places in training sequences of 4,096 tokens."""
    docs = read_table(spark, folder, "documents")
    return pack_pieces(tokenize_pieces(docs, tokenizer_path("word_bpe_49k.json")))
