"""Removing passages that occur more than once in a corpus, found by recompression.

Recompression names equal neighbours (runs) and then pairs of neighbours by a
hash of their names, round after round.  Which neighbours join depends on
their own names only, so equal passages get equal symbols except near their
ends.  Every window of WINDOW words thus has one symbol well inside it that all
its other occurrences choose too, and the words around that symbol are its key.

A first pass counts the keys of the whole corpus and marks the repeated ones
in a filter of fixed size.  Only windows behind a marked key are then compared
by hashes of all their words, so most of the text is never sent anywhere.  A
crowded filter lets more windows through; it never hides one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.llm.elias_fano import decode_sorted, encode_sorted
from featurelake.llm.parts import deal_texts, filter_ranges, is_marked, mark_repeated, range_cuts
from featurelake.llm.words import SPACED, Words, find_words, inside_text, mix, sequence_hash, text_bytes
from featurelake.session import ensure_checkpoint_dir, ship_package
from featurelake.sources.tables import read_table

WINDOW = 35
ROUNDS = 2
# After two rounds a symbol spans 4 words at most, and symbols further than this many words
# from both ends of a passage are the same in all its occurrences.
MARGIN = 10
_LONGEST = 1 << ROUNDS
_STARTS = WINDOW - 2 * MARGIN - _LONGEST + 1
_NEVER = np.uint64((1 << 64) - 1)


def recompress(words: np.ndarray, first: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Names and first words of the symbols left after ``rounds``; symbols stay inside their text."""
    name, at = words, np.arange(len(words))
    size = np.ones(len(words), np.int64)
    opens = np.zeros(len(words) + 1, bool)
    opens[first] = True
    for r in range(1, rounds + 1):
        longest = 1 << r
        begins = np.ones(len(name), bool)
        begins[1:] = (name[1:] != name[:-1]) | opens[at[1:]]
        head = np.flatnonzero(begins)
        times = np.diff(np.append(head, len(name)))
        joined = (times > 1) & (times * size[head] <= longest)
        keep = begins | ~np.repeat(joined, times)
        new = name.copy()
        new[head[joined]] = mix(name[head[joined]] + times[joined].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        wide = size.copy()
        wide[head[joined]] *= times[joined]
        name, at, size = new[keep], at[keep], wide[keep]
        right = (mix(name + np.uint64(r)) & np.uint64(1)).astype(bool)
        pair = np.flatnonzero(~right[:-1] & right[1:] & ~opens[at[1:]] & (size[:-1] + size[1:] <= longest))
        name = name.copy()
        name[pair] = mix(name[pair] * np.uint64(0xD6E8FEB86659FD93) + name[pair + 1])
        size[pair] += size[pair + 1]
        keep = np.ones(len(name), bool)
        keep[pair + 1] = False
        name, at, size = name[keep], at[keep], size[keep]
    return name, at


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` neighbours."""
    out, have = values, 1
    while 2 * have <= width:
        out, have = pick(out[:-have], out[have:]), 2 * have
    return pick(out[: len(values) - width + 1], out[width - have :]) if have < width else out


def window_keys(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First words of all windows, each window's key, and the keys of the distinct places chosen."""
    starts = inside_text(words.first, WINDOW)
    if not len(starts):
        return starts, np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    name, at = recompress(words.hash, words.first)
    around = sequence_hash(words.hash, 2 * MARGIN + 1)
    inner = (at >= MARGIN) & (at - MARGIN < len(around))
    name, at = name[inner], at[inner]
    # The lowest rank wins; the words around the symbol tell equal ranks, and later the keys, apart.
    ranked = np.full(len(words.hash), _NEVER)
    ranked[at] = (mix(name) >> np.uint64(48) << np.uint64(48)) | (around[at - MARGIN] >> np.uint64(16))
    lowest = _sliding(ranked, _STARTS, np.minimum)
    keys = lowest[starts + MARGIN]
    valid = np.zeros(len(lowest), np.uint64)
    valid[starts + MARGIN] = keys
    padded = np.concatenate([np.zeros(_STARTS - 1, np.uint64), valid, np.zeros(_STARTS - 1, np.uint64)])
    chosen = _sliding(padded, _STARTS, np.maximum) == ranked
    return starts, mix(keys), mix(ranked[chosen & (ranked != _NEVER)])


def _repeated_windows(words: Words, marks: bytes) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of the windows whose key is marked in the filter."""
    starts, keys, _ = window_keys(words)
    starts = starts[is_marked(marks, keys)]
    return starts, sequence_hash(words.hash, WINDOW, seed=1)[starts] if len(starts) else np.zeros(0, np.uint64)


def _chosen_keys(batch) -> np.ndarray:
    return window_keys(find_words(*text_bytes(batch.column("text")), SPACED))[2]


def _table_words(texts: pa.Table) -> tuple[np.ndarray, np.ndarray, Words]:
    data, offsets = text_bytes(texts.column("text").combine_chunks())
    return data, offsets, find_words(data, offsets, SPACED)


def _answer(table: pa.Table) -> pa.Table:
    """Which of the windows that each part asked about occur twice or more in all parts together."""
    asked = [decode_sorted(x) for x in table.column("windows").to_pylist()]
    twice = [np.unpackbits(np.frombuffer(x, np.uint8))[: len(k)] for x, k in zip(table.column("twice").to_pylist(), asked)]
    known, where = np.unique(np.concatenate(asked), return_inverse=True)
    repeated = np.bincount(where, 1 + np.concatenate(twice), len(known)) > 1
    ends = np.cumsum([len(x) for x in asked])
    replies = [np.packbits(repeated[where[b - len(x) : b]]).tobytes() for x, b in zip(asked, ends)]
    return pa.table(
        {"part": table.column("part"), "range": table.column("range"), "size": pa.array([len(x) for x in asked]), "repeated": pa.array(replies, pa.binary())}
    )


def without_words(data: np.ndarray, offsets: np.ndarray, words: Words, keep: np.ndarray) -> list[str]:
    """Each text's kept words, joined by single spaces."""
    start, end = words.start[keep], words.end[keep]
    change = np.zeros(len(data) + 2, np.int8)
    change[start] += 1
    last = np.zeros(len(data) + 1, bool)
    last[offsets] = True
    gap = end[~last[end]]
    np.subtract.at(change, end + ~last[end], 1)
    out = data.copy()
    out[gap] = 0x20
    taken = np.cumsum(change[: len(data)], dtype=np.int8).astype(bool)
    at = np.concatenate([[0], np.cumsum(taken)])[offsets]
    raw = out[taken].tobytes()
    return [raw[a:b].rstrip(b" ").decode() for a, b in zip(at[:-1].tolist(), at[1:].tolist())]


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: id, n_words, n_removed and the text that stays.

    A word goes if a window of 35 words around it occurs anywhere else, in
    the same text too, before anything is removed; so all occurrences go.  Kept
    words are joined by single spaces.  Null and empty texts have no words.
    Repeated rows are repeats of their text.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    dealt, parts = deal_texts(texts)
    ranges = filter_ranges(parts)
    marked = spark.sparkContext.broadcast(mark_repeated(texts, _chosen_keys, ranges))

    def ask(table: pa.Table) -> pa.Table:
        _, hashes = _repeated_windows(_table_words(table)[2], marked.value)
        distinct, times = np.unique(hashes, return_counts=True)
        cuts = range_cuts(distinct, ranges, 64)
        part = table.column("part")[0].as_py()
        rows = [
            (part, r, encode_sorted(distinct[a:b]), np.packbits(times[a:b] > 1).tobytes())
            for r, (a, b) in enumerate(zip(cuts[:-1], cuts[1:]))
            if b > a
        ]
        kinds = [("part", pa.int64()), ("range", pa.int64()), ("windows", pa.binary()), ("twice", pa.binary())]
        return pa.table([pa.array([r[i] for r in rows], t) for i, (_, t) in enumerate(kinds)], schema=pa.schema(kinds))

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        data, offsets, words = _table_words(table)
        starts, hashes = _repeated_windows(words, marked.value)
        replies = sorted(zip(*(answers.column(c).to_pylist() for c in ("range", "size", "repeated"))))
        bits = [np.unpackbits(np.frombuffer(x, np.uint8))[:n] for _, n, x in replies]
        change = np.zeros(len(words.hash) + 1, np.int64)
        if len(starts):
            _, where = np.unique(hashes, return_inverse=True)
            starts = starts[np.concatenate(bits).astype(bool)[where]]
            change[starts] += 1
            change[starts + WINDOW] -= 1
        keep = np.cumsum(change[:-1]) == 0
        kept = np.concatenate([[0], np.cumsum(keep)])[words.first]
        counts = np.diff(words.first)
        return pa.table(
            [table.column("id"), pa.array(counts), pa.array(counts - np.diff(kept)), pa.array(without_words(data, offsets, words, keep), pa.string())],
            names=["id", "n_words", "n_removed", "text"],
        )

    answers = (
        dealt.groupBy("part")
        .applyInArrow(ask, "part long, range long, windows binary, twice binary")
        .groupBy("range")
        .applyInArrow(_answer, "part long, range long, size long, repeated binary")
    )
    id_type = texts.schema["id"].dataType.simpleString()
    return (
        dealt.groupBy("part")
        .cogroup(answers.groupBy("part"))
        .applyInArrow(remove, f"id {id_type}, n_words long, n_removed long, text string")
        .withColumnsRenamed({"id": id_column, "text": text_column})
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 35 words or more that occur twice."""
    return remove_repeated_passages(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )
