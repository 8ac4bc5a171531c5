"""Phrases of two to four words that occur together far more often than apart.

Texts are taken as a weighted de Bruijn graph for each language: an edge is a
run of four words, a node the three words that two edges share.  Only the
longest run at each word is shuffled and counted.  Every shorter count follows
from it: a run occurs as often as the edges that begin with it, plus the
places where a piece of text ends too early for an edge.

A run stops early at a pair of words that is rare in the whole corpus, since no
phrase of interest goes over it.  Frequent pairs are known from a bit table of
fixed size; a rare pair that shares its bit only makes a run longer.

A node that nearly always continues along one edge is part of that longer
phrase and is folded into it, as are all phrases inside.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.llm.words import column_words, mix, sequence_hash, text_bytes, text_slices, word_rule
from featurelake.session import ensure_checkpoint_dir, ship_package
from featurelake.sources.tables import read_table

LONGEST = 4
LEAST_COUNT = 30
# A phrase is folded into a longer one that accounts for this share of it.
FOLD_PERCENT = 80
TOP = 2000
NO_LANGUAGE = "und"
# Phrases of a language are first ranked in so many parts.
RANK_PARTS = 64
TABLE_BITS = 27
SLICE_BYTES = 8 << 20
# Runs spelled out at a time: as Python values they take far more memory than in arrays.
RUNS_AT_ONCE = 1 << 16

PIECE_ENDS = b".,;:!?\n\v\f\r"
IN_PIECES = word_rule(b" \t" + PIECE_ENDS, fold_case=True)
_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[list(PIECE_ENDS)] = True
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32


def _words_and_pairs(batch: pa.RecordBatch):
    """A batch's bytes and words, each word's language, its pair's hash, and whether its piece goes on behind it."""
    data, offsets = text_bytes(batch.column("text"))
    words = column_words(batch.column("text"), IN_PIECES)
    coded = batch.column("lang").dictionary_encode()
    names = coded.dictionary.to_pylist()
    seeds = np.array([xxhash.xxh64_intdigest(x.encode()) for x in names] or [0], np.uint64)
    language = np.repeat(coded.indices.to_numpy(), np.diff(words.first))
    goes_on = np.zeros(len(words.start), bool)
    pairs = np.zeros(len(words.start), np.uint64)
    if len(words.start) > 1:
        ends = np.flatnonzero(_ENDS_PIECE[data])
        goes_on[:-1] = np.searchsorted(ends, words.end[:-1]) == np.searchsorted(ends, words.start[1:])
        last = words.first[1:][np.diff(words.first) > 0] - 1
        goes_on[last] = False
        pairs[:-1] = mix(sequence_hash(words.hash, 2) + seeds[language[:-1]])
    return data, words, names, language, seeds, pairs, goes_on


def _count_pairs(batches):
    for batch in text_slices(batches, "text", SLICE_BYTES):
        *_, pairs, goes_on = _words_and_pairs(batch)
        distinct, times = np.unique(pairs[goes_on], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(times)], names=["pair", "n"])


def _frequent_pairs(texts: DataFrame, least: int) -> np.ndarray:
    """A table of 2 ** TABLE_BITS bits with one set for every pair of words that occurs ``least`` times."""
    bit = F.shiftrightunsigned("pair", 64 - TABLE_BITS)
    rows = (
        texts.mapInArrow(_count_pairs, "pair long, n long")
        .groupBy("pair")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= least)
        .groupBy(F.shiftright(bit, 6).alias("place"))
        .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(pair, {64 - TABLE_BITS}) & 63 as int))")).alias("bits"))
        .toArrow()
    )
    # At most 2 ** (TABLE_BITS - 6) rows, whatever the input.
    table = np.zeros(1 << (TABLE_BITS - 6), np.int64)
    table[rows.column("place").to_numpy()] = rows.column("bits").to_numpy()
    return table.view(np.uint64)


def _is_frequent(table: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    bit = pairs >> np.uint64(64 - TABLE_BITS)
    return (table[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)


def _longest_runs(table):
    """Count the longest run of up to four words at every word, spelled with single spaces."""

    def count(batches):
        for batch in text_slices(batches, "text", SLICE_BYTES):
            data, words, names, language, seeds, pairs, goes_on = _words_and_pairs(batch)
            if not len(words.start):
                continue
            linked = goes_on & _is_frequent(table.value, pairs)
            size = np.ones(len(linked), np.int64)
            key, longer = words.hash + seeds[language], np.ones(len(linked), bool)
            for step in range(1, LONGEST):
                longer[: len(linked) - step + 1] &= linked[step - 1 :]
                longer[len(linked) - step :] = False
                size += longer
                key = np.where(longer, mix(key + np.uint64(step)) + np.roll(words.hash, -step), key)
            _, every, counts = np.unique(mix(key), return_index=True, return_counts=True)
            plain = _FOLDED[data].tobytes()
            for low in range(0, len(every), RUNS_AT_ONCE):
                at, times = every[low : low + RUNS_AT_ONCE], counts[low : low + RUNS_AT_ONCE]
                spans = zip(words.start[at].tolist(), words.end[at + size[at] - 1].tolist(), size[at].tolist())
                runs = [b" ".join(plain[a:b].split()) if n > 1 else plain[a:b] for a, b, n in spans]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(names, pa.string()).take(pa.array(language[at])),
                        pa.array(runs, pa.binary()).cast(pa.string()),
                        pa.array(size[at].astype(np.int32)),
                        pa.array(times),
                    ],
                    names=["lang", "run", "size", "n"],
                )

    return count


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT) -> tuple[DataFrame, DataFrame]:
    """Exact counts of phrases of one to four words, and the number of words of each language.

    ``docs`` has the columns lang and text.  The first table holds (lang,
    phrase, size, n) of phrases that occur at least ``least`` times.
    """
    ship_package(docs.sparkSession)
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(
        F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), F.col("text").cast("string").alias("text")
    )
    table = docs.sparkSession.sparkContext.broadcast(_frequent_pairs(texts, least))
    runs = (
        texts.mapInArrow(_longest_runs(table), "lang string, run string, size int, n long")
        .groupBy("lang", "run", "size")
        .agg(F.sum("n").alias("n"))
        .checkpoint()
    )
    counted = [runs.where(F.col("size") == LONGEST).select("lang", "run", "n")]
    for size in range(LONGEST - 1, 0, -1):
        ended = runs.where(F.col("size") == size).select("lang", "run", "n")
        flow = counted[-1].select("lang", F.substring_index("run", " ", size).alias("run"), "n")
        counted.append(flow.union(ended).groupBy("lang", "run").agg(F.sum("n").alias("n")).checkpoint())
    frequent = [
        rows.where(F.col("n") >= least).select("lang", F.col("run").alias("phrase"), F.lit(LONGEST - i).alias("size"), "n")
        for i, rows in enumerate(counted)
    ]
    phrases = frequent[0]
    for rows in frequent[1:]:
        phrases = phrases.union(rows)
    return phrases, counted[-1].groupBy("lang").agg(F.sum("n").alias("n_words"))


def collocations(docs: DataFrame, least: int = LEAST_COUNT, fold_percent: int = FOLD_PERCENT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    A-Z are taken as a-z, and no phrase goes over punctuation or a line's end.
    ``a`` counts the phrase; ``l`` and ``r`` count its two parts at the cut that
    makes the score, 2000000 * a / (l + r) rounded down, lowest (of equal ones,
    the first); ``n`` counts the language's words.  Phrases that a longer one
    accounts for to ``fold_percent`` are left out.  Equal scores are ordered by
    ``a``, then by the phrase's bytes.  A null lang is ``und``, a null text
    empty; repeated rows count each time; an empty table gives an empty result.
    """
    phrases, totals = phrase_counts(docs, least)
    phrases = phrases.checkpoint()
    exact = lambda c: F.col(c).cast("decimal(20,0)")

    candidates = phrases.where("size > 1")
    words = F.split("phrase", " ")
    inner = F.expr(
        "flatten(transform(sequence(2, size - 1), k -> transform(sequence(1, size - k + 1), i -> "
        "array_join(slice(words, i, k), ' '))))"
    )
    inside = (
        candidates.where("size > 2")
        .withColumn("words", words)
        .select("lang", "n", F.explode(inner).alias("phrase"))
        .groupBy("lang", "phrase")
        .agg(F.max("n").alias("longer"))
    )
    own = (
        candidates.join(inside, ["lang", "phrase"], "left")
        .where(F.col("longer").isNull() | (exact("longer") * 100 < exact("n") * fold_percent))
        .select("lang", "phrase", "size", F.col("n").alias("a"))
    )
    part = lambda name, count: phrases.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    cut = own.withColumn("k", F.explode(F.expr("sequence(1, size - 1)"))).select(
        "*",
        F.expr("substring_index(phrase, ' ', k)").alias("first"),
        F.expr("substring_index(phrase, ' ', k - size)").alias("rest"),
    )
    scored = (
        cut.join(part("first", "l"), ["lang", "first"])
        .join(part("rest", "r"), ["lang", "rest"])
        .withColumn("score", F.expr("(cast(a as decimal(20,0)) * 2000000) div (cast(l as decimal(20,0)) + r)"))
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    )
    order = "ORDER BY score DESC, a DESC, phrase"
    parts = F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS))
    in_part = F.expr(f"row_number() OVER (PARTITION BY lang, part {order})")
    overall = F.expr(f"row_number() OVER (PARTITION BY lang {order})")
    return (
        scored.withColumn("part", parts)
        .withColumn("place", in_part)
        .where(F.col("place") <= top)
        .withColumn("rank", overall)
        .where(F.col("rank") <= top)
        .join(totals, "lang")
        .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", F.col("n_words").alias("n"), F.col("score").cast("long"))
    )


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The first 2,000 phrases of every language of all documents."""
    return collocations(read_table(spark, folder, "documents"))
