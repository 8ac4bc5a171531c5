"""Bigram language-model scores for a corpus, from counts over the corpus itself.

Documents are dealt into parts of a bounded size.  Each part asks for the
counts of just those words and pairs that it holds: it sends their sorted
hashes, cut by hash range, and each range adds up what all parts have counted
and answers every part in the order in which it asked.  A part then builds a
compact trie of its own n-grams and scores its texts with it.  So no task and
no broadcast holds the whole model, and all of the corpus is counted.

Probabilities of pairs lean on those of words: P(w|u) = (c(uw) + M P(w)) /
(c(u) + M).  Unseen words together get the share of words seen once.  Each has
an equal part of it, by an estimate of how many words were not seen.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.llm.elias_fano import BigramTrie, decode_sorted, encode_sorted
from featurelake.llm.parts import deal_texts, range_cuts
from featurelake.llm.words import SPACED_FOLDED, column_words, mix
from featurelake.session import ensure_checkpoint_dir, ship_package
from featurelake.sources.tables import read_table

# M in the formula above: how many sightings the word probabilities are worth.
PRIOR = 5.0
# Hashes of n-grams keep 56 bits.
_SHIFT = np.uint64(8)
_END = mix(np.array([0x5F454E44], np.uint64))[0]


def _tokens(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens (each text's words, then an end), and where each text's tokens begin."""
    columns = [column_words(chunk, SPACED_FOLDED) for chunk in texts.chunks]
    counts = np.concatenate([np.diff(c.first) for c in columns]) if columns else np.zeros(0, np.int64)
    first = np.concatenate([[0], np.cumsum(counts + 1)])
    out = np.full(int(first[-1]), _END, np.uint64)
    words = np.ones(len(out), bool)
    words[first[1:] - 1] = False
    out[words] = np.concatenate([c.hash for c in columns]) if columns else out[words]
    return out >> _SHIFT, first


def _pairs(tokens: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of neighbouring tokens of one text, and the place of each pair's second token."""
    second = np.ones(len(tokens), bool)
    second[first[:-1]] = False
    at = np.flatnonzero(second)
    return mix(tokens[at - 1] * np.uint64(0x9E3779B97F4A7C15) + tokens[at]) >> _SHIFT, at


def pack_counts(counts: np.ndarray) -> bytes:
    """Counts as one byte each; those of 255 or more follow in full."""
    large = counts[counts >= 255].astype("<u8")
    return zlib.compress(np.minimum(counts, 255).astype(np.uint8).tobytes() + large.tobytes() + len(large).to_bytes(8, "little"), 1)


def unpack_counts(data: bytes) -> np.ndarray:
    data = zlib.decompress(data)
    end = len(data) - 8
    large = int.from_bytes(data[end:], "little")
    counts = np.frombuffer(data, np.uint8, end - 8 * large).astype(np.int64)
    counts[counts == 255] = np.frombuffer(data, "<u8", large, end - 8 * large)
    return counts


def _ask(ranges: int):
    """The n-grams of a part with its own training counts, one row per level and hash range."""

    def ask(table: pa.Table) -> pa.Table:
        tokens, first = _tokens(table.column("text"))
        held = np.repeat(table.column("held_out").to_numpy(), np.diff(first))
        pairs, at = _pairs(tokens, first)
        part, rows = table.column("part")[0].as_py(), []
        for level, (grams, learn) in enumerate(((tokens, ~held), (pairs, ~held[at]))):
            known, where = np.unique(grams, return_inverse=True)
            counts = np.bincount(where, learn, len(known)).astype(np.int64)
            cuts = range_cuts(known, ranges, 56)
            for r, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                if b > a:
                    rows.append((part, level, r, encode_sorted(known[a:b], tight=True), pack_counts(counts[a:b])))
        return pa.table([pa.array(x, t) for x, t in zip(zip(*rows), _ASK.types)], schema=_ASK)

    return ask


_ASK = pa.schema(
    [("part", pa.int64()), ("level", pa.int32()), ("range", pa.int32()), ("grams", pa.binary()), ("counts", pa.binary())]
)
_ANSWER = pa.schema(
    [("part", pa.int64()), ("level", pa.int32()), ("range", pa.int32()), ("counts", pa.binary()),
     ("tokens", pa.int64()), ("distinct", pa.int64()), ("once", pa.int64()), ("twice", pa.int64())]
)


def _answer(table: pa.Table) -> pa.Table:
    """Add up the counts of one hash range over all parts; every part gets those it asked for."""
    asked = [decode_sorted(x) for x in table.column("grams").to_pylist()]
    known, where = np.unique(np.concatenate(asked), return_inverse=True)
    own = np.concatenate([unpack_counts(x) for x in table.column("counts").to_pylist()])
    total = np.bincount(where, own, len(known)).astype(np.int64)
    ends = np.cumsum([len(x) for x in asked])
    replies = [pack_counts(total[where[b - len(x) : b]]) for x, b in zip(asked, ends)]
    rest = [0] * (len(asked) - 1)
    sums = [[int(x), *rest] for x in (total.sum(), (total > 0).sum(), (total == 1).sum(), (total == 2).sum())]
    columns = [table.column("part"), table.column("level"), table.column("range"), replies, *sums]
    return pa.table([c if isinstance(c, pa.ChunkedArray) else pa.array(c, t) for c, t in zip(columns, _ANSWER.types)], schema=_ANSWER)


def unseen_probability(total: int, once: int, twice: int) -> tuple[float, float]:
    """Probability of all unseen words together, and of each one.

    Their number is estimated from the words seen once and twice (Chao's
    estimate), but so that none is likelier than a word seen once.
    """
    once = max(once, 1)
    together = once / (total + 1)
    kinds = max(once * (once - 1) / (2 * (twice + 1)), once * (total + 1) / max(total + 1 - once, 1))
    return together, together / kinds


def _score(total: int, distinct: int, once: int, twice: int):
    """Score the texts of a part with a trie of its own n-grams."""

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        tokens, first = _tokens(texts.column("text"))
        pairs, at = _pairs(tokens, first)
        rows = sorted(zip(*(answers.column(c).to_pylist() for c in ("level", "range", "counts"))), key=lambda r: r[:2])
        counts = [np.concatenate([unpack_counts(c) for k, _, c in rows if k == level] or [np.zeros(0, np.int64)]) for level in (0, 1)]
        _, word = np.unique(tokens, return_inverse=True)
        _, place, pair = np.unique(pairs, return_index=True, return_inverse=True)
        seen = counts[0]
        # Every word of the part has a rank in the trie, unseen ones too.
        unseen, each = unseen_probability(total, once, twice)
        p_word = np.where(seen > 0, (1 - unseen) * seen / max(total, 1), each)
        u, w = word[at[place] - 1], word[at[place]]
        keep = np.flatnonzero(counts[1] > 0)
        keep = keep[np.lexsort((w[keep], u[keep]))]
        u, w = u[keep], w[keep]
        p_pair = (counts[1][keep] + PRIOR * p_word[w]) / (seen[u] + PRIOR)
        logs = [np.log10(np.clip(p, 1e-15, 1)) for p in (p_word, PRIOR / (seen + PRIOR), p_pair)]
        trie = BigramTrie(len(seen), u, w, *logs)
        value = np.empty(len(tokens))
        value[first[:-1]] = trie.log_word(word[first[:-1]])
        value[at] = trie.log_probability(word[at - 1], word[at])
        base = np.log10((seen + 1) / (total + distinct + 1))[word]
        sums = [np.add.reduceat(x, first[:-1]) for x in (value, base, (seen > 0)[word].astype(np.int64))]
        return pa.table(
            [texts.column("id"), texts.column("held_out"), pa.array(np.diff(first)), pa.array(sums[2]), pa.array(sums[1]), pa.array(sums[0])],
            names=["id", "held_out", "n_tokens", "n_known", "base_score", "score"],
        )

    return score


def score_corpus(docs: DataFrame, held_out, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every row's whole text; rows where ``held_out`` is true are not learned from.

    Returns id, held_out, n_tokens, n_known, train_tokens, base_score (words
    alone, one added to each count) and score, both as log10 probabilities.
    Null and empty texts consist of the end token.  Repeated rows are learned
    from and returned as often as they occur.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    texts = docs.select(
        F.col(id_column).alias("id"),
        F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
    )
    dealt, parts = deal_texts(texts)
    answers = (
        dealt.groupBy("part")
        .applyInArrow(_ask(parts), "part long, level int, range int, grams binary, counts binary")
        .groupBy("level", "range")
        .applyInArrow(_answer, "part long, level int, range int, counts binary, tokens long, distinct long, once long, twice long")
        .checkpoint()
    )
    sums = answers.where("level = 0").agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "distinct", "once", "twice"))).first()
    id_type = texts.schema["id"].dataType.simpleString()
    return (
        dealt.groupBy("part")
        .cogroup(answers.select("part", "level", "range", "counts").groupBy("part"))
        .applyInArrow(
            _score(*sums), f"id {id_type}, held_out boolean, n_tokens long, n_known long, base_score double, score double"
        )
        .select(F.col("id").alias(id_column), "held_out", "n_tokens", "n_known", F.lit(sums[0]).cast("long").alias("train_tokens"), "base_score", "score")
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents, learning from six sevenths of them by a checksum of their ids."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_corpus(read_table(spark, folder, "documents"), held_out)
