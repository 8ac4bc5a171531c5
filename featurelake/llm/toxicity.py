"""Toxicity scores from a factorization machine over hashed terms.

A text's score adds a weight per term and an interaction per pair of terms
(the dot product of their factor vectors), so a pair such as an insult next to
the mention of a group can weigh more than its parts.  The model is fitted on
a bounded sample of labelled texts; scoring reads every text in whole.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from featurelake.llm.words import ALPHANUMERIC_FOLDED, column_words, text_slices
from featurelake.session import ship_package
from featurelake.sources.tables import read_table

TERMS = 1 << 18
FACTORS = 4
# At most so many labelled texts are used for fitting; those with the lowest hash of their id.
SAMPLE = 20_000
# Terms in fewer sampled texts carry no weight.
FEWEST_TEXTS = 4
# Terms count only if the label differs among their texts by so many standard deviations
# from its overall share; else the many chance terms of a sample outweigh the telling ones.
LEAST_DEVIATION = 5.0
# Small samples are passed over more often, until so many steps are made.
FEWEST_STEPS = 1_500


class Machine(NamedTuple):
    bias: float
    weight: np.ndarray
    factor: np.ndarray


def hashed_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed terms of each text, and where each text's terms begin."""
    words = column_words(column, ALPHANUMERIC_FOLDED)
    texts = len(words.first) - 1
    owner = np.repeat(np.arange(texts), np.diff(words.first))
    keys = np.unique(owner * TERMS + (words.hash % np.uint64(TERMS)).astype(np.int64))
    return keys % TERMS, np.searchsorted(keys, np.arange(texts + 1) * TERMS)


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    return total[first[1:]] - total[first[:-1]]


def margins(model: Machine, terms: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The machine's output for each text before the logistic function."""
    v = model.factor[terms]
    pairs = 0.5 * (_sums(v, first) ** 2 - _sums(v * v, first)).sum(axis=1)
    return model.bias + _sums(model.weight[terms], first) + pairs


def fit_machine(
    terms: np.ndarray, first: np.ndarray, label: np.ndarray, epochs: int = 12, step: float = 0.05, seed: int = 7
) -> Machine:
    """Fit by mini-batches with per-weight step sizes (Adagrad); both classes weigh the same in total."""
    rng = np.random.default_rng(seed)
    texts = np.bincount(terms, minlength=TERMS)
    share = float(np.clip(label.mean(), 1e-6, 1 - 1e-6)) if len(label) else 0.5
    marked = np.bincount(terms, np.repeat(label, np.diff(first)), TERMS)
    deviation = np.abs(marked - share * texts) / np.sqrt(np.maximum(texts, 1) * share * (1 - share))
    used = np.flatnonzero((texts >= FEWEST_TEXTS) & (deviation >= LEAST_DEVIATION))
    slot = np.full(TERMS, -1)
    slot[used] = np.arange(len(used))
    w, v = np.zeros(len(used)), rng.normal(0, 0.01, (len(used), FACTORS))
    seen_w, seen_v = np.full(len(used), 1e-6), np.full((len(used), FACTORS), 1e-6)
    cost = np.where(label == 1, 0.5 / share, 0.5 / (1 - share))
    # Where no term tells the classes apart, the score is the share of the toxic, with one more text of each and one clean.
    bias, seen_bias = float(np.log((label.sum() + 1) / (len(label) - label.sum() + 2))), 1e-6
    batches = max(1, -(-len(label) // 256))
    for _ in range(max(epochs, -(-FEWEST_STEPS // batches)) if len(used) else 0):
        order = rng.permutation(len(label))
        for at in range(0, len(order), 256):
            rows = order[at : at + 256]
            counts = first[rows + 1] - first[rows]
            begin = np.cumsum(counts) - counts
            x = slot[terms[np.arange(int(counts.sum())) + np.repeat(first[rows] - begin, counts)]]
            row = np.repeat(np.arange(len(rows)), counts)[x >= 0]
            x = x[x >= 0]
            bounds = np.searchsorted(row, np.arange(len(rows) + 1))
            vx = v[x]
            total = _sums(vx, bounds)
            out = bias + _sums(w[x], bounds) + 0.5 * (total**2 - _sums(vx * vx, bounds)).sum(axis=1)
            error = (1 / (1 + np.exp(-np.clip(out, -30, 30))) - label[rows]) * cost[rows] / len(rows)
            touched, where = np.unique(x, return_inverse=True)
            each = error[row]
            # Counting nothing gives whole numbers, which the next lines could not add to.
            sums = lambda values: np.bincount(where, values, len(touched)).astype(float)
            grad_w = sums(each) + 1e-6 * w[touched]
            pull = each[:, None] * (total[row] - vx)
            grad_v = np.stack([sums(pull[:, k]) for k in range(FACTORS)], 1)
            grad_v += 1e-5 * v[touched]
            seen_w[touched] += grad_w**2
            seen_v[touched] += grad_v**2
            w[touched] -= step * grad_w / np.sqrt(seen_w[touched])
            v[touched] -= 0.2 * step * grad_v / np.sqrt(seen_v[touched])
            seen_bias += error.sum() ** 2
            bias -= step * error.sum() / np.sqrt(seen_bias)
    weight, factor = np.zeros(TERMS, np.float32), np.zeros((TERMS, FACTORS), np.float32)
    weight[used], factor[used] = w, v
    return Machine(float(bias), weight, factor)


def held_out(id_column: str = "doc_id", folds: int = 5):
    """True for ids kept out of fitting: crc32 of the id as text is divisible by ``folds``."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds == 0


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Machine:
    """Fit on at most ``sample`` labelled texts outside the held-out ids.

    Labels other than 0 and 1 are ignored.  Without any label, or any
    term that tells them apart, all texts get the same score; with no label it is one third.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & ~held_out()).select("doc_id", "toxic").distinct()
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")

    def terms_of(batches):
        for batch in text_slices(batches, "text"):
            terms, first = hashed_terms(batch.column("text"))
            packed = [terms[a:b].astype("<i4").tobytes() for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("toxic").cast(pa.int32()), pa.array(packed, pa.binary())],
                names=["doc_id", "toxic", "terms"],
            )

    id_type = texts.schema["doc_id"].dataType.simpleString()
    found = texts.mapInArrow(terms_of, f"doc_id {id_type}, toxic int, terms binary").toArrow()
    rows = sorted(zip(found["doc_id"].to_pylist(), found["terms"].to_pylist(), found["toxic"].to_pylist()))
    sizes = np.array([len(r[1]) // 4 for r in rows], np.int64)
    terms = np.frombuffer(b"".join(r[1] for r in rows), "<i4").astype(np.int64)
    return fit_machine(terms, np.concatenate([[0], np.cumsum(sizes)]), np.array([r[2] for r in rows], np.int64))


def score_toxicity(docs: DataFrame, model: Machine, into: str = "score") -> DataFrame:
    """Add the column ``into`` with a score (0 to 1) to all rows of ``docs``; null and empty texts are scored by the bias alone.

    A column of that name is replaced.  Every other column and row stays as it is.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))
    kept = docs.drop(into)

    def score(batches):
        machine = Machine(*shared.value)
        for batch in text_slices(batches, "text"):
            out = margins(machine, *hashed_terms(batch.column("text")))
            values = 1 / (1 + np.exp(-np.clip(out, -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values)], names=[*batch.schema.names, into])

    return kept.mapInArrow(score, StructType([*kept.schema.fields]).add(into, DoubleType()))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, from a model that saw no held-out label."""
    ship_package(spark)
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read_table(spark, folder, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
