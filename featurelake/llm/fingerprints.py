"""MinHash fingerprints of documents, and near-duplicate pairs found through their bands.

Each text is the set of its five-word shingles.  A fingerprint keeps, for each
of 128 universal hash functions, 16 bits of the smallest hash in the set, as
base64 text.  The share of equal places estimates how alike two sets are.
"""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from featurelake.llm.components import connected_components
from featurelake.llm.near_duplicates import in_cells, key_runs
from featurelake.llm.parts import filter_ranges, is_marked, mark_repeated
from featurelake.llm.words import SPACED_FOLDED, column_words, mix, shingle_sets, text_bytes, text_slices
from featurelake.session import ensure_checkpoint_dir, ship_package

SHINGLE_WORDS = 5
PERMUTATIONS = 128
BAND_ROWS = 4
SIMILAR = 0.8
# Permutations are taken over so many shingles at a time, which keeps the products in cache.
_SHINGLES_AT_ONCE = 1 << 13
_BANDS = PERMUTATIONS // BAND_ROWS
_BANDS_A_RANGE = 1 << 20
# Up to so many ids of similar documents go to every task, so that the texts of all others need not be moved.
_IDS_SENT = 1_000_000

_MULTIPLY = (mix(np.arange(1, PERMUTATIONS + 1, dtype=np.uint64)) >> np.uint64(32)) | np.uint64(1)
_ADD = mix(np.arange(1001, PERMUTATIONS + 1001, dtype=np.uint64)) >> np.uint64(32)


def minima(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per set, the smallest value of (a * x + b) mod 2**32 for each permutation (a, b).

    Empty sets give the largest value throughout.
    """
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    a, b = _MULTIPLY.astype(np.uint32), _ADD.astype(np.uint32)
    out = np.full((len(first) - 1, PERMUTATIONS), np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(low), _SHINGLES_AT_ONCE):
        part = low[at : at + _SHINGLES_AT_ONCE]
        sets = np.arange(np.searchsorted(first, at, side="right") - 1, np.searchsorted(first, at + len(part)))
        sets = sets[first[sets + 1] > np.maximum(first[sets], at)]
        starts = np.maximum(first[sets], at) - at
        for k in range(PERMUTATIONS):
            values = part * a[k]
            values += b[k]
            out[sets, k] = np.minimum(out[sets, k], np.minimum.reduceat(values, starts))
    return out


def add_fingerprints(docs: DataFrame, columns: dict[str, str], read=None, schema: StructType | None = None) -> DataFrame:
    """Add one fingerprint column per text column: ``columns`` maps text column to new column.

    Equal texts have equal fingerprints; null, empty and wordless texts all have
    that of the empty set, and shorter texts that of their whole word sequence.
    The text columns are dropped, all else stays.  A column with a new name is replaced.
    For texts that are stored in another form, ``read`` turns the Arrow batches of
    ``docs`` into batches with the columns of ``schema``.
    """
    ship_package(docs.sparkSession)
    kept = docs.drop(*(c for c in columns.values() if c not in columns))
    rest = [f for f in (schema or kept.schema).fields if f.name not in columns]

    def fingerprint(batches):
        for batch in text_slices(read(batches) if read else batches, next(iter(columns)), 2 << 20):
            made = []
            for text in columns:
                sets = shingle_sets(column_words(batch.column(text), SPACED_FOLDED), SHINGLE_WORDS)
                short = minima(*sets).astype("<u2")
                made.append(pa.array([base64.b64encode(row.tobytes()).decode() for row in short], pa.string()))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in rest), *made], names=[*(f.name for f in rest), *columns.values()]
            )

    schema = StructType([*rest])
    for name in columns.values():
        schema = schema.add(name, StringType())
    return kept.mapInArrow(fingerprint, schema)


def likeness(left: list[str], right: list[str]) -> np.ndarray:
    """Estimated Jaccard similarity (0 to 1) of fingerprints, pair by pair."""
    x, y = (np.frombuffer(b"".join(map(base64.b64decode, side)), "<u2").reshape(-1, PERMUTATIONS) for side in (left, right))
    return (x == y).mean(axis=1)


def _pairs_in_cell(similarity: float):
    """Compare the sets of a cell's rows; one similar pair is given for any two groups that have one."""

    def compare(batches):
        for rows in key_runs(batches, "cell"):
            groups = np.unique(rows.column("component").to_numpy(), return_inverse=True)[1]
            if not groups.any():
                continue
            sets = [np.frombuffer(x, np.uint64) for x in rows.column("shingles").to_pylist()]
            sizes = np.array([len(x) for x in sets])
            _, value, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
            shared = times[value] > 1
            owner, column = np.repeat(np.arange(len(sets)), sizes)[shared], (np.cumsum(times > 1) - 1)[value[shared]]
            common = np.zeros((len(sets), len(sets)))
            for at in range(0, int((times > 1).sum()), 4096):
                inside = (column >= at) & (column < at + 4096)
                part = np.zeros((len(sets), 4096), np.float32)
                part[owner[inside], column[inside] - at] = 1
                common += part @ part.T
            jaccard = common / (sizes[:, None] + sizes[None, :] - common)
            x, y = np.nonzero((jaccard >= similarity) & (groups[:, None] < groups[None, :]))
            one = np.unique(groups[x] * len(sets) + groups[y], return_index=True)[1]
            x, y = x[one], y[one]
            ids = rows.column("id").combine_chunks()
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(x)), ids.take(pa.array(y)), pa.array(jaccard[x, y])], names=["x", "y", "jaccard"])

    return compare


def fewest_equal(similarity: float) -> int:
    """Equal places of two fingerprints below which sets so alike are not to be expected (five standard deviations and a half)."""
    return int(PERMUTATIONS * similarity - 5.5 * (PERMUTATIONS * similarity * (1 - similarity)) ** 0.5)


def _band_keys(column: pa.Array) -> np.ndarray:
    """A hash per band of each packed fingerprint, which ends in the band's number."""
    places = text_bytes(column)[0].view(np.uint64).reshape(-1, _BANDS)
    number = np.arange(_BANDS, dtype=np.uint64)
    return mix(mix(places) + number + np.uint64(1)) // np.uint64(_BANDS) * np.uint64(_BANDS) + number


def _with_possible_partner(fewest: int):
    """Rows of a cell whose fingerprint has ``fewest`` places in common with that of a row in another group.

    A pair counts in the first band that it shares, so that its sets meet once.
    """

    def find(batches):
        for rows in key_runs(batches, "cell"):
            groups = rows.column("component").to_numpy()
            if (groups == groups[0]).all():
                continue
            places = np.frombuffer(b"".join(rows.column("places").to_pylist()), "<u2").reshape(-1, PERMUTATIONS)
            number = rows.column("band")[0].as_py() % _BANDS
            near = np.zeros(len(groups), bool)
            for i in range(len(groups)):
                equal = places == places[i]
                first = equal.reshape(-1, _BANDS, BAND_ROWS).all(axis=2).argmax(axis=1)
                near[i] = ((equal.sum(axis=1) >= fewest) & (groups != groups[i]) & (first == number)).any()
            if near.any():
                yield from rows.select(["cell", "id", "component"]).filter(pa.array(near)).to_batches()

    return find


def similar_pairs(docs: DataFrame, similarity: float = SIMILAR, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pairs (a, b, jaccard) of documents at least ``similarity`` alike that connect all similar documents.

    Documents with equal shingle sets are linked to the smallest id of them,
    which alone is compared further.  Fingerprints are cut into bands of four
    places, and those that occur once are left out early; a bucket of equal
    bands links its members to the smallest id.  Pairs whose fingerprints come
    near each other are verified on the whole shingle sets.  Two members can be
    alike but both unlike the smallest, so buckets that still hold several
    groups are compared in full.  Texts without words are in no pair.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")).where("id IS NOT NULL")
    id_type = texts.schema["id"].dataType.simpleString()

    def sketch(batches):
        for batch in text_slices(batches, "text", 2 << 20):
            hashes, first = shingle_sets(column_words(batch.column("text"), SPACED_FOLDED), SHINGLE_WORDS)
            short = minima(hashes, first).astype("<u2")
            names = [hashlib.sha256(hashes[a:b].tobytes()).digest()[:16] if b > a else None for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(names, pa.binary()), pa.array([row.tobytes() for row in short], pa.binary())],
                names=["id", "same", "places"],
            )

    def sets_of(batches):
        for batch in text_slices(batches, "text", 2 << 20):
            hashes, first = shingle_sets(column_words(batch.column("text"), SPACED_FOLDED), SHINGLE_WORDS)
            packed = [hashes[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(packed, pa.binary())], names=["id", "shingles"])

    def with_shared_bands(batches):
        for batch in batches:
            keys = _band_keys(batch.column("places"))
            hit = is_marked(marked.value, keys)
            rows = np.flatnonzero(hit.any(axis=1))
            shared = pa.array([keys[i, hit[i]].view(np.int64) for i in rows], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*(c.take(pa.array(rows)) for c in batch.columns), shared], names=["id", "same", "places", "bands"])

    every = texts.mapInArrow(sketch, f"id {id_type}, same binary, places binary").where("same IS NOT NULL").checkpoint()
    ranges = filter_ranges(1 + every.count() * _BANDS // _BANDS_A_RANGE)
    bands = every.select(F.col("places").alias("text"))
    marked = spark.sparkContext.broadcast(mark_repeated(bands, lambda batch: _band_keys(batch.column("text")).ravel(), ranges))
    sketches = every.mapInArrow(with_shared_bands, f"id {id_type}, same binary, places binary, bands array<long>")
    firsts = sketches.groupBy("same").agg(F.min("id").alias("a"), F.first("places").alias("places"), F.first("bands").alias("bands")).checkpoint()
    equal = sketches.select("id", "same").join(firsts.select("same", "a"), "same").where("id != a").select("a", F.col("id").alias("b"), F.lit(1.0).alias("jaccard"))
    buckets = firsts.select(F.col("a").alias("id"), F.explode("bands").alias("band"))
    centres = buckets.groupBy("band").agg(F.min("id").alias("a"), F.count("*").alias("n")).where("n > 1")
    members = buckets.join(centres, "band").checkpoint()
    links = members.where("id != a").select("a", F.col("id").alias("b")).distinct()
    fingerprints = firsts.select(F.col("a").alias("id"), "places")

    def sets_for(ids: DataFrame) -> DataFrame:
        ids = ids.distinct().checkpoint()
        if ids.count() <= _IDS_SENT:
            ids = F.broadcast(ids)
        return texts.join(ids, "id", "left_semi").mapInArrow(sets_of, f"id {id_type}, shingles binary").checkpoint()

    fewest = fewest_equal(similarity)

    @F.pandas_udf("boolean")
    def near(x, y):
        x, y = (np.frombuffer(b"".join(side), "<u2").reshape(-1, PERMUTATIONS) for side in (x, y))
        return pd.Series((x == y).sum(axis=1) >= fewest)

    @F.pandas_udf("double")
    def jaccard(x, y):
        out = []
        for p, q in zip(x, y):
            p, q = np.frombuffer(p, np.uint64), np.frombuffer(q, np.uint64)
            common = len(np.intersect1d(p, q, assume_unique=True))
            out.append(common / (len(p) + len(q) - common))
        return pd.Series(out, dtype="float64")

    mark = lambda name: fingerprints.select(F.col("id").alias(name), F.col("places").alias(f"{name}_places"))
    likely = links.join(mark("a"), "a").join(mark("b"), "b").where(near("a_places", "b_places")).select("a", "b").distinct().checkpoint()
    sets = sets_for(likely.select(F.explode(F.array("a", "b")).alias("id")))
    side = lambda name: sets.select(F.col("id").alias(name), F.col("shingles").alias(f"{name}_set"))
    verified = likely.join(side("a"), "a").join(side("b"), "b").select("a", "b", jaccard("a_set", "b_set").alias("jaccard"))
    verified = verified.where(F.col("jaccard") >= similarity).checkpoint()
    stars = connected_components(verified)
    # With two members to a bucket, the star has compared all there is.
    grouped = members.where("n > 2").select("band", "n", "id").join(stars, "id", "left").withColumn("component", F.coalesce("component", "id"))
    split = grouped.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y")
    open_rows = grouped.join(split.select("band"), "band").join(fingerprints, "id")
    possible = in_cells(open_rows).mapInArrow(_with_possible_partner(fewest), f"cell long, id {id_type}, component {id_type}").checkpoint()
    missed = (
        possible.join(sets_for(possible.select("id")), "id")
        .repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(_pairs_in_cell(similarity), f"x {id_type}, y {id_type}, jaccard double")
        .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"), "jaccard")
        .distinct()
    )
    return verified.union(missed).union(equal.distinct())
