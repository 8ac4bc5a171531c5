"""Groups of near-duplicate documents from one-permutation MinHash.

Documents with equal shingle sets are first taken as one.  Their signatures
are cut into bands, and each bucket of equal bands links its members to its
smallest id only, so links grow with the members, not with their pairs.  Links
count once they are confirmed on the whole shingle sets.  A star can miss two
members that are alike but both unlike its centre; buckets that still hold
several groups are therefore compared in full, in blocks, and give one link
per member at most.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.llm.components import connected_components
from featurelake.llm.one_permutation import BINS, bands, signatures
from featurelake.llm.words import SPACED_FOLDED, column_words, mix, shingle_sets, text_slices
from featurelake.session import ensure_checkpoint_dir, ship_package
from featurelake.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
# Members of a bucket that are compared with each other in one step.
BLOCK_MEMBERS = 512
# Equal places of two signatures below which sets at least 80 % alike are not to be expected
# (over five standard deviations under the mean).
FEWEST_EQUAL = 77


def key_runs(batches, key: str):
    """Rows of equal ``key``, from batches sorted by it."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if held is not None:
            table = pa.concat_tables([held, table]).combine_chunks()
        if not table.num_rows:
            continue
        keys = table.column(key).to_numpy()
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        for a, b in zip([0, *cuts[:-1]], cuts):
            yield table.slice(a, b - a)
        held = table.slice(cuts[-1] if len(cuts) else 0)
    if held is not None and held.num_rows:
        yield held


def in_cells(members: DataFrame) -> DataFrame:
    """Give each row of (band, n, id, ...) the ``cell`` of every pair of blocks that its own block is in."""
    blocks = F.ceil(F.col("n") / BLOCK_MEMBERS)
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    return (
        members.withColumn("blocks", blocks)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumn("cell", F.xxhash64("band", F.least(own, "other"), F.greatest(own, "other")))
        .drop("blocks", "other", "n")
        .repartition("cell")
        .sortWithinPartitions("cell")
    )


def _with_possible_partner(batches):
    """Rows of a cell whose signature comes near that of a row in another group."""
    for rows in key_runs(batches, "cell"):
        groups = rows.column("component").to_numpy()
        if (groups == groups[0]).all():
            continue
        marks = np.frombuffer(b"".join(rows.column("signature").to_pylist()), np.uint8).reshape(-1, BINS)
        near = np.zeros(len(groups), bool)
        for i in range(len(groups)):
            near[i] = (((marks == marks[i]).sum(axis=1) >= FEWEST_EQUAL) & (groups != groups[i])).any()
        if near.any():
            yield from rows.select(["cell", "id", "component"]).filter(pa.array(near)).to_batches()


def _links_in_cell(percent: int):
    """Compare the whole sets of a cell's rows; each row is linked to the smallest id it reaches."""

    def compare(batches):
        for rows in key_runs(batches, "cell"):
            sets = [np.frombuffer(x, np.uint64) for x in rows.column("shingles").to_pylist()]
            ids, groups = rows.column("id").to_numpy(), rows.column("component").to_numpy()
            sizes = np.array([len(x) for x in sets])
            values, where, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
            shared = np.flatnonzero(times > 1)
            place = np.full(len(values), -1)
            place[shared] = np.arange(len(shared))
            owner, column = np.repeat(np.arange(len(sets)), sizes), place[where]
            common = np.zeros((len(sets), len(sets)))
            for at in range(0, len(shared), 4096):
                inside = (column >= at) & (column < at + 4096)
                part = np.zeros((len(sets), 4096), np.float32)
                part[owner[inside], column[inside] - at] = 1
                common += part @ part.T
            alike = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
            alike |= groups[:, None] == groups[None, :]
            reached = ids.copy()
            while True:
                lower = np.where(alike, reached[None, :], np.iinfo(np.int64).max).min(axis=1)
                if (lower == reached).all():
                    break
                reached = lower
            new = reached != ids
            yield pa.RecordBatch.from_arrays([pa.array(reached[new]), pa.array(ids[new])], names=["a", "b"])

    return compare


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILAR_PERCENT,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per input row with an id: id, n_shingles, component_id and kept.

    Ids are whole numbers.  Documents are linked when their sets of distinct
    word shingles are at least ``percent`` (80 or more) alike; component_id is
    the smallest id reachable over links, and ``kept`` marks that document.
    Texts that are null or without words are linked with nothing.  Repeated
    rows are repeated in the result.
    """
    if percent < 80:
        raise ValueError("bands and signatures are laid out for a similarity of 80 % or more")
    spark = docs.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    texts = docs.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text")
    )

    def sketch(batches):
        for batch in text_slices(batches, "text"):
            hashes, first = shingle_sets(column_words(batch.column("text"), SPACED_FOLDED), shingle_words)
            total = [np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes + np.uint64(k)))]) for k in (1, 2)]
            marks = signatures(hashes, first)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array(np.diff(first).astype(np.int64)),
                    *(pa.array((t[first[1:]] - t[first[:-1]]).view(np.int64)) for t in total),
                    pa.array([row.tobytes() for row in mix(marks).astype(np.uint8)], pa.binary()),
                    pa.array(list(bands(marks).view(np.int64)), pa.list_(pa.int64())),
                ],
                names=["id", "n_shingles", "set_a", "set_b", "signature", "bands"],
            )

    sketches = texts.mapInArrow(
        sketch, "id long, n_shingles long, set_a long, set_b long, signature binary, bands array<long>"
    ).checkpoint()
    same_set = ["n_shingles", "set_a", "set_b"]
    classes = sketches.where("n_shingles > 0").groupBy(*same_set).agg(F.min("id").alias("first_id")).checkpoint()
    firsts = sketches.join(classes.select(*same_set, F.col("first_id").alias("id")), [*same_set, "id"], "left_semi")
    buckets = firsts.select("id", F.explode("bands").alias("band"))
    centres = buckets.groupBy("band").agg(F.min("id").alias("centre"), F.count("*").alias("n")).where("n > 1").checkpoint()
    members = buckets.join(centres, "band").checkpoint()
    links = members.where("id != centre").select(F.col("centre").alias("a"), F.col("id").alias("b")).distinct().checkpoint()

    def sets_of(batches):
        for batch in text_slices(batches, "text"):
            hashes, first = shingle_sets(column_words(batch.column("text"), SPACED_FOLDED), shingle_words)
            packed = [hashes[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(packed, pa.binary())], names=["id", "shingles"])

    sets = (
        texts.join(members.select("id").distinct(), "id", "left_semi")
        .mapInArrow(sets_of, "id long, shingles binary")
        .checkpoint()
    )

    @F.pandas_udf("boolean")
    def alike(x: pd.Series, y: pd.Series) -> pd.Series:
        out = []
        for p, q in zip(x, y):
            p, q = np.frombuffer(p, np.uint64), np.frombuffer(q, np.uint64)
            common = len(np.intersect1d(p, q, assume_unique=True))
            out.append(100 * common >= percent * (len(p) + len(q) - common))
        return pd.Series(out, dtype=bool)

    side = lambda name: sets.select(F.col("id").alias(name), F.col("shingles").alias(f"{name}_set"))
    confirmed = links.join(side("a"), "a").join(side("b"), "b").where(alike("a_set", "b_set")).select("a", "b")
    stars = connected_components(confirmed).checkpoint()

    grouped = members.select("band", "n", "id").join(stars, "id", "left").withColumn("component", F.coalesce("component", "id"))
    split = grouped.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y")
    open_rows = grouped.join(split.select("band"), "band").join(sketches.select("id", "signature").dropDuplicates(["id"]), "id")
    possible = in_cells(open_rows).mapInArrow(_with_possible_partner, "cell long, id long, component long")
    missed = (
        possible.join(sets, "id")
        .repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(_links_in_cell(percent), "a long, b long")
        .distinct()
        .checkpoint()
    )
    if not missed.isEmpty():
        stars = connected_components(stars.select(F.col("component").alias("a"), F.col("id").alias("b")).union(missed))
    components = stars.select(F.col("id").alias("first_id"), "component")
    return (
        sketches.select("id", *same_set)
        .join(classes, same_set, "left")
        .join(components, "first_id", "left")
        .select(
            F.col("id").alias(id_column),
            "n_shingles",
            F.coalesce("component", "first_id", "id").alias("component_id"),
            (F.col("id") == F.coalesce("component", "first_id", "id")).alias("kept"),
        )
    )


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents by their four-word shingles."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), shingle_words=4)
