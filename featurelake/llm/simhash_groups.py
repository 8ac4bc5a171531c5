"""Groups of documents whose SimHash fingerprints differ in a few bits.

Two fingerprints that differ in at most four bits are close in at least one of
several partitions of the bits, and how close each partition must be can be
chosen freely as long as the allowances add up: the generalised pigeonhole
principle.  Bits that tend to agree are put in one partition, and a dynamic
programme deals out the allowances so that the fewest rows and comparisons are
to be expected.  An allowance of t bits is probed by leaving out every choice
of t bits of a partition; fingerprints that agree in the rest share a bucket.

Each distinct fingerprint is probed once.  In a large bucket a member is
compared with the members of other stars only as far as the distances between
the stars' centres leave a link possible, and gives a few links, not one for
each neighbour.  Buckets over a fixed size are cut into blocks, and all pairs
of blocks are searched by separate tasks.
"""

from __future__ import annotations

from itertools import combinations
from math import comb, inf

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.llm.components import connected_components
from featurelake.llm.words import SPACED_FOLDED, find_words, mix, text_bytes, text_slices
from featurelake.session import ensure_checkpoint_dir, ship_package
from featurelake.sources.tables import read_table

BITS = 64
SHINGLE_WORDS = 4
DIFFERING_BITS = 4
HASH_SEED = 42
# Fingerprints from which the numbers of candidates are estimated; they change the costs, never the result.
SAMPLE = 1024
# A shuffled row costs about as much as so many comparisons.
ROW_COST = 50
MOST_PARTITIONS = 5
# Members of a bucket that one task holds, of each of two blocks.
BLOCK_MEMBERS = 1 << 14
# Buckets up to this size are compared many at a time.
SMALL_BUCKET = 16
# Text hashed in one step, which bounds the table of bits (about 10 bytes of it for each byte of text).
SLICE_BYTES = 1 << 20

_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32


def fingerprints(column: pa.Array, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """The SimHash of each text: a bit is set if over half of the shingles' XXH64 hashes have it.

    A-Z are taken as a-z.  Repeated shingles count each time.  A text with
    fewer words is one shingle; one without words, or null, has fingerprint 0.
    """
    data, offsets = text_bytes(column)
    words = find_words(data, offsets, SPACED_FOLDED)
    out = np.zeros(len(column), np.uint64)
    if not len(words.start):
        return out
    # Words side by side, with one space after each that is followed by white space.
    text_end = offsets[1:][np.searchsorted(offsets, words.start, side="right") - 1]
    spaced = words.end < text_end
    keep = SPACED_FOLDED.inside[data]
    keep[words.end[spaced]] = True
    plain = _FOLDED[data]
    plain[words.end[spaced]] = 0x20
    plain = plain[keep].tobytes()
    size = words.end - words.start
    start = np.cumsum(size + spaced) - size - spaced
    end = start + size

    counts = np.diff(words.first)
    shingles = np.where(counts > 0, np.maximum(counts - shingle_words + 1, 1), 0)
    first = np.cumsum(shingles) - shingles
    at = np.arange(int(shingles.sum())) + np.repeat(words.first[:-1] - first, shingles)
    to = np.minimum(at + shingle_words, np.repeat(words.first[1:], shingles)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(plain[a:b], HASH_SEED) for a, b in zip(start[at].tolist(), end[to].tolist())], np.uint64)

    some = np.flatnonzero(shingles)
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    votes = np.add.reduceat(bits, first[some], axis=0, dtype=np.int64)
    majority = np.packbits(2 * votes > shingles[some, None], axis=1, bitorder="little")
    out[some] = majority.view("<u8").ravel()
    return out


def _together(sample: np.ndarray, partitions: int) -> list[np.ndarray]:
    """The numbers of the 64 bits in groups of nearly equal size; bits that vary together share a group."""
    signs = np.unpackbits(sample.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(float) * 2 - 1
    alike = np.abs((signs - signs.mean(axis=0)).T @ (signs - signs.mean(axis=0)))
    np.fill_diagonal(alike, 0)
    left, groups = set(range(BITS)), []
    for number in range(partitions):
        size = len(left) // (partitions - number)
        free = sorted(left)
        group = [max(free, key=lambda b: alike[b, free].sum())]
        while len(group) < size:
            free = sorted(left - set(group))
            group.append(max(free, key=lambda b: alike[b, group].sum()))
        left -= set(group)
        groups.append(np.array(sorted(group)))
    return groups


def _mask(bits) -> int:
    return sum(1 << int(b) for b in bits)


def _costs(sample: np.ndarray, rows: int, group: np.ndarray, most: int) -> list[float]:
    """What probing a partition costs, by the number of bits (less one) that may differ in it.

    Pairs that are close as a whole are left out: they share buckets under any plan and are joined by stars.
    """
    width, costs = len(group), [0.0]
    part = sample & np.uint64(_mask(group))
    near = np.zeros(width + 1)
    for i in range(1, len(part)):
        apart = np.bitwise_count(sample[i:] ^ sample[:-i]) > 2 * most
        near += np.bincount(np.bitwise_count(part[i:] ^ part[:-i])[apart], minlength=width + 1)
    near /= max(near.sum(), 1)
    for allowed in range(most + 1):
        if allowed >= width:
            costs.append(inf)
            continue
        pairs = sum((near[d] + comb(width, d) / 2**width) * comb(width - d, allowed - d) for d in range(allowed + 1))
        costs.append(ROW_COST * rows * comb(width, allowed) + pairs * rows * rows / 2)
    return costs


def probe_masks(sample: np.ndarray, rows: int, most: int = DIFFERING_BITS) -> list[int]:
    """Bit masks such that two fingerprints at most ``most`` bits apart agree under at least one.

    Partitions with an allowance of t bits count t + 1; unused ones count
    nothing.  If these add up to ``most`` + 1, no close pair can exceed them all.
    """
    best = (inf, [])
    for partitions in range(1, MOST_PARTITIONS + 1):
        groups = _together(sample, partitions)
        plans = {0: (0.0, [])}
        for group in groups:
            costs = _costs(sample, rows, group, most)
            longer = {}
            for used, (cost, plan) in plans.items():
                for more in range(most + 2 - used):
                    longer[used + more] = min(longer.get(used + more, (inf, [])), (cost + costs[more], [*plan, more]))
            plans = longer
        cost, plan = plans[most + 1]
        if cost < best[0]:
            best = (cost, [(g, n - 1) for g, n in zip(groups, plan) if n])
    return [_mask(set(g) - set(out)) for g, allowed in best[1] for out in combinations(g, allowed)]


def _near(a: np.ndarray, b, most: int) -> np.ndarray:
    return np.bitwise_count(a ^ b) <= most


def _links_of_large(marks: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of linked fingerprints in one bucket that connect whatever its close pairs connect."""
    rest, centres, stars = np.arange(len(marks)), [], []
    while len(rest):
        near = _near(marks[rest], marks[rest[0]], most)
        centres.append(rest[0])
        stars.append(rest[near])
        rest = rest[~near]
    group = np.arange(len(stars))
    middle = marks[centres]
    bridges = []
    for i, star in enumerate(stars):
        for j in np.flatnonzero(_near(middle[i + 1 :], middle[i], 3 * most)) + i + 1:
            if group[i] == group[j]:
                continue
            side = star[_near(marks[star], middle[j], 2 * most)]
            other = stars[j][_near(marks[stars[j]], middle[i], 2 * most)]
            for place in side:
                found = other[_near(marks[other], marks[place], most)]
                if len(found):
                    bridges.append((place, found[0]))
                    group[group == group[j]] = group[i]
                    break
    a = np.concatenate([np.repeat(centres, [len(s) for s in stars]), [x for x, _ in bridges]]).astype(np.int64)
    b = np.concatenate([*stars, [y for _, y in bridges]]).astype(np.int64)
    return a[a != b], b[a != b]


def _find_links(most: int):
    """Links inside buckets, from rows of (cell, mark, id) sorted by cell and mark."""

    def search(cells, marks, ids):
        cuts = np.flatnonzero(np.append(True, cells[1:] != cells[:-1]))
        sizes = np.diff(np.append(cuts, len(cells)))
        large = np.repeat(sizes > SMALL_BUCKET, sizes)
        pairs = []
        at = np.flatnonzero(~large)
        for step in range(1, SMALL_BUCKET):
            at = at[at + step < len(cells)]
            at = at[cells[at] == cells[at + step]]
            if not len(at):
                break
            close = at[_near(marks[at], marks[at + step], most)]
            pairs.append((close, close + step))
        for start, size in zip(cuts[sizes > SMALL_BUCKET], sizes[sizes > SMALL_BUCKET]):
            a, b = _links_of_large(marks[start : start + size], most)
            pairs.append((a + start, b + start))
        if not pairs:
            return None
        a, b = (ids[np.concatenate(side)] for side in zip(*pairs))
        both = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)]), axis=1)
        return pa.RecordBatch.from_arrays([pa.array(both[0]), pa.array(both[1])], names=["a", "b"])

    def find(batches):
        held = [np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)]
        for batch in batches:
            new = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("cell", "mark", "id")]
            new[1] = new[1].view(np.uint64)
            held = [np.concatenate(x) for x in zip(held, new)]
            # The last bucket may go on in the next batch.
            to = int(np.searchsorted(held[0], held[0][-1])) if len(held[0]) else 0
            if to:
                found = search(*(x[:to] for x in held))
                if found is not None:
                    yield found
                held = [x[to:] for x in held]
        if len(held[0]) > 1:
            found = search(*held)
            if found is not None:
                yield found

    return find


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    most: int = DIFFERING_BITS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per input row with an id: the id, fingerprint and component_id.

    Ids are whole numbers.  Documents are linked when their fingerprints (see
    ``fingerprints``; given as 16 hex digits) differ in at most ``most`` bits;
    component_id is the smallest id reachable over links, itself included.  All
    texts are linked alike, empty and null ones too.  Repeated rows are
    repeated in the result, and an empty table gives an empty one.
    """
    ship_package(docs.sparkSession)
    ensure_checkpoint_dir(docs.sparkSession)

    def sketch(batches):
        for batch in text_slices(batches, "text", SLICE_BYTES):
            marks = fingerprints(batch.column("text"), shingle_words)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(marks.view(np.int64))], names=["id", "mark"])

    marked = (
        docs.where(F.col(id_column).isNotNull())
        .select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
        .mapInArrow(sketch, "id long, mark long")
        .checkpoint()
    )
    firsts = marked.groupBy("mark").agg(F.min("id").alias("id")).checkpoint()
    count = firsts.count()
    drawn = firsts.orderBy(F.xxhash64("mark"), "mark").limit(SAMPLE).select("mark").collect()
    sample = np.array([r[0] for r in drawn] or [0], np.int64).view(np.uint64)
    masks = np.array(probe_masks(sample, count, most), np.uint64)

    def probe(batches):
        for batch in batches:
            marks = batch.column("mark").to_numpy().view(np.uint64)
            for mask in masks:
                cells = mix((marks & mask) + mix(mask[None])).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(cells), batch.column("mark"), batch.column("id")], names=["cell", "mark", "id"])

    # Buckets are counted by slots of about a thousand rows; only those in crowded slots are cut into blocks.
    slot = F.pmod("cell", F.lit(1 + count * len(masks) // 1024))
    buckets = firsts.mapInArrow(probe, "cell long, mark long, id long").withColumn("slot", slot)
    crowded = buckets.groupBy("slot").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK_MEMBERS)
    blocks = F.coalesce(F.ceil(F.col("n") / BLOCK_MEMBERS), F.lit(1))
    own = F.pmod(F.xxhash64("mark"), "blocks")
    cells = (
        buckets.join(crowded, "slot", "left")
        .withColumn("blocks", blocks)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select(
            F.when(F.col("blocks") == 1, F.col("cell"))
            .otherwise(F.xxhash64("cell", F.least(own, "other"), F.greatest(own, "other")))
            .alias("cell"),
            "mark",
            "id",
        )
    )
    links = cells.repartition("cell").sortWithinPartitions("cell", "mark").mapInArrow(_find_links(most), "a long, b long")
    reached = connected_components(links.distinct())
    groups = firsts.join(reached, "id", "left").select("mark", F.coalesce("component", "id").alias("component_id"))
    return marked.join(groups, "mark").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("mark"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints and groups of all documents."""
    return simhash_groups(read_table(spark, folder, "documents"))
