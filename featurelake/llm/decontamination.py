"""Finding benchmark items inside documents with a prefix-filtered set join.

An item occurs where a window of its words does.  A window is the set of its
three-word shingles, and a document that holds the window holds all of them,
so one is enough to find it by: the rarest in the corpus.  Documents are
looked up by those shingles only; what is found must leave room for the window
at its place, and is then compared word by word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelake.llm.words import ALPHANUMERIC_FOLDED, find_words, inside_text, sequence_hash, text_bytes, text_slices
from featurelake.session import ensure_checkpoint_dir, ship_package
from featurelake.sources.tables import read_table

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
# Shingles are looked up in a table of this many bits before any row leaves a scan: 2 MB at any input size.
FILTER_BITS = 24
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def _slot(shingle):
    return shingle.bitwiseAND(F.lit((1 << FILTER_BITS) - 1)).cast("int")


def _filter(rows: DataFrame) -> bytes:
    """Bits set for every value in the column ``shingle``; at most 2 ** FILTER_BITS values reach the driver."""
    slots = rows.select(_slot(F.col("shingle")).alias("slot")).distinct().toArrow()["slot"].to_numpy()
    bits = np.zeros(1 << FILTER_BITS, bool)
    bits[slots] = True
    return np.packbits(bits).tobytes()


def _item_windows(items: DataFrame, size: int) -> DataFrame:
    """Rows (item, window, words, shingles) for every window of every item."""

    def windows(batches):
        for batch in text_slices(batches, "text"):
            rows = []
            data, offsets = text_bytes(batch.column("text"))
            words = find_words(data, offsets, ALPHANUMERIC_FOLDED)
            raw = data.tobytes().translate(_LOWER)
            for i, item in enumerate(batch.column("item").to_pylist()):
                a, b = int(words.first[i]), int(words.first[i + 1])
                spelled = [raw[x:y].decode() for x, y in zip(words.start[a:b], words.end[a:b])]
                if a == b:
                    continue
                n, k = min(size, b - a), min(SHINGLE_WORDS, size, b - a)
                shingles = sequence_hash(words.hash[a:b], k).view(np.int64).tolist()
                rows += [(item, w, spelled[w : w + n], shingles[w : w + n - k + 1]) for w in range(b - a - n + 1)]
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema)

    schema = pa.schema(
        [("item", pa.string()), ("window", pa.int32()), ("words", pa.list_(pa.string())), ("shingles", pa.list_(pa.int64()))]
    )
    return items.mapInArrow(windows, "item string, window int, words array<string>, shingles array<long>")


def _shingle_hits(batch, sizes: list[int], wanted: np.ndarray):
    """The words of a batch, and position, size and hash of each shingle whose bit is set."""
    data, offsets = text_bytes(batch.column("text"))
    words = find_words(data, offsets, ALPHANUMERIC_FOLDED)
    at, size, found = [], [], []
    for k in sizes:
        hashes = sequence_hash(words.hash, k)
        hit = np.flatnonzero(wanted[(hashes & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)])
        text = np.searchsorted(words.first, hit, side="right")
        hit = hit[hit + k <= words.first[text]]
        at.append(hit)
        size.append(np.full(len(hit), k))
        found.append(hashes[hit])
    return data, words, *(np.concatenate(x) for x in (at, size, found))


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    window_words: int = WINDOW_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
) -> DataFrame:
    """One row per document id: n_words, n_hit, items (sorted ids as text) and contaminated.

    A window is ``window_words`` words of an item in a row, or all of a shorter
    item's words.  Null texts and texts without words have and match nothing;
    items without an id are ignored, and the texts of items that share an id are
    all looked for.  Rows that share a document id count as
    one document: hits are joined, n_words is that of the longest.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    named = items.where(F.col(item_column).isNotNull()).select(
        F.col(item_column).cast("string").alias("item"), F.col(text_column).cast("string").alias("text")
    )
    windows = _item_windows(named.distinct(), window_words).checkpoint()
    placed = windows.select("item", "window", "words", F.posexplode("shingles").alias("place", "shingle"))
    most = min(SHINGLE_WORDS, window_words)
    sizes = sorted({r[0] for r in windows.select(F.least(F.size("words"), F.lit(most))).distinct().collect()})
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    any_shingle = spark.sparkContext.broadcast(_filter(placed))

    def count(batches):
        wanted = np.unpackbits(np.frombuffer(any_shingle.value, np.uint8)).view(bool)
        for batch in text_slices(batches, "text"):
            values, times = np.unique(_shingle_hits(batch, sizes, wanted)[-1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(times)], names=["shingle", "times"])

    frequency = (
        texts.select("text")
        .mapInArrow(count, "shingle long, times long")
        .groupBy("shingle")
        .agg(F.sum("times").alias("times"))
        .join(placed.select("shingle").distinct(), "shingle")
    )
    rarest = (
        placed.join(frequency, "shingle", "left")
        .groupBy("item", "window", "words")
        .agg(F.min(F.struct(F.coalesce("times", F.lit(0)), "shingle", "place")).alias("key"))
        .select("item", "words", "key.*")
    )
    spaced = lambda words: F.concat(F.array_join(words, " "), F.lit(" "))
    keys = rarest.select(
        "item",
        "shingle",
        "place",
        F.size("words").alias("length"),
        F.when(F.col("place") == 0, " ").otherwise(F.concat(F.lit(" "), spaced(F.slice("words", F.lit(1), F.col("place"))))).alias("head"),
        spaced(F.slice("words", F.col("place") + 1, F.size("words"))).alias("tail"),
    ).checkpoint()
    rare_shingle = spark.sparkContext.broadcast(_filter(keys))

    def scan(batches):
        wanted = np.unpackbits(np.frombuffer(rare_shingle.value, np.uint8)).view(bool)
        for batch in text_slices(batches, "text"):
            data, words, at, size, found = _shingle_hits(batch, sizes, wanted)
            raw = data.tobytes().translate(_LOWER) if len(at) else b""
            owner = np.searchsorted(words.first, at, side="right") - 1
            hits: list[list] = [[] for _ in range(batch.num_rows)]
            for i, p, h in zip(owner.tolist(), at.tolist(), found.view(np.int64).tolist()):
                first, last = int(words.first[i]), int(words.first[i + 1])
                a, b = max(first, p - window_words + 1), min(last, p + window_words)
                spelled = [raw[x:y].decode() for x, y in zip(words.start[a:b].tolist(), words.end[a:b].tolist())]
                before, after = "".join(w + " " for w in spelled[: p - a]), "".join(w + " " for w in spelled[p - a :])
                hits[i].append({"shingle": h, "at": p - first, "before": " " + before, "after": after})
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.diff(words.first)), pa.array(hits, hit_type)], names=["id", "n_words", "hits"]
            )

    hit_type = pa.list_(
        pa.struct([("shingle", pa.int64()), ("at", pa.int64()), ("before", pa.string()), ("after", pa.string())])
    )
    id_type = texts.schema["id"].dataType.simpleString()
    scanned = texts.mapInArrow(
        scan, f"id {id_type}, n_words long, hits array<struct<shingle:long,at:long,before:string,after:string>>"
    ).checkpoint()
    start = F.col("at") - F.col("place")
    occurring = (
        scanned.select("id", "n_words", F.inline("hits"))
        .join(keys, "shingle")
        .where((start >= 0) & (start + F.col("length") <= F.col("n_words")))
        .where(F.endswith("before", "head") & F.startswith("after", "tail"))
        .select("id", "item", start.alias("start"), (start + F.col("length")).alias("end"))
    )
    earlier = Window.partitionBy("id").orderBy("start", "end", "item").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.coalesce(F.max("end").over(earlier), F.lit(0))
    hit = (
        occurring.withColumn("new", F.greatest(F.col("end") - F.greatest("start", reached), F.lit(0)))
        .groupBy("id")
        .agg(F.sum("new").alias("n_hit"), F.array_sort(F.collect_set("item")).alias("items"))
    )
    return (
        scanned.groupBy("id")
        .agg(F.max("n_words").alias("n_words"))
        .join(hit, "id", "left")
        .select(
            F.col("id").alias(id_column),
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
            F.col("n_hit").isNotNull().alias("contaminated"),
        )
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie inside benchmark items, and which items."""
    found = find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
