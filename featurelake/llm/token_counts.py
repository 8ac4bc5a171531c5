"""Token counts of whole documents, huge ones in overlapping chunks.

A huge document is encoded chunk by chunk.  Neighbouring chunks overlap, and
their tokens carry character offsets.  The two encodings are spliced at a
place where both have a token boundary and where the tokenizer always splits:
before white space that follows another character.  Where an overlap holds no
such place it is widened, and in the end the chunk itself is, so the count is
always that of the whole text.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.llm.tokenizing import PieceEncoder, read_tokenizer, tokenizer_path
from featurelake.llm.words import text_bytes, text_slices
from featurelake.session import ship_package
from featurelake.sources.tables import read_table

CHUNK = 16_384
OVERLAP = 256
HUGE_BYTES = 65_536


def _token_starts(tokenizer, text: str, begin: int, end: int) -> list[int]:
    offsets = tokenizer.encode(text[begin:end], add_special_tokens=False).offsets
    return [begin + a for a, _ in offsets]


def _common_boundary(text: str, left: list[int], right: list[int], begin: int, end: int) -> int | None:
    """The first place in begin .. end where both encodings begin a token before white space."""
    starts = set(right)
    for at in left[bisect_left(left, begin + 1) :]:
        if at < end and at in starts and text[at] in " \t\n\v\f\r" and not text[at - 1].isspace():
            return at
    return None


def count_in_chunks(tokenizer, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Tokens of ``text``, encoded in overlapping chunks and spliced at stable common boundaries."""
    total, begin, end = 0, 0, min(len(text), chunk)
    left = _token_starts(tokenizer, text, 0, end)
    while end < len(text):
        width, size, splice = min(overlap, end - begin), chunk, None
        while splice is None:
            start = end - width
            next_end = min(len(text), start + max(size, 2 * width))
            right = _token_starts(tokenizer, text, start, next_end)
            splice = _common_boundary(text, left, right, max(start, begin), end)
            if splice is not None:
                break
            if start > begin:
                width = min(2 * width, end - begin)
            elif end < len(text):
                end = min(len(text), end + (end - begin))
                left = _token_starts(tokenizer, text, begin, end)
                width = min(overlap, end - begin)
                if end == len(text):
                    return total + len(left)
        total += bisect_left(left, splice)
        left = right[bisect_left(right, splice) :]
        begin, end = splice, next_end
    return total + len(left)


def count_tokens(
    docs: DataFrame, tokenizer_file: str, limit: int = 1024, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per input row: id, UTF-8 bytes, tokens, and whether they are over ``limit``.

    Null and empty texts have no tokens.  Repeated rows give repeated rows;
    columns other than the id and the text are left out.
    """
    ship_package(docs.sparkSession)
    definition = read_tokenizer(tokenizer_file)

    def count(batches):
        encoder = PieceEncoder(definition)
        for batch in text_slices(batches, "text"):
            texts = batch.column("text")
            sizes = np.diff(text_bytes(texts)[1])
            huge = np.flatnonzero(sizes > HUGE_BYTES)
            if len(huge):
                keep = sizes <= HUGE_BYTES
                tokens = np.zeros(len(sizes), np.int64)
                tokens[keep] = encoder.count(texts.filter(pa.array(keep)))
                for i in huge:
                    tokens[i] = count_in_chunks(encoder.tokenizer, texts[int(i)].as_py())
            else:
                tokens = encoder.count(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes), pa.array(tokens)], names=["id", "n_bytes", "n_tokens"]
            )

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    counted = rows.mapInArrow(count, f"id {id_type}, n_bytes long, n_tokens long")
    return counted.select(
        F.col("id").alias(id_column), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under a byte-level BPE, marking those over 1,024 tokens."""
    return count_tokens(read_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"))
