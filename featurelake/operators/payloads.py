"""Decoding prediction messages.

A payload is one UTF-8 JSON object with ``upload_id``, ``label``,
``model_version`` and ``file_name``.  It is parsed with Spark's JSON reader
against a fixed schema, never evaluated, so legacy binary integers, truncated
text or labels given as text fail to parse into the typed fields and are marked
corrupt.

Spark's reader stops after the first JSON value and ignores what follows.  The
payload is therefore read as the first entry of a list whose second entry is
the payload's own checksum: any further text breaks the list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAYLOAD_FIELDS = "upload_id: bigint, label: int, model_version: int, file_name: variant"
RECORD_KEY = ["partition", "offset"]
LOG_COLUMNS = ["partition", "offset", "device", "status", "upload_id", "label", "model_version", "file_name"]


def parsed_payload(value: str | Column = "value", fields: str = PAYLOAD_FIELDS) -> Column:
    """The typed ``fields`` of a payload that is exactly one JSON object, else NULL."""
    v = F.col(value) if isinstance(value, str) else value
    listed = F.concat(F.lit("["), v.cast("string"), F.lit(',{"checksum":"'), F.md5(v), F.lit('"}]'))
    entries = F.from_json(listed, f"array<struct<{fields}, checksum: string>>", {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})
    return F.when((F.size(entries) == 2) & (F.get(entries, 1).checksum == F.md5(v)), F.get(entries, 0))


def payload_status(value: str | Column = "value", parsed: str | Column = "_msg") -> Column:
    """'empty' for a NULL or zero-byte value, 'ok' for a well-typed object, else 'corrupt'."""
    v = F.col(value) if isinstance(value, str) else value
    p = F.col(parsed) if isinstance(parsed, str) else parsed
    ok = p.upload_id.isNotNull() & p.label.between(0, 9)
    return (
        F.when(v.isNull() | (F.length(v) == 0), F.lit("empty"))
        .when(F.coalesce(ok, F.lit(False)), F.lit("ok"))
        .otherwise(F.lit("corrupt"))
    )


def decode_records(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Topic records as log rows: device text, status and the typed payload fields, after the columns to ``keep``.

    The payload fields are NULL unless the status is 'ok'.
    """
    parsed = records.withColumn("_msg", parsed_payload()).withColumn("status", payload_status())
    ok = F.col("status") == "ok"
    # Only text counts as a file name, not the spelling of a number.
    named = F.schema_of_variant("_msg.file_name") == "STRING"
    return parsed.select(
        *keep,
        "partition",
        "offset",
        F.col("key").cast("string").alias("device"),
        "status",
        F.when(ok, F.col("_msg.upload_id")).alias("upload_id"),
        F.when(ok, F.col("_msg.label")).alias("label"),
        F.when(ok, F.col("_msg.model_version")).alias("model_version"),
        F.when(ok & named, F.try_variant_get("_msg.file_name", "$", "string")).alias("file_name"),
        "timestamp",
    )


def distinct_records(records: DataFrame) -> DataFrame:
    """One record per (topic, partition, offset); copies from a restarted reader are identical."""
    return records.dropDuplicates(["topic", *RECORD_KEY])
