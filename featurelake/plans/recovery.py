"""Labels recovered from topic messages that the prediction log can't decode.

Older producers sent a label as a serialised integer of five bytes, or as text
inside the JSON object.  Both are recognised by their exact form; no payload is
ever unpacked by the format that it claims to be.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.operators.payloads import distinct_records, parsed_payload, payload_status
from featurelake.plans.topic import DECODED_LOG_SQL
from featurelake.session import run_folder
from featurelake.sources.tables import TOPIC_SCHEMA, read_table

# Protocol 2 header with protocol number 4, a one-byte integer from 0 to 9, and the end mark.
SERIALISED_DIGIT = r"^80044B0[0-9]2E\z"


def recover_labels(records: DataFrame) -> DataFrame:
    """The corrupt ones among topic records, with kind, device, upload_id and label added.

    ``kind`` is 'legacy' for a serialised digit, which names no upload,
    'text_label' for a JSON object whose label is text of one digit, and 'lost'
    for all else.  Copies of a record count once.
    """
    corrupt = distinct_records(records).withColumn("_msg", parsed_payload()).where(payload_status() == "corrupt")
    message = parsed_payload("value", "upload_id: bigint, label: variant")
    read = corrupt.withColumn("_msg", message).withColumn("_hex", F.hex("value"))
    text = F.when(F.schema_of_variant("_msg.label") == "STRING", F.try_variant_get("_msg.label", "$", "string"))
    is_text_label = F.col("_msg.upload_id").isNotNull() & text.rlike(r"^[0-9]\z")
    kind = F.when(F.col("_hex").rlike(SERIALISED_DIGIT), "legacy").when(is_text_label, "text_label").otherwise("lost")
    digit = F.when(F.col("kind") == "legacy", F.substring("_hex", 8, 1)).when(F.col("kind") == "text_label", text)
    return read.withColumn("kind", kind).select(
        *[f.name for f in TOPIC_SCHEMA],
        F.col("key").cast("string").alias("device"),
        "kind",
        F.when(F.col("kind") == "text_label", F.col("_msg.upload_id")).alias("upload_id"),
        digit.cast("int").alias("label"),
    )


def set_aside(recovered: DataFrame, root: str) -> DataFrame:
    """Store recovered records under ``root``, with the lost ones unchanged in ``dead_letters``."""
    recovered.write.mode("overwrite").parquet(f"{root}/corrupt")
    stored = recovered.sparkSession.read.parquet(f"{root}/corrupt")
    stored.where("kind = 'lost'").select(*[f.name for f in TOPIC_SCHEMA]).write.mode("overwrite").parquet(f"{root}/dead_letters")
    return stored


def corrupt_message_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """What could be recovered from each corrupt message of the prediction topic."""
    stored = set_aside(recover_labels(read_table(spark, folder, "prediction_topic")), run_folder(spark, "message_recovery"))
    return stored.select("partition", "offset", "device", "kind", "upload_id", "label")


# Reference SQL (DuckDB): labels that corrupt records still tell.
RECOVERED_LABELS_SQL = DECODED_LOG_SQL + """,
corrupt AS (
    SELECT *, hex(value) AS code,
        is_obj AND json_type(t, '$.upload_id') IN ('BIGINT', 'UBIGINT') AND json_type(t, '$.label') = 'VARCHAR'
            AND regexp_full_match(json_extract_string(t, '$.label'), '[0-9]') AS text_label
    FROM st WHERE status = 'corrupt'),
kinds AS (
    SELECT *, CASE WHEN regexp_full_match(code, '80044B0[0-9]2E') THEN 'legacy' WHEN text_label THEN 'text_label' ELSE 'lost' END AS kind
    FROM corrupt)
SELECT partition, "offset", try(decode(key)) AS device, kind,
    CASE WHEN kind = 'text_label' THEN CAST(json_extract(t, '$.upload_id') AS BIGINT) END AS upload_id,
    CASE kind WHEN 'legacy' THEN CAST(code[8] AS INTEGER)
              WHEN 'text_label' THEN CAST(json_extract_string(t, '$.label') AS INTEGER) END AS label
FROM kinds
"""
