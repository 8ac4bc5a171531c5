"""Batch jobs over the landed prediction topic.

The topic is the largest table, and one device key holds a tenth of it, so
no job here groups by device.  Copies are removed on the record key (topic,
partition, offset), which spreads evenly; per-upload collapsing groups by
(upload_id, model_version), whose largest group is a handful of retries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.operators import scoring
from featurelake.operators.payloads import LOG_COLUMNS, decode_records, distinct_records
from featurelake.plans import uploads
from featurelake.session import ship_package
from featurelake.sources.tables import read_table


def decoded_log(spark: SparkSession, folder: str) -> DataFrame:
    """The prediction log of the whole topic, one row per distinct record, with timestamps.

    Payloads are decoded before copies are dropped.  Conditions on the log then
    apply to decoded columns; after it, each one would parse the payload again.
    """
    decoded = decode_records(read_table(spark, folder, "prediction_topic"), keep=("topic",))
    return distinct_records(decoded).drop("topic")


def payload_quality(log: DataFrame) -> DataFrame:
    """Per partition and status: records, unkeyed records and their offset range."""
    return log.groupBy("partition", "status").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("device").isNull(), 1)).alias("n_unkeyed"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )


def topic_payload_quality(spark: SparkSession, folder: str) -> DataFrame:
    return payload_quality(decoded_log(spark, folder))


def latest_per_upload(log: DataFrame) -> DataFrame:
    """Latest label per (upload_id, model_version); ties go to the larger partition, then offset.

    ``max_by`` over a struct ordered (timestamp, partition, offset) is a
    partial aggregate: each task keeps one candidate per group before the
    shuffle, so retries and late copies never collect into one list.
    """
    ok = log.where(F.col("status") == "ok")
    order = F.struct("timestamp", "partition", "offset")
    return ok.groupBy("upload_id", "model_version").agg(
        F.max_by("label", order).alias("label"),
        F.count(F.lit(1)).alias("n_messages"),
        F.countDistinct("label").alias("n_labels"),
        F.max("timestamp").alias("last_timestamp"),
    )


def latest_prediction_per_upload(spark: SparkSession, folder: str) -> DataFrame:
    return latest_per_upload(decoded_log(spark, folder))


def upload_prediction_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Agreement of published labels with labels recomputed under the message's weights version."""
    ship_package(spark)
    weights_table = read_table(spark, folder, "cnn_weights")
    versions = {v: scoring.load_weights(weights_table, v) for v in scoring.stored_versions(weights_table)}
    kept, _ = uploads.split_decoded(read_table(spark, folder, "image_uploads"))
    px = uploads.scoring_pixels(kept).select("upload_id", "values")
    # Recompute every retained upload under every stored version in one pass.
    recomputed = scoring.predictions_by_version(spark, px, ["upload_id"], "values", versions)
    messages = decoded_log(spark, folder).where(F.col("status") == "ok").where(
        F.col("model_version").isin(list(versions))
    )
    joined = messages.join(
        recomputed.withColumnRenamed("version", "model_version"), ["upload_id", "model_version"]
    )
    return joined.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.countDistinct("upload_id").alias("n_uploads"),
        F.count(F.when(F.col("label") == F.col("predicted"), 1)).alias("n_agree"),
    ).select("model_version", "n_messages", "n_uploads", "n_agree", (F.col("n_agree") / F.col("n_messages")).alias("agree_rate"))


def prediction_log(spark: SparkSession, folder: str) -> DataFrame:
    """The decoded prediction log of the whole topic, as a batch read."""
    return decoded_log(spark, folder).select(*LOG_COLUMNS)


# Reference SQL (DuckDB): the decoded prediction log, one row per distinct
# record, with the status rules written out on the JSON text.
DECODED_LOG_SQL = """
WITH rec AS (SELECT DISTINCT * FROM prediction_topic),
txt AS (SELECT *, try(decode(value)) AS raw FROM rec),
valid AS (SELECT *, CASE WHEN json_valid(raw) THEN raw END AS t FROM txt),
typed AS (SELECT *, coalesce(json_type(t) = 'OBJECT', false) AS is_obj FROM valid),
st AS (
    SELECT *,
        CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'empty'
             WHEN is_obj AND json_type(t, '$.upload_id') IN ('BIGINT', 'UBIGINT')
                  AND json_type(t, '$.label') IN ('BIGINT', 'UBIGINT')
                  AND CAST(json_extract(t, '$.label') AS BIGINT) BETWEEN 0 AND 9 THEN 'ok'
             ELSE 'corrupt' END AS status
    FROM typed),
log AS (
    SELECT partition, "offset", try(decode(key)) AS device, status,
        CASE WHEN status = 'ok' THEN CAST(json_extract(t, '$.upload_id') AS BIGINT) END AS upload_id,
        CASE WHEN status = 'ok' THEN CAST(json_extract(t, '$.label') AS INTEGER) END AS label,
        CASE WHEN status = 'ok' AND json_type(t, '$.model_version') IN ('BIGINT', 'UBIGINT')
             THEN CAST(json_extract(t, '$.model_version') AS INTEGER) END AS model_version,
        CASE WHEN status = 'ok' AND json_type(t, '$.file_name') = 'VARCHAR'
             THEN json_extract_string(t, '$.file_name') END AS file_name,
        "timestamp"
    FROM st)
"""

PREDICTION_LOG_SQL = DECODED_LOG_SQL + """
SELECT partition, "offset", device, status, upload_id, label, model_version, file_name FROM log
"""

PAYLOAD_STATUS_COUNTS_SQL = DECODED_LOG_SQL + """
SELECT partition, status, count(*) AS n, count(*) FILTER (WHERE device IS NULL) AS n_unkeyed,
       min("offset") AS first_offset, max("offset") AS last_offset
FROM log GROUP BY partition, status
"""

LATEST_LABEL_PER_UPLOAD_SQL = DECODED_LOG_SQL + """
SELECT upload_id, model_version,
       first(label ORDER BY "timestamp" DESC, partition DESC, "offset" DESC) AS label,
       count(*) AS n_messages, count(DISTINCT label) AS n_labels, max("timestamp") AS last_timestamp
FROM log WHERE status = 'ok' GROUP BY upload_id, model_version
"""

HOURLY_LABEL_COUNTS_SQL = DECODED_LOG_SQL + """
SELECT time_bucket(INTERVAL '1 hour', "timestamp") AS window_start, model_version, label,
       count(*) AS n, count(DISTINCT upload_id) AS n_uploads
FROM log WHERE status = 'ok' GROUP BY ALL
"""

RAW_TOPIC_SQL = """
SELECT DISTINCT key, value, topic, partition, "offset", "timestamp", "timestampType" FROM prediction_topic
"""
