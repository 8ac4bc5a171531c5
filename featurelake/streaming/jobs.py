"""Streaming jobs: manifest ingestion, topic landing, prediction log, label windows, upload scoring.

Each job reads its source as a stream, writes through an exactly-once batch
sink (see ``sinks``) and keeps its progress in a checkpoint folder, so the
same call can be stopped and started again any number of times: files
already committed are not read again, and a replayed micro-batch replaces
its own output instead of adding to it.  ``run_available`` processes what
the source holds and stops; a long-running deployment starts the same
stream with a processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurelake.operators import scoring
from featurelake.operators.payloads import LOG_COLUMNS, decode_records
from featurelake.plans import uploads
from featurelake.sources.tables import MANIFEST_COLUMNS, MANIFEST_SCHEMA, TOPIC_SCHEMA
from featurelake.streaming.sinks import BatchAppend, read_batches, run_available, table_exists

TOPIC_COLUMNS = [f.name for f in TOPIC_SCHEMA.fields]
TOPIC_KEY = ["topic", "partition", "offset"]
LOG_SCHEMA = (
    "partition int, offset bigint, device string, status string, upload_id bigint, label int, model_version int, file_name string"
)
WINDOW_SCHEMA = "window_start timestamp, model_version int, label int, n bigint, n_uploads bigint"
SCORED_SCHEMA = "upload_id bigint, file_name string, model_version int, label int"
PUBLISH_PARTITIONS = 12
PREDICTION_TOPIC = "digit-predictions"
PUBLISHED_SCHEMA = "key binary, value binary, topic string, partition int, timestamp timestamp"


def file_stream(spark: SparkSession, path: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files under ``path``, with a fixed schema.

    ``path`` is a landing folder, or a single file; a file is given to the
    source as a one-name glob, since the source lists folders or patterns.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if not is_directory(spark, path):
        parent, _, name = path.rstrip("/").rpartition("/")
        path = f"{parent}/{{{name}}}"
    return reader.parquet(path)


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stored_rows(spark: SparkSession, table: str, schema: T.StructType | str) -> DataFrame:
    """The columns of ``schema`` from all finished batches of a sink's table; no rows before the first one."""
    rows, none = read_batches(spark, table), spark.createDataFrame([], schema)
    return none if rows is None else rows.select(*none.columns)


def offset_keyed(table: str, keys: list[str]) -> BatchAppend:
    """A sink with one row for each record of a topic, in the order of its offsets."""
    return BatchAppend(table, keys=keys, sort=["partition", "offset"], number="offset", part="partition")


def bronze_stream(spark: SparkSession, source: str, root: str) -> DataFrame:
    """Land manifest files into bronze as they arrive; every row kept, repeats included."""
    table = f"{root}/bronze"
    stream = file_stream(spark, source, MANIFEST_SCHEMA, files_per_batch=1)
    run_available(stream.select(*MANIFEST_COLUMNS), BatchAppend(table), f"{root}/_checkpoints/bronze")
    return stored_rows(spark, table, MANIFEST_SCHEMA)


def raw_topic_landing(spark: SparkSession, source: str, root: str) -> DataFrame:
    """Land topic records unchanged, once per (topic, partition, offset)."""
    table = f"{root}/raw_topic"
    stream = file_stream(spark, source, TOPIC_SCHEMA).select(*TOPIC_COLUMNS)
    run_available(stream, offset_keyed(table, TOPIC_KEY), f"{root}/_checkpoints/raw_topic")
    return stored_rows(spark, table, TOPIC_SCHEMA)


def prediction_log_stream(spark: SparkSession, source: str, root: str) -> DataFrame:
    """Decode the topic from its earliest record into an append-only log, one row per record."""
    table = f"{root}/prediction_log"
    stream = decode_records(file_stream(spark, source, TOPIC_SCHEMA)).select(*LOG_COLUMNS)
    run_available(stream, offset_keyed(table, ["partition", "offset"]), f"{root}/_checkpoints/prediction_log")
    return stored_rows(spark, table, LOG_SCHEMA)


class WindowCounts:
    """Batch sink keeping hourly label counts over every 'ok' record, late ones included.

    New records are appended to a keyed log of decoded records; then only
    the days the batch touched are recounted from that log and written over
    their day folders of the windows table.  Window state is the log
    itself, so a record arriving any time late still lands in its window.
    """

    def __init__(self, log_path: str, windows_path: str):
        self.log = BatchAppend(log_path, keys=["partition", "offset"], sort=["day"], number="offset", part="partition")
        self.log_path = log_path
        self.windows_path = windows_path

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        ok = decode_records(df).where(F.col("status") == "ok")
        ok = ok.select(
            "partition", "offset", "upload_id", "label", "model_version",
            F.window("timestamp", "1 hour").start.alias("window_start"),
        ).withColumn("day", F.to_date("window_start"))
        written = self.log.write(self.log.new_rows(ok, batch_id), batch_id)
        # Calendar days in one batch: a few hundred values at most.
        days = [r[0] for r in written.select("day").distinct().collect()]
        if not days:
            return
        recent = read_batches(df.sparkSession, self.log_path).where(F.col("day").isin(days))
        counts = recent.groupBy("day", "window_start", "model_version", "label").agg(
            F.count(F.lit(1)).alias("n"), F.countDistinct("upload_id").alias("n_uploads")
        )
        (
            counts.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day")
            .parquet(self.windows_path)
        )


def label_windows_stream(spark: SparkSession, source: str, root: str) -> DataFrame:
    """Hourly counts of decoded predictions per model version and digit."""
    sink = WindowCounts(f"{root}/window_log", f"{root}/label_windows")
    run_available(file_stream(spark, source, TOPIC_SCHEMA), sink, f"{root}/_checkpoints/label_windows")
    none = spark.createDataFrame([], WINDOW_SCHEMA)
    if not table_exists(spark, f"{root}/label_windows"):
        return none
    return spark.read.schema(none.schema).parquet(f"{root}/label_windows").select(*none.columns)


class ScoreUploads:
    """Batch sink scoring decoded uploads once each; undecodable ones go to quarantine."""

    def __init__(self, weights, version: int, scored_path: str, quarantine_path: str, topic_path: str | None = None):
        self.weights = weights
        self.version = version
        self.scored = BatchAppend(scored_path, keys=["upload_id"], number="upload_id")
        self.quarantine = BatchAppend(quarantine_path, keys=["upload_id"], number="upload_id")
        # Its rows are the new ones of the scored table, so they need no keys of their own.
        self.topic = BatchAppend(topic_path) if topic_path else None

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        kept, bad = uploads.split_decoded(df)
        # One quarantine row per upload id, with its least file name, whichever copy arrived.
        self.quarantine(bad.groupBy("upload_id").agg(F.min("file_name").alias("file_name")), batch_id)
        # Uploads scored earlier are left out before the network runs.
        fresh = self.scored.new_rows(kept, batch_id)
        scored = uploads.score(df.sparkSession, fresh, self.weights).withColumn("model_version", F.lit(self.version))
        stored = self.scored.write(scored.select("upload_id", "file_name", "model_version", "label"), batch_id)
        if self.topic is not None:
            # Publish what this batch scored; the write returns only once every file is committed.
            self.topic(prediction_messages(stored), batch_id)


def prediction_messages(scored: DataFrame, topic: str = PREDICTION_TOPIC, partitions: int = PUBLISH_PARTITIONS) -> DataFrame:
    """Keyed JSON messages: key is the upload id as text, value the prediction as a JSON object."""
    key = F.col("upload_id").cast("string")
    value = F.to_json(F.struct("upload_id", "label", "model_version", "file_name"))
    return scored.select(
        F.encode(key, "UTF-8").alias("key"),
        F.encode(value, "UTF-8").alias("value"),
        F.lit(topic).alias("topic"),
        F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int").alias("partition"),
        F.current_timestamp().alias("timestamp"),
    )


def upload_scoring_stream(
    spark: SparkSession, source: str, weights_table: DataFrame, root: str, version: int = uploads.SCORING_VERSION,
    publish: bool = False,
) -> DataFrame:
    """Score uploads as they arrive, each decoded upload exactly once."""
    # Broadcast once, not for each micro-batch.
    weights = spark.sparkContext.broadcast(scoring.load_weights(weights_table, version))
    schema = spark.read.parquet(source).schema
    sink = ScoreUploads(
        weights, version, f"{root}/scored", f"{root}/quarantine", f"{root}/topic" if publish else None
    )
    run_available(file_stream(spark, source, schema), sink, f"{root}/_checkpoints/scoring")
    return stored_rows(spark, f"{root}/scored", SCORED_SCHEMA)


def upload_quarantine_stream(
    spark: SparkSession, source: str, weights_table: DataFrame, root: str, version: int = uploads.SCORING_VERSION
) -> DataFrame:
    """Run the upload scoring stream and read back its quarantine: undecodable uploads, once each."""
    upload_scoring_stream(spark, source, weights_table, root, version)
    given = spark.read.parquet(source).schema
    return stored_rows(spark, f"{root}/quarantine", T.StructType([given["upload_id"], given["file_name"]]))


def published_records(spark: SparkSession, root: str) -> DataFrame:
    """The published topic read back: upload id, key and value as text."""
    topic = stored_rows(spark, f"{root}/topic", PUBLISHED_SCHEMA)
    return topic.select(
        F.col("key").cast("string").cast("long").alias("upload_id"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def consume_published(spark: SparkSession, root: str) -> DataFrame:
    """Consume the published topic from its start into a prediction log, one row per upload."""
    stream = spark.readStream.schema(PUBLISHED_SCHEMA).parquet(f"{root}/topic/batch_id=*")
    msg = F.from_json(F.col("value").cast("string"), "upload_id bigint, label int, model_version int, file_name string")
    decoded = stream.select(msg.alias("m")).select("m.upload_id", "m.file_name", "m.model_version", "m.label")
    run_available(decoded, BatchAppend(f"{root}/log", keys=["upload_id"], number="upload_id"), f"{root}/_checkpoints/consume")
    return stored_rows(spark, f"{root}/log", SCORED_SCHEMA)
