"""One current row per passenger, merged from landed files in landing order.

The current table is stored in numbered versions under a table root, next to
a log of the files already merged.  A merge takes the landed rows of files
not yet in the log, reduces them to one latest row per passenger (an
aggregation with map-side combine, so a passenger sent many times costs no
more than its row count), combines that with the previous version in a
second aggregation, and writes the next version.  The log is written last,
so a merge stopped half-way is simply redone: versions are never modified,
and files whose merge is not logged are merged again into a fresh version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.session import run_folder
from featurelake.sources.tables import CSV_COLUMNS, manifest
from featurelake.streaming.sinks import table_exists

VALUE_COLUMNS = [c for c in CSV_COLUMNS if c != "PassengerId"]
CURRENT_COLUMNS = ["passenger_id", *VALUE_COLUMNS, "version_count", "landed_at"]


def _order_key() -> F.Column:
    """The merge order of a row: landing time, then file, then line."""
    return F.struct("landed_at", "source_file", "line_no")


def latest_per_passenger(rows: DataFrame) -> DataFrame:
    """Reduce landed rows to one latest row per trimmed passenger id.

    Exact repeats share (source_file, line_no), so they count as one version.
    """
    keyed = rows.where(F.col("PassengerId").isNotNull()).withColumn(
        "passenger_id", F.trim("PassengerId")
    )
    payload = F.struct(*VALUE_COLUMNS, "landed_at")
    return keyed.groupBy("passenger_id").agg(
        F.max_by(payload, _order_key()).alias("row"),
        F.max(_order_key()).alias("order"),
        F.count_distinct("source_file", "line_no").alias("version_count"),
    )


def _flatten(reduced: DataFrame) -> DataFrame:
    return reduced.select(
        "passenger_id",
        *[F.col(f"row.{c}").alias(c) for c in VALUE_COLUMNS],
        F.col("version_count").cast("bigint").alias("version_count"),
        F.col("row.landed_at").alias("landed_at"),
        F.col("order.source_file").alias("_source_file"),
        F.col("order.line_no").alias("_line_no"),
    )


def merge_into(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The current table after merging one batch of landed rows.

    The batch's files must not have been merged before; the version counts
    of the two sides then add up, and the later row (by landing order) wins.
    """
    update = _flatten(latest_per_passenger(batch))
    if current is None:
        return update
    both = current.unionByName(update)
    order = F.struct("landed_at", "_source_file", "_line_no")
    payload = F.struct(*VALUE_COLUMNS, "landed_at", "_source_file", "_line_no")
    merged = both.groupBy("passenger_id").agg(
        F.max_by(payload, order).alias("row"), F.sum("version_count").alias("version_count")
    )
    return merged.select(
        "passenger_id",
        *[F.col(f"row.{c}").alias(c) for c in VALUE_COLUMNS],
        F.col("version_count").cast("bigint").alias("version_count"),
        F.col("row.landed_at").alias("landed_at"),
        F.col("row._source_file").alias("_source_file"),
        F.col("row._line_no").alias("_line_no"),
    )


class CurrentTable:
    """A versioned current-passenger table and its log of merged files."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/merged_files"

    def _log(self) -> DataFrame | None:
        # Only a missing log means that nothing was merged; any other fault stops the job.
        return self.spark.read.parquet(self.log_path) if table_exists(self.spark, self.log_path) else None

    def version(self) -> int:
        log = self._log()
        if log is None:
            return 0
        v = log.agg(F.max("version")).first()[0]
        return int(v or 0)

    def read(self) -> DataFrame | None:
        v = self.version()
        if v == 0:
            return None
        return self.spark.read.parquet(f"{self.root}/current/v={v:08d}")

    def merge(self, landed: DataFrame) -> int:
        """Merge the landed files not merged yet; returns the new version (or the old one)."""
        log = self._log()
        pending = landed
        if log is not None:
            pending = landed.join(log.select("source_file"), "source_file", "left_anti")
        files = pending.select("source_file").distinct()
        if files.isEmpty():
            return self.version()
        v = self.version() + 1
        out = f"{self.root}/current/v={v:08d}"
        merge_into(self.read(), pending).write.mode("overwrite").parquet(out)
        files.withColumn("version", F.lit(v)).write.mode("append").parquet(self.log_path)
        return v


def current_view(table: DataFrame) -> DataFrame:
    """The current table without its internal ordering columns."""
    return table.select(*CURRENT_COLUMNS)


def passenger_current_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every landed file into a fresh current table, then merge again (a no-op)."""
    table = CurrentTable(spark, run_folder(spark, "passenger_current"))
    landed = manifest(spark, folder)
    table.merge(landed)
    table.merge(landed)
    return current_view(table.read())
