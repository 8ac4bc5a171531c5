"""Experiment run log: an append-only table of finished training runs.

Runs are appended to a Parquet table partitioned by experiment, so reading
one experiment's runs only lists that experiment's folder.  Experiments are
kept in their own small table and created on first use.  Rows are never
rewritten; every run adds exactly one row with a fresh run id.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurelake.session import shared_root

RUN_SCHEMA = T.StructType(
    [
        T.StructField("experiment", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("seconds", T.DoubleType()),
        T.StructField("params", T.MapType(T.StringType(), T.StringType())),
        T.StructField("metrics", T.MapType(T.StringType(), T.DoubleType())),
        T.StructField("artifacts", T.ArrayType(T.StringType())),
    ]
)
EXPERIMENT_SCHEMA = "experiment string, experiment_id string, created_at timestamp"
RUN_COLUMNS = [f.name for f in RUN_SCHEMA.fields]


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


class RunLog:
    """The experiments and runs tables under one tracking root."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or f"{shared_root(spark)}/tracking").rstrip("/")
        self.experiments_path = f"{self.root}/experiments"
        self.runs_path = f"{self.root}/runs"

    def experiment(self, name: str) -> str:
        """The id of an experiment, creating the experiment when absent."""
        if _exists(self.spark, self.experiments_path):
            found = (
                self.spark.read.parquet(self.experiments_path)
                .where(F.col("experiment") == name)
                .select("experiment_id")
                .first()
            )
            if found is not None:
                return found[0]
        exp_id = uuid.uuid4().hex
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        self.spark.createDataFrame([(name, exp_id, now)], EXPERIMENT_SCHEMA).write.mode("append").parquet(
            self.experiments_path
        )
        return exp_id

    def append(
        self,
        experiment: str,
        started_at: dt.datetime,
        seconds: float,
        params: dict[str, object],
        metrics: dict[str, float],
        artifacts: list[str] | None = None,
    ) -> str:
        """Append one finished run; returns its run id."""
        self.experiment(experiment)
        run_id = uuid.uuid4().hex
        row = (
            experiment,
            run_id,
            started_at,
            float(seconds),
            {k: str(v) for k, v in params.items()},
            {k: float(v) for k, v in metrics.items()},
            list(artifacts or []),
        )
        # One row: a single output file per run instead of one per task.
        df = self.spark.createDataFrame([row], RUN_SCHEMA).coalesce(1)
        df.write.mode("append").partitionBy("experiment").parquet(self.runs_path)
        return run_id

    def runs(self, experiment: str) -> DataFrame:
        """All logged runs of one experiment (partition-pruned read)."""
        if not _exists(self.spark, self.runs_path):
            return self.spark.createDataFrame([], RUN_SCHEMA)
        runs = self.spark.read.parquet(self.runs_path).where(F.col("experiment") == experiment)
        return runs.select(*RUN_COLUMNS)
