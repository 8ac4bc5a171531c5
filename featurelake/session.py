"""Where jobs keep their tables, and how Python code reaches the executors.

Every job writes its outputs (layer tables, models, run logs, stream
checkpoints) under one shared root: the folder the session names in
``spark.checkpoint.dir``.  On a cluster that folder lives on shared storage,
so tables and checkpoints survive the loss of any executor.  Only a local
session without the setting gets a fresh scratch folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
import zipfile

from pyspark.sql import SparkSession

_lock = threading.Lock()
_shipped: set[str] = set()


def shared_root(spark: SparkSession) -> str:
    """The session's shared folder for tables and checkpoints."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder: jobs keep their tables there"
        )
    root = tempfile.mkdtemp(prefix="featurelake-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of one job, under the shared root."""
    return f"{shared_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def table_folder(spark: SparkSession, job: str) -> str:
    """Where a job keeps tables that its next run replaces or carries on.

    A fixed folder under the one that ``spark.featurelake.tables`` names, if it
    is set.  Without it every run is on its own, in a new folder.
    """
    tables = spark.conf.get("spark.featurelake.tables", None)
    return f"{tables.rstrip('/')}/{job}" if tables else run_folder(spark, job)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write to the shared root."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/lineage")


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors once per application.

    Arrow-batched Python functions are pickled by reference to their module,
    so every Python worker must be able to import ``featurelake``.
    """
    app = spark.sparkContext.applicationId
    with _lock:
        if app in _shipped:
            return
        pkg_dir = os.path.dirname(os.path.abspath(__file__))
        staging = tempfile.mkdtemp(prefix="featurelake-pkg-")
        archive = os.path.join(staging, "featurelake.zip")
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
            for folder, _, files in os.walk(pkg_dir):
                for name in files:
                    if name.endswith(".py") or name.endswith(".sql"):
                        full = os.path.join(folder, name)
                        rel = os.path.relpath(full, os.path.dirname(pkg_dir))
                        zf.write(full, rel)
        spark.sparkContext.addPyFile(archive)
        _shipped.add(app)
