"""Backfilled predictions: which uploads lack one, and that none is published twice."""

from __future__ import annotations

import json
import tempfile

from conftest import folder

from featurelake.plans import backfill, topic, uploads
from featurelake.sources.tables import read_table


def test_only_ok_records_of_the_version_count(spark):
    # Made-up log rows.
    log = [("ok", 1, 1), ("ok", 2, 0), ("ok", 3, None), ("corrupt", None, None), ("empty", None, None), ("ok", 1, 1)]
    kept = spark.createDataFrame([(i,) for i in (1, 2, 3, 4)], "upload_id long")
    missing = backfill.missing_predictions(kept, spark.createDataFrame(log, "status string, upload_id long, model_version int"), 1)
    assert sorted(r[0] for r in missing.collect()) == [2, 3, 4]


def test_backfill_completes_the_topic_with_the_labels_of_batch_scoring(spark):
    where = folder("odd")
    rows = {r["upload_id"]: r for r in backfill.missing_prediction_backfill(spark, where).collect()}
    known = {
        r["upload_id"] for r in topic.decoded_log(spark, where).where("status = 'ok' AND model_version = 1").select("upload_id").distinct().collect()
    }
    labels = {r["upload_id"]: (r["file_name"], r["label"]) for r in uploads.upload_batch_score(spark, where).collect()}
    assert set(rows) == set(labels) - known and set(rows)
    assert all((r["file_name"], r["label"]) == labels[i] and r["model_version"] == 1 for i, r in rows.items())
    again = backfill.missing_prediction_backfill(spark, where)
    assert {r["upload_id"] for r in again.collect()} == set(rows)
    assert read_table(spark, where, "image_uploads").count() > len(rows)
