"""Conditions on the prediction log look at decoded columns, not at the payload's text again."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from featurelake.plans import topic
from featurelake.sources.tables import TOPIC_SCHEMA


def test_conditions_on_the_log_parse_nothing_again(spark, tmp_path):
    at = dt.datetime(2026, 1, 2)
    # Made-up messages: good ones, one without a version, broken text, no value, and a record that comes twice.
    values = [
        b'{"upload_id": 7, "label": 3, "model_version": 1, "file_name": "a.png"}',
        b'{"upload_id": 8, "label": 4, "file_name": 5}',
        b'{"upload_id": 9, "lab',
        None,
    ]
    rows = [(None if i else b"cam", v, "predictions", 0, i, at, 0) for i, v in enumerate(values)]
    rows += [rows[0], (b"cam", values[0], "other", 0, 0, at, 0), (None, b"", "predictions", None, None, None, None)]
    spark.createDataFrame(rows, TOPIC_SCHEMA).write.parquet(f"{tmp_path}/prediction_topic.parquet")
    log = topic.decoded_log(spark, str(tmp_path))

    good = ("cam", "ok", 7, 3, 1, "a.png", at)
    assert sorted(map(tuple, log.collect()), key=str) == sorted(
        [
            (0, 0, *good), (0, 0, *good),
            (0, 1, None, "ok", 8, 4, None, None, at),
            (0, 2, None, "corrupt", None, None, None, None, at),
            (0, 3, None, "empty", None, None, None, None, at),
            (None, None, None, "empty", None, None, None, None, None),
        ],
        key=str,
    )
    wanted = log.where((F.col("status") == "ok") & F.col("model_version").isin(1) & F.col("upload_id").isNotNull())
    assert wanted.count() == 2
    filters = [x for x in wanted._jdf.queryExecution().executedPlan().toString().splitlines() if "Filter (" in x]
    assert filters and not any("from_json" in x for x in filters)
