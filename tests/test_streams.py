"""Payload decoding, exactly-once stream sinks, late records and the weights store."""

from __future__ import annotations

import datetime as dt
import json
import os
import struct
import tempfile

import pytest
from compare import assert_same_rows
from conftest import folder

from featurelake.operators.payloads import decode_records
from featurelake.plans import topic, weights
from featurelake.sources.tables import TOPIC_SCHEMA
from featurelake.streaming import jobs

T0 = dt.datetime(2026, 3, 1, 10, 15)


def _records(rows):
    """Topic records (partition, offset, key, value bytes, timestamp)."""
    return [(k, v, "digit-predictions", p, o, ts, 0) for p, o, k, v, ts in rows]


# Made-up payloads covering each decode rule.
PAYLOADS = [
    (b'{"upload_id": 5, "label": 3, "model_version": 1, "file_name": "a.png"}', "ok"),
    (b'{"label":9,"upload_id":6,"extra":{"x":[1,2]},"file_name":"\\u6570.PNG"}', "ok"),
    (b'{"upload_id": 7, "label": "7", "model_version": 0}', "corrupt"),
    (b'{"upload_id": 8, "label": 12}', "corrupt"),
    (b'{"upload_id": 9, "label": -1}', "corrupt"),
    (b'{"upload_id": 10, "label": 4, "model_ver', "corrupt"),
    (struct.pack(">q", 42), "corrupt"),
    (b"", "empty"),
    (None, "empty"),
    (b'[{"upload_id": 11, "label": 2}]', "corrupt"),
    (b'{"upload_id": 12.5, "label": 2}', "corrupt"),
    (b'\n\t {"upload_id": 13, "label": 0, "file_name": 5, "model_version": "1"} \r\n', "ok"),
    (b'{"upload_id": 14, "label": 1} trailing', "corrupt"),
    (b'{"upload_id": 14, "label": 1} {"upload_id": 14, "label": 1}', "corrupt"),
    (b'{"upload_id": 14, "label": 1},{"upload_id": 14, "label": 1}', "corrupt"),
    (b'{"upload_id": 14, "label": 1}]', "corrupt"),
    (b"{'upload_id': 14, 'label': 1}", "corrupt"),
    (b'{"upload_id": 14, "label": 1},', "corrupt"),
    (b'{"upload_id": 15, "label": 1, "file_name": null, "model_version": null, "checksum": "x"}', "ok"),
]


def test_decode_statuses_and_fields(spark):
    rows = _records([(0, i, b"dev-1" if i % 2 else None, v, T0) for i, (v, _) in enumerate(PAYLOADS)])
    df = decode_records(spark.createDataFrame(rows, TOPIC_SCHEMA)).orderBy("offset").collect()
    assert [r.status for r in df] == [s for _, s in PAYLOADS]
    assert (df[0].upload_id, df[0].label, df[0].model_version, df[0].file_name) == (5, 3, 1, "a.png")
    assert (df[1].upload_id, df[1].label, df[1].model_version, df[1].file_name) == (6, 9, None, "数.PNG")
    assert all(r.upload_id is None for r in df if r.status != "ok")
    assert (df[11].upload_id, df[11].model_version, df[11].file_name) == (13, None, None)
    assert (df[18].upload_id, df[18].model_version, df[18].file_name) == (15, None, None)
    assert df[1].device == "dev-1" and df[0].device is None


def _write(spark, rows, path):
    spark.createDataFrame(_records(rows), TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def test_log_stream_restart_neither_loses_nor_doubles(spark):
    landing = tempfile.mkdtemp(prefix="landing-") + "/files"
    root = tempfile.mkdtemp(prefix="log-")
    ok = b'{"upload_id": 1, "label": 2, "model_version": 0}'
    _write(spark, [(0, 0, None, ok, T0), (0, 1, None, ok, T0), (1, 0, None, b"", T0)], landing)
    first = jobs.prediction_log_stream(spark, landing, root).count()
    assert first == 3
    # A restarted copy repeats two records; one new record arrives.
    _write(spark, [(0, 1, None, ok, T0), (1, 0, None, b"", T0), (1, 1, None, ok, T0)], landing)
    again = jobs.prediction_log_stream(spark, landing, root)
    assert again.count() == 4
    assert again.groupBy("partition", "offset").count().where("count > 1").count() == 0
    assert jobs.prediction_log_stream(spark, landing, root).count() == 4


def test_label_windows_take_late_records(spark):
    landing = tempfile.mkdtemp(prefix="landing-") + "/files"
    root = tempfile.mkdtemp(prefix="windows-")
    msg = b'{"upload_id": %d, "label": 4, "model_version": 1}'
    later = T0 + dt.timedelta(days=20)
    _write(spark, [(0, 0, None, msg % 1, T0), (0, 1, None, msg % 2, later)], landing)
    jobs.label_windows_stream(spark, landing, root)
    # A late record for the first hour, and a producer retry at a new offset.
    _write(spark, [(0, 2, None, msg % 3, T0 + dt.timedelta(minutes=30)), (0, 3, None, msg % 1, T0)], landing)
    windows = jobs.label_windows_stream(spark, landing, root)
    assert windows.columns == ["window_start", "model_version", "label", "n", "n_uploads"]
    got = {r.window_start: (r.n, r.n_uploads) for r in windows.collect()}
    assert got[dt.datetime(2026, 3, 1, 10, 0)] == (3, 2)
    assert got[dt.datetime(2026, 3, 21, 10, 0)] == (1, 1)


def test_raw_landing_restart_matches_sql(spark):
    where = folder("odd")
    root = tempfile.mkdtemp(prefix="raw-")
    jobs.raw_topic_landing(spark, f"{where}/prediction_topic.parquet", root)
    again = jobs.raw_topic_landing(spark, f"{where}/prediction_topic.parquet", root)
    assert_same_rows(again, topic.RAW_TOPIC_SQL, where)


def test_weights_store_appends_versions_and_loads_by_number(spark):
    where = folder("sf0.001")
    given = spark.read.parquet(f"{where}/cnn_weights.parquet")
    store = weights.WeightsStore(spark, tempfile.mkdtemp(prefix="weights-") + "/store")
    assert store.versions() == []
    store.import_versions(given)
    v = store.append(store.load(0).drop("version"))
    assert v == 2 and store.versions() == [0, 1, 2]
    v0 = {r.name: list(r["values"]) for r in store.load(0).collect()}
    v2 = {r.name: list(r["values"]) for r in store.load(2).collect()}
    assert v0 == v2
    orig1 = {r.name: list(r["values"]) for r in given.where("version = 1").collect()}
    assert {r.name: list(r["values"]) for r in store.load(1).collect()} == orig1
    ok = weights.validate(spark, store.load(2)).first()
    assert ok.ok and ok.n_tensors == 8


UPLOAD_SCHEMA = (
    "upload_id bigint, file_name string, device string, uploaded_at timestamp, "
    "image struct<origin: string, height: int, width: int, nChannels: int, mode: int, data: binary>"
)


def _uploads(rows):
    """Made-up uploads: (upload_id, file_name, image) with a 2x2 grey image, a short one or none."""
    good = ("", 2, 2, 1, 0, bytes([0, 64, 128, 255]))
    short = ("", 2, 2, 1, 0, bytes([1, 2, 3]))
    kinds = {"good": good, "short": short, "none": None}
    return [(u, f, "dev-1", T0, kinds[k]) for u, f, k in rows]


def test_upload_quarantine_restart_keeps_each_upload_once(spark):
    landing = tempfile.mkdtemp(prefix="uploads-") + "/files"
    root = tempfile.mkdtemp(prefix="quarantine-")
    cnn = spark.read.parquet(f"{folder('sf0.001')}/cnn_weights.parquet")
    first = [(1, "a.png", "good"), (2, "b.png", "short"), (3, "c.png", "none"), (3, "c2.png", "short")]
    spark.createDataFrame(_uploads(first), UPLOAD_SCHEMA).coalesce(1).write.parquet(landing)
    q = jobs.upload_quarantine_stream(spark, landing, cnn, root)
    assert sorted(map(tuple, q.collect())) == [(2, "b.png"), (3, "c.png")]
    # A restart sees a repeated bad upload and one new bad upload.
    later = [(2, "b.png", "short"), (4, "d.png", "none"), (5, "e.png", "good")]
    spark.createDataFrame(_uploads(later), UPLOAD_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    q = jobs.upload_quarantine_stream(spark, landing, cnn, root)
    assert sorted(map(tuple, q.collect())) == [(2, "b.png"), (3, "c.png"), (4, "d.png")]


def test_upload_quarantine_is_empty_with_a_schema_when_every_upload_decodes(spark):
    landing = tempfile.mkdtemp(prefix="uploads-") + "/files"
    cnn = spark.read.parquet(f"{folder('sf0.001')}/cnn_weights.parquet")
    spark.createDataFrame(_uploads([(1, "a.png", "good")]), UPLOAD_SCHEMA).write.parquet(landing)
    q = jobs.upload_quarantine_stream(spark, landing, cnn, tempfile.mkdtemp(prefix="quarantine-"))
    assert q.columns == ["upload_id", "file_name"] and q.count() == 0


def _half_written(table, batch):
    """What a crash in the middle of a batch can leave: a folder with an unfinished file, and no mark."""
    folder = f"{table}/batch_id={batch}"
    os.makedirs(f"{folder}/_temporary/0", exist_ok=True)
    with open(f"{folder}/part-00000-unfinished.snappy.parquet", "wb") as f:
        f.write(b"PAR1 cut off")


def test_label_windows_without_any_prediction_are_empty(spark):
    landing = tempfile.mkdtemp(prefix="landing-") + "/files"
    _write(spark, [(0, 0, None, b"no json", T0)], landing)
    got = jobs.label_windows_stream(spark, landing, tempfile.mkdtemp(prefix="windows-"))
    assert got.columns == ["window_start", "model_version", "label", "n", "n_uploads"] and got.count() == 0


def test_uploads_are_published_once_across_restarts(spark):
    landing, root = tempfile.mkdtemp(prefix="uploads-") + "/files", tempfile.mkdtemp(prefix="published-")
    cnn = spark.read.parquet(f"{folder('sf0.001')}/cnn_weights.parquet")
    for rows in ([(1, "a.png", "good"), (2, "b.png", "short")], [(1, "a.png", "good"), (3, "数.PNG", "good")], []):
        if rows:
            spark.createDataFrame(_uploads(rows), UPLOAD_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        scored = jobs.upload_scoring_stream(spark, landing, cnn, root, publish=True)
    sent = {r["upload_id"]: json.loads(r["value"]) for r in jobs.published_records(spark, root).collect()}
    assert jobs.published_records(spark, root).count() == 2
    assert sent == {r["upload_id"]: r.asDict() for r in scored.collect()} and set(sent) == {1, 3}
    for _ in range(2):
        log = {r["upload_id"]: r["label"] for r in jobs.consume_published(spark, root).collect()}
        assert log == {k: v["label"] for k, v in sent.items()}
