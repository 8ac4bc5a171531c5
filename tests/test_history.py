"""Jobs over passenger versions, landing days and undecodable messages, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import json
import threading

import numpy as np
import pytest

from featurelake.plans import backtest
from featurelake.plans.label_review import centred, doubtful_labels
from featurelake.plans.recovery import recover_labels, set_aside
from featurelake.plans.tracking import RunLog
from featurelake.plans.travel_groups import group_features
from featurelake.plans.upsert import merge_into
from featurelake.session import run_folder
from featurelake.sources.tables import CSV_COLUMNS, MANIFEST_SCHEMA, TOPIC_SCHEMA


def landed(spark, rows):
    """Made-up manifest rows given as (landed_at, file, line, fields)."""
    return spark.createDataFrame([(*(fields.get(c) for c in CSV_COLUMNS), file, line, at) for at, file, line, fields in rows], MANIFEST_SCHEMA)


def at(month: int, day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2026, month, day, hour, tzinfo=dt.timezone.utc)


def person(number: int, planet: str | None = "Earth", **fields) -> dict:
    return {"PassengerId": f"{number:08d}_01", "HomePlanet": planet, "Name": "Ann Lee", "Cabin": "A/1/P", **fields}


def test_groups_count_names_and_spending_of_latest_rows(spark):
    rows = [
        (at(1, 1), "a", 1, {"PassengerId": "7_1", "Name": " Ann Lee ", "Spa": "100"}),
        (at(1, 2), "b", 1, {"PassengerId": "7_1", "Name": " Ann Lee ", "Spa": "2.5"}),
        (at(1, 1), "a", 2, {"PassengerId": "7_2", "Name": "Lee", "FoodCourt": "NaN", "RoomService": "1"}),
        (at(1, 1), "a", 3, {"PassengerId": "7_3", "Spa": "many"}),
        (at(1, 1), "a", 4, {"PassengerId": "7", "Name": "Bo lee"}),
        (at(1, 1), "a", 5, {"PassengerId": "8"}),
    ]
    got = {r[0]: tuple(r)[1:] for r in group_features(merge_into(None, landed(spark, rows))).collect()}
    assert got == {"7_1": ("7", 4, 2, 3.5), "7_2": ("7", 4, 2, 3.5), "7_3": ("7", 4, None, 3.5), "7": ("7", 4, 1, 3.5), "8": ("8", 1, None, 0.0)}


def days_of_people():
    """Ranks stay as they are on the second day and change on the third; the fourth adds nothing to silver."""
    return [
        *[(at(1, 1, 23), "a", i, person(i, "Earth" if i < 3 else "Mars")) for i in range(5)],
        *[(at(1, 2), "b", i, person(i, "Earth")) for i in range(2)],
        *[(at(1, 5), "c", i, person(i, "Mars")) for i in range(6)],
        (at(1, 6), "d", 1, {"PassengerId": "1"}),
    ]


def same_rows(x, y):
    return sorted(map(repr, x.select(*y.columns).collect())) == sorted(map(repr, y.collect()))


def test_messages_are_recovered_by_their_exact_form(spark):
    # Made-up payloads of an older producer, and damaged ones.
    values = {
        1: b"\x80\x04K\x07.",
        2: b"\x80\x04K\x0a.",
        3: b"\x80\x04K\x07.\n",
        4: json.dumps({"label": "4", "more": [1], "upload_id": 12}).encode(),
        5: b'{"upload_id": 12, "label": "\\u0035"}',
        6: b'{"upload_id": 12, "label": "44"}',
        7: '{"upload_id": 12, "label": "٤"}'.encode(),
        8: b'{"upload_id": "12", "label": "4"}',
        9: b'{"upload_id": 12, "label": "4"',
        10: b'{"upload_id": 12, "label": 4}',
        11: b"",
        12: b'{"upload_id": 12, "label": 11}',
    }
    rows = [(b"cam", v and bytearray(v), "t", 0, k, at(1, 1), 0) for k, v in values.items()]
    stored = set_aside(recover_labels(spark.createDataFrame([*rows, rows[0]], TOPIC_SCHEMA)), root := run_folder(spark, "recovery"))
    got = {r["offset"]: (r["kind"], r["upload_id"], r["label"]) for r in stored.collect()}
    lost = ("lost", None, None)
    assert got == {
        1: ("legacy", None, 7), 2: lost, 3: lost, 4: ("text_label", 12, 4), 5: ("text_label", 12, 5),
        6: lost, 7: lost, 8: lost, 9: lost, 12: lost,
    }
    letters = {r["offset"]: bytes(r["value"]) for r in spark.read.parquet(f"{root}/dead_letters").collect()}
    assert letters == {k: values[k] for k in (2, 3, 6, 7, 8, 9, 12)}


def test_backtest_knows_only_what_landed_before(spark):
    """In March all labels are reversed by later corrections, which February's test must not see."""
    amounts = dict.fromkeys(["Age", "RoomService", "FoodCourt", "ShoppingMall"], "1")

    def people(month, ids, flip):
        for i in ids:
            fields = {**amounts, "Spa": str(i % 2 * 100), "Transported": str((i % 2 == 1) != flip)}
            yield at(month, 3), f"{month}", i, person(i, "Unseen" if month == 2 and i == 40 else "Earth", **fields)

    rows = [*people(1, range(40), False), *people(2, range(20, 60), False), *people(3, range(60), True)]
    log = RunLog(spark, run_folder(spark, "tracking"))
    got = backtest.backtest(landed(spark, rows), run_folder(spark, "backtest"), log).collect()
    assert [tuple(r) for r in got] == [(dt.date(2026, 2, 1), 40, 20, 1.0)]
    assert log.runs(backtest.EXPERIMENT).first()["metrics"] == {"auc_roc": 1.0}
    assert backtest.backtest(landed(spark, rows[:40]), run_folder(spark, "backtest"), log).count() == 0


def test_backtest_trains_months_side_by_side(spark, monkeypatch):
    both, fit = threading.Barrier(2, timeout=60), backtest.fit_trees

    def fit_together(train):
        both.wait()
        return fit(train)

    monkeypatch.setattr(backtest, "fit_trees", fit_together)
    amounts = dict.fromkeys(["Age", "RoomService", "FoodCourt", "ShoppingMall"], "1")
    rows = [
        (at(month, 3), f"{month}", i, person(100 * month + i, **amounts, Spa=str(i % 2 * 100), Transported=str(i % 2 == 1)))
        for month in (1, 2, 3)
        for i in range(20)
    ]
    log = RunLog(spark, run_folder(spark, "tracking"))
    got = backtest.backtest(landed(spark, rows), run_folder(spark, "backtest"), log).collect()
    assert [tuple(r) for r in got] == [(dt.date(2026, 2, 1), 20, 20, 1.0), (dt.date(2026, 3, 1), 40, 20, 1.0)]
    assert log.runs(backtest.EXPERIMENT).count() == 2


def test_wrong_labels_are_found_wherever_the_shape_stands(spark):
    """Bars and squares at random places; three have the other's label, one of them in several copies."""
    rng, rows = np.random.default_rng(5), []
    for i in range(120):
        image, (y, x) = np.zeros((28, 28), np.uint8), rng.integers(2, 14, 2)
        image[y : y + (12 if i % 2 else 6), x : x + (3 if i % 2 else 6)] = 200
        rows.append(("s", i, (i + (i in (10, 11, 50))) % 2, bytearray(image.tobytes())))
    rows += [("t", i, 1, rows[10][3]) for i in range(2)]
    found = doubtful_labels(spark.createDataFrame(rows, "shard string, position int, label int, pixels binary")).collect()
    assert {(r["shard"], r["position"]) for r in found} == {("s", 10), ("s", 11), ("s", 50), ("t", 0), ("t", 1)}
    assert all(r["suggested_label"] == 1 - r["label"] for r in found)


def test_centring_moves_the_mass_to_the_middle():
    image = np.zeros((2, 28, 28), np.uint8)
    image[0, 2:4, 20:22] = 9
    assert centred(image)[0, 13:15, 13:15].sum() == 36 and not centred(image)[1].any()
