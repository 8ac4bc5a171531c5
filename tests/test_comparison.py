"""Stored tree models, rescoring after corrections, and the comparison of two models, on made-up passengers."""

from __future__ import annotations

import datetime as dt
import math
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from featurelake.plans import comparison, weights
from featurelake.plans.models import TreeModel
from featurelake.plans.tracking import RunLog
from featurelake.sources.tables import CSV_COLUMNS, MANIFEST_SCHEMA

T0 = dt.datetime(2026, 3, 1)


def passenger(i, rng, **changed):
    """A made-up passenger: who sleeps and spends little is mostly transported."""
    asleep = rng.random() < 0.5
    row = {
        "PassengerId": f"{i:08d}_01", "HomePlanet": rng.choice(["Earth", "Mars", "Europa", None]), "CryoSleep": str(asleep),
        "Cabin": f"F/{i}/P", "Destination": rng.choice(["A", "B"]), "Age": rng.choice(["24.0", "61", None, "NaN"]), "VIP": "False",
        "RoomService": str(0 if asleep else rng.randrange(900)), "FoodCourt": "0", "ShoppingMall": None if i % 7 == 0 else "3", "Spa": "1.5",
        "Name": "Made Up", "Transported": str(asleep if rng.random() < 0.9 else not asleep),
    }
    row |= changed
    return tuple(row[c] for c in CSV_COLUMNS)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(*passenger(i, rng), "a.csv", i, T0) for i in range(400)]
    return comparison.fit_trees(spark.createDataFrame(rows, MANIFEST_SCHEMA))


def test_first_and_last_versions_are_scored_with_the_reloaded_model(spark, model):
    path = tempfile.mkdtemp(prefix="trees-") + "/model"
    model.save(path)
    loaded = TreeModel.load(spark, path)
    rng = random.Random(2)
    base = {"HomePlanet": "Mars", "CryoSleep": "True", "Destination": "A", "Age": "24.0", "RoomService": "0", "Transported": "True"}
    version = lambda i, line, day, **new: (*passenger(i, rng, **(base | new)), "b.csv" if day else "a.csv", line, T0 + dt.timedelta(days=day))
    rows = [
        # Only columns that the model does not use change, and the id gets spaces.
        version(1, 1, 0), version(1, 2, 0, PassengerId=" 00000001_01 ", Name="Other", Cabin="G/1/S", Transported="False"),
        # Awake and spending at last; the middle version does not count, and one row is repeated.
        version(2, 3, 0), version(2, 1, 2, CryoSleep="False", RoomService="800"), version(2, 1, 1, HomePlanet="Europa"),
        version(2, 1, 2, CryoSleep="False", RoomService="800"),
        # A planet that the model has never seen, and a passenger with one version, sent twice.
        version(3, 4, 0), version(3, 2, 3, HomePlanet="Pluto"), version(4, 5, 0), version(4, 5, 0),
    ]
    silver = spark.createDataFrame(rows, MANIFEST_SCHEMA)
    got = {r["passenger_id"]: r for r in comparison.rescore_corrections(loaded, silver).collect()}
    assert {k: r["n_versions"] for k, r in got.items()} == {"00000001_01": 2, "00000002_01": 2, "00000003_01": 2}
    one, two = got["00000001_01"], got["00000002_01"]
    assert one["probability_first"] == one["probability_last"] == two["probability_first"] and not one["changed"]
    assert two["probability_first"] > 0.5 > two["probability_last"] and two["changed"]
    alone = comparison.rescore_corrections(model, silver.where("PassengerId LIKE '%2_01%'")).collect()
    assert [tuple(r) for r in alone] == [tuple(two)]


def test_two_models_on_one_split(spark):
    rng = random.Random(3)
    # Every destination occurs once, so test rows hold categories that no training row has.
    rows = [(*passenger(i, rng, Destination=f"D{i}" if i % 5 == 0 else "A"), "a.csv", i, T0) for i in range(500)]
    current = spark.createDataFrame(rows, MANIFEST_SCHEMA).withColumn("passenger_id", F.col("PassengerId")).drop("PassengerId")
    root, log = tempfile.mkdtemp(prefix="compare-") + "/run", RunLog(spark, tempfile.mkdtemp(prefix="log-") + "/runs")
    result = {r["model"]: r for r in comparison.compare_models(current, root, log).collect()}
    assert set(result) == {"logistic", "gbt"} and sum(r["is_best"] for r in result.values()) == 1
    assert len({(r["n_train"], r["n_test"]) for r in result.values()}) == 1
    assert result["gbt"]["n_train"] + result["gbt"]["n_test"] == 500 and 330 < result["gbt"]["n_train"] < 420
    assert all(r["auc_roc"] > 0.8 for r in result.values())
    best = max(result.values(), key=lambda r: (r["auc_roc"], r["model"] == "logistic"))
    assert best["is_best"]
    runs = {r["params"]["model"]: r for r in log.runs("model_comparison").collect()}
    assert {k: (r["metrics"]["auc_roc"], r["metrics"]["auc_pr"]) for k, r in runs.items()} == {
        k: (r["auc_roc"], r["auc_pr"]) for k, r in result.items()
    }
    assert all(r["seconds"] > 0 for r in runs.values())


def test_differences_between_weights_versions(spark):
    nan, inf = math.nan, math.inf
    tensors = {
        0: {"same": ([2], [1.0, 2.0]), "moved": ([2], [1.0, 2.0]), "shape": ([2, 1], [1.0, 2.0]), "empty": ([0], []), "nan": ([1], [nan]), "gone": ([1], [1.0])},
        3: {"same": ([2], [1.0, 2.0]), "moved": ([2], [2.0, 1.5]), "shape": ([1, 2], [1.0, 2.0]), "empty": ([0], []), "nan": ([1], [nan]), "Same": ([1], [0.0])},
        7: {"same": ([2], [1.0, None]), "moved": ([2], [1.0, inf]), "shape": ([2, 1], [1.0])},
    }
    rows = [(v, n, *t) for v, held in tensors.items() for n, t in held.items()]
    df = spark.createDataFrame(rows, "version int, name string, shape array<int>, values array<float>")
    got = {tuple(r)[:3]: r["max_abs_diff"] for r in weights.version_differences(df).collect()}
    names = lambda a, b: {(a, b, n) for n in {*tensors[a], *tensors[b]}}
    assert set(got) == names(0, 3) | names(0, 7) | names(3, 7)
    known = {k: v for k, v in got.items() if v is not None}
    assert known == {(0, 3, "same"): 0.0, (0, 3, "moved"): 1.0, (0, 3, "empty"): 0.0}
