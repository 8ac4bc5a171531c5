"""Passenger features, layers, checks and curve areas against plain Python over the same rows."""

from __future__ import annotations

import math
import random
import re
import tempfile
from collections import Counter

import numpy as np
import pytest
from conftest import folder

from featurelake.operators import metrics
from featurelake.plans import layers, passengers, upsert
from featurelake.sources.tables import CSV_COLUMNS, manifest

NUMBERS = ["Age", "RoomService", "FoodCourt", "ShoppingMall", "Spa"]
CATEGORIES = ["HomePlanet", "CryoSleep", "Destination", "VIP", "Cabin_1", "Cabin_2", "Cabin_3"]
GOLD = ["HomePlanet", "CryoSleep", "Destination", "VIP"]


def number(text):
    text = None if text is None else text.strip(" ")
    if text == "NaN":
        return math.nan
    return float(np.float32(text)) if text and re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text) else None


def truth(text):
    return {"true": True, "false": False}.get((text or "").strip(" ").lower())


def median(values):
    usable = sorted(v for v in values if v is not None and not math.isnan(v))
    return usable[math.ceil(len(usable) / 2) - 1]


def ranks(values):
    counts = Counter(v for v in values if v is not None)
    return {v: i for i, v in enumerate(sorted(counts, key=lambda v: (-counts[v], v.encode())))}


def shown(value):
    """Floats by seven digits, so that rows can be counted."""
    if isinstance(value, float):
        return "nan" if math.isnan(value) else f"{value:.7g}"
    return tuple(map(shown, value)) if isinstance(value, (list, tuple)) else value


def same(df, expected):
    got = Counter(shown(tuple(r)) for r in df.collect())
    assert got == Counter(shown(tuple(r)) for r in expected) and got


@pytest.fixture(scope="module")
def raw(spark):
    return [r.asDict() for r in manifest(spark, folder("odd")).collect()]


@pytest.fixture(scope="module")
def prepared(raw):
    """Each row's numbers with medians filled in, its seven categories, and its label."""
    out, medians = [], {c: median([number(r[c]) for r in raw]) for c in NUMBERS}
    for r in raw:
        filled = [medians[c] if (v := number(r[c])) is None or math.isnan(v) else v for c in NUMBERS]
        flag = lambda c: "Unknown" if truth(r[c]) is None else str(truth(r[c]))
        cabin = r["Cabin"].split("/") if r["Cabin"] is not None else []
        cats = [r["HomePlanet"] or ("" if r["HomePlanet"] == "" else "Unknown"), flag("CryoSleep")]
        cats += [r["Destination"] if r["Destination"] is not None else "Unknown", flag("VIP"), *(cabin + [None] * 3)[:3]]
        out.append(((r["source_file"], r["line_no"]), filled, cats, int(truth(r["Transported"]) or 0)))
    return medians, out


def test_numbers_and_medians(spark, raw, prepared):
    same(passengers.cast_numeric(spark, folder("odd")), [(r["source_file"], r["line_no"], *(number(r[c]) for c in NUMBERS)) for r in raw])
    missing = lambda c: sum((v := number(r[c])) is None or math.isnan(v) for r in raw)
    same(passengers.impute_median(spark, folder("odd")), [(c, prepared[0][c], missing(c)) for c in NUMBERS])
    rough = {r["column_name"]: r for r in passengers.impute_median_approx(spark, folder("odd")).collect()}
    for c in NUMBERS:
        usable = sorted(v for r in raw if (v := number(r[c])) is not None and not math.isnan(v))
        slack = math.ceil(0.001 * len(usable)) + 1
        middle = math.ceil(len(usable) / 2) - 1
        assert usable[middle - slack] <= rough[c]["median"] <= usable[middle + slack] and rough[c]["n_filled"] == missing(c)


def test_indexes_scales_and_features(spark, prepared):
    rows = prepared[1]
    values = {c: [r[2][i] for r in rows] for i, c in enumerate(CATEGORIES)}
    index = {c: ranks(v) for c, v in values.items()}
    expected = []
    for c in CATEGORIES:
        counts = Counter(values[c])
        expected += [(c, v, float(index[c].get(v, len(index[c]))), n) for v, n in counts.items()]
    same(passengers.index_keep(spark, folder("odd")), expected)
    deviation = np.std([r[1] for r in rows], axis=0, ddof=1)
    scaled = [[v / d for v, d in zip(r[1], deviation)] for r in rows]
    same(passengers.standard_scale(spark, folder("odd")), [(*r[0], *s) for r, s in zip(rows, scaled)])
    at = lambda r: [float(index[c].get(v, len(index[c]))) for c, v in zip(CATEGORIES, r[2])]
    same(passengers.feature_preparation(spark, folder("odd")), [(*r[0], at(r) + s, r[3]) for r, s in zip(rows, scaled)])
    hot = lambda c, i: [float(i == k) for k in range(len(index[c]))]
    same(passengers.one_hot_encode(spark, folder("odd")), [(*r[0], c, i, hot(c, i)) for r in rows for c, i in zip(CATEGORIES, at(r))])
    stored = passengers.model_store_reload(spark, folder("odd"))
    # The first column is the stored model's path.
    same(stored.select(*stored.columns[1:]), [(len(rows), 0)])


def test_layers_and_their_features(spark, raw, tmp_path):
    silver = [r for r in raw if None not in (r["PassengerId"], r["Name"], r["Cabin"])]
    filled = {c: [r[c] if r[c] is not None else "Unknown" for r in silver] for c in GOLD}
    index = {c: ranks(v) for c, v in filled.items()}
    same(layers.index_strict(spark, folder("odd")), [(c, v, float(index[c][v]), n) for c in GOLD for v, n in Counter(filled[c]).items()])
    codes = [[[float(index[c][filled[c][i]] == k) for k in range(len(index[c]) - 1)] for c in GOLD] for i in range(len(silver))]
    numbers = [[number(r[c]) for c in NUMBERS] for r in silver]
    label = [int(truth(r["Transported"]) or 0) for r in silver]
    given = manifest(spark, folder("odd"))
    # A rerun in the same place replaces the tables.
    for _ in range(2):
        tables = layers.refresh_layers(given, str(tmp_path))
        assert [tables[t].count() for t in ("bronze", "silver", "gold")] == [len(raw), len(silver), len(silver)]
    same(tables["gold"], [(r["PassengerId"], *n, y, *code) for r, n, y, code in zip(silver, numbers, label, codes)])
    same(layers.vector_first_slot(spark, folder("odd")), [(r["PassengerId"], code[0][0] if code[0] else None) for r, code in zip(silver, codes)])
    medians = [median(column) for column in zip(*numbers)]
    full = [[m if v is None or math.isnan(v) else v for v, m in zip(n, medians)] for n in numbers]
    same(layers.assemble_gold_features(spark, folder("odd")), [(r["PassengerId"], n + sum(code, []), y) for r, n, y, code in zip(silver, full, label, codes)])


def valid(column, v):
    if column in ("CryoSleep", "VIP", "Transported"):
        return v in ("True", "False")
    pattern = {"Cabin": r"[A-GT]/[0-9]+/[PS]", "PassengerId": r"[0-9]{8}_[0-9]{2}"} | dict.fromkeys(NUMBERS, r"[0-9]+(\.[0-9]+)?")
    return bool(re.fullmatch(pattern[column], v)) if column in pattern else v != "" and v == v.strip(" ")


def test_profile_and_quarantine(spark, raw):
    expected = []
    for c in CSV_COLUMNS:
        values = [r[c] for r in raw]
        there = [v for v in values if v is not None]
        expected.append((c, len(values), len(values) - len(there), sum(not valid(c, v) for v in there), len(set(there))))
    same(layers.manifest_quality_profile(spark, folder("odd")), expected)

    def reason(r):
        bad = lambda *columns: any(r[c] is not None and not valid(c, r[c]) for c in columns)
        if r["PassengerId"] is None:
            return "missing_id"
        rules = {"bad_id": ["PassengerId"], "bad_cabin": ["Cabin"], "bad_boolean": ["CryoSleep", "VIP", "Transported"], "bad_number": NUMBERS}
        return next((name for name, columns in rules.items() if bad(*columns)), None)

    same(layers.manifest_quarantine(spark, folder("odd")), [(r["source_file"], r["line_no"], r["PassengerId"], reason(r)) for r in raw])


def test_inferred_types(spark):
    # Made-up columns; the name says what a reader would take them for.
    columns = {
        "boolean": ["true", "FALSE", None], "int": ["-5", "2147483647", None], "double": ["1", "2147483648", "-.5e3"], "double_nan": ["NaN", "1.", "+2"],
        "string_feed": ["5\n", "5", "5"], "string_space": [" 1", "2", "3"], "string_none": [None, None, None], "string_mixed": ["true", "1", None],
    }
    df = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"{c} string" for c in columns))
    got = df.agg(*[layers._inferred_type(c).alias(c) for c in columns]).first().asDict()
    assert got == {c: c.split("_")[0] for c in columns}


def test_current_passengers_do_not_depend_on_batches(spark, raw):
    last, versions = {}, {}
    for r in raw:
        if r["PassengerId"] is not None:
            who, order = r["PassengerId"].strip(" "), (r["landed_at"], r["source_file"], r["line_no"])
            versions.setdefault(who, set()).add(order[1:])
            last[who] = max(last.get(who, (order, r)), (order, r), key=lambda x: x[0])
    expected = [(who, *(r[c] for c in CSV_COLUMNS[1:]), len(versions[who]), r["landed_at"]) for who, (_, r) in last.items()]
    same(upsert.passenger_current_upsert(spark, folder("odd")), expected)
    table = upsert.CurrentTable(spark, tempfile.mkdtemp(prefix="current-"))
    given = manifest(spark, folder("odd"))
    for name in sorted({r["source_file"] for r in raw}, reverse=True):
        table.merge(given.where(given.source_file == name))
    same(upsert.current_view(table.read()), expected)


def plain_areas(scored):
    points, tp, fp = [], 0, 0
    total = sum(y for _, y in scored)
    for score in sorted({s for s, _ in scored}, reverse=True):
        tp += sum(y for s, y in scored if s == score)
        fp += sum(1 - y for s, y in scored if s == score)
        points.append((tp, fp))
    roc = sum((b[1] - a[1]) * (a[0] + b[0]) / 2 for a, b in zip([(0, 0), *points], points)) / (total * (len(scored) - total))
    precision = [t / (t + f) for t, f in points]
    recall = [t / total for t, _ in points]
    pr = sum((r1 - r0) * (p0 + p1) / 2 for r0, r1, p0, p1 in zip([0, *recall], recall, [precision[0], *precision], precision))
    return roc, pr


def test_areas_under_curves(spark):
    rng = random.Random(4)
    scored = [(round(rng.gauss(y, 1.5), 1), y) for y in (rng.randrange(2) for _ in range(3000))]
    df = spark.createDataFrame(scored, "score double, label int")
    roc, pr = plain_areas(scored)
    both = metrics.auc_both(df).first()
    assert both["auc_roc"] == pytest.approx(roc, abs=1e-12) == metrics.auc_roc(df).first()[0]
    assert both["auc_pr"] == pytest.approx(pr, abs=1e-12) == metrics.auc_pr(df).first()[0]
    assert metrics.auc_roc(df, bins=1000).first()[0] == pytest.approx(roc, abs=0.01)
    assert metrics.auc_pr(df, bins=1000).first()[0] == pytest.approx(pr, abs=0.01)
