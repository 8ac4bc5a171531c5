"""The tuned classifier reads its passengers once, and category ranks come from one count."""

from __future__ import annotations

import pytest
from conftest import folder
from pyspark.sql import functions as F

from featurelake.operators.features import frequency_index
from featurelake.plans import models


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ranks_count_the_rows_once(spark, tmp_path):
    rows = [("b", "x"), ("b", "x"), ("a", "y"), ("c", None), ("a", None), (None, None), ("", None)]
    spark.createDataFrame(rows, "size string, note string").withColumn("none", F.lit(None).cast("string")).write.parquet(f"{tmp_path}/t")
    ranked = frequency_index(spark.read.parquet(f"{tmp_path}/t"), ["size", "note", "none"])
    assert plan(ranked).count("FileScan") == 1
    assert sorted(map(tuple, ranked.collect()), key=lambda r: (r[0], r[2])) == [
        ("none", None, 0.0, 7),
        ("note", "x", 0.0, 2), ("note", "y", 1.0, 1), ("note", None, 2.0, 4),
        ("size", "a", 0.0, 2), ("size", "b", 1.0, 2), ("size", "", 2.0, 1), ("size", "c", 3.0, 1), ("size", None, 4.0, 1),
    ]
    assert frequency_index(spark.read.parquet(f"{tmp_path}/t").limit(0), ["size"]).collect() == []


def test_classifier_fits_its_features_on_kept_rows(spark, monkeypatch):
    class Stop(Exception):
        pass

    seen = []

    def stop(rows):
        seen.append(plan(rows))
        raise Stop

    monkeypatch.setattr(models, "fit_feature_model", stop)
    with pytest.raises(Stop):
        models.tuned_classifier(spark, folder("sf0.001"))
    assert "InMemoryTableScan" in seen[0]
