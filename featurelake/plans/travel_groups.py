"""Features of the group that a passenger travels in: size, shared last names, spending."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.functions.passenger import NUMERIC_COLUMNS, text_number
from featurelake.plans.upsert import merge_into
from featurelake.sources.tables import manifest

AMOUNTS = [c for c in NUMERIC_COLUMNS if c != "Age"]


def group_features(current: DataFrame) -> DataFrame:
    """Group features for a table with one row per passenger.

    A group is named by the passenger id up to its first '_'.  Families are
    counted first and groups summed from them, so both aggregates combine
    within tasks and no group is ever held whole.  Passengers without a name
    count for the group, and have no number of shared names.
    """
    name = F.trim("Name")
    amount = lambda c: F.coalesce(F.nanvl(text_number(c), F.lit(0.0)), F.lit(0.0)).cast("double")
    spent = amount(AMOUNTS[0])
    for c in AMOUNTS[1:]:
        spent = spent + amount(c)
    members = current.select(
        "passenger_id",
        F.substring_index("passenger_id", "_", 1).alias("group_id"),
        F.substring_index(name, " ", -1).alias("last_name"),
        spent.alias("spent"),
    )
    families = members.groupBy("group_id", "last_name").agg(F.count("*").alias("n_same_name"), F.sum("spent").alias("spent"))
    groups = families.groupBy("group_id").agg(F.sum("n_same_name").alias("group_size"), F.sum("spent").alias("group_spend"))
    named = families.where("last_name IS NOT NULL").drop("spent")
    return (
        members.join(groups, "group_id")
        .join(named, ["group_id", "last_name"], "left")
        .select("passenger_id", "group_id", "group_size", "n_same_name", "group_spend")
    )


def travel_group_features(spark: SparkSession, folder: str) -> DataFrame:
    """Group features of every passenger's latest landed version."""
    return group_features(merge_into(None, manifest(spark, folder)))


# Reference SQL (DuckDB): group features from each passenger's latest row.
TRAVEL_GROUP_SQL = """
WITH latest AS (
    SELECT DISTINCT ON (trim(PassengerId, ' ')) *, trim(PassengerId, ' ') AS passenger_id
    FROM passenger_manifest WHERE PassengerId IS NOT NULL
    ORDER BY trim(PassengerId, ' '), landed_at DESC, source_file DESC, line_no DESC),
members AS (
    SELECT passenger_id, split_part(passenger_id, '_', 1) AS group_id,
        split_part(trim(Name, ' '), ' ', -1) AS last_name,
""" + " + ".join(
    f"""CASE WHEN regexp_full_match(trim({c}, ' '), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN coalesce(TRY_CAST(trim({c}, ' ') AS FLOAT), 0)::DOUBLE ELSE 0 END"""
    for c in AMOUNTS
) + """ AS spent
    FROM latest)
SELECT passenger_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
    CASE WHEN last_name IS NOT NULL THEN count(*) OVER (PARTITION BY group_id, last_name) END AS n_same_name,
    sum(spent) OVER (PARTITION BY group_id) AS group_spend
FROM members
"""
