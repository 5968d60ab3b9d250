"""Curated phrase list: cleaning it and relabelling rule NAME mentions with it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entityflow.context import broadcast_if_small

NAME = "NAME"

# The phrase list is curated by hand; past this many entries it is joined by shuffle.
BROADCAST_MAX_PHRASES = 1_000_000


def normalize_phrase(phrase):
    """Trim white space at both ends and collapse inner runs to one space; case is kept."""
    return F.regexp_replace(F.regexp_replace(phrase, r"(?U)^\s+|\s+$", ""), r"(?U)\s+", " ")


def gazetteer_normalize(gazetteer: DataFrame) -> DataFrame:
    """One entry per normalised phrase: the latest category, all categories and a conflict flag.

    Ties in ``updated_at`` go to the smaller category.
    """
    rows = gazetteer.select(
        normalize_phrase(F.col("phrase")).alias("phrase"), "category", "updated_at"
    ).where(F.col("category").isNotNull() & (F.col("phrase") != ""))
    latest = F.min_by(
        F.col("category"),
        F.struct((-F.unix_micros("updated_at")).alias("age"), F.col("category").alias("c")),
    )
    grouped = rows.groupBy("phrase").agg(
        latest.alias("category"),
        F.array_sort(F.collect_set("category")).alias("categories"),
    )
    return grouped.withColumn("conflict", F.size("categories") >= 2)


def gazetteer_relabel(mentions: DataFrame, normalized: DataFrame) -> DataFrame:
    """Give NAME mentions whose text is a gazetteer phrase (exact, case-sensitive) its category.

    The phrase list is broadcast after its size is checked; every mention
    keeps its row and position.
    """
    phrases = broadcast_if_small(
        normalized.select(F.col("phrase").alias("_phrase"), F.col("category").alias("_gcat")),
        BROADCAST_MAX_PHRASES,
    )
    joined = mentions.join(
        phrases,
        (mentions["category"] == F.lit(NAME)) & (mentions["entity"] == phrases["_phrase"]),
        "left",
    )
    return joined.withColumn("category", F.coalesce(F.col("_gcat"), F.col("category"))).drop(
        "_phrase", "_gcat"
    )


def gazetteer_coverage(relabelled_names: DataFrame) -> DataFrame:
    """Share of rule NAME mentions per resolved category (NAME when unresolved)."""
    counts = relabelled_names.groupBy("category").agg(F.count(F.lit(1)).alias("mentions"))
    total = relabelled_names.select(F.count(F.lit(1))).scalar()
    return counts.withColumn("share", F.col("mentions") / total)
