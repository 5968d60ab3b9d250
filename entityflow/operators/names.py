"""Entity texts compared with each other: probable misspellings and groups that messages share."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entityflow.context import work_root
from entityflow.functions import dedup_entities, entity_texts
from entityflow.operators.extraction import flatten_mentions
from entityflow.operators.responses import chosen_responses
from entityflow.schemas import MESSAGE_ID

#: Labels of proper names. Numbers and dates one digit apart are no misspellings.
NAME_LABELS = ("PERSON", "ORG", "GPE", "NORP")


def name_counts(outputs: DataFrame) -> DataFrame:
    """``entity, messages``: how many messages mention each proper name, by the label of its first mention there."""
    lists = chosen_responses(outputs).select(*MESSAGE_ID, dedup_entities(F.col("ner")).alias("ner"))
    named = flatten_mentions(lists).where(F.col("category").isin(*NAME_LABELS) & F.col("entity").isNotNull())
    return named.groupBy("entity").agg(F.count(F.lit(1)).alias("messages"))


def spelling_suggestions(counts: DataFrame) -> DataFrame:
    """``entity, suggestion, entity_messages, suggestion_messages``: every two names one edit apart, the rarer one first.

    An edit inserts, deletes or replaces one code point. Each name is listed with one code point left
    out, for every place: two names that agree in such a variant and its place differ there only, and a
    name that is a variant of another lacks one code point of it. So the joins meet no other pairs,
    however many names there are. Variants travel as hashes, and pairs are compared in full at the end.
    Of names in equally many messages, the smaller by code point is the suggestion. Takes one row per
    name; empty names have the names of one code point as neighbours.
    """
    length = F.length("entity")
    places = F.when(length > 0, F.sequence(F.lit(1), length)).otherwise(F.array().cast("array<int>"))
    rest = F.concat(F.expr("left(entity, place - 1)"), F.expr("substring(entity, place + 1)"))
    variants = counts.select("entity", "messages", F.explode(places).alias("place")).select("entity", "messages", "place", F.xxhash64(rest).alias("variant"))
    other = variants.select(F.col("entity").alias("suggestion"), F.col("messages").alias("suggestion_messages"), "place", "variant")
    replaced = variants.join(other, ["place", "variant"]).where(F.col("entity") < F.col("suggestion"))
    whole = counts.select("entity", "messages", F.xxhash64("entity").alias("variant"))
    inserted = whole.join(other, "variant")
    columns = ["entity", "suggestion", F.col("messages").alias("entity_messages"), "suggestion_messages"]
    # Leaving out either of two equal neighbours gives the same variant, so a pair can be met twice.
    pairs = replaced.select(*columns).unionAll(inserted.select(*columns)).distinct().where(F.levenshtein("entity", "suggestion", 1) == 1)
    first = F.struct("entity", F.col("entity_messages").alias("messages"))
    second = F.struct(F.col("suggestion").alias("entity"), F.col("suggestion_messages").alias("messages"))
    rarer = (F.col("entity_messages") < F.col("suggestion_messages")) | (
        (F.col("entity_messages") == F.col("suggestion_messages")) & (F.col("entity") > F.col("suggestion"))
    )
    ordered = pairs.select(F.when(rarer, first).otherwise(second).alias("a"), F.when(rarer, second).otherwise(first).alias("b"))
    return ordered.select(
        F.col("a.entity").alias("entity"), F.col("b.entity").alias("suggestion"),
        F.col("a.messages").alias("entity_messages"), F.col("b.messages").alias("suggestion_messages"),
    )


def message_texts(outputs: DataFrame) -> DataFrame:
    """Identity and ``texts``, the distinct entity texts, of every message with mentions."""
    return chosen_responses(outputs).where(F.size("ner") > 0).select(*MESSAGE_ID, entity_texts(F.col("ner")).alias("texts"))


def frequent_sets(lists: DataFrame, min_share: float = 0.005, min_messages: int = 20) -> DataFrame:
    """``entities, size, messages, share``: all groups of two or more texts that many messages mention together.

    A group must be in at least ``min_messages`` of the lists in ``texts``, one per message, and in
    ``min_share`` of them. Every part of such a group is as frequent, so groups grow by one text at a
    time: two frequent groups that differ in their last text only meet in the messages that hold both.
    Only texts that are frequent themselves are ever combined, and each step starts from a checkpoint.
    """
    spark = lists.sparkSession
    work_root(spark)
    n = lists.count()
    enough = (F.col("messages") >= min_messages) & (F.col("messages") / n >= min_share)
    # A group in one message: its last text, and all before it.
    held = lists.select(*MESSAGE_ID, F.array().cast("array<string>").alias("before"), F.explode("texts").alias("last"))
    levels: list[DataFrame] = []
    while True:
        counts = held.groupBy("before", "last").agg(F.count(F.lit(1)).alias("messages")).where(enough).checkpoint()
        if counts.isEmpty():
            break
        levels.append(counts)
        kept = held.join(counts, ["before", "last"], "left_semi")
        longer = kept.join(kept.withColumnRenamed("last", "next"), [*MESSAGE_ID, "before"]).where(F.col("last") < F.col("next"))
        held = longer.select(*MESSAGE_ID, F.concat("before", F.array("last")).alias("before"), F.col("next").alias("last")).checkpoint()
    groups = [c.select(F.concat("before", F.array("last")).alias("entities"), "messages") for c in levels[1:]]
    empty = spark.createDataFrame([], "entities array<string>, messages long")
    found = reduce(DataFrame.unionAll, groups, empty)
    return found.select("entities", F.size("entities").alias("size"), "messages", (F.col("messages") / n).alias("share"))
