"""Analytics over the entities of each message's chosen model response."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from entityflow.context import broadcast_if_small, work_root
from entityflow.functions import dedup_entities, entity_texts, error_class, utc_date
from entityflow.operators.extraction import flatten_mentions
from entityflow.operators.messages import distinct_messages
from entityflow.operators.responses import chosen_responses, chosen_with_requests, decode_outputs
from entityflow.schemas import MESSAGE_ID

#: More texts than this are joined by shuffle.
_BROADCAST_MAX_TEXTS = 2_000_000
#: Pairs of entities that one task counts, repeats included.
_PAIRS_PER_TASK = 4_000_000


def chosen_mentions(outputs: DataFrame) -> DataFrame:
    """Identity, ``position, entity, category`` of every mention in chosen responses."""
    return flatten_mentions(chosen_responses(outputs).select(*MESSAGE_ID, "ner"))


def entity_mention_counts(outputs: DataFrame) -> DataFrame:
    """Per (entity, category): all mentions and the number of messages mentioning it.

    Equal mentions stand together in a sorted list, and the first of them counts the message. So
    rows are only grouped by mention, where partial sums absorb hot entities.
    """
    pairs = F.transform("ner", lambda m: F.struct(m["entity"].alias("entity"), m["category"].alias("category")))
    lists = chosen_responses(outputs, ["ner"]).select(F.sort_array(pairs).alias("ner"))
    first = F.transform("ner", lambda m, i: (i == 0) | ~F.get("ner", i - 1).eqNullSafe(m))
    # Outer explode: a plain one would add a filter that repeats the sorting below this projection.
    flat = lists.select(F.posexplode_outer(F.arrays_zip("ner", first.alias("first"))).alias("position", "m"))
    return flat.where(F.col("position").isNotNull()).groupBy("m.ner.entity", "m.ner.category").agg(
        F.count(F.lit(1)).alias("mentions"), F.count_if("m.first").alias("messages")
    )


def top_entities_per_category(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` entity texts in the most messages per category, ties by text.

    The rank filter lets Spark cut each category to ``k`` rows per partition
    before the shuffle, so a huge category never reaches one task whole.
    """
    ranked = counts.where(F.col("entity").isNotNull() & F.col("category").isNotNull()).withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy("category").orderBy(F.col("messages").desc(), F.col("entity").asc())
        ),
    )
    return ranked.where(F.col("rank") <= k).select(
        "category", F.col("rank").cast("int").alias("rank"), "entity", "messages"
    )


def daily_entity_messages(outputs: DataFrame, messages: DataFrame) -> DataFrame:
    """``day, category, entity, messages``: how many messages of each UTC day mention an entity under a category.

    A row with null category and entity counts all answered messages of the
    day; mentions without a text or a category are left out.
    """
    days = distinct_messages(messages.select(*MESSAGE_ID, utc_date(F.col("timestamp")).alias("day")))
    chosen = chosen_responses(outputs).select(*MESSAGE_ID, "ner").join(days, MESSAGE_ID)
    named = F.filter("ner", lambda m: m["entity"].isNotNull() & m["category"].isNotNull())
    every = F.array(F.lit(None).cast("struct<entity:string,category:string>"))
    listed = chosen.select("day", F.explode(F.concat(every, F.coalesce(F.array_distinct(named), F.array()))).alias("m"))
    return listed.groupBy("day", "m.category", "m.entity").agg(F.count(F.lit(1)).alias("messages"))


def entity_trends_daily(daily: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` entities per day and category whose messages rose most since the day before.

    Takes the counts of :func:`daily_entity_messages`. Days that follow one
    without answered messages are left out, as nothing is known to rise from.
    """
    following = F.date_add("day", 1).alias("day")
    now = daily.select("day", "category", "entity", "messages", F.lit(0).cast("long").alias("previous"))
    before = daily.select(following, "category", "entity", F.lit(0).cast("long").alias("messages"), F.col("messages").alias("previous"))
    both = now.unionByName(before).where(F.col("entity").isNotNull())
    changes = both.groupBy("day", "category", "entity").agg(F.sum("messages").alias("messages"), F.sum("previous").alias("previous"))
    rising = changes.withColumn("rise", F.col("messages") - F.col("previous")).where(F.col("rise") > 0)
    known = daily.where(F.col("entity").isNull()).select(following)
    by_rise = Window.partitionBy("day", "category").orderBy(F.col("rise").desc(), F.col("entity").asc())
    ranked = rising.join(known, "day", "left_semi").withColumn("rank", F.row_number().over(by_rise)).where(F.col("rank") <= k)
    return ranked.select("day", "category", F.col("rank").cast("int").alias("rank"), "entity", "messages", "previous", "rise")


def keyed_entity_messages(outputs: DataFrame, messages: DataFrame) -> DataFrame:
    """``key, entity, messages``: how many messages of each producer key mention an entity, labels ignored.

    Keyless messages have a null key. Rows with a null entity count all messages with mentions.
    """
    keys = distinct_messages(messages.select(*MESSAGE_ID, F.col("key").cast("string").alias("key")))
    sets = chosen_responses(outputs).where(F.size("ner") > 0).select(*MESSAGE_ID, entity_texts(F.col("ner")).alias("texts"))
    every = F.array(F.lit(None).cast("string"))
    listed = sets.join(keys, MESSAGE_ID, "left").select("key", F.explode(F.concat(every, "texts")).alias("entity"))
    return listed.groupBy("key", "entity").agg(F.count(F.lit(1)).alias("messages"))


def account_entity_profile(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` entities per key that most set its messages apart: ``key, rank, entity, messages, all_messages, score``.

    Takes the counts of :func:`keyed_entity_messages`. An entity scores its messages times the
    logarithm of how rare it is overall, so one that every message mentions scores 0.
    """
    n = counts.where(F.col("entity").isNull()).select(F.sum("messages")).scalar()
    named = counts.where(F.col("entity").isNotNull())
    overall = named.groupBy("entity").agg(F.sum("messages").alias("all_messages"))
    scored = named.where(F.col("key").isNotNull()).join(overall, "entity").withColumn("score", F.col("messages") * F.log(n / F.col("all_messages")))
    best = Window.partitionBy("key").orderBy(F.desc("score"), F.desc("messages"), "entity")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("key", "rank", "entity", "messages", "all_messages", "score")


def entity_category_conflicts(outputs: DataFrame) -> DataFrame:
    """Entity texts labelled with two or more categories across chosen responses."""
    labelled = chosen_mentions(outputs).where(
        F.col("entity").isNotNull() & F.col("category").isNotNull()
    )
    per_label = labelled.groupBy("entity", "category").agg(F.count(F.lit(1)).alias("n"))
    grouped = per_label.groupBy("entity").agg(
        F.array_sort(F.collect_list("category")).alias("categories"),
        F.sum("n").alias("mentions"),
    )
    return grouped.where(F.size("categories") >= 2)


def message_entity_sets(outputs: DataFrame) -> DataFrame:
    """Identity and one row per distinct non-null entity text of each chosen response."""
    sets = chosen_responses(outputs).select(*MESSAGE_ID, entity_texts(F.col("ner")).alias("texts"))
    return sets.select(*MESSAGE_ID, F.explode_outer("texts").alias("entity")).where(F.col("entity").isNotNull())


def _numbered_by_support(support: DataFrame) -> DataFrame:
    """``entity, id``: the texts of ``entity, support`` numbered from 0, those in the fewest messages first."""
    work_root(support.sparkSession)
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    # Stored once, as a second run of the sort could number equal texts differently.
    placed = support.orderBy("support", "entity").select("entity", F.spark_partition_id().alias("part"), place.alias("place")).checkpoint()
    sizes = dict(placed.groupBy("part").count().collect())
    starts = list(accumulate((sizes.get(p, 0) for p in range(max(sizes, default=0) + 1)), initial=0))
    start = F.element_at(F.array(*[F.lit(s) for s in starts]), F.col("part") + 1)
    return placed.select("entity", (start + F.col("place")).cast("int").alias("id"))


def entity_cooccurrence_pairs(outputs: DataFrame, min_messages: int = 2) -> DataFrame:
    """Pairs of distinct entity texts that appear together in at least ``min_messages`` messages.

    A pair can reach the threshold only when each of its texts does, so texts
    seen in fewer messages are removed first. The others are numbered, rare
    ones first. Each text of a message then goes, with the numbers of the more
    frequent ones beside it, to the task that counts all its pairs: a list
    takes 4 bytes a pair, and a text in very many messages has few that are
    more frequent.
    """
    sets = message_entity_sets(outputs)
    support = sets.groupBy("entity").agg(F.count(F.lit(1)).alias("support")).where(F.col("support") >= min_messages)
    names = broadcast_if_small(_numbered_by_support(support), _BROADCAST_MAX_TEXTS)
    lists = sets.join(names, "entity").groupBy(*MESSAGE_ID).agg(F.sort_array(F.collect_list("id")).alias("ids")).select("ids").checkpoint()
    size = F.size("ids").cast("long")
    n_pairs = lists.agg(F.sum(size * (size - 1) / 2)).first()[0] or 0
    tasks = max(outputs.sparkSession.sparkContext.defaultParallelism, math.ceil(n_pairs / _PAIRS_PER_TASK))
    rarer = lists.select(F.posexplode_outer("ids").alias("i", "a"), "ids").where(F.col("i") < F.size("ids") - 1)
    beside = rarer.select("a", F.slice("ids", F.col("i") + 2, F.size("ids")).alias("others")).repartition(tasks, "a")
    counted = beside.select("a", F.explode_outer("others").alias("b")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("messages"))
    named = counted.where(F.col("messages") >= min_messages)
    for side in ("a", "b"):
        named = named.join(names.select(F.col("id").alias(side), F.col("entity").alias(f"text_{side}")), side)
    return named.select(F.least("text_a", "text_b").alias("entity_a"), F.greatest("text_a", "text_b").alias("entity_b"), "messages")


def entity_mentions_index(outputs: DataFrame, messages: DataFrame) -> DataFrame:
    """Flat deduplicated mentions of each answered message with its request uuid."""
    chosen = chosen_with_requests(outputs, messages)
    deduped = chosen.select(*MESSAGE_ID, "uuid", dedup_entities(F.col("ner")).alias("ner"))
    return flatten_mentions(deduped).select(
        *MESSAGE_ID, "uuid", "position", "entity", "category"
    )


def write_mentions_index(index: DataFrame, path: str) -> None:
    """Store the mention index as Parquet, one folder per category, for label-scoped search.

    Folder names can't tell an empty category from a missing one, nor ``7``
    from ``07``, so they come from a copy, ``category_folder``.
    """
    index.withColumn("category_folder", F.col("category")).write.mode("errorifexists").partitionBy("category_folder").parquet(path)


def model_error_summary(outputs: DataFrame) -> DataFrame:
    """Failed model calls per error class and UTC day: responses and distinct messages."""
    decoded = decode_outputs(outputs, *MESSAGE_ID, "received_at").where(
        F.col("error_message").isNotNull()
    )
    per_message = decoded.groupBy(
        error_class(F.col("error_message")).alias("error_class"),
        utc_date(F.col("received_at")).alias("day"),
        *MESSAGE_ID,
    ).count()
    return per_message.groupBy("error_class", "day").agg(
        F.sum("count").alias("responses"), F.count(F.lit(1)).alias("messages")
    )


def error_rate_by_lang(outputs: DataFrame, messages: DataFrame) -> DataFrame:
    """Share of answered messages whose chosen response is an error, per raw language tag."""
    chosen = chosen_with_requests(outputs, messages)
    return chosen.groupBy("lang").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("error_message").isNotNull()).alias("errors"),
    ).withColumn("error_rate", F.col("errors") / F.col("messages"))
