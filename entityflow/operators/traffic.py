"""Traffic and input-quality reports over the request message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from entityflow.functions import as_text, seconds_between, utc_date, utc_hour
from entityflow.operators.messages import decode_requests, distinct_messages, validate_requests
from entityflow.schemas import MESSAGE_ID

# Offsets per block when computing running maxima along a partition.
OFFSET_BLOCK = 1 << 16


def redelivered_row_dedup(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset), every column unchanged."""
    return distinct_messages(messages)


def request_validation(messages: DataFrame) -> DataFrame:
    """Status of each distinct message with its timestamp, key and raw value."""
    return distinct_messages(validate_requests(messages))


def request_validation_daily(validated: DataFrame) -> DataFrame:
    """Messages per UTC day and validation status."""
    return validated.groupBy(utc_date(F.col("timestamp")).alias("day"), "status").agg(
        F.count(F.lit(1)).alias("messages")
    )


def duplicate_uuid_report(messages: DataFrame) -> DataFrame:
    """Request uuids sent in two or more messages, with their distinct texts and first time.

    Messages without a uuid form one group whose ``count(uuid)`` is 0, so the
    final filter drops it; filtering on the uuid earlier would be pushed below
    the decoding and parse every value twice.
    """
    decoded = distinct_messages(
        decode_requests(messages, "timestamp").select(*MESSAGE_ID, "uuid", "text", "timestamp")
    )
    return (
        decoded.groupBy("uuid")
        .agg(
            F.count("uuid").alias("messages"),
            F.count_distinct("text").alias("distinct_texts"),
            F.min("timestamp").alias("first_timestamp"),
        )
        .where(F.col("messages") >= 2)
    )


def producer_retry_duplicates(messages: DataFrame) -> DataFrame:
    """Messages stored again at a later offset with the same key and value bytes."""
    stored = distinct_messages(messages.select(*MESSAGE_ID, "key", "value")).where(
        F.col("value").isNotNull()
    )
    groups = stored.groupBy("topic", "partition", "key", "value").agg(
        F.min("offset").alias("first_offset"), F.count(F.lit(1)).alias("copies")
    )
    return groups.where(F.col("copies") >= 2).select(
        "topic", "partition", as_text(F.col("key")).alias("key"), "first_offset", "copies"
    )


def late_message_report(messages: DataFrame, block: int = OFFSET_BLOCK, threshold_seconds: float = 60.0) -> DataFrame:
    """Messages more than ``threshold_seconds`` behind the latest earlier timestamp of their partition.

    The running maximum along a partition is split in two levels so that no
    task sorts a whole partition: a window within each block of ``block``
    offsets, and a window over the per-block maxima, which are ``block``
    times fewer.
    """
    stored = distinct_messages(messages.select(*MESSAGE_ID, "timestamp")).withColumn(
        "block", F.floor(F.col("offset") / block)
    )
    within = stored.withColumn(
        "inner_max",
        F.max("timestamp").over(
            Window.partitionBy("topic", "partition", "block")
            .orderBy("offset")
            .rowsBetween(Window.unboundedPreceding, -1)
        ),
    )
    blocks = stored.groupBy("topic", "partition", "block").agg(F.max("timestamp").alias("block_max"))
    earlier = blocks.withColumn(
        "outer_max",
        F.max("block_max").over(
            Window.partitionBy("topic", "partition")
            .orderBy("block")
            .rowsBetween(Window.unboundedPreceding, -1)
        ),
    ).select("topic", "partition", "block", "outer_max")
    joined = within.join(earlier, ["topic", "partition", "block"], "left")
    prior = F.greatest(F.col("inner_max"), F.col("outer_max"))
    lateness = seconds_between(prior, F.col("timestamp"))
    return joined.select(
        *MESSAGE_ID, "timestamp", lateness.alias("lateness_seconds")
    ).where(F.col("lateness_seconds") > threshold_seconds)


def partition_skew_report(messages: DataFrame) -> DataFrame:
    """Per topic partition: messages, value bytes, keyless ones, distinct keys and the heaviest key.

    Counting per key first keeps a hot key to one partial sum per task.
    """
    stored = distinct_messages(
        messages.select(*MESSAGE_ID, "key", F.coalesce(F.length("value"), F.lit(0)).alias("nbytes"))
    )
    per_key = stored.groupBy("topic", "partition", "key").agg(
        F.count(F.lit(1)).alias("n"), F.sum("nbytes").alias("nbytes")
    )
    keyed = F.col("key").isNotNull()
    top = F.min_by(
        F.when(keyed, F.col("key")),
        F.when(keyed, F.struct((-F.col("n")).alias("n"), F.col("key").alias("key"))),
    )
    report = per_key.groupBy("topic", "partition").agg(
        F.sum("n").alias("messages"),
        F.sum("nbytes").cast("bigint").alias("value_bytes"),
        F.coalesce(F.sum(F.when(~keyed, F.col("n"))), F.lit(0)).cast("bigint").alias("keyless"),
        F.count("key").alias("distinct_keys"),
        top.alias("_top"),
        F.max(F.when(keyed, F.col("n"))).alias("_top_n"),
    )
    return report.select(
        "topic", "partition", "messages", "value_bytes", "keyless", "distinct_keys",
        as_text(F.col("_top")).alias("top_key"),
        (F.col("_top_n") / F.col("messages")).alias("top_key_share"),
    )


def top_message_keys(messages: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` keys with the most messages and their share of all distinct messages."""
    stored = distinct_messages(messages.select(*MESSAGE_ID, "key"))
    total = stored.select(F.count(F.lit(1))).scalar()
    per_key = stored.where(F.col("key").isNotNull()).groupBy("key").agg(
        F.count(F.lit(1)).alias("messages")
    )
    ranked = per_key.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("messages").desc(), F.col("key").asc()))
    ).where(F.col("rank") <= k)
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        as_text(F.col("key")).alias("key"),
        "messages",
        (F.col("messages") / total).alias("share"),
    )


def hourly_request_volume(messages: DataFrame) -> DataFrame:
    """Messages, value bytes and keyless messages per UTC hour of producer time."""
    stored = distinct_messages(
        messages.select(
            *MESSAGE_ID, "timestamp",
            F.col("key").isNull().alias("keyless"),
            F.coalesce(F.length("value"), F.lit(0)).alias("nbytes"),
        )
    )
    return stored.groupBy(utc_hour(F.col("timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("nbytes").cast("bigint").alias("value_bytes"),
        F.count_if("keyless").alias("keyless"),
    )


def text_lengths(messages: DataFrame) -> DataFrame:
    """Identity, raw ``lang`` and text length in code points of each distinct message.

    ``chars`` is null when the text is; aggregates over it skip those rows, and
    callers drop groups without any text by an aggregate count. (A filter on
    the text here would be pushed below the decoding and parse values twice.)
    """
    decoded = decode_requests(messages)
    return distinct_messages(
        decoded.select(*MESSAGE_ID, "lang", F.char_length("text").cast("bigint").alias("chars"))
    )


def text_length_by_lang(messages: DataFrame) -> DataFrame:
    """Exact text length statistics per raw language tag, over messages with text."""
    stats = text_lengths(messages).groupBy("lang").agg(
        F.count("chars").alias("messages"),
        F.min("chars").alias("min_chars"),
        F.max("chars").alias("max_chars"),
        F.avg("chars").alias("mean_chars"),
    )
    return stats.where(F.col("messages") > 0)


def model_output_coverage(messages: DataFrame, outputs: DataFrame) -> DataFrame:
    """Per topic partition: messages answered never, once or several times."""
    stored = distinct_messages(messages.select(*MESSAGE_ID))
    answered = outputs.groupBy(*MESSAGE_ID).agg(F.count(F.lit(1)).alias("n"))
    joined = stored.join(answered, MESSAGE_ID, "left")
    return joined.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("n").isNull()).alias("unanswered"),
        F.count_if(F.col("n") == 1).alias("once"),
        F.count_if(F.col("n") >= 2).alias("several"),
    )


def replayed_batch_outputs(outputs: DataFrame) -> DataFrame:
    """Messages with two or more model outputs, from replayed batches or retried calls."""
    grouped = outputs.groupBy(*MESSAGE_ID).agg(
        F.count(F.lit(1)).alias("outputs"),
        F.count_distinct("batch_id").alias("batches"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    return grouped.where(F.col("outputs") >= 2)
