"""Batch extraction jobs: rule mentions, result records and sized batches."""

from __future__ import annotations

import math
from contextlib import contextmanager
from functools import cache
from typing import Iterator

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entityflow.context import spread
from entityflow.functions import (
    as_text,
    dedup_entities,
    encode_result,
    parse_request,
    result_struct,
    rule_mentions,
)
from entityflow.operators.messages import decode_requests, distinct_messages, request_error
from entityflow.schemas import MESSAGE_ID

ROWS_PER_TASK = 1024


def flatten_mentions(df: DataFrame, ner: str = "ner", *, keep_empty: bool = False) -> DataFrame:
    """One row per list element with its 0-based ``position``.

    With ``keep_empty`` a row whose list is null or empty still gives one row,
    with null position, entity and category. The outer explode is used in
    both cases: a plain explode makes the optimizer add a non-empty filter
    that repeats the list expression below earlier projections.
    """
    others = [c for c in df.columns if c != ner]
    flat = df.select(*others, F.posexplode_outer(F.col(ner)).alias("position", "_m"))
    if not keep_empty:
        flat = flat.where(F.col("position").isNotNull())
    return flat.select(
        *others,
        F.col("position").cast("int").alias("position"),
        F.col("_m.entity").alias("entity"),
        F.col("_m.category").alias("category"),
    )


def rule_mention_lists(messages: DataFrame) -> DataFrame:
    """Per distinct message: ``topic, partition, offset, ner`` with every rule mention.

    Extraction runs before the identity shuffle, so the exchange carries
    mention lists rather than request texts.
    """
    decoded = decode_requests(spread(messages.select(*MESSAGE_ID, "key", "value")))
    return distinct_messages(decoded.select(*MESSAGE_ID, rule_mentions(F.col("text")).alias("ner")))


def rule_entity_extract(messages: DataFrame) -> DataFrame:
    """Every rule mention of every distinct message, in text order, repeats included."""
    return flatten_mentions(rule_mention_lists(messages))


def result_value(ner: Column, uuid: Column, lang: Column, error_message: Column) -> Column:
    """Result JSON of a rule extraction; its timing fields are null."""
    null_long = F.lit(None).cast("bigint")
    return encode_result(
        result_struct(ner, null_long, null_long, F.lit(None).cast("double"), uuid, lang, error_message)
    )


@cache
def extraction_columns() -> dict[str, Column]:
    """The columns of the rule extraction by name, each over the ones before it.

    They are built once: putting together their many small expressions takes longer than planning
    them, and a stream applies them to every micro-batch.
    """
    return {
        "request": parse_request(as_text(F.col("value"))),
        "error_message": request_error(F.col("malformed"), F.col("text")),
        # The mention list gets its own column: dedup reads it several times, and
        # an inline extraction would be repeated for each read.
        "_mentions": F.when(F.col("error_message").isNull(), rule_mentions(F.col("text"))),
        "ner": dedup_entities(F.col("_mentions")),
        "value": result_value(F.col("ner"), F.col("uuid"), F.col("lang"), F.col("error_message")),
    }


def extraction_results(decoded: DataFrame) -> DataFrame:
    """Add ``ner`` and ``error_message`` to decoded requests using the offline rules.

    Malformed requests and null texts become error records; blank text is a
    success without entities. The language tag never changes extraction.
    """
    columns = extraction_columns()
    for name in ("error_message", "_mentions", "ner"):
        decoded = decoded.withColumn(name, columns[name])
    return decoded.drop("_mentions")


def keyed_requests(messages: DataFrame) -> DataFrame:
    """``key`` as text and the decoded request of each message, from its ``key`` and ``value`` alone."""
    return messages.select(as_text(F.col("key")).alias("key"), extraction_columns()["request"].alias("_r")).select("key", "_r.*")


def keyed_results(messages: DataFrame) -> DataFrame:
    """``key, value`` result messages, one per input row, repeats included.

    Only the ``key`` and ``value`` columns of the messages are used.
    """
    return extraction_results(keyed_requests(messages)).select("key", extraction_columns()["value"].alias("value"))


def batch_entity_extraction(messages: DataFrame) -> DataFrame:
    """One result per distinct message, flattened to one row per kept entity.

    Columns: ``topic, partition, offset, key, uuid, lang, position, entity,
    category, error_message``. Errors and empty lists keep one row with null
    position.
    """
    decoded = decode_requests(spread(messages.select(*MESSAGE_ID, "key", "value")))
    results = extraction_results(decoded).select(
        *MESSAGE_ID, "key", "uuid", "lang", "error_message", "ner"
    )
    flat = flatten_mentions(distinct_messages(results), keep_empty=True)
    return flat.select(
        *MESSAGE_ID, "key", "uuid", "lang", "position", "entity", "category", "error_message"
    )


def partitions_for(rows: int, rows_per_task: int = ROWS_PER_TASK) -> int:
    return max(1, math.ceil(rows / rows_per_task))


@contextmanager
def sized_batch(batch: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> Iterator[DataFrame]:
    """Cache a batch, count it and spread it over one partition per ``rows_per_task`` rows.

    The count and the work that follows read the source once. The cache is
    released when the block ends, whether it succeeds or fails.
    """
    cached = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = cached.count()
        yield cached.repartition(partitions_for(rows, rows_per_task))
    finally:
        cached.unpersist()


def conversation_entity_extraction(conversations: DataFrame) -> DataFrame:
    """Deduplicated rule mentions of every conversation turn; repeated turns stay repeated."""
    turns = spread(conversations.select("conv_id", "turn", "role", "text"))
    lists = turns.select("conv_id", "turn", "role", rule_mentions(F.col("text")).alias("raw")).select(
        "conv_id", "turn", "role", dedup_entities(F.col("raw")).alias("ner")
    )
    return flatten_mentions(lists)
