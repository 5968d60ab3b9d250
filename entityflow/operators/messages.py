"""Transforms over the request message log: identity, decoding and validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entityflow.functions import as_text, parse_request
from entityflow.schemas import MALFORMED_REQUEST, MESSAGE_ID, NULL_TEXT

OK = "ok"
MALFORMED = "malformed"
NULL_TEXT_STATUS = "null_text"
EMPTY_TEXT = "empty_text"


def distinct_messages(messages: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per (topic, partition, offset).

    Rows repeated by overlapping reads of the log are whole copies, and so are
    any columns derived from them, so deduplicating whole rows keeps exactly
    one row per message. That runs as a hash aggregation that combines copies
    map-side (keeping "any copy per identity" would need a sort-based
    aggregation over the string columns). Project the columns a job needs
    before calling this: the exchange moves only what is left.

    ``partitions`` fixes the number of partitions, for CPU-heavy work that
    follows; otherwise adaptive execution may merge small ones.
    """
    # Copies of a message meet by its identity, which later joins and groupings reuse.
    number = [] if partitions is None else [partitions]
    return messages.repartition(*number, *MESSAGE_ID).distinct()


def envelope_cast(messages: DataFrame) -> DataFrame:
    """Keep the message identity and its key and value as UTF-8 text."""
    return messages.select(
        *MESSAGE_ID,
        as_text(F.col("key")).alias("key"),
        as_text(F.col("value")).alias("value"),
    )


def decode_requests(messages: DataFrame, *extra: str) -> DataFrame:
    """Identity, key as text, ``uuid, text, lang, malformed`` and any ``extra`` input columns.

    Every input row gives one output row; bad values are flagged, not dropped.
    """
    return messages.select(
        *MESSAGE_ID,
        as_text(F.col("key")).alias("key"),
        *extra,
        parse_request(as_text(F.col("value"))).alias("_r"),
    ).select(*MESSAGE_ID, "key", *extra, "_r.uuid", "_r.text", "_r.lang", "_r.malformed")


def is_blank(text: Column) -> Column:
    """True when text is empty or only Unicode white space."""
    return F.regexp_like(text, F.lit(r"(?U)^\s*$"))


def validation_status(malformed: Column, text: Column) -> Column:
    """ok, malformed, null_text or empty_text for one decoded request."""
    return (
        F.when(malformed, F.lit(MALFORMED))
        .when(text.isNull(), F.lit(NULL_TEXT_STATUS))
        .when(is_blank(text), F.lit(EMPTY_TEXT))
        .otherwise(F.lit(OK))
    )


def request_error(malformed: Column, text: Column) -> Column:
    """The error a request yields before extraction, or null when it can be processed."""
    return F.when(malformed, F.lit(MALFORMED_REQUEST)).when(text.isNull(), F.lit(NULL_TEXT))


def request_status(value: Column) -> Column:
    """Validation status of a request JSON text."""
    parsed = parse_request(value)
    return validation_status(parsed["malformed"], parsed["text"])


def validate_requests(messages: DataFrame) -> DataFrame:
    """Status and raw value per input row: ``topic, partition, offset, timestamp, key, status, value``."""
    raw = messages.select(*MESSAGE_ID, "timestamp", "key", as_text(F.col("value")).alias("value"))
    return raw.select(*MESSAGE_ID, "timestamp", "key", request_status(F.col("value")).alias("status"), "value")


def split_valid(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(ok rows, quarantined rows) of a validated frame."""
    return (
        validated.where(F.col("status") == OK),
        validated.where(F.col("status") != OK),
    )


def error_capture(messages: DataFrame) -> DataFrame:
    """Per distinct message: key as text and the input error, if any."""
    decoded = decode_requests(messages)
    return distinct_messages(
        decoded.select(
            *MESSAGE_ID, "key",
            request_error(F.col("malformed"), F.col("text")).alias("error_message"),
        )
    )
