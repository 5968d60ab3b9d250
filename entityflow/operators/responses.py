"""Jobs over stored model-service responses: decoding, choosing and assembling results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entityflow.functions import (
    dedup_entities,
    encode_result,
    entity_texts,
    parse_inference,
    result_struct,
    rule_mentions,
)
from entityflow.context import spread
from entityflow.operators.messages import decode_requests, distinct_messages, request_error
from entityflow.operators.phrases import replace_phrases
from entityflow.schemas import INFERENCE_SCHEMA, MESSAGE_ID

INFERENCE_FIELDS = [f.name for f in INFERENCE_SCHEMA.fields]


def decode_outputs(outputs: DataFrame, *extra: str) -> DataFrame:
    """``output_id``, any ``extra`` columns, the inference record fields and ``malformed``.

    A response table read as fewer partitions than the session's parallelism
    is spread first, so JSON decoding and list work use every core.
    """
    return spread(outputs.select("output_id", *extra, "body")).select(
        "output_id", *extra, parse_inference(F.col("body")).alias("_i")
    ).select("output_id", *extra, *[f"_i.{n}" for n in INFERENCE_FIELDS], "_i.malformed")


def inference_decode(outputs: DataFrame) -> DataFrame:
    return decode_outputs(outputs)


def entity_dedup(outputs: DataFrame) -> DataFrame:
    """Per output: its entity list with only the first mention of each text."""
    return decode_outputs(outputs).select("output_id", dedup_entities(F.col("ner")).alias("ner"))


def entity_text_set(outputs: DataFrame) -> DataFrame:
    """Per output: its distinct non-null entity texts, sorted."""
    return decode_outputs(outputs).select("output_id", entity_texts(F.col("ner")).alias("texts"))


def chosen_responses(outputs: DataFrame, fields: Sequence[str] = ("output_id", "received_at", *INFERENCE_FIELDS)) -> DataFrame:
    """One usable response per message: the latest ``received_at``, ties to the larger ``output_id``.

    Bodies that are null or not JSON objects are ignored. ``max_by`` combines
    map-side, so a message answered many times never gathers its outputs in
    one place. Columns: identity and ``fields``, by default ``output_id, received_at`` and the
    record. Fewer fields take less memory, as each task sorts its rows by message.
    """
    decoded = decode_outputs(outputs, *MESSAGE_ID, "received_at")
    usable = ~F.col("malformed")
    record = F.struct(*fields)
    # A usable body outranks every unusable one, and messages without any are
    # dropped after the aggregation: a filter before it would be pushed below
    # the decoding and parse every body twice.
    order = F.struct(usable.alias("usable"), "received_at", "output_id")
    return (
        decoded.groupBy(*MESSAGE_ID)
        .agg(F.max_by(record, order).alias("_c"), F.bool_or(usable).alias("_usable"))
        .where(F.col("_usable"))
        .select(*MESSAGE_ID, "_c.*")
    )


def message_requests(messages: DataFrame, *extra: str) -> DataFrame:
    """Identity, key, ``uuid``, ``lang`` (and ``extra`` columns) of each distinct message.

    Decoding happens before the identity shuffle, which then moves only these
    small columns.
    """
    decoded = decode_requests(messages, *extra)
    return distinct_messages(decoded.select(*MESSAGE_ID, "key", "uuid", "lang", *extra))


def model_output_assembly(outputs: DataFrame, messages: DataFrame) -> DataFrame:
    """Keyed result messages built from each message's chosen response.

    Columns: ``topic, partition, offset, key, value``. The message side is
    aggregated by identity and the response side grouped by identity, so the
    join reuses both partitionings.
    """
    chosen = chosen_responses(outputs)
    requests = message_requests(messages)
    joined = chosen.join(requests, MESSAGE_ID, "left")
    value = encode_result(
        result_struct(
            dedup_entities(F.col("ner")), F.col("ts_start"), F.col("ts_end"),
            F.col("process_time"), F.col("uuid"), F.col("lang"), F.col("error_message"),
        )
    )
    return joined.select(*MESSAGE_ID, "key", value.alias("value"))


def result_assemble(
    outputs: DataFrame, messages: DataFrame, output_extra: tuple[str, ...] = (), message_extra: tuple[str, ...] = ()
) -> DataFrame:
    """Result record per output: deduplicated entities, inference fields, request uuid and lang.

    ``output_extra`` and ``message_extra`` name further columns of either side to carry along.
    """
    decoded = decode_outputs(outputs, *MESSAGE_ID, *output_extra)
    requests = message_requests(messages, *message_extra).drop("key")
    joined = decoded.join(requests, MESSAGE_ID, "left")
    return joined.select(
        "output_id",
        dedup_entities(F.col("ner")).alias("ner"),
        "ts_start", "ts_end", "process_time", "uuid", "lang", "error_message", *output_extra, *message_extra,
    )


def completed_mentions(outputs: DataFrame, messages: DataFrame) -> DataFrame:
    """Each stored message with the mentions of its latest successful response, else those that the offline rules find.

    Columns: ``topic, partition, offset, key, uuid, lang, text, call`` (times of that response),
    ``error_message, source`` (model or rules) and ``mentions``, which is null for unusable requests.
    A later failed call never replaces a success. Texts are only searched for messages without one.
    """
    decoded = decode_outputs(outputs, *MESSAGE_ID, "received_at")
    succeeded = F.col("ner").isNotNull() & F.col("error_message").isNull()
    record = F.struct("ner", "ts_start", "ts_end", "process_time")
    # Failed calls rank last and go after the aggregation; an earlier filter would parse every body twice.
    best = decoded.groupBy(*MESSAGE_ID).agg(
        F.max_by(record, F.struct(succeeded.alias("succeeded"), "received_at", "output_id")).alias("call"), F.bool_or(succeeded).alias("answered")
    ).where("answered")
    requests = distinct_messages(decode_requests(spread(messages.select(*MESSAGE_ID, "key", "value"))))
    answered = F.coalesce("answered", F.lit(False))
    error = F.when(~answered, request_error(F.col("malformed"), F.col("text")))
    return requests.join(best, MESSAGE_ID, "left").select(
        *MESSAGE_ID, "key", "uuid", "lang", "text", "call", error.alias("error_message"),
        F.when(answered, "model").otherwise("rules").alias("source"),
        F.when(answered, F.col("call.ner")).when(error.isNull(), rule_mentions(F.col("text"))).alias("mentions"),
    )


def complete_results(outputs: DataFrame, messages: DataFrame) -> DataFrame:
    """One keyed result for every stored message: ``topic, partition, offset, key, source, value``; see :func:`completed_mentions`."""
    value = result_struct(
        dedup_entities(F.col("mentions")), F.col("call.ts_start"), F.col("call.ts_end"),
        F.col("call.process_time"), F.col("uuid"), F.col("lang"), F.col("error_message"),
    )
    return completed_mentions(outputs, messages).select(*MESSAGE_ID, "key", "source", encode_result(value).alias("value"))


#: Labels under which a person can be mentioned; the rules know no better one than NAME.
PERSON_LABELS = ("PERSON", "NAME")


def redact_people(outputs: DataFrame, messages: DataFrame, by: str = "[PERSON]") -> DataFrame:
    """``topic, partition, offset, text, replaced``: each stored text without the names mentioned in it.

    A name goes everywhere in its text, not only where it was found. Names are those of
    :func:`completed_mentions`, as far as the label of their first mention allows for a person.
    """
    found = completed_mentions(outputs, messages).select(*MESSAGE_ID, "text", dedup_entities(F.col("mentions")).alias("mentions"))
    people = F.filter("mentions", lambda m: m["category"].isin(*PERSON_LABELS) & (F.length(m["entity"]) > 0))
    named = found.select(*MESSAGE_ID, "text", F.coalesce(people["entity"], F.array().cast("array<string>")).alias("people"))
    text, replaced = replace_phrases(F.col("text"), F.col("people"), by)
    return named.select(*MESSAGE_ID, text.alias("text"), F.coalesce(replaced, F.lit(0)).alias("replaced"))


def result_encode(assembled: DataFrame) -> DataFrame:
    """``output_id, value`` with the result JSON of each assembled record."""
    return assembled.select(
        "output_id",
        encode_result(
            result_struct(
                F.col("ner"), F.col("ts_start"), F.col("ts_end"), F.col("process_time"),
                F.col("uuid"), F.col("lang"), F.col("error_message"),
            )
        ).alias("value"),
    )


def chosen_with_requests(outputs: DataFrame, messages: DataFrame, *extra: str) -> DataFrame:
    """Chosen responses joined to ``uuid``, ``lang`` (and ``extra``) of their messages; absent ones null."""
    return chosen_responses(outputs).join(
        message_requests(messages, *extra).drop("key"), MESSAGE_ID, "left"
    )


def inference_timing_profile(outputs: DataFrame) -> DataFrame:
    """Per worker: decodable calls, errors, mean and longest call time and clock anomalies.

    Every output counts, replays and retries included; a worker without a
    decodable output keeps a row with zero calls.
    """
    decoded = decode_outputs(outputs, "worker")
    ok = ~F.col("malformed")
    bad_clock = (F.col("ts_end") < F.col("ts_start")) | (F.col("process_time") < 0)
    return decoded.groupBy("worker").agg(
        F.count_if(ok).alias("calls"),
        F.count_if(ok & F.col("error_message").isNotNull()).alias("errors"),
        F.avg(F.when(ok, F.col("process_time"))).alias("mean_ms"),
        F.max(F.when(ok, F.col("process_time"))).alias("max_ms"),
        F.count_if(ok & F.coalesce(bad_clock, F.lit(False))).alias("bad_clock"),
    )


__all__ = [
    "chosen_responses",
    "chosen_with_requests",
    "complete_results",
    "completed_mentions",
    "decode_outputs",
    "entity_dedup",
    "entity_text_set",
    "inference_decode",
    "inference_timing_profile",
    "message_requests",
    "model_output_assembly",
    "result_assemble",
    "result_encode",
]
