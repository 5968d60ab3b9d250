"""Stateful streams over requests and model responses: windowed counts, first request per uuid, alerts.

Each aggregation keeps its running state in the query checkpoint and emits
changed rows in update mode into an :class:`UpdateLog`. The log stores every
micro-batch's changes in its own folder, replaced if the batch is replayed;
the current table is the last change per key. No watermark is set by
default, so late rows still count; pass one that exceeds the longest
expected lateness to bound the state.
"""

from __future__ import annotations

from contextlib import contextmanager
from typing import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from entityflow.context import session_settings
from entityflow.functions import as_text, dedup_entities, parse_inference, parse_request
from entityflow.schemas import MESSAGE_ID

ALERT_ERROR_RATE = 0.2

_STATE = "spark.sql.streaming.stateStore"
_STATE_ON_DISK = {
    f"{_STATE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE}.rocksdb.boundedMemoryUsage": "true",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started in this block keep their state in RocksDB, with bounded memory, not on the heap.

    For joins whose waiting rows outgrow the executors' memory. The session's settings come back afterwards.
    """
    with session_settings(spark, _STATE_ON_DISK):
        yield


class UpdateLog:
    """Changed rows of a stateful stream, one folder per micro-batch, compacted on read."""

    def __init__(self, path: str, keys: list[str]):
        self.path = path.rstrip("/")
        self.keys = keys

    def write(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")

    def current(self, spark: SparkSession) -> DataFrame:
        """The latest emitted row per key."""
        rows = spark.read.parquet(self.path)
        values = [c for c in rows.columns if c not in self.keys and c != "batch"]
        return (
            rows.groupBy(*self.keys)
            .agg(F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
            .select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values])
        )


def start_update_stream(
    aggregated: DataFrame,
    log: UpdateLog,
    checkpoint: str,
    *,
    output_mode: str = "update",
    available_now: bool = False,
    trigger: str = "1 minute",
    query_name: str | None = None,
) -> StreamingQuery:
    """Run a stateful stream into ``log``; joins of two streams need the output mode ``append``."""
    writer = (
        aggregated.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(log.write)
    )
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def _watermarked(df: DataFrame, column: str, watermark: str | None) -> DataFrame:
    return df.withWatermark(column, watermark) if watermark else df


def message_window_counts(messages: DataFrame, width: str = "1 minute", watermark: str | None = None) -> DataFrame:
    """Messages and keyless messages per tumbling window of producer time, repeats included."""
    rows = _watermarked(messages.select("timestamp", "key"), "timestamp", watermark)
    return rows.groupBy(F.window("timestamp", width).alias("w")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("key").isNull()).alias("keyless"),
    ).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "messages", "keyless"
    )


def entity_window_counts(outputs: DataFrame, width: str = "1 hour", watermark: str | None = None) -> DataFrame:
    """Kept (deduplicated) entity mentions per window of response time and category."""
    decoded = outputs.select("received_at", parse_inference(F.col("body")).alias("_i"))
    lists = _watermarked(
        decoded.select("received_at", F.col("_i.ner").alias("ner")), "received_at", watermark
    ).select("received_at", dedup_entities(F.col("ner")).alias("ner"))
    # Outer explode: a plain one would add a filter that repeats the dedup below this projection.
    mentions = lists.select("received_at", F.posexplode_outer("ner.category").alias("pos", "category")).where(
        F.col("pos").isNotNull()
    )
    return mentions.groupBy(F.window("received_at", width).alias("w"), "category").agg(
        F.count(F.lit(1)).alias("mentions")
    ).select(F.col("w.start").alias("window_start"), "category", "mentions")


def error_window_counts(outputs: DataFrame, width: str = "5 minutes", watermark: str | None = None) -> DataFrame:
    """Decodable responses and errors per window of response time."""
    decoded = _watermarked(
        outputs.select("received_at", parse_inference(F.col("body")).alias("_i")), "received_at", watermark
    )
    return decoded.groupBy(F.window("received_at", width).alias("w")).agg(
        F.count_if(~F.col("_i.malformed")).alias("responses"),
        F.count_if(F.col("_i.error_message").isNotNull()).alias("errors"),
    ).select(F.col("w.start").alias("window_start"), "responses", "errors")


def error_rate_alerts(window_counts: DataFrame, threshold: float = ALERT_ERROR_RATE) -> DataFrame:
    """Windows whose error share exceeds ``threshold``."""
    rated = window_counts.where(F.col("responses") > 0).withColumn(
        "error_rate", F.col("errors") / F.col("responses")
    )
    return rated.where(F.col("error_rate") > threshold)


def first_request_per_uuid(messages: DataFrame) -> DataFrame:
    """Per request uuid, the message with the smallest (timestamp, partition, offset).

    Seen uuids live in the aggregation state for the whole input, so a late
    resend is still recognised; a smaller message arriving later replaces the
    emitted one.
    """
    decoded = messages.select(
        *MESSAGE_ID, "timestamp",
        F.col("key").cast("string").alias("key"),
        parse_request(F.col("value").cast("string")).alias("_r"),
    )
    record = F.struct(*MESSAGE_ID, "key", F.col("_r.text").alias("text"), F.col("_r.lang").alias("lang"))
    order = F.struct("timestamp", "partition", "offset")
    # Requests without a uuid form one group with a zero count and are dropped
    # after the aggregation, so the decoding is not repeated in a pushed filter.
    return decoded.groupBy(F.col("_r.uuid").alias("uuid")).agg(
        F.min_by(record, order).alias("_m"), F.count(F.col("_r.uuid")).alias("_n")
    ).where(F.col("_n") > 0).select("uuid", "_m.*")


def responses_with_requests(outputs: DataFrame, messages: DataFrame) -> DataFrame:
    """Each model response with the request it answers, whichever of the two arrives first.

    Both sides wait in the join state for as long as the query lives, already
    decoded, as a response can come any time later. Large inputs want
    :func:`state_on_disk`. A message read twice gives equal rows, which a log
    keyed by ``output_id`` keeps once.
    """
    requests = messages.select(
        *MESSAGE_ID, as_text(F.col("key")).alias("key"), parse_request(as_text(F.col("value"))).alias("_r")
    ).select(*MESSAGE_ID, "key", "_r.uuid", "_r.text", "_r.lang")
    decoded = outputs.select("output_id", *MESSAGE_ID, parse_inference(F.col("body")).alias("_i")).select(
        "output_id", *MESSAGE_ID, F.col("_i.ner").alias("ner"), F.col("_i.error_message").alias("error_message")
    )
    answers = decoded.withColumn("ner", dedup_entities(F.col("ner")))
    return answers.join(requests, MESSAGE_ID).select(
        "output_id", *MESSAGE_ID, "key", "uuid", "text", "lang", "ner", "error_message"
    )
