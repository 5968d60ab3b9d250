"""Alerts for requests that nobody has answered in time.

Requests and responses meet in an outer join of two streams. Both sides carry a watermark and the
join a time bound, so a request leaves the state once its deadline has passed for good, and a
response once no request can be waiting for it any more.

A stream's time stands still while nothing arrives. A clock stream, whose rows hold nothing but a
``timestamp``, moves it on, so the last requests before a silence get their alerts too: on a live
topic Spark's ``rate`` source, in a replay :func:`advance_clock`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from entityflow.functions import as_text, parse_request
from entityflow.schemas import MESSAGE_ID
from entityflow.streaming.monitors import UpdateLog, start_update_stream

CLOCK_SCHEMA = "timestamp timestamp"
# Stands for a topic in the rows of the clock.
_CLOCK = "\u0000clock"


def file_clock(spark: SparkSession, folder: str) -> DataFrame:
    """The clock kept in ``folder``; it may still be empty."""
    spark.createDataFrame([], CLOCK_SCHEMA).write.mode("append").parquet(folder)
    return spark.readStream.schema(CLOCK_SCHEMA).parquet(folder)


def advance_clock(spark: SparkSession, folder: str, now: dt.datetime) -> None:
    """Tell the streams that read this clock that it is ``now``."""
    spark.createDataFrame([(now,)], CLOCK_SCHEMA).write.mode("append").parquet(folder)


def _with_clock(rows: DataFrame, ticks: DataFrame, name: str) -> DataFrame:
    """``rows`` and ``ticks`` together.

    Spark drops the half of a union that has no rows in a micro-batch, which changes the nullability
    of the join's stored state and stops the query. It leaves halves alone that it has to count.
    """
    counted = [half.observe(f"{name} {kind}", F.count(F.lit(1)).alias("rows")) for half, kind in ((rows, "rows"), (ticks, "ticks"))]
    return counted[0].unionByName(counted[1], allowMissingColumns=True)


def unanswered_requests(messages: DataFrame, outputs: DataFrame, clock: DataFrame, patience: dt.timedelta, disorder: dt.timedelta) -> DataFrame:
    """``topic, partition, offset, key, uuid, due_at`` of each request without a response at ``due_at``.

    ``due_at`` is ``patience`` after the request's timestamp. Any response counts, errors too, and it
    may carry a time up to ``disorder`` before its request's. ``disorder`` is also how far rows may
    arrive out of order; later ones are lost.

    On both sides each tick of the clock is a row of its own, so it counts as answered.
    """
    late, wait = (f"{int(d.total_seconds() * 1000)} milliseconds" for d in (disorder, patience))
    request = parse_request(as_text(F.col("value")))["uuid"]
    asked = messages.select(*MESSAGE_ID, as_text(F.col("key")).alias("key"), request.alias("uuid"), "timestamp")
    ticks = clock.select(F.lit(_CLOCK).alias("topic"), F.lit(0).alias("partition"), F.unix_micros("timestamp").alias("offset"), "timestamp")
    asked = _with_clock(asked, ticks, "request").withWatermark("timestamp", late)
    answers = _with_clock(outputs.select(*MESSAGE_ID, "received_at"), ticks.withColumnRenamed("timestamp", "received_at"), "response")
    answers = answers.select(*[F.col(c).alias(f"answered_{c}") for c in MESSAGE_ID], "received_at").withWatermark("received_at", late)
    same = [F.col(c) == F.col(f"answered_{c}") for c in MESSAGE_ID]
    due_at = F.col("timestamp") + F.expr(f"INTERVAL {wait}")
    in_time = (F.col("received_at") <= due_at) & (F.col("received_at") >= F.col("timestamp") - F.expr(f"INTERVAL {late}"))
    joined = asked.join(answers, [*same, in_time], "left")
    return joined.where(F.col("received_at").isNull()).select(*MESSAGE_ID, "key", "uuid", due_at.alias("due_at"))


def start_unanswered_alerts(
    messages: DataFrame, outputs: DataFrame, clock: DataFrame, log: UpdateLog, checkpoint: str, *,
    patience: dt.timedelta = dt.timedelta(minutes=10), disorder: dt.timedelta = dt.timedelta(hours=1), available_now: bool = False,
) -> StreamingQuery:
    """Write alerts to ``log`` as their deadlines pass. Waiting requests are in the checkpoint, so a restart loses none.

    A message read twice gives equal alerts, which a log keyed by the message keeps once.
    """
    alerts = unanswered_requests(messages, outputs, clock, patience, disorder)
    return start_update_stream(alerts, log, checkpoint, output_mode="append", available_now=available_now, query_name="unanswered-requests")
