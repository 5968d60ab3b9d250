"""What the model service did for its callers: usage per account and waiting times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from entityflow.context import spread
from entityflow.functions import utc_date, utc_hour
from entityflow.operators.messages import decode_requests, distinct_messages
from entityflow.operators.responses import chosen_responses, decode_outputs
from entityflow.schemas import MESSAGE_ID


def account_usage_daily(messages: DataFrame, outputs: DataFrame) -> DataFrame:
    """Per UTC day and producer key: messages, characters sent, messages answered and model time used.

    Only each message's chosen response is charged, so replays and retries
    cost a caller nothing. Messages without a key form one account.
    """
    decoded = decode_requests(spread(messages.select(*MESSAGE_ID, "timestamp", "key", "value")), "timestamp")
    sent = distinct_messages(
        decoded.select(
            *MESSAGE_ID, "key", utc_date(F.col("timestamp")).alias("day"), F.coalesce(F.length("text"), F.lit(0)).alias("chars")
        )
    )
    calls = chosen_responses(outputs).select(*MESSAGE_ID, "output_id", "process_time")
    return sent.join(calls, MESSAGE_ID, "left").groupBy("day", "key").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("chars").alias("text_chars"),
        F.count("output_id").alias("answered"),
        F.coalesce(F.sum("process_time"), F.lit(0.0)).alias("model_ms"),
    )


def response_delays(messages: DataFrame, outputs: DataFrame) -> DataFrame:
    """``hour, delay, n``: how many messages of each UTC hour got their first response after so many microseconds.

    Messages without a response have a null delay; clock differences can make one negative.
    """
    first = outputs.groupBy(*MESSAGE_ID).agg(F.min("received_at").alias("received_at"))
    sent = distinct_messages(messages.select(*MESSAGE_ID, "timestamp"))
    delays = sent.join(first, MESSAGE_ID, "left").select(
        utc_hour(F.col("timestamp")).alias("hour"), (F.unix_micros("received_at") - F.unix_micros("timestamp")).alias("delay")
    )
    return delays.groupBy("hour", "delay").agg(F.count(F.lit(1)).alias("n"))


def response_latency_profile(delays: DataFrame) -> DataFrame:
    """Per hour of :func:`response_delays`: messages, answered ones, and exact percentiles of the delay in seconds.

    Counts are summed within each second of delay and then across seconds, so
    no task sorts all delays of a busy hour.
    """
    counts = delays.withColumn("known", F.when(F.col("delay").isNotNull(), F.col("n")).otherwise(0)).withColumn(
        "second", F.coalesce(F.floor(F.col("delay") / 1_000_000), F.lit(0))
    )
    hour = Window.partitionBy("hour")
    seconds = counts.groupBy("hour", "second").agg(F.sum("known").alias("here")).select(
        "hour", "second",
        (F.sum("here").over(hour.orderBy("second").rowsBetween(Window.unboundedPreceding, 0)) - F.col("here")).alias("earlier"),
        F.sum("here").over(hour).alias("total"),
    )
    up_to = Window.partitionBy("hour", "second").orderBy("delay").rowsBetween(Window.unboundedPreceding, 0)
    placed = counts.withColumn("so_far", F.sum("known").over(up_to)).join(seconds, ["hour", "second"])
    reached = F.col("earlier") + F.col("so_far")
    wait = F.col("delay") / 1_000_000.0
    return placed.groupBy("hour").agg(
        F.sum("n").alias("messages"),
        F.sum("known").alias("answered"),
        *[F.min(F.when(reached * 100 >= F.col("total") * p, wait)).alias(f"p{p}") for p in (50, 95, 99)],
        F.max(wait).alias("max_delay"),
    )


def worker_concurrency(outputs: DataFrame, block_seconds: int = 4096) -> DataFrame:
    """How many model calls each worker runs at once: ``worker, peak_calls, peak_ts, busy_seconds, mean_calls``.

    A call runs in every whole second from its start to its end. The number of running calls changes
    only where calls start or have ended, so these changes are summed along the time: first within
    blocks of ``block_seconds``, then over the blocks, so no task follows a worker's whole history.
    """
    calls = decode_outputs(outputs, "worker").select("worker", "ts_start", "ts_end")
    change = lambda second, by: F.struct(second.alias("second"), F.lit(by).alias("by"))
    changes = F.when(F.col("ts_end") >= F.col("ts_start"), F.array(change(F.col("ts_start"), 1), change(F.col("ts_end") + 1, -1)))
    # Unusable calls go after the aggregation; an earlier filter would parse every body twice.
    edges = calls.select("worker", F.explode_outer(changes).alias("c")).groupBy("worker", "c.second").agg(F.sum("c.by").alias("by"))
    edges = edges.where(F.col("second").isNotNull()).withColumn("block", F.floor(F.col("second") / block_seconds))
    in_time, in_block = Window.partitionBy("worker").orderBy("block"), Window.partitionBy("worker", "block").orderBy("second")
    blocks = edges.groupBy("worker", "block").agg(F.sum("by").alias("total"), F.min("second").alias("first")).select(
        "worker", "block", F.coalesce(F.sum("total").over(in_time.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.lead("first").over(in_time).alias("next_first"),
    )
    steps = edges.join(blocks, ["worker", "block"]).select(
        "worker", "second", (F.col("before") + F.sum("by").over(in_block)).alias("calls"),
        (F.coalesce(F.lead("second").over(in_block), "next_first") - F.col("second")).alias("seconds"),
    )
    busy = steps.where("calls > 0").groupBy("worker").agg(
        F.max("calls").alias("peak_calls"), F.min_by("second", F.struct(-F.col("calls"), "second")).alias("peak_ts"),
        F.sum("seconds").alias("busy_seconds"), (F.sum(F.col("calls") * F.col("seconds")) / F.sum("seconds")).alias("mean_calls"),
    )
    return outputs.select("worker").distinct().join(busy, "worker", "left").na.fill(0, ["peak_calls", "busy_seconds"])
