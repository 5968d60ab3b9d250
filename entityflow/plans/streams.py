"""Named streaming jobs that read stored tables as streams and return their final sink content.

Each job streams its table with an available-now trigger, so it processes
everything present and stops, checkpointing its state under the session's
work folder; the returned frame is what the sink holds afterwards.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entityflow.context import new_work_dir
from entityflow.schemas import MESSAGE_ID, MESSAGE_SCHEMA, MODEL_OUTPUT_SCHEMA
from entityflow.sources.file_topic import read_table_stream
from entityflow.sources.sinks import BatchFolderSink
from entityflow.sources.tables import model_outputs, request_messages
from entityflow.streaming import deadlines, monitors
from entityflow.streaming.extraction import quarantine_processor, quick_checkpoints, start_extraction


def _messages_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table_stream(spark, tables_dir, "request_messages", MESSAGE_SCHEMA)


def _outputs_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table_stream(spark, tables_dir, "model_outputs", MODEL_OUTPUT_SCHEMA)


def _run_update(spark: SparkSession, aggregated: DataFrame, keys: list[str], purpose: str, output_mode: str = "update") -> DataFrame:
    work = new_work_dir(spark, purpose)
    log = monitors.UpdateLog(f"{work}/out", keys)
    query = monitors.start_update_stream(aggregated, log, f"{work}/checkpoint", output_mode=output_mode, available_now=True)
    query.awaitTermination()
    return log.current(spark)


def stream_window_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = monitors.message_window_counts(_messages_stream(spark, tables_dir))
    return _run_update(spark, counts, ["window_start"], "window-throughput")


def stream_entity_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = monitors.entity_window_counts(_outputs_stream(spark, tables_dir))
    return _run_update(spark, counts, ["window_start", "category"], "entity-windows")


def stream_error_rate_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = monitors.error_window_counts(_outputs_stream(spark, tables_dir))
    return monitors.error_rate_alerts(_run_update(spark, counts, ["window_start"], "error-windows"))


def stream_uuid_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    firsts = monitors.first_request_per_uuid(_messages_stream(spark, tables_dir))
    return _run_update(spark, firsts, ["uuid"], "uuid-dedup")


def stream_response_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    joined = monitors.responses_with_requests(_outputs_stream(spark, tables_dir), _messages_stream(spark, tables_dir))
    with monitors.state_on_disk(spark):
        return _run_update(spark, joined, ["output_id"], "response-join", output_mode="append")


def stream_unanswered_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An alert for every request that had no response within ten minutes, once all deadlines have passed.

    Rows may arrive in any order within the time that the tables cover. When both are read, the clock
    goes past the last deadline and the stream starts again from its checkpoint, where the undecided
    requests wait.
    """
    times = request_messages(spark, tables_dir).select("timestamp").unionAll(model_outputs(spark, tables_dir).select("received_at"))
    first, last = times.agg(F.min("timestamp"), F.max("timestamp")).first()
    covered = (last - first if last else dt.timedelta()) + dt.timedelta(hours=1)
    work = new_work_dir(spark, "unanswered")
    log = monitors.UpdateLog(f"{work}/alerts", MESSAGE_ID)
    clock = deadlines.file_clock(spark, f"{work}/clock")
    for now in (None, (last or dt.datetime(2000, 1, 1)) + 2 * covered):
        if now:
            deadlines.advance_clock(spark, f"{work}/clock", now)
        with monitors.state_on_disk(spark):
            alerts = deadlines.start_unanswered_alerts(
                _messages_stream(spark, tables_dir), _outputs_stream(spark, tables_dir), clock, log, f"{work}/checkpoint", disorder=covered, available_now=True
            )
        alerts.awaitTermination()
    return log.current(spark)


def stream_validation_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bad rows go to a quarantine sink, ok rows to extraction; returns the quarantine sink."""
    work = new_work_dir(spark, "validation")
    valid = BatchFolderSink(f"{work}/results")
    quarantine = BatchFolderSink(f"{work}/quarantine")
    with quick_checkpoints(spark):
        query = start_extraction(
            _messages_stream(spark, tables_dir), valid, f"{work}/checkpoint",
            available_now=True, processor=quarantine_processor(valid, quarantine),
        )
        query.awaitTermination()
    return quarantine.read(spark).drop("batch_id")
