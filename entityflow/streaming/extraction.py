"""The extraction stream: messages in, keyed JSON results out, one per input row.

Each micro-batch is decoded, sized to one task per 1,024 rows, extracted,
deduplicated and encoded, then handed to a sink. Bad rows become error
results, so one request never stops the stream. Progress is checkpointed: a
restart replays the unfinished batch, and the batch-folder sink makes that
replay overwrite rather than duplicate its output.
"""

from __future__ import annotations

from contextlib import contextmanager
from functools import cache
from typing import Callable, Iterator, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from entityflow.context import session_settings
from entityflow.functions import dedup_entities, encode_result, result_struct
from entityflow.operators.extraction import ROWS_PER_TASK, keyed_requests, keyed_results, sized_batch
from entityflow.operators.model import model_entity_extract
from entityflow.operators.messages import OK, request_status

QUERY_NAME = "process"
TRIGGER = "5 seconds"

_CHECKPOINT_FILES = "spark.sql.streaming.checkpointFileManagerClass"
_RENAMED_FILES = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


class Sink(Protocol):
    def write(self, batch: DataFrame, batch_id: int) -> None: ...


@cache
def _model_columns() -> tuple[Column, Column]:
    """Deduplicated mentions and the result JSON with its timing; built once for all micro-batches."""
    record = result_struct(
        F.col("ner"), F.col("ts_start"), F.col("ts_end"), F.col("process_time"),
        F.col("uuid"), F.col("lang"), F.col("error_message"),
    )
    return dedup_entities(F.col("ner")), encode_result(record)


def model_keyed_results(messages: DataFrame, loader) -> DataFrame:
    """``key, value`` results from a per-text model (see :mod:`entityflow.operators.model`), with timing."""
    ner, value = _model_columns()
    inferred = model_entity_extract(keyed_requests(messages), loader).withColumn("ner", ner)
    return inferred.select("key", value.alias("value"))


def process_batch(
    batch: DataFrame, sink: Sink, batch_id: int, rows_per_task: int = ROWS_PER_TASK, loader=None
) -> None:
    """Extract one micro-batch and write its ``key, value`` results to ``sink``.

    The offline rules extract by default; with a model ``loader`` each text
    goes through that model instead. The batch is cached for its count and
    its extraction and released afterwards, whatever happens.
    """
    with sized_batch(batch.select("key", "value"), rows_per_task) as sized:
        results = keyed_results(sized) if loader is None else model_keyed_results(sized, loader)
        sink.write(results, batch_id)


def batch_processor(sink: Sink, rows_per_task: int = ROWS_PER_TASK, loader=None) -> Callable[[DataFrame, int], None]:
    def run(batch: DataFrame, batch_id: int) -> None:
        process_batch(batch, sink, batch_id, rows_per_task, loader)

    return run


@contextmanager
def quick_checkpoints(spark: SparkSession) -> Iterator[None]:
    """Streams that run within this block take less time to note each micro-batch in their checkpoint.

    Three small files are written for a micro-batch. On a local or mounted folder Spark's usual way
    starts several processes for each, which takes longer than counting 1,024 rows. Here a file is
    written under another name and renamed. A session that has chosen its own way keeps it. Wait for
    the stream inside the block, as it opens its files after it has started.
    """
    chosen = spark.conf.get(_CHECKPOINT_FILES, None)
    with session_settings(spark, {} if chosen else {_CHECKPOINT_FILES: _RENAMED_FILES}):
        yield


def start_extraction(
    messages: DataFrame,
    sink: Sink,
    checkpoint: str,
    *,
    trigger: str | None = TRIGGER,
    available_now: bool = False,
    query_name: str = QUERY_NAME,
    rows_per_task: int = ROWS_PER_TASK,
    processor: Callable[[DataFrame, int], None] | None = None,
    loader=None,
) -> StreamingQuery:
    """Start the extraction stream over a streaming message frame.

    Rules extract by default, and the model of ``loader`` if one is given.


    ``available_now`` processes everything present at start, in the source's
    capped micro-batches, then stops; otherwise batches start every ``trigger``.
    """
    writer = (
        messages.writeStream.queryName(query_name)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(processor or batch_processor(sink, rows_per_task, loader))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def extraction_stream(messages: DataFrame) -> DataFrame:
    """Stateless ``key, value`` results of a message stream, for sinks without batch control."""
    return keyed_results(messages)


def quarantine_processor(valid_sink: Sink, quarantine_sink: Sink, rows_per_task: int = ROWS_PER_TASK):
    """Per micro-batch: bad requests, with status and raw value, go to ``quarantine_sink``;
    ok ones are extracted into ``valid_sink``. The cached batch is read once from the source."""
    status = request_status(F.col("value").cast("string"))

    def run(batch: DataFrame, batch_id: int) -> None:
        with sized_batch(batch, rows_per_task) as sized:
            tagged = sized.withColumn("status", status)
            bad = tagged.where(F.col("status") != OK).select(
                "topic", "partition", "offset", "status", F.col("value").cast("string").alias("value")
            )
            quarantine_sink.write(bad, batch_id)
            valid_sink.write(keyed_results(tagged.where(F.col("status") == OK)), batch_id)

    return run
