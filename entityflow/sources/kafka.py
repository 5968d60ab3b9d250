"""Kafka request source and result sink.

These need Spark's Kafka connector on the classpath
(``org.apache.spark:spark-sql-kafka-0-10``). Without a broker, use the file
topic in :mod:`entityflow.sources.file_topic`, which keeps the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_WORKER = 1024


def request_source_options(
    servers: str,
    topic: str,
    workers: int = 1,
    starting_offsets: str = "latest",
    poll_timeout_ms: int = 1000,
) -> dict[str, str]:
    """Options of the request stream: one topic from ``starting_offsets``, 1,024 records per worker per trigger."""
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "kafkaConsumer.pollTimeoutMs": str(poll_timeout_ms),
        "maxOffsetsPerTrigger": str(ROWS_PER_WORKER * max(1, workers)),
    }


def kafka_request_source(spark: SparkSession, servers: str, topic: str, workers: int = 1, **kw) -> DataFrame:
    """The request topic as a stream of ``key, value`` bytes with Kafka metadata columns."""
    reader = spark.readStream.format("kafka")
    for k, v in request_source_options(servers, topic, workers, **kw).items():
        reader = reader.option(k, v)
    return reader.load()


def result_sink_options(servers: str, topic: str) -> dict[str, str]:
    return {"kafka.bootstrap.servers": servers, "topic": topic}


def write_results_to_kafka(results: DataFrame, servers: str, topic: str) -> None:
    """Append ``key, value`` result messages to the result topic (at least once)."""
    writer = results.select("key", "value").write.format("kafka")
    for k, v in result_sink_options(servers, topic).items():
        writer = writer.option(k, v)
    writer.save()


class KafkaSink:
    """Result sink of the extraction stream: appends each micro-batch to a topic.

    A batch replayed after a failure is written again, so readers may see a
    result twice; its content is the same.
    """

    def __init__(self, servers: str, topic: str):
        self.servers, self.topic = servers, topic

    def write(self, batch: DataFrame, batch_id: int) -> None:
        write_results_to_kafka(batch, self.servers, self.topic)
