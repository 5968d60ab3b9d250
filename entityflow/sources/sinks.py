"""Result sinks for micro-batches and a reader of what they hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entityflow.schemas import RESULT_SCHEMA


class BatchFolderSink:
    """Writes each micro-batch to ``<path>/batch_id=<n>``, replacing that folder.

    A batch replayed after a crash between its write and its commit overwrites
    its own earlier output, so the folder never holds a batch twice. Pair one
    sink folder with one checkpoint: batch ids restart with a new checkpoint.
    """

    def __init__(self, path: str, fmt: str = "parquet"):
        self.path = path.rstrip("/")
        self.fmt = fmt

    def write(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").format(self.fmt).save(f"{self.path}/batch_id={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.format(self.fmt).load(self.path)


class AppendSink:
    """Appends every micro-batch to one table folder (for idempotent or at-least-once outputs)."""

    def __init__(self, path: str, fmt: str = "parquet"):
        self.path = path.rstrip("/")
        self.fmt = fmt

    def write(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").format(self.fmt).save(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.format(self.fmt).load(self.path)


def decode_results(results: DataFrame) -> DataFrame:
    """``key`` and the decoded result fields of stored result messages, with ``entity_count``."""
    parsed = results.select("key", F.from_json(F.col("value").cast("string"), RESULT_SCHEMA).alias("r"))
    return parsed.select(
        "key", "r.uuid", "r.lang", "r.error_message",
        F.when(F.col("r.ner").isNotNull(), F.size("r.ner")).cast("int").alias("entity_count"),
        "r.ts_start", "r.ts_end", "r.process_time",
    )
