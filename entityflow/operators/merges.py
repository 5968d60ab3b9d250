"""Keyed upserts: compacted results, uuid-keyed results and current gold annotations.

A merge is a union of the table and the incoming rows followed by one
``max_by`` per key, so it combines map-side and never gathers a key's rows
in one place. Tables are written as new versions under a base folder; the
newest complete version is the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entityflow.operators.responses import result_assemble


def upsert(table: DataFrame | None, updates: DataFrame, keys: list[str], order: Column) -> DataFrame:
    """Rows of ``table`` and ``updates`` reduced to the greatest ``order`` per key.

    ``order`` must be a column expression over the row's own columns; the
    winner's columns are kept as they are.
    """
    rows = updates if table is None else table.unionByName(updates)
    values = [c for c in rows.columns if c not in keys]
    return (
        rows.groupBy(*keys)
        .agg(F.max_by(F.struct(*values), order).alias("_w"))
        .select(*keys, *[F.col(f"_w.{c}").alias(c) for c in values])
    )


class VersionedTable:
    """A table stored as numbered Parquet versions under ``base``.

    Each merge writes a complete new version, so a failed merge leaves the
    previous version intact. Opening a table continues from its newest complete version.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")
        self.version = self._newest()

    def _newest(self) -> int:
        """Number of the last version whose write has finished, or -1."""
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        pattern = hadoop.Path(f"{self.base}/v*/_SUCCESS")
        found = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
        return max((int(f.getPath().getParent().getName()[1:]) for f in found), default=-1)

    def path(self, version: int) -> str:
        return f"{self.base}/v{version:06d}"

    def read(self) -> DataFrame | None:
        if self.version < 0:
            return None
        return self.spark.read.parquet(self.path(self.version))

    def merge(self, updates: DataFrame, keys: list[str], order: Column) -> DataFrame:
        merged = upsert(self.read(), updates, keys, order)
        merged.write.mode("overwrite").parquet(self.path(self.version + 1))
        self.version += 1
        return self.spark.read.schema(merged.schema).parquet(self.path(self.version))


def uuid_result_rows(outputs: DataFrame, messages: DataFrame) -> DataFrame:
    """Assembled results with the message timestamp and the output's ``received_at``; rows without a uuid stay."""
    return result_assemble(outputs, messages, ("received_at",), ("timestamp",)).select(
        "uuid", "output_id", F.col("timestamp").alias("message_timestamp"), "ner", "error_message",
        "ts_start", "ts_end", "process_time", "received_at",
    )


def uuid_order() -> Column:
    """Newest request wins; equal request times go to the larger output id."""
    return F.struct("message_timestamp", "output_id")


def gold_order() -> Column:
    """Latest annotation wins; equal times go to the larger annotation id."""
    return F.struct("annotated_at", "annotation_id")
