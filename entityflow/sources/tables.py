"""Reading the stored tables of the service from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables the jobs read, each stored as ``<folder>/<name>.parquet``.
TABLES = (
    "request_messages",
    "model_outputs",
    "gold_annotations",
    "progress_log",
    "request_lines",
    "gazetteer",
    "documents",
    "conversations",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(folder, name))


def request_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "request_messages")


def model_outputs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_outputs")


def gold_annotations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "gold_annotations")


def progress_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "progress_log")


def request_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "request_lines")


def gazetteer(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "gazetteer")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def conversations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "conversations")
