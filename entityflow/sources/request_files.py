"""Uploaded JSON-lines request files turned into keyless request messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entityflow.functions import parse_request


def clean_line(line: Column) -> Column:
    """Drop one trailing carriage return and a byte-order mark at the start."""
    no_cr = F.regexp_replace(line, r"\r\z", "")
    return F.regexp_replace(no_cr, "^\\ufeff", "")


def _decoded(df: DataFrame, *carry: str) -> DataFrame:
    cleaned = df.select(*carry, clean_line(F.col("line")).alias("value"))
    kept = cleaned.where(~F.regexp_like(F.col("value"), F.lit(r"(?U)^\s*$")))
    return kept.select(
        *carry,
        F.lit(None).cast("binary").alias("key"),
        "value",
        parse_request(F.col("value")).alias("_r"),
    ).select(*carry, "key", "value", "_r.uuid", "_r.text", "_r.lang", "_r.malformed")


def ingest_request_lines(lines: DataFrame) -> DataFrame:
    """One keyless request message per non-blank line, with its decoded request.

    Input columns: ``file_name, line_no, line``. Lines are never merged or
    split and repeated content stays repeated.
    """
    return _decoded(lines, "file_name", "line_no")


def read_request_files(spark: SparkSession, root: str, files_per_trigger: int = 1) -> DataFrame:
    """Stream all files under ``root`` as ``file_name, line`` rows, ``files_per_trigger`` per batch.

    ``file_name`` is the path relative to ``root``. Only ``\\n`` ends a line,
    so a stray carriage return never splits one.
    """
    stream = (
        spark.readStream.format("text")
        .option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", files_per_trigger)
        .load(root)
    )
    path = F.col("_metadata.file_path")
    relative = F.regexp_replace(path, r"^.*?\Q" + root.rstrip("/") + r"\E/", "")
    return stream.select(relative.alias("file_name"), F.col("value").alias("line"))


def ingest_request_files(spark: SparkSession, root: str, files_per_trigger: int = 1) -> DataFrame:
    """Stream of ``file_name, value, uuid, text, lang, malformed`` for landing request files."""
    decoded = _decoded(read_request_files(spark, root, files_per_trigger), "file_name")
    return decoded.drop("key")


def append_requests_to_topic(requests: DataFrame, folder: str) -> None:
    """Append ingested requests as keyless messages (``key, value`` bytes) to a topic folder."""
    requests.select(
        F.col("key"), F.col("value").cast("binary").alias("value")
    ).write.mode("append").parquet(folder)
