"""Cutting a job into steps by way of the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from entityflow.context import new_work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared work folder and read back: later steps start from files that outlive executors."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
