"""Session-level helpers: the shared work folder, checked broadcasts and input spreading."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager
from typing import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach. Only
    a local-mode session without the setting gets a fresh local folder, so
    single-machine runs and tests work out of the box.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {_CHECKPOINT_KEY} to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="entityflow-")
        spark.conf.set(_CHECKPOINT_KEY, root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A path under the work root that no other run uses."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """The session has ``settings`` within this block and its own ones again afterwards."""
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def small_batches(spark: SparkSession) -> None:
    """Hand texts to Python in batches of 2 MB, unless the session says otherwise; the JVM keeps room for several of them.

    The setting stays, as it counts when a frame is computed, not when it is put together.
    """
    if _BATCH_BYTES not in spark.conf.getAll:
        spark.conf.set(_BATCH_BYTES, "2m")


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only after counting that it has at most ``max_rows`` rows.

    Larger inputs are returned unchanged and joined by shuffle; adaptive
    execution may still broadcast them when their measured size allows.
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over at least the default parallelism before CPU-heavy work.

    Large inputs already arrive in many scan partitions and pass through
    untouched; only an input read as a handful of partitions is reshuffled,
    so one huge row group does not pin extraction to one core.
    """
    spark = df.sparkSession
    target = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per session).

    Needed before any Python UDF from the package runs on executors that do
    not have it installed. The archive is written next to the session's work
    folder when that is a local path, else to a driver temporary folder, and
    Spark distributes it to executors.
    """
    import os
    import zipfile

    import entityflow

    conf_key = "spark.entityflow.shipped"
    if spark.conf.get(conf_key, "false") == "true":
        return
    package = os.path.dirname(os.path.abspath(entityflow.__file__))
    root = work_root(spark)
    folder = root if "://" not in root else tempfile.mkdtemp(prefix="entityflow-")
    archive = os.path.join(folder, f"entityflow-{uuid.uuid4().hex[:8]}.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package)))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(conf_key, "true")
