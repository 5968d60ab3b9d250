"""Capture the progress report of every micro-batch of running streams as rows."""

from __future__ import annotations

import threading
import time
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQueryListener


class ProgressRecorder(StreamingQueryListener):
    """Keeps the JSON progress report of every batch of the watched queries.

    Unlike sampling ``lastProgress`` on a timer, a listener sees every batch.
    Records are kept on the driver, one small document per batch, and turned
    into a ``logged_at, progress`` frame on demand.
    """

    def __init__(self, query_names: set[str] | None = None):
        self.query_names = query_names
        self._lock = threading.Lock()
        self._records: list[tuple[datetime, str]] = []

    def onQueryStarted(self, event) -> None:
        return None

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        if self.query_names and progress.name not in self.query_names:
            return
        with self._lock:
            self._records.append((datetime.now(timezone.utc), progress.json))

    def onQueryIdle(self, event) -> None:
        return None

    def onQueryTerminated(self, event) -> None:
        return None

    def batch_ids(self) -> set[int]:
        import json

        with self._lock:
            return {json.loads(p)["batchId"] for _, p in self._records}

    def wait_for(self, batch_id: int, timeout_s: float = 30.0) -> None:
        """Block until the report of ``batch_id`` has arrived (listener events are asynchronous); raise if it does not."""
        deadline = time.monotonic() + timeout_s
        while batch_id not in self.batch_ids():
            if time.monotonic() > deadline:
                raise TimeoutError(f"no progress report of batch {batch_id} within {timeout_s} s")
            time.sleep(0.1)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """The records held since the last flush."""
        with self._lock:
            rows = list(self._records)
        return spark.createDataFrame(rows, "logged_at timestamp, progress string")

    def flush(self, spark: SparkSession, path: str) -> int:
        """Append the held records to the progress table at ``path`` and forget them.

        Call it periodically from the driver (for example between
        ``awaitTermination`` timeouts) so a long-running stream keeps a
        bounded number of records in memory. Returns the number written.
        """
        with self._lock:
            rows, self._records = list(self._records), []
        if rows:
            spark.createDataFrame(rows, "logged_at timestamp, progress string").write.mode("append").parquet(path)
        return len(rows)
