"""Reading columns of vectors: which of them are usable, and as matrices inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def finite_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` (doubles) of the vectors whose parts are all finite, as far as they have the usual length.

    Vectors that are null, empty or hold null or non-finite parts are left out, and so are those of
    another length than most (of equally common lengths, the larger stays).
    """
    parts = F.col("embedding").cast("array<double>")
    finite = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    fit = vectors.select("vec_id", parts.alias("embedding")).filter(finite & (F.size("embedding") > 0))
    usual = fit.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    return fit.filter(F.size("embedding") == (usual["width"] if usual else 0))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of vectors of one length, one row for each."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
