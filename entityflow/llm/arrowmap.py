"""Adding columns that a task computes from whole batches of text."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from entityflow.context import ship_package
from entityflow.llm.textarrays import pieces

Compute = Callable[[pa.Array], list[pa.Array]]


def add_text_columns(
    docs: DataFrame, fields: list[T.StructField], open_task: Callable[[], Compute], text: str = "text", keep: Iterable[str] | None = None
) -> DataFrame:
    """``docs`` with ``fields`` computed from the column ``text``, row by row and in order.

    ``open_task`` runs once in each task and returns the function that turns an array of texts into
    one array per field. A column of ``docs`` that has a new field's name is replaced. ``keep``
    names the columns to carry along; by default all.
    """
    ship_package(docs.sparkSession)
    new = {f.name.lower() for f in fields}
    kept = [f for f in docs.schema.fields if f.name.lower() not in new and (keep is None or f.name in set(keep))]
    schema = T.StructType([*kept, *fields])
    rows = docs.select(*[F.col(f"`{f.name}`") for f in kept], F.col(text).cast("string").alias("__text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = open_task()
        for batch in batches:
            for piece in pieces(batch, "__text"):
                carried = [piece.column(i) for i in range(piece.num_columns - 1)]
                arrays = [*carried, *compute(piece.column(piece.num_columns - 1))]
                yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return rows.mapInArrow(run, schema)
