"""A learned quality score for documents: kernel ridge regression over statistics of the text.

Random Fourier features stand in for a Gaussian kernel, so the fit is a linear one: tasks sum their
share of the normal equations and the driver solves them. An isotonic step then turns the fitted
value into the share of good documents among those that score alike.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from entityflow.context import new_work_dir
from entityflow.llm.arrowmap import add_text_columns
from entityflow.llm.textarrays import span_hashes, text_bytes, word_spans

#: Kinds of bytes: other, small letter, capital, digit, space, line end, usual punctuation, "!" and "?", "|".
_KIND = np.zeros(256, np.int64)
for _k, _members in enumerate(
    ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".,;:'\"()-", "!?", "|"), start=1
):
    _KIND[[ord(c) for c in _members]] = _k
_KIND[128:] = 1
_KINDS = 9


def text_statistics(texts: pa.Array) -> np.ndarray:
    """A row of numbers about each text; a null text has those of an empty one."""
    data, offsets = text_bytes(texts)
    n, lengths = len(texts), np.diff(offsets)
    if not len(data):
        return np.zeros((n, _KINDS + 7))
    kind = _KIND[data]
    shares = np.bincount(np.repeat(np.arange(n) * _KINDS, lengths) + kind, minlength=n * _KINDS).reshape(n, _KINDS)
    begin, end, owner = word_spans(data, offsets)
    size = end - begin
    words = np.bincount(owner, minlength=n)
    per_word = lambda values: np.bincount(owner, weights=values, minlength=n) / np.maximum(words, 1)
    mean = per_word(size)
    odd_ends = per_word(np.isin(kind[end - 1], (0, 7, 8)))
    capitals = per_word(kind[begin] == 2)
    spread = np.sqrt(np.maximum(per_word(size.astype(float) ** 2) - mean**2, 0))

    breaks = np.flatnonzero(data == 10)
    line_begin = np.union1d(offsets[:-1][lengths > 0], breaks[breaks < len(data) - 1] + 1)
    line_end = np.append(line_begin[1:], len(data))
    line_owner = np.searchsorted(offsets, line_begin, side="right") - 1
    lines = np.bincount(line_owner, minlength=n)
    hashes = span_hashes(data, line_begin, line_end)
    order = np.lexsort((hashes, line_owner))
    same = (np.diff(hashes[order]) == 0) & (np.diff(line_owner[order]) == 0)
    repeated = np.bincount(line_owner[order][1:][same], minlength=n) / np.maximum(lines, 1)
    others = (np.log1p(words), mean, spread, odd_ends, capitals, np.log1p(lengths / np.maximum(lines, 1)), repeated)
    return np.column_stack([np.sqrt(shares / np.maximum(lengths, 1)[:, None]), *others])


@dataclass
class QualityModel:
    """What scoring needs; ``levels`` and ``shares`` are the calibration curve."""

    centre: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    levels: np.ndarray
    shares: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        standard = np.clip((statistics - self.centre) / self.scale, -10, 10)
        waves = np.cos(standard @ self.directions + self.phases)
        return np.column_stack([waves, np.ones(len(waves))])

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.features(statistics) @ self.weights, self.levels, self.shares)


def isotonic(values: np.ndarray, outcomes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The non-decreasing curve nearest to the outcomes: mean value and mean outcome of each of its steps."""
    steps: list[list[float]] = []
    for value, outcome in sorted(zip(values.tolist(), outcomes.tolist(), strict=True)):
        steps.append([value, outcome, 1.0])
        while len(steps) > 1 and steps[-2][1] * steps[-1][2] >= steps[-1][1] * steps[-2][2]:
            last = steps.pop()
            steps[-1] = [a + b for a, b in zip(steps[-1], last, strict=True)]
    total = np.array(steps)
    return total[:, 0] / total[:, 2], total[:, 1] / total[:, 2]


def clean_labels(labels: DataFrame) -> DataFrame:
    """One label per ``doc_id``: what most of its rows say, good on a tie. Rows without id or label do not count."""
    known = labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
    return known.groupBy("doc_id").agg((F.avg("quality") >= 0.5).cast("double").alias("good"))


def train(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = 60_000, n_waves: int = 384, ridge: float = 1e-3, seed: int = 7
) -> QualityModel | None:
    """Fit ``labels.quality`` (1 good, 0 bad) from the texts of ``docs``.

    At most about ``max_training_rows`` labelled documents are used, chosen by a hash of their id;
    a fifth of them only calibrate. Without a labelled document there is no model.
    """
    spark = docs.sparkSession
    wanted = clean_labels(labels)
    share = min(1.0, max_training_rows / max(wanted.count(), 1))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_000))
    chosen = F.broadcast(wanted.filter(draw < F.lit(int(share * 1_000_000))).withColumn("calibrates", draw % 5 == 0))
    rows = docs.select("doc_id", "text").join(chosen, "doc_id")

    def open_task():
        return lambda texts: [pa.array(text_statistics(texts).tolist(), pa.list_(pa.float64()))]

    path = new_work_dir(spark, "quality-training")
    add_text_columns(rows, [T.StructField("x", T.ArrayType(T.DoubleType()))], open_task, keep=["good", "calibrates"]).write.parquet(path)
    table = spark.read.parquet(path)
    n_columns = _KINDS + 7
    found = table.agg(F.count("*"), *[f(F.col("x")[k]) for f in (F.avg, F.stddev_pop) for k in range(n_columns)]).first()
    if not found[0]:
        return None
    rng = np.random.default_rng(seed)
    centre, spread = np.array(found[1 : n_columns + 1]), np.array(found[n_columns + 1 :])
    model = QualityModel(
        centre, np.where(spread > 1e-9, spread, 1.0), rng.normal(0, 1 / np.sqrt(n_columns), (n_columns, n_waves)), rng.uniform(0, 2 * np.pi, n_waves),
        np.zeros(n_waves + 1), np.array([0.0]), np.array([0.5]),
    )

    def equations(batches):
        total = np.zeros((n_waves + 1, n_waves + 2))
        for batch in batches:
            if batch.num_rows:
                z = model.features(np.array(batch.column(0).to_pylist()))
                total += z.T @ np.column_stack([z, batch.column(1).to_numpy()])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["part"])

    fitted = table.filter("not calibrates").select("x", "good").repartition(8).mapInArrow(equations, "part binary").collect()
    total = sum((np.frombuffer(r.part) for r in fitted), np.zeros((n_waves + 1) * (n_waves + 2))).reshape(n_waves + 1, -1)
    model.weights = np.linalg.solve(total[:, :-1] + ridge * max(total[-1, -2], 1) * np.eye(n_waves + 1), total[:, -1])
    held = table.filter("calibrates").select("x", "good").toPandas()
    if not len(held):
        held = table.select("x", "good").toPandas()
    raw = model.features(np.array(held["x"].tolist())) @ model.weights
    model.levels, model.shares = isotonic(raw, held["good"].to_numpy())
    return model


def score_quality(docs: DataFrame, model: QualityModel | None, score: str = "score", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher: likelier good) from the whole ``text``; 0.5 without a model."""

    def open_task():
        return lambda texts: [pa.array(model.score(text_statistics(texts)) if model else np.full(len(texts), 0.5))]

    return add_text_columns(docs, [T.StructField(score, T.DoubleType())], open_task, keep=keep)
