"""Which language a text is written in, by prediction by partial matching over its bytes.

Each language has counts of the bytes that follow every context of up to three bytes. A byte costs
what its longest known context gives it; where that context never saw the byte, the language pays
for an escape and asks the next shorter context. The statistics are frozen after training, so the
exact code length of a text is a sum over its bytes, and the language with the shortest code wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from entityflow.context import ship_package
from entityflow.llm.arrowmap import add_text_columns
from entityflow.llm.textarrays import LOWER, pieces, text_bytes

UNDETERMINED = "und"
_ORDER = 3


def _lowered(data: np.ndarray) -> np.ndarray:
    """A-Z and the accented capitals of Latin-1 in lower case."""
    data = LOWER[data]
    capital = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)) + 1
    data[capital] += 0x20
    return data


def _with_context(data: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """Each byte's three predecessors, oldest first, and the byte; a text begins after spaces."""
    columns = [data]
    for _ in range(_ORDER):
        before = np.empty_like(data)
        before[1:] = columns[0][:-1]
        before[starts] = 0x20
        columns.insert(0, before)
    return columns


def _merged(codes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    every, place = np.unique(np.concatenate(codes), return_inverse=True)
    return every, np.bincount(place, weights=np.concatenate(counts)).astype(np.int64)


def count_contexts(labelled: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """How often each byte follows each three bytes, per language: ``lang, code, n``.

    ``code`` holds the four bytes, oldest highest. Tasks add up their own texts first.
    """
    ship_package(labelled.sparkSession)

    def count(batches):
        held: dict[str, tuple[list, list]] = {}
        for batch in batches:
            for piece in pieces(batch, "text"):
                data, offsets = text_bytes(piece.column(0))
                if not len(data):
                    continue
                starts = offsets[:-1][np.diff(offsets) > 0]
                a, b, c, d = (x.astype(np.uint32) for x in _with_context(_lowered(data), starts))
                codes = a << 24 | b << 16 | c << 8 | d
                names, place = np.unique(np.array(piece.column(1).to_pylist(), dtype=object), return_inverse=True)
                owner = np.repeat(place, np.diff(offsets)) if len(names) > 1 else None
                for k, name in enumerate(names):
                    own = held.setdefault(name, ([], []))
                    for part, values in zip(own, np.unique(codes if owner is None else codes[owner == k], return_counts=True), strict=True):
                        part.append(values)
                    if len(own[0]) >= 16:
                        held[name] = tuple([x] for x in _merged(*own))
        for name, own in held.items():
            codes, counts = _merged(*own)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(codes), pa.string()), pa.array(codes.astype(np.int64)), pa.array(counts)], names=["lang", "code", "n"])

    rows = labelled.filter(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(F.col(text).cast("string").alias("text"), F.col(lang).cast("string").alias("lang"))
    return rows.mapInArrow(count, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))


@dataclass
class LanguageModel:
    """Context trees of all languages over one set of contexts, flattened for look-up by position."""

    languages: list[str]
    symbol: np.ndarray  # class of each byte; bytes never seen share class 0
    node: np.ndarray  # longest kept context for each three classes
    bits: np.ndarray  # [context * classes + class, language]: code length

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Bits that each language needs for each text."""
        data, offsets = text_bytes(texts)
        out = np.zeros((len(texts), len(self.languages)))
        full = np.flatnonzero(np.diff(offsets) > 0)
        if len(full):
            size = int(self.symbol.max()) + 1
            a, b, c, d = (self.symbol[x] for x in _with_context(_lowered(data), offsets[:-1][full]))
            place = self.node[(a * size + b) * size + c] * size + d
            out[full] = np.add.reduceat(self.bits[place], offsets[:-1][full], axis=0, dtype=np.float64)
        return out


def train(labelled: DataFrame, max_contexts: int = 8192, max_codes: int = 2_000_000) -> LanguageModel:
    """Learn from the columns ``text`` and ``lang``, over all rows that have both.

    The model keeps the ``max_contexts`` most frequent three-byte contexts and every shorter one.
    Four bytes seen in less than one of ``max_codes`` positions are left out. Besides, each language
    has an equal share of both numbers for what is frequent in its own texts, however small its part
    of the corpus is. So at most twice ``max_codes`` rows reach the driver.
    """
    from entityflow.context import new_work_dir

    spark = labelled.sparkSession
    path = new_work_dir(spark, "language-contexts")
    count_contexts(labelled).write.parquet(path)
    counts = spark.read.parquet(path)
    sizes = counts.groupBy("lang").agg(F.sum("n").cast("double").alias("size"))
    n_lang, total = sizes.agg(F.count("*"), F.sum("size")).first()
    least = sizes.select("lang", (F.least(F.lit(total or 0.0), F.col("size") * n_lang) / max_codes).alias("least"))
    rows = counts.join(F.broadcast(least), "lang").filter("n >= least").select("lang", "code", "n").toPandas()
    return build_model(rows["lang"].to_numpy(), rows["code"].to_numpy(np.int64), rows["n"].to_numpy(np.float64), max_contexts)


def build_model(lang: np.ndarray, code: np.ndarray, n: np.ndarray, max_contexts: int) -> LanguageModel:
    languages = sorted(set(lang))
    seen = np.unique(np.concatenate([code >> s & 255 for s in (24, 16, 8, 0)])) if len(code) else np.empty(0, np.int64)
    symbol = np.zeros(256, np.int64)
    symbol[seen] = np.arange(1, len(seen) + 1)
    size, n_lang = len(seen) + 1, max(1, len(languages))
    a, b, c, d = (symbol[code >> s & 255] for s in (24, 16, 8, 0))
    which = np.searchsorted(languages, lang) if len(code) else np.empty(0, np.int64)

    def table(context: np.ndarray, n_contexts: int) -> np.ndarray:
        flat = np.bincount((which * n_contexts + context) * size + d, weights=n, minlength=n_lang * n_contexts * size)
        return flat.reshape(n_lang, n_contexts, size)

    def refined(shorter: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Probabilities with an escape to those of the shorter context."""
        total, kinds = counts.sum(2, keepdims=True), (counts > 0).sum(2, keepdims=True)
        weight = np.maximum(total + kinds, 1)
        escape = np.where(total > 0, kinds / weight, 1.0)
        return np.where(counts > 0, counts / weight, escape * shorter)

    p0 = refined(np.full((n_lang, 1, size), 1 / size), table(np.zeros_like(d), 1))
    p1 = refined(np.repeat(p0, size, 1), table(c, size))
    pairs, pair = np.unique(b * size + c, return_inverse=True)
    p2 = refined(p1[:, pairs % size], table(pair, len(pairs)))
    triple = (a * size + b) * size + c
    triples, place = np.unique(triple, return_inverse=True)
    weight = np.bincount(place, weights=n, minlength=len(triples))
    frequent = [np.argsort(-weight, kind="stable")[:max_contexts]]
    for k in range(len(languages)):
        own = np.bincount(place[which == k], weights=n[which == k], minlength=len(triples))
        first = np.argsort(-own, kind="stable")[: -(-max_contexts // n_lang)]
        frequent.append(first[own[first] > 0])
    best = np.unique(np.concatenate(frequent))
    kept = triples[best]
    at = np.full(len(triples), -1)
    at[best] = np.arange(len(best))
    inside = at[place] >= 0
    which, d, n = which[inside], d[inside], n[inside]
    p3 = refined(p2[:, np.searchsorted(pairs, kept % size**2)], table(at[place][inside], len(kept)))

    node = np.tile(np.arange(size), size * size)
    by_pair = node.reshape(size, size * size)
    by_pair[:, pairs] = size + np.arange(len(pairs))
    node[kept] = size + len(pairs) + np.arange(len(kept))
    bits = -np.log2(np.concatenate([p1, p2, p3], axis=1)).reshape(n_lang, -1).T
    return LanguageModel(languages, symbol, node.astype(np.int32), np.ascontiguousarray(bits, dtype=np.float32))


def predict_language(
    docs: DataFrame, model: LanguageModel, prediction: str = "lang_pred", score: str = "score", keep: list[str] | None = None
) -> DataFrame:
    """``docs`` with the language of each whole ``text`` in ``lang_pred`` and, in ``score``, the winner's share (0 to 1) if all languages are as likely beforehand.

    Null texts, texts without a letter and all texts of a model that learned nothing are ``und``
    with score 0. On a tie the alphabetically first language wins.
    """
    has_letter: Column = F.coalesce(F.col("text").cast("string").rlike(r"\p{L}"), F.lit(False))

    def open_task():
        def compute(texts: pa.Array) -> list[pa.Array]:
            if not model.languages:
                return [pa.array([UNDETERMINED] * len(texts)), pa.array(np.zeros(len(texts)))]
            bits = model.code_lengths(texts)
            ahead = np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000))
            winner = pa.array(np.argmin(bits, axis=1))
            return [pa.array(model.languages, pa.string()).take(winner), pa.array(1 / ahead.sum(1))]

        return compute

    fields = [T.StructField(prediction, T.StringType()), T.StructField(score, T.DoubleType())]
    out = add_text_columns(docs.withColumn("__letter", has_letter), fields, open_task, keep=None if keep is None else [*keep, "__letter"])
    return out.withColumns(
        {prediction: F.when(F.col("__letter"), F.col(prediction)).otherwise(UNDETERMINED), score: F.when(F.col("__letter"), F.col(score)).otherwise(0.0)}
    ).drop("__letter")
