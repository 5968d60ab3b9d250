"""How likely each document is under a language model that learns from the corpus itself.

The model is a maximum-entropy one with hashed features. A word's probability has two factors: that
of its class, given features of the words before it (the previous word, the one before that with the
previous one skipped, and the pair's classes), and that of the word within its class. Classes follow
from a word's ending, so unseen words have one too. The class factor is trained by gradient updates:
tasks run over their documents in small batches, and the driver averages what they learned by
feature. The word factor comes from exact counts over all training documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from entityflow.context import ship_package
from entityflow.llm.packed import SCHEMA, Packer, bucket_count, repack, unpack
from entityflow.llm.tables import stored
from entityflow.llm.textarrays import LOWER, mix, pieces, span_hashes, text_bytes, word_spans

CLASSES = 32
_END_CLASS = CLASSES - 1
_END_WORD = np.uint64(0x5EED0F7E87)
FEATURES = 1 << 14
_PER_WORD = 4
_BATCH = 8192
_BLOCK = 1024
_TEXT = np.dtype([("key", "<i8"), ("learns", "u1")])


def model_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, class and text index of every token: the words of each text (A-Z in lower case), then its end."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    begin, end, owner = word_spans(data, offsets)
    ending = data[end - 1].astype(np.uint64) << np.uint64(8) | np.where(end - begin > 1, data[end - 2], 0).astype(np.uint64)
    classes = (mix(ending) % np.uint64(_END_CLASS)).astype(np.int64)
    last = np.cumsum(np.bincount(owner, minlength=len(texts)))
    return np.insert(span_hashes(data, begin, end), last, _END_WORD), np.insert(classes, last, _END_CLASS), np.insert(owner, last, np.arange(len(texts)))


def features(words: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """[token, feature]: hashed features of what stands before each token; a text's end begins the next text."""
    one = np.concatenate((np.full(2, _END_WORD), words))
    kind = np.concatenate((np.full(2, _END_CLASS), classes))
    previous, skipped = one[1:-1], np.where(kind[1:-1] == _END_CLASS, _END_WORD, one[:-2])
    pair = kind[1:-1] * CLASSES + np.where(kind[1:-1] == _END_CLASS, _END_CLASS, kind[:-2])
    part = np.uint64(FEATURES // 2 - 1)
    hashed = [previous & part, (mix(skipped + np.uint64(1)) & part >> np.uint64(1)) + part + np.uint64(1)]
    base = FEATURES // 2 + FEATURES // 4
    return np.column_stack([*[h.astype(np.int64) for h in hashed], base + pair, np.full(len(words), base + CLASSES * CLASSES)])


def class_probabilities(weights: np.ndarray, found: np.ndarray) -> np.ndarray:
    values = weights[found[:, 0]]
    for k in range(1, _PER_WORD):
        values += weights[found[:, k]]
    np.exp(values - values.max(1, keepdims=True), out=values)
    values /= values.sum(1, keepdims=True)
    return values


def learn(weights: np.ndarray, squares: np.ndarray, found: np.ndarray, classes: np.ndarray, rate: float) -> None:
    """One gradient step on a batch; each weight's step shrinks with the gradients it has had."""
    wrong = -class_probabilities(weights, found)
    wrong[np.arange(len(classes)), classes] += 1
    for k in range(_PER_WORD):
        order = np.argsort(found[:, k], kind="stable")
        column = found[order, k]
        heads = np.flatnonzero(np.concatenate(([True], column[1:] != column[:-1])))
        gradient = np.add.reduceat(wrong[order], heads, axis=0)
        rows = column[heads]
        squares[rows] += gradient**2
        weights[rows] += rate * gradient / np.sqrt(squares[rows] + 1)


def train_classes(docs: DataFrame, learns: Column, rounds: int = 2, rate: float = 0.3) -> np.ndarray:
    """Weights [feature, class]. Each round goes over its own share of the training documents; together they use all."""
    weights = np.zeros((FEATURES, CLASSES), np.float32)
    blocks = FEATURES // _BLOCK
    for turn in range(rounds):
        share = docs.filter(learns & (F.pmod(F.xxhash64("text"), F.lit(rounds)) == turn)).select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))

        def run(batches: Iterator[pa.RecordBatch], start=weights) -> Iterator[pa.RecordBatch]:
            own, squares, seen = start.copy(), np.zeros_like(start), np.zeros(FEATURES)
            for batch in batches:
                for piece in pieces(batch):
                    words, classes, _ = model_words(piece.column(0))
                    found = features(words, classes)
                    seen += np.bincount(found.ravel(), minlength=FEATURES)
                    for k in range(0, len(words), _BATCH):
                        learn(own, squares, found[k : k + _BATCH], classes[k : k + _BATCH], rate)
            if seen.any():
                change = np.column_stack(((own - start) * seen[:, None], seen)).astype(np.float32)
                parts = [change[b * _BLOCK : (b + 1) * _BLOCK].tobytes() for b in range(blocks)]
                yield pa.RecordBatch.from_arrays([pa.array(range(blocks), pa.int32()), pa.array(parts, pa.binary())], names=["block", "change"])

        def add(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, block = np.zeros(_BLOCK * (CLASSES + 1)), None
            for batch in parts:
                for number, change in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                    block = number
                    total += np.frombuffer(change.as_buffer(), np.float32)
            if block is not None:
                yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([total.tobytes()], pa.binary())], names=["block", "change"])

        schema = "block int, change binary"
        updated = weights.copy()
        for row in share.mapInArrow(run, schema).groupBy("block").applyInArrow(add, schema).collect():
            total = np.frombuffer(row.change).reshape(_BLOCK, CLASSES + 1)
            updated[row.block * _BLOCK : (row.block + 1) * _BLOCK] += total[:, :-1] / np.maximum(total[:, -1:], 1)
        weights = updated
    return weights


@dataclass
class WordCounts:
    """What every text needs of the exact counts, and their totals by class."""

    texts: DataFrame  # key, known, log_counts
    tokens: np.ndarray  # training tokens by class
    distinct: np.ndarray  # distinct ones


def count_words(rows: DataFrame) -> WordCounts:
    """Look up each token of each text in the counts over all training texts.

    Texts send their distinct tokens to buckets by hash; a bucket counts its tokens over the
    training texts and answers each text with a sum, so neither the vocabulary nor the text travels.
    """
    characters = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    n_buckets = bucket_count(characters // 8)

    def send(batches):
        packer = Packer(n_buckets)
        for batch in batches:
            for piece in pieces(batch):
                words, classes, owner = model_words(piece.column(2))
                order = np.lexsort((words, owner))
                words, classes, owner = words[order], classes[order], owner[order]
                heads = np.flatnonzero(np.concatenate(([True], (words[1:] != words[:-1]) | (owner[1:] != owner[:-1]))))
                texts = np.empty(piece.num_rows, _TEXT)
                texts["key"], texts["learns"] = piece.column(0).to_numpy(), piece.column(1).to_numpy(zero_copy_only=False)
                extra = np.diff(heads, append=len(words)).astype(np.uint32) << np.uint32(5) | classes[heads].astype(np.uint32)
                yield from packer.add(texts[owner[heads]], words[heads], extra)
        yield from packer.flush()

    def meet(table: pa.Table) -> pa.Table:
        texts, words, extra = unpack(table, _TEXT, extra_type=np.uint32)
        times, classes = (extra >> np.uint32(5)).astype(np.int64), (extra & np.uint32(31)).astype(np.int64)
        every, first, place = np.unique(words, return_index=True, return_inverse=True)
        counts = np.bincount(place, weights=times * texts["learns"], minlength=len(every)).astype(np.int64)
        kinds = classes[first]
        by_class = [np.bincount(kinds, weights=w, minlength=CLASSES).astype(np.int64) for w in (counts, counts > 0)]
        own = counts[place]
        order = np.argsort(texts["key"], kind="stable")
        texts = texts[order]
        heads = np.flatnonzero(np.concatenate(([True], texts["key"][1:] != texts["key"][:-1])))
        log_counts = np.add.reduceat((np.log10(own + 1) * times)[order], heads)
        known = np.add.reduceat((times * (own > 0))[order], heads)
        answers = repack(texts[heads], log_counts.view(np.uint64), n_buckets, known.astype(np.uint32))
        totals = pa.table([pa.array([-1], pa.int32()), *[pa.array([x.tobytes()], pa.binary()) for x in (*by_class, texts[:0], texts[:0])]], names=answers.column_names)
        return pa.concat_tables([answers, totals])

    def add(table: pa.Table) -> pa.Table:
        texts, log_counts, known = unpack(table, _TEXT, extra_type=np.uint32)
        every, place = np.unique(texts["key"], return_inverse=True)
        sums = [np.bincount(place, weights=w, minlength=len(every)) for w in (known, log_counts.view(np.float64))]
        return pa.table({"key": every, "known": sums[0].astype(np.int64), "log_counts": sums[1]})

    answers = stored(rows.select("key", "learns", "text").mapInArrow(send, SCHEMA).groupBy("bucket").applyInArrow(meet, SCHEMA), "word-counts")
    tokens, distinct = np.zeros(CLASSES), np.zeros(CLASSES)
    for row in answers.filter("bucket < 0").toLocalIterator():  # a few hundred bytes from each bucket
        tokens += np.frombuffer(row.docs, np.int64)
        distinct += np.frombuffer(row.runs, np.int64)
    texts = answers.filter("bucket >= 0").groupBy("bucket").applyInArrow(add, "key long, known long, log_counts double")
    return WordCounts(texts, tokens, distinct)


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for each row of ``docs``.

    Columns ``doc_id`` and ``text`` are read. Rows where ``held_out`` is not true are learned from;
    all are scored. A null text counts as empty and has one token, its end. ``n_known`` counts
    tokens that training texts hold. ``base_score`` is the text's log10 probability under word
    frequencies with one added to each count, ``score`` that under the model. Words are compared by
    64-bit hashes.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(
        F.col("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    ).select("*", (~F.col("held_out")).alias("learns"), F.xxhash64("held_out", "doc_id", "text").alias("key"))
    counts = count_words(rows)
    weights = train_classes(rows, F.col("learns"))
    kinds = np.log10(counts.tokens + counts.distinct + 1)

    def score(batches):
        for batch in batches:
            for piece in pieces(batch):
                words, classes, owner = model_words(piece.column(piece.num_columns - 1))
                found = features(words, classes)
                logs = np.empty(len(words))
                for k in range(0, len(words), _BATCH):
                    chance = class_probabilities(weights, found[k : k + _BATCH])
                    logs[k : k + _BATCH] = np.log10(np.maximum(chance[np.arange(len(chance)), classes[k : k + _BATCH]], 1e-30))
                logs -= kinds[classes]
                n = [np.bincount(owner, weights=w, minlength=piece.num_rows) for w in (None, logs)]
                yield pa.RecordBatch.from_arrays([*piece.columns[:-1], pa.array(n[0].astype(np.int64)), pa.array(n[1])], names=["doc_id", "held_out", "key", "n_tokens", "class_score"])

    schema = T.StructType([
        rows.schema["doc_id"], T.StructField("held_out", T.BooleanType()), T.StructField("key", T.LongType()), T.StructField("n_tokens", T.LongType()), T.StructField("class_score", T.DoubleType()),
    ])
    scored = stored(rows.select("doc_id", "held_out", "key", "text").mapInArrow(score, schema), "class-scores")
    # Rows that repeat share a key, and each has added its own sums to it.
    copies = scored.groupBy("key").agg(F.count("*").alias("copies"))
    sums = counts.texts.join(copies, "key").select("key", (F.col("known") / F.col("copies")).cast("long").alias("n_known"), (F.col("log_counts") / F.col("copies")).alias("log_counts"))
    total, kept = float(counts.tokens.sum()), float(counts.tokens.sum() + counts.distinct.sum() + 1)
    return scored.join(sums, "key").select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_tokens") * F.lit(float(np.log10(kept)))).alias("base_score"),
        (F.col("log_counts") + F.col("class_score")).alias("score"),
    )
