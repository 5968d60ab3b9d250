"""A sequence tagger: it labels all words of a text together, so that neighbouring labels fit.

Every word is outside of entities, begins one or continues one. The model scores each word's label
from the word's features and each pair of neighbouring labels, and the best path through all labels
gives the entities. It is a structured perceptron, trained in rounds: in each round every part of the
annotated texts starts from the same weights and corrects them text by text, and the parts' weights
are averaged. The weights of all moments are averaged again for the final model.

Features are hashed to a fixed number of slots, which bounds what is sent around however many texts
there are.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entityflow.context import ship_package
from entityflow.functions import dedup_entities
from entityflow.operators.phrases import PhraseTable, one_after_another

SLOTS = 1 << 17
#: Annotated texts that one part trains on in a round.
PART_TEXTS = 2_000
_TOKEN = re.compile(r"[^\W_]+|[^\w\s]|_")
_OUTSIDE = 0  # label 0; category k has labels 2k + 1 (begins) and 2k + 2 (continues)


def _shape(word: str) -> str:
    """Letters as X or x and digits as 9, each run written once: ``Ana`` is Xx, ``12th`` is 9x."""
    kinds = ["9" if c.isdigit() else "X" if c.isupper() else "x" if c.isalpha() else c for c in word]
    return "".join(k for k, before in zip(kinds, ["", *kinds], strict=False) if k != before)


def word_features(words: list[str]) -> np.ndarray:
    """The feature slots of each word: the word, its form, its ends, and the words around it."""
    lower, shapes = [w.lower() for w in words], [_shape(w) for w in words]
    edge = ["<", "<", *lower, ">", ">"]
    forms = ["<", "<", *shapes, ">", ">"]
    rows = []
    for k, (word, low, shape) in enumerate(zip(words, lower, shapes, strict=True)):
        before, after, far_before, far_after = edge[k + 1], edge[k + 3], edge[k], edge[k + 4]
        found = (
            "w" + word, "l" + low, "s" + shape, "a" + low[-2:], "b" + low[-3:], "c" + low[-4:], "d" + low[:3], "n" + shape + str(min(len(word), 5)),
            "p" + before, "q" + after, "P" + far_before, "Q" + far_after, "e" + forms[k + 1] + shape, "f" + shape + forms[k + 3],
            "g" + forms[k + 1] + shape + forms[k + 3] + forms[k + 4], "h" + before + "|" + shape, "i" + shape + "|" + after, "j" + far_before + "|" + before + "|" + shape,
            "k" + shape + "|" + after + "|" + far_after, "m" + low[-3:] + "|" + after, "o" + edge[k + 3][-4:] + "|" + shape, "",
        )
        rows.append([zlib.crc32(f.encode()) % SLOTS for f in found])
    return np.array(rows, np.int64).reshape(len(words), -1)


def _lists(rows: np.ndarray) -> pa.Array:
    """Rows of numbers as a column of lists."""
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel()))


def _rows(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(np.float32)


@dataclass
class SequenceTagger:
    """``slots`` scores labels by feature slot, ``steps`` scores a label by the one before it (the last row: at the start)."""

    categories: list[str]
    slots: np.ndarray
    steps: np.ndarray

    @classmethod
    def untrained(cls, categories: list[str]) -> SequenceTagger:
        n = 2 * len(categories) + 1
        return cls(categories, np.zeros((SLOTS, n), np.float32), np.zeros((n + 1, n), np.float32))

    def _allowed(self) -> np.ndarray:
        """0, or minus infinity for steps that continue an entity which has not begun."""
        n = self.slots.shape[1]
        allowed = np.zeros((n + 1, n), np.float32)
        for inside in range(2, n, 2):
            allowed[[k for k in range(n + 1) if k not in (inside - 1, inside)], inside] = -np.inf
        return allowed

    def best_path(self, features: np.ndarray, true: np.ndarray | None = None) -> np.ndarray:
        """The labels with the largest total score. With ``true`` labels, wrong ones get a head start of 1, for training."""
        scores = self.slots[features].sum(1)
        if true is not None:
            scores += 1
            scores[np.arange(len(true)), true] -= 1
        steps = self.steps + self._allowed()
        best, came_from = scores[0] + steps[-1], np.zeros(scores.shape, np.int64)
        for k in range(1, len(scores)):
            ways = best[:, None] + steps[:-1]
            came_from[k] = ways.argmax(0)
            best = ways.max(0) + scores[k]
        path = [int(best.argmax())]
        for k in range(len(scores) - 1, 0, -1):
            path.append(int(came_from[k, path[-1]]))
        return np.array(path[::-1])

    def correct(self, features: np.ndarray, true: np.ndarray, found: np.ndarray, by: float) -> None:
        """Move the scores of the true labels up and those of the found ones down."""
        for labels, change in ((true, by), (found, -by)):
            np.add.at(self.slots, (features, labels[:, None]), change)
            np.add.at(self.steps, (np.concatenate([[-1], labels[:-1]]), labels), change)

    def __call__(self, text: str) -> list[tuple[str, str]]:
        """The entities of a text and their categories, in text order."""
        words = [*_TOKEN.finditer(text)]
        if not words:
            return []
        labels = self.best_path(word_features([w[0] for w in words]))
        begins = [k for k, label in enumerate(labels) if label % 2]
        found = []
        for k in begins:
            end = k + 1
            while end < len(labels) and labels[end] == labels[k] + 1:
                end += 1
            found.append((text[words[k].start() : words[end - 1].end()], self.categories[labels[k] // 2]))
        return found


def true_labels(text: str, entities: list[dict], categories: dict[str, int]) -> tuple[list[str], np.ndarray]:
    """The words of an annotated text and their labels; an annotated entity counts wherever the text has it."""
    words, labels = [*_TOKEN.finditer(text)], []
    known = {e["entity"]: e["category"] for e in reversed(entities) if e and e["entity"] and e["category"] in categories}
    names = [*known]
    spans = [*one_after_another(PhraseTable(names).matches(text))]
    at = 0
    for word in words:
        while at < len(spans) and spans[at][1] <= word.start():
            at += 1
        if at == len(spans) or word.end() <= spans[at][0]:
            labels.append(_OUTSIDE)
            continue
        first = 2 * categories[known[names[spans[at][2]]]] + 1
        labels.append(first if word.start() <= spans[at][0] else first + 1)
    return [w[0] for w in words], np.array(labels, np.int64)


def _corrections(shared, categories: dict[str, int], passes: int, seed: int):
    """What a part of the texts changes in the weights ``shared``: in the end, and on average over all moments."""

    def correct(part: pa.Table) -> pa.Table:
        own = SequenceTagger([*categories], *(x.copy() for x in shared.value))
        # Sum over all moments of what has changed so far: a change made at moment t counts from t on.
        late = SequenceTagger.untrained(own.categories)
        texts = [(w, t) for r in part.sort_by("id").to_pylist() for w, t in [true_labels(r["text"], r["entities"], categories)] if w]
        order, moment, moments = np.random.default_rng(seed), 0, max(1, passes * len(texts))
        ready = [(word_features(words), true) for words, true in texts]
        for _ in range(passes):
            for k in order.permutation(len(ready)):
                features, true = ready[k]
                found = own.best_path(features, true)
                if (found != true).any():
                    own.correct(features, true, found, 1.0)
                    late.correct(features, true, found, moment / moments)
                moment += 1
        moved = np.concatenate([own.slots - shared.value[0], own.steps - shared.value[1]])
        delayed = np.concatenate([late.slots, late.steps])
        changed = np.flatnonzero(moved.any(1) | delayed.any(1))
        return pa.table({"slot": pa.array(changed, pa.int32()), "moved": _lists(moved[changed]), "mean": _lists((moved - delayed)[changed])})

    return correct


def train(annotations: DataFrame, keys: list[str], rounds: int = 5, passes: int = 3) -> SequenceTagger:
    """Learn from ``text`` and ``entities`` of annotated texts, identified by ``keys``.

    Texts are dealt to parts of about ``PART_TEXTS`` by a hash of their keys; a part goes through its
    texts ``passes`` times a round, in an order of its own each time. What a part changes comes back as
    sums per slot, so a round moves at most one row per slot and part.
    """
    spark = annotations.sparkSession
    ship_package(spark)
    annotated = annotations.where("text IS NOT NULL AND entities IS NOT NULL").select(F.xxhash64(*keys).alias("id"), "text", "entities")
    listed = annotated.select(F.explode("entities.category").alias("c")).where("c IS NOT NULL").groupBy("c").count().orderBy("c").collect()
    categories = {r["c"]: k for k, r in enumerate(listed)}  # one per label
    n_parts = max(1, -(-annotated.count() // PART_TEXTS))
    parts = annotated.withColumn("part", F.pmod("id", F.lit(n_parts))).repartition("part").checkpoint()
    model, average = (SequenceTagger.untrained([*categories]) for _ in range(2))
    width = model.slots.shape[1]
    schema = "slot int, moved array<float>, mean array<float>"

    for number in range(rounds):
        shared = spark.sparkContext.broadcast((model.slots, model.steps))
        changes = parts.groupBy("part").applyInArrow(_corrections(shared, categories, passes, number), schema)
        sums = [F.array(*[F.sum(F.col(c)[k]) for k in range(width)]).alias(c) for c in ("moved", "mean")]
        rows = changes.groupBy("slot").agg(*sums).toArrow()  # at most one row per slot
        slot = rows["slot"].to_numpy()
        for target, base, column in ((average, model, "mean"), (model, model, "moved")):
            change = np.zeros((SLOTS + width + 1, width), np.float32)
            change[slot] = _rows(rows[column], width) / n_parts
            if target is average:
                average.slots += base.slots + change[:SLOTS]
                average.steps += base.steps + change[SLOTS:]
            else:
                model.slots, model.steps = model.slots + change[:SLOTS], model.steps + change[SLOTS:]
        shared.unpersist()
    return average


def save(model: SequenceTagger, spark: SparkSession, path: str) -> None:
    used = np.flatnonzero(model.slots.any(1))
    rows = pa.table({"slot": pa.array(used, pa.int32()), "scores": _lists(model.slots[used])})
    spark.createDataFrame(rows).write.mode("errorifexists").parquet(f"{path}/slots")
    meta = json.dumps({"categories": model.categories, "steps": model.steps.tolist()})
    spark.createDataFrame([(meta,)], "meta string").write.mode("errorifexists").parquet(f"{path}/meta")


class SequenceLoader:
    """Loads a saved tagger for the model backend, from any storage that Spark reads; workers get it as a broadcast."""

    def __init__(self, spark: SparkSession, path: str):
        self.key = f"sequences:{path}"
        meta = json.loads(spark.read.parquet(f"{path}/meta").first()["meta"])
        model = SequenceTagger.untrained(meta["categories"])
        rows = spark.read.parquet(f"{path}/slots").toArrow()
        model.slots[rows["slot"].to_numpy()] = _rows(rows["scores"], model.slots.shape[1])
        model.steps = np.array(meta["steps"], np.float32)
        self._shared = spark.sparkContext.broadcast(model)

    def __call__(self) -> SequenceTagger:
        return self._shared.value


def tag(texts: DataFrame, loader: SequenceLoader, column: str) -> DataFrame:
    """``texts`` with the tagger's entities of ``text`` in ``column``, first mentions only; null for a null text."""
    ship_package(texts.sparkSession)
    schema = f"{texts.select('*').schema.simpleString()[7:-1]}, found array<struct<entity:string,category:string>>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = loader()
        kind = pa.list_(pa.struct([("entity", pa.string()), ("category", pa.string())]))
        for batch in batches:
            found = [None if t is None else [{"entity": e, "category": c} for e, c in model(t)] for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)], names=[*batch.schema.names, "found"])

    return texts.mapInArrow(run, schema).withColumn(column, dedup_entities(F.col("found"))).drop("found")
