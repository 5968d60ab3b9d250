"""The sequence tagger: best paths against all paths, and learning from texts made up for the test."""

from __future__ import annotations

import itertools
import json
import random

import numpy as np
from stored_tables import data_dir

from entityflow.operators import sequences
from entityflow.plans import jobs
from entityflow.schemas import MESSAGE_ID

ANNOTATED = "topic string, partition int, offset long, text string, entities array<struct<entity:string,category:string>>"


def made_up(rng, n):
    """Only the words around a name tell a person from a firm, and only the word after it a firm from a place."""
    rows = []
    for k in range(n):
        name = lambda: " ".join("".join(rng.choices(["Ka", "Lo", "Mi", "Ru", "Te"], k=3)).capitalize() for _ in range(rng.choice([1, 2])))
        person, firm, place = name(), name(), name()
        text = f"Yesterday {person} met the board of {firm} in {place}. It rained, and {rng.randrange(2, 90)} trees fell."
        rows.append(("t", 0, k, text, [(person, "PERSON"), (firm, "ORG"), (place, "GPE")]))
    return rows


def test_best_path_is_the_best_of_all():
    rng = np.random.default_rng(5)
    tagger = sequences.SequenceTagger.untrained(["A", "B"])
    tagger.slots = rng.normal(size=tagger.slots.shape).astype(np.float32)
    tagger.steps = rng.normal(size=tagger.steps.shape).astype(np.float32)
    features = sequences.word_features("Ana Lima met 12 .".split())
    scores = tagger.slots[features].sum(1)

    def total(path):
        fits = all(label % 2 or not label or before in (label - 1, label) for before, label in zip((0, *path), path, strict=False))
        steps = tagger.steps[[-1, *path[:-1]], path].sum()
        return scores[np.arange(len(path)), path].sum() + steps if fits else -np.inf

    assert tuple(tagger.best_path(features)) == max(itertools.product(range(5), repeat=5), key=total)


def test_labels_follow_the_annotation():
    text = "Ana Lima (Ana) joined\tLima Ltd. in Banana"
    words, labels = sequences.true_labels(text, [{"entity": e, "category": c} for e, c in [("Ana Lima", "P"), ("Ana", "P"), ("joined Lima", "O"), ("x", None)]], {"O": 0, "P": 1})
    assert dict(zip(words[:3], labels[:3], strict=True)) == {"Ana": 3, "Lima": 4, "(": 0}
    assert labels.tolist() == [3, 4, 0, 3, 0, 1, 2, 0, 0, 0, 0]


def test_parts_learn_together_and_the_saved_tagger_serves_the_backend(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(sequences, "PART_TEXTS", 30)  # four parts
    rng = random.Random(1)
    train, held_out = made_up(rng, 120), made_up(rng, 60)
    odd = [("t", 1, 1, None, [("A", "PERSON")]), ("t", 1, 2, "", []), ("t", 1, 3, "Nothing annotated yet", None), ("t", 1, 4, "One Name", [(None, None), ("One", None)])]
    tagger = sequences.train(spark.createDataFrame(train + odd, ANNOTATED), MESSAGE_ID)
    right = sum(tagger(text) == entities for *_, text, entities in held_out)
    assert right >= 55
    sequences.save(tagger, spark, f"{scratch_dir}/tagger")
    loader = sequences.SequenceLoader(spark, f"{scratch_dir}/tagger")
    rows = [("k", json.dumps({"uuid": "u", "text": r[3]})) for r in held_out] + [("k", "nope")]
    from entityflow.streaming.extraction import model_keyed_results

    firsts = lambda found: [m for k, m in enumerate(found) if m[0] not in {e for e, _ in found[:k]}]
    results = [json.loads(r.value) for r in model_keyed_results(spark.createDataFrame(rows, "key string, value string"), loader).collect()]
    assert [[(e["entity"], e["category"]) for e in r["ner"]] for r in results[:-1]] == [firsts(tagger(r[3])) for r in held_out]
    assert results[-1]["error_message"].startswith("ValueError")


def test_promotion_scores_every_held_out_message(spark):
    folder = data_dir("sf0.1")
    rows = jobs.sequence_tagger_promotion(spark, folder).collect()
    texts = {tuple(r)[:3]: r.text for r in jobs._training_split(jobs._gold(spark, folder), held_out=True).select(*MESSAGE_ID, "text").collect()}
    assert len(rows) == len(texts) >= 200 and {tuple(r)[:3] for r in rows} == set(texts)
    for r in rows:
        gold = {tuple(e) for e in r.gold}
        for found, score in ((r.present, r.present_score), (r.challenger, r.challenger_score)):
            found = [tuple(e) for e in found]
            assert all(e in texts[tuple(r)[:3]] for e, _ in found) and len({e for e, _ in found}) == len(found)
            union = gold | set(found)
            assert abs(score - (len(gold & set(found)) / len(union) if union else 0)) < 1e-12
    assert sum(r.challenger_score for r in rows) > sum(r.present_score for r in rows)
