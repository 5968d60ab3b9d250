"""Learned models checked by their held-out laws, and the model backend by its invariants."""

from __future__ import annotations

import pytest
from stored_tables import data_dir
from pyspark.sql import functions as F

from entityflow.functions import entity_texts, jaccard
from entityflow.operators import quality
from entityflow.operators.messages import decode_requests
from entityflow.operators.quality import current_annotations
from entityflow.plans import jobs


def _split(spark, folder, held_out):
    gold = spark.read.parquet(f"{folder}/gold_annotations.parquet")
    current = current_annotations(gold)
    return current.where((F.col("offset") % 2 == 1) if held_out else (F.col("offset") % 2 == 0))


def test_learned_tagger_meets_held_out_bar(spark):
    folder = data_dir("sf0.01")
    predicted = jobs.learned_entity_tagger(spark, folder)
    keys = ["topic", "partition", "offset"]
    per_message = predicted.groupBy(*keys).agg(F.collect_list(F.struct("entity", "category")).alias("p"))
    held = _split(spark, folder, True).join(per_message, keys, "left").select(
        "entities", F.coalesce("p", F.array().cast("array<struct<entity:string,category:string>>")).alias("p")
    )
    scores = held.select(jaccard(entity_texts(F.col("entities")), entity_texts(F.col("p"))).alias("s"))
    share = scores.agg(F.avg((F.col("s") > 0.5).cast("double"))).first()[0]
    assert share >= 0.9
    both = held.select(F.explode("entities").alias("g"), "p").select(
        "g.*", F.filter("p", lambda x: x["entity"] == F.col("g.entity")).alias("m")
    ).where(F.size("m") > 0)
    accuracy = both.agg(F.avg((F.col("category") == F.col("m")[0]["category"]).cast("double"))).first()[0]
    assert accuracy >= 0.8
    texts = decode_requests(spark.read.parquet(f"{folder}/request_messages.parquet")).select(*keys, "text")
    rows = predicted.join(texts, keys).where(~F.col("text").contains(F.col("entity")))
    assert rows.count() == 0


def test_surface_classifier_generalises_to_unseen_texts(spark):
    folder = data_dir("sf0.01")
    predicted = jobs.entity_category_classifier(spark, folder)
    train = _split(spark, folder, False).select(F.explode("entities.entity").alias("entity")).distinct()
    held = _split(spark, folder, True).select(F.explode("entities").alias("g")).select("g.*")
    unseen = held.join(train, "entity", "left_anti")
    majority = unseen.groupBy("entity", "category").count().groupBy("entity").agg(
        F.max_by("category", F.struct("count", "category")).alias("gold")
    )
    checked = majority.join(predicted, "entity")
    assert checked.count() > 50
    assert checked.agg(F.avg((F.col("gold") == F.col("category")).cast("double"))).first()[0] >= 0.85


def _flaky_model():
    """A made-up model for the tests: fails on texts containing 'boom'.

    Defined inside a function so that it travels to Python workers by value.
    """

    class FlakyModel:
        key = "flaky"

        def __call__(self):
            def extract(text):
                if "boom" in text:
                    raise ValueError("made-up failure")
                return [(w, "WORD") for w in text.split() if w.istitle()]

            return extract

    return FlakyModel()


@pytest.mark.parametrize("name", ["rule_entity_extract", "batch_entity_extraction", "entity_mention_counts"])
def test_rule_jobs_run_without_python(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in text


def _brute_scores(gold_rows, predicted_rows):
    """tp, fp, fn per category from (message, entity, category) tuples, counted in Python."""
    gold, predicted = set(gold_rows), set(predicted_rows)
    out = {}
    for pair in gold | predicted:
        c = out.setdefault(pair[2], [0, 0, 0])
        c[0 if pair in gold and pair in predicted else 1 if pair in predicted else 2] += 1
    return {k: tuple(v) for k, v in out.items()}


def test_pair_scores_match_a_brute_force_count(spark):
    # Small hand-made rows: a repeated pair, null texts and labels, one-sided messages.
    gold = [
        ("t", 0, 1, "Ada", "PER"), ("t", 0, 1, "Ada", "PER"), ("t", 0, 1, "Paris", "LOC"),
        ("t", 0, 2, None, "ORG"), ("t", 0, 2, "Acme", None), ("t", 1, 3, "Rome", "LOC"),
    ]
    predicted = [
        ("t", 0, 1, "Ada", "PER"), ("t", 0, 1, "Paris", "ORG"), ("t", 0, 2, "Acme", None),
        ("t", 0, 4, "Oslo", "LOC"), ("t", 0, 4, "Oslo", "LOC"),
    ]
    schema = "topic string, partition int, offset long, entity string, category string"
    got = quality.pair_scores_by_category(
        spark.createDataFrame(gold, schema), spark.createDataFrame(predicted, schema)
    ).collect()
    expected = _brute_scores(
        [(g[:3], g[3], g[4]) for g in gold], [(p[:3], p[3], p[4]) for p in predicted]
    )
    assert {r["category"]: (r["tp"], r["fp"], r["fn"]) for r in got} == expected
    for r in got:
        if r["tp"] + r["fp"]:
            assert r["precision"] == pytest.approx(r["tp"] / (r["tp"] + r["fp"]))
        else:
            assert r["precision"] is None


def test_both_forms_of_the_tagger_agree(spark):
    folder = data_dir("sf0.01")
    keys = ["topic", "partition", "offset"]
    columns = jobs.learned_entity_tagger(spark, folder).select(*keys, "position", "entity", "category")
    per_text = jobs.model_entity_extract(spark, folder).select(*keys, F.posexplode("ner").alias("position", "m")).select(
        *keys, "position", "m.entity", "m.category"
    )
    assert {tuple(r) for r in columns.collect()} == {tuple(r) for r in per_text.collect()}


def test_tagger_gate_scores_each_held_out_message(spark):
    entity = "array<struct<entity:string,category:string>>"
    held = spark.createDataFrame(
        [("t", 0, 1, [("Ada", "PER"), ("Rome", "LOC")]), ("t", 0, 3, [("Oslo", "LOC")])], f"topic string, partition int, offset long, entities {entity}"
    )
    tagged = spark.createDataFrame(
        [("t", 0, 1, "Ada", "PER"), ("t", 0, 1, "Rome", "ORG"), ("t", 0, 5, "Oslo", "LOC")],
        "topic string, partition int, offset long, entity string, category string",
    )
    got = {r["offset"]: tuple(r)[3:] for r in quality.tagger_quality_gate(held, tagged).collect()}
    assert got == {1: (["Ada", "Rome"], ["Ada", "Rome"], 1.0, True), 3: (["Oslo"], [], 0.0, False)}
