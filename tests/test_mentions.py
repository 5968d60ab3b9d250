"""Counts of mentions and of pairs of entities, on a few responses made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import re
from collections import Counter

from entityflow.operators import mentions
from entityflow.schemas import MODEL_OUTPUT_SCHEMA


def _outputs(spark, lists):
    """One response for each list of (entity, category); None stands for a null in the list."""
    at = dt.datetime(2026, 1, 1)
    bodies = [json.dumps({"ner": [m and {"entity": m[0], "category": m[1]} for m in mentioned]}) for mentioned in lists]
    rows = [
        {"output_id": i, "topic": "t", "partition": 0, "offset": i, "batch_id": 0, "worker": "w", "received_at": at, "body": body}
        for i, body in enumerate(bodies)
    ]
    return spark.createDataFrame([tuple(r[f.name] for f in MODEL_OUTPUT_SCHEMA) for r in rows], MODEL_OUTPUT_SCHEMA)


def test_repeated_mentions_count_their_message_once(spark):
    lists = [
        [("Oslo", "GPE"), ("Ann", "PERSON"), ("Oslo", "GPE"), ("Oslo", "ORG")],
        [("Oslo", "GPE"), (None, None), None, ("Ann", None), ("Ann", None)],
        [],
    ]
    found = {(r["entity"], r["category"]): (r["mentions"], r["messages"]) for r in mentions.entity_mention_counts(_outputs(spark, lists)).collect()}
    assert found == {
        ("Oslo", "GPE"): (3, 2), ("Ann", "PERSON"): (1, 1), ("Oslo", "ORG"): (1, 1), (None, None): (2, 1), ("Ann", None): (2, 1),
    }


def test_mentions_are_not_grouped_by_message(spark):
    counts = mentions.entity_mention_counts(_outputs(spark, [[("Oslo", "GPE")]]))
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    keys = re.findall(r"Aggregate \[([^]]*)\]", plan)
    assert len(keys) == 2 and not any("offset" in k and "entity" in k for k in keys)


def test_top_entities_are_not_grouped_by_message(spark):
    lists = [[("Oslo", "GPE"), ("Bergen", "GPE"), ("Bergen", "GPE")], [("Oslo", "GPE")]]
    top = mentions.top_entities_per_category(mentions.entity_mention_counts(_outputs(spark, lists)), 1)
    keys = re.findall(r"Aggregate \[([^]]*)\]", top._jdf.queryExecution().optimizedPlan().toString())
    assert not any("offset" in k and "entity" in k for k in keys)
    assert [tuple(r) for r in top.collect()] == [("GPE", 1, "Oslo", 2)]


def test_pairs_equal_brute_force(spark):
    names = ["Ann", "Oslo", "Ørsta", "Bo Li", "ann", "", "Zoë", "7", "Acme", "\U0001f600"]
    lists = [[(n, "X") for k, n in enumerate(names) if (i * 7 + k * k) % 5 < 2] * 2 for i in range(12)] + [[("once", "X"), ("Oslo", "X")], [None]]
    expected = Counter()
    for mentioned in lists:
        expected.update(itertools.combinations(sorted({m[0] for m in mentioned if m}), 2))
    found = [tuple(r) for r in mentions.entity_cooccurrence_pairs(_outputs(spark, lists)).collect()]
    assert sorted(found) == sorted((a, b, n) for (a, b), n in expected.items() if n >= 2)
    assert mentions.entity_cooccurrence_pairs(_outputs(spark, [])).collect() == []


def test_pairs_are_counted_where_their_lists_meet(spark):
    pairs = mentions.entity_cooccurrence_pairs(_outputs(spark, [[("Oslo", "GPE"), ("Ann", "PERSON")]] * 2))
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\((entity_)?a#\d+L?, (entity_)?b#", plan)
