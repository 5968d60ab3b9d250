"""Properties checked against brute-force Python versions on generated lists."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from entityflow.functions import dedup_entities, encode_result, entity_texts, jaccard, result_struct
from entityflow.schemas import RESULT_SCHEMA

TEXTS = st.sampled_from(["Ana", "ana", "Ana Lima", "Lima", " Lima", "Évora", "12%", None])
LABELS = st.sampled_from(["PERSON", "GPE", "ORG", None])
MENTIONS = st.one_of(st.none(), st.lists(st.tuples(TEXTS, LABELS), max_size=12))
SCHEMA = "ner array<struct<entity:string,category:string>>"


def _as_rows(lists):
    return [(None if m is None else [{"entity": e, "category": c} for e, c in m],) for m in lists]


def _first_of_each(mentions):
    seen, out = set(), []
    for e, c in mentions:
        if e not in seen:
            seen.add(e)
            out.append((e, c))
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(MENTIONS, min_size=1, max_size=20))
def test_dedup_matches_brute_force_and_is_idempotent(spark, lists):
    df = spark.createDataFrame(_as_rows(lists), SCHEMA)
    once = df.select(dedup_entities(F.col("ner")).alias("ner"))
    twice = once.select(dedup_entities(F.col("ner")).alias("ner"))
    for m, a, b in zip(lists, once.collect(), twice.collect()):
        expected = None if m is None else _first_of_each(m)
        got = None if a[0] is None else [(x["entity"], x["category"]) for x in a[0]]
        assert got == expected
        assert a[0] == b[0]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(MENTIONS, MENTIONS), min_size=1, max_size=20))
def test_jaccard_is_symmetric_bounded_and_exact(spark, pairs):
    rows = [(a[0], b[0]) for a, b in zip(_as_rows([p[0] for p in pairs]), _as_rows([p[1] for p in pairs]))]
    df = spark.createDataFrame(rows, "a array<struct<entity:string,category:string>>, b array<struct<entity:string,category:string>>")
    ta, tb = entity_texts(F.col("a")), entity_texts(F.col("b"))
    out = df.select(jaccard(ta, tb).alias("ab"), jaccard(tb, ta).alias("ba")).collect()
    for (a, b), r in zip(pairs, out):
        if a is None or b is None:
            assert r["ab"] is None and r["ba"] is None
            continue
        sa = {e for e, _ in a if e is not None}
        sb = {e for e, _ in b if e is not None}
        expected = 0.0 if not (sa | sb) else len(sa & sb) / len(sa | sb)
        assert r["ab"] == r["ba"]
        assert abs(r["ab"] - expected) < 1e-12 and 0.0 <= r["ab"] <= 1.0


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(MENTIONS, st.one_of(st.none(), st.integers(0, 2**40)), st.one_of(st.none(), st.text(max_size=8))), min_size=1, max_size=10))
def test_encoded_results_decode_back(spark, rows):
    data = [
        (None if m is None else [{"entity": e, "category": c} for e, c in m], ts, None if ts is None else float(ts % 1000), u)
        for m, ts, u in rows
    ]
    df = spark.createDataFrame(data, "ner array<struct<entity:string,category:string>>, ts bigint, pt double, u string")
    record = result_struct(F.col("ner"), F.col("ts"), F.col("ts"), F.col("pt"), F.col("u"), F.col("u"), F.col("u"))
    out = df.select(record.alias("r"), encode_result(record).alias("v"))
    back = out.select("r", F.from_json("v", RESULT_SCHEMA).alias("d")).collect()
    for r in back:
        assert r["r"] == r["d"]
    for r in out.collect():
        json.loads(r["v"])
