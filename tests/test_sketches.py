"""Approximate answers against exact values computed from the same rows."""

from __future__ import annotations

import math

import pytest
from stored_tables import data_dir
from pyspark.sql import functions as F

from entityflow.functions import utc_date
from entityflow.operators import sketches
from entityflow.operators.mentions import chosen_mentions
from entityflow.operators.responses import decode_outputs
from entityflow.operators.traffic import text_lengths
from entityflow.sources import tables

SCALES = ["odd", "sf0.01"]


def _rank_ok(values, estimate, q, tolerance) -> bool:
    """Whether ``estimate`` is an input value whose rank is within ``tolerance * n`` of ``q * n``."""
    n = len(values)
    if estimate not in values:
        return False
    lo = sum(1 for v in values if v < estimate) + 1
    hi = sum(1 for v in values if v <= estimate)
    target, slack = q * n, tolerance * n + 1
    return lo <= target + slack and hi >= target - slack


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_entities_within_five_percent(spark, scale):
    outputs = tables.model_outputs(spark, data_dir(scale))
    got = {r["category"]: r["distinct_entities"] for r in sketches.approx_distinct_entities(outputs).collect()}
    exact_rows = (
        chosen_mentions(outputs)
        .where(F.col("category").isNotNull() & F.col("entity").isNotNull())
        .groupBy("category")
        .agg(F.count_distinct("entity").alias("n"))
        .collect()
    )
    exact = {r["category"]: r["n"] for r in exact_rows}
    assert set(got) == set(exact)
    for category, n in exact.items():
        assert abs(got[category] - n) <= max(0.05 * n, 1), (category, got[category], n)


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_keys_per_day_within_five_percent(spark, scale):
    messages = tables.request_messages(spark, data_dir(scale))
    got = {r["day"]: r["distinct_keys"] for r in sketches.approx_distinct_keys_per_day(messages).collect()}
    exact_rows = (
        messages.where(F.col("key").isNotNull())
        .groupBy(utc_date(F.col("timestamp")).alias("day"))
        .agg(F.count_distinct("key").alias("n"))
        .collect()
    )
    exact = {r["day"]: r["n"] for r in exact_rows}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= max(0.05 * n, 1), (day, got[day], n)


@pytest.mark.parametrize("scale", SCALES)
def test_process_time_quantiles_are_input_values_of_close_rank(spark, scale):
    outputs = tables.model_outputs(spark, data_dir(scale))
    values: dict = {}
    timed = decode_outputs(outputs, "worker").where(F.col("process_time").isNotNull())
    for r in timed.select("worker", "process_time").collect():
        values.setdefault(r["worker"], []).append(r["process_time"])
    got = sketches.approx_process_time_quantiles(outputs).collect()
    assert {r["worker"] for r in got} == set(values)
    for r in got:
        for column, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert _rank_ok(values[r["worker"]], r[column], q, 0.01), (r["worker"], column, r[column])


@pytest.mark.parametrize("scale", SCALES)
def test_text_length_quantiles_are_input_values_of_close_rank(spark, scale):
    messages = tables.request_messages(spark, data_dir(scale))
    values: dict = {}
    for r in text_lengths(messages).where(F.col("chars").isNotNull()).select("lang", "chars").collect():
        values.setdefault(r["lang"], []).append(r["chars"])
    got = sketches.approx_text_length_quantiles(messages).collect()
    assert {r["lang"] for r in got} == set(values)
    for r in got:
        for column, q in (("p50", 0.5), ("p99", 0.99), ("p999", 0.999)):
            assert _rank_ok(values[r["lang"]], r[column], q, 0.001), (r["lang"], column, r[column])


@pytest.mark.parametrize("scale", SCALES)
def test_top_entities_hold_every_heavy_text_and_never_undercount(spark, scale):
    outputs = tables.model_outputs(spark, data_dir(scale))
    texts = (
        decode_outputs(outputs)
        .where(~F.col("malformed"))
        .select(F.explode_outer("ner.entity").alias("entity"))
        .where(F.col("entity").isNotNull())
    )
    exact = {r["entity"]: r["n"] for r in texts.groupBy("entity").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(exact.values())
    got = {r["entity"]: r["est_mentions"] for r in sketches.approx_top_entities(outputs).collect()}
    heavy = {e for e, n in exact.items() if n > 0.01 * total}
    assert heavy <= set(got)
    for entity, estimate in got.items():
        assert exact[entity] >= math.ceil(0.009 * total)
        assert exact[entity] <= estimate <= exact[entity] + 0.001 * total
