"""Batch audits and waiting times on small logs made up for the test."""

from __future__ import annotations

import random
from collections import Counter

from entityflow.operators import service

IDS = "topic string, partition int, offset long"


def test_percentiles_are_actual_delays(spark):
    rng = random.Random(9)
    hours = {"2026-03-02 10:00:00": [rng.choice([-3, 0, 1, 2_500_000, rng.randrange(9_000_000)]) for _ in range(101)], "2026-03-02 11:00:00": [7], "2026-03-02 12:00:00": []}
    rows = [(h, d, 1) for h, ds in hours.items() for d in set(ds)]
    rows = [(h, d, hours[h].count(d)) for h, d, _ in rows] + [(h, None, 4) for h in hours]
    delays = spark.createDataFrame(rows, "hour string, delay long, n long")
    for r in service.response_latency_profile(delays).collect():
        ds = sorted(hours[r.hour])
        at = lambda p: ds[-(-p * len(ds) // 100) - 1] / 1e6 if ds else None
        assert tuple(r)[1:] == (len(ds) + 4, len(ds), at(50), at(95), at(99), ds[-1] / 1e6 if ds else None)


def test_concurrency_follows_calls_over_long_gaps(spark):
    from entityflow.operators import service

    rng = random.Random(4)
    calls = [(w, s, s + rng.choice([0, 0, 1, 7, 300])) for w in ("a", "b") for s in (rng.choice([5, 90_000, -40]) + rng.randrange(60) for _ in range(80))]
    body = '{"ts_start":%s,"ts_end":%s,"process_time":1}'
    rows = [(k, w, body % (s, e)) for k, (w, s, e) in enumerate(calls)]
    rows += [(900, "idle", None), (901, "idle", body % (9, 8)), (902, "a", body % ("null", 8)), (903, "a", "no")]
    outputs = spark.createDataFrame(rows, "output_id long, worker string, body string")
    expected = {("idle", 0, None, 0, None)}
    for worker in "ab":
        running = Counter(t for w, s, e in calls if w == worker for t in range(s, e + 1))
        peak = max(running.values())
        expected.add((worker, peak, min(t for t, n in running.items() if n == peak), len(running), sum(running.values()) / len(running)))
    assert {tuple(r) for r in service.worker_concurrency(outputs, block_seconds=16).collect()} == expected


def test_intervals_of_the_comparison_are_those_of_resampling(spark):
    import numpy as np

    from entityflow.operators import quality

    rng = np.random.default_rng(3)
    model, rules = rng.beta(6, 2, 250), rng.beta(4, 3, 250)
    rows = [("t", 0, k, float(a), float(b)) for k, (a, b) in enumerate(zip(model, rules, strict=True))]
    schema = IDS + ", model double, rules double"
    got = {r.extractor: r for r in quality.extractor_comparison(spark.createDataFrame(rows, schema)).collect()}
    for name, x in {"model": model, "rules": rules, "difference": model - rules}.items():
        means = x[rng.integers(0, 250, (20_000, 250))].mean(1)
        low, high = np.percentile(means, [2.5, 97.5])
        assert abs(got[name].mean - x.mean()) < 1e-12 and got[name].messages == 250
        assert abs(got[name].low - low) < (high - low) / 10 and abs(got[name].high - high) < (high - low) / 10
    spread_out = quality.extractor_comparison(spark.createDataFrame(rows, schema).repartition(7)).collect()
    assert all(abs(r.low - got[r.extractor].low) < 1e-12 for r in spread_out)
    none = quality.extractor_comparison(spark.createDataFrame([], schema)).collect()
    assert sorted(map(tuple, none)) == [(x, 0, None, None, None) for x in ("difference", "model", "rules")]
