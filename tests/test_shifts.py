"""Splits of a run's batches, with shifts planted by the test."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest

from entityflow.operators import shifts


def cheapest_split(x, shortest=5):
    """Every split in turn; the first of the best in the order of preference."""
    n = len(x)
    penalty = 3 * (np.diff(x) ** 2).mean() / 2 * math.log(n)
    splits = []
    for pieces in range(1, n // shortest + 1):
        for cuts in itertools.combinations(range(shortest, n - shortest + 1), pieces - 1):
            edges = [0, *cuts, n]
            parts = [x[a:b] for a, b in itertools.pairwise(edges)]
            if min(map(len, parts)) >= shortest:
                cost = sum(((p - p.mean()) ** 2).sum() for p in parts) + penalty * pieces
                splits.append((round(cost, 9), pieces, edges[:-1]))
    return min(splits)[2]


@pytest.mark.parametrize("seed", range(6))
def test_split_is_the_cheapest_of_all(seed):
    rng = np.random.default_rng(seed)
    x = np.concatenate([rng.normal(level, 0.3, size) for level, size in zip(rng.normal(0, 1, 3), rng.integers(4, 9, 3), strict=True)])
    assert shifts.steady_stretches(x) == cheapest_split(x)


def test_equal_splits_prefer_few_and_early():
    x = np.array([0.0, 1, 0, 1, 0, 1, 0, 1, 0, 1, 0, 1])
    assert shifts.steady_stretches(x) == cheapest_split(x)
    assert shifts.steady_stretches(np.full(40, 6.2)) == [0]


def test_planted_shifts_are_found_in_each_run(spark):
    rng = np.random.default_rng(0)
    levels = {"a": [(100, 30), (400, 25), (90, 40)], "b": [(250, 60)], "c": [(10, 3)]}
    rows = []
    for run, stretches in levels.items():
        rates = [rate * math.exp(rng.normal(0, 0.1)) for rate, size in stretches for _ in range(size)]
        rows += [("q", run, 5 + k, float(r)) for k, r in enumerate(rates)]
    rng.shuffle(rows)
    rows = [(q, r, int(b), float(x)) for q, r, b, x in rows] + [("q", "a", 4, 0.0), ("q", "a", 3, None), ("q", "d", 1, 0.0)]
    schema = "query_id string, run_id string, batch_id long, processed_rows_per_second double"
    got = sorted(map(tuple, shifts.processing_rate_shifts(spark.createDataFrame(rows, schema)).collect()))
    assert [r[1:6] for r in got] == [("a", 0, 5, 34, 30), ("a", 1, 35, 59, 25), ("a", 2, 60, 99, 40), ("b", 0, 5, 64, 60), ("c", 0, 5, 7, 3)]
    assert [r[6] for r in got[:4]] == pytest.approx([100, 400, 90, 250], rel=0.1)
    scaled = spark.createDataFrame([(q, r, b, x and x * 7) for q, r, b, x in rows], schema)
    assert [tuple(r)[:6] for r in sorted(map(tuple, shifts.processing_rate_shifts(scaled).collect()))] == [r[:6] for r in got]
