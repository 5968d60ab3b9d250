"""Lasting changes of a streaming run's processing rate."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entityflow.context import ship_package

MIN_BATCHES = 5
_STRETCH = "query_id string, run_id string, stretch int, first_batch long, last_batch long, batches long, typical_rate double"


def steady_stretches(x: np.ndarray, shortest: int = MIN_BATCHES) -> list[int]:
    """Where each stretch of the best split of ``x`` begins.

    The cost of a split is the squared distance of all values from the mean of their stretch, plus
    ``3 v ln(n)`` per stretch, with ``v`` half the mean squared step from one value to the next. Of
    equally good splits, the one with fewer stretches stands, then the one that is shorter first.
    Time grows with the square of the number of values: a second for about 20,000.
    """
    n = len(x)
    steps = np.diff(x)
    if n < 2 * shortest or not steps.any():
        return [0]
    penalty = 3 * (steps**2).mean() / 2 * np.log(n)
    centred = x - x.mean()  # sums of squares lose fewer digits around zero
    sums, squares = np.concatenate([[0], np.cumsum(centred)]), np.concatenate([[0], np.cumsum(centred**2)])
    close = 1e-12 * max(squares[-1], penalty)
    # Best split of the values from each place on: its cost, number of stretches and next beginning.
    cost, stretches, after = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64), np.full(n + 1, n)
    cost[n] = 0
    for i in range(n - shortest, -1, -1):
        ends = np.arange(i + shortest, n + 1)
        apart = squares[ends] - squares[i] - (sums[ends] - sums[i]) ** 2 / (ends - i)
        total = apart + penalty + cost[ends]
        best = ends[total <= total.min() + close]
        fewest = best[stretches[best] == stretches[best].min()]
        after[i] = fewest[0]
        cost[i], stretches[i] = total[after[i] - i - shortest], stretches[after[i]] + 1
    begins = [0]
    while after[begins[-1]] < n:
        begins.append(int(after[begins[-1]]))
    return begins


def processing_rate_shifts(report: DataFrame) -> DataFrame:
    """The batches of every run, split into stretches of steady processing rate.

    Takes ``query_id, run_id, batch_id, processed_rows_per_second``; batches without a rate above 0 are
    left out. Rates are compared by their logarithm, so a run that doubles its rate counts as much as
    one that halves it. ``typical_rate`` is the geometric mean. A run is small and handled as a whole.
    """
    ship_package(report.sparkSession)
    rated = report.where("processed_rows_per_second > 0").select("query_id", "run_id", "batch_id", F.col("processed_rows_per_second").alias("rate"))

    def split(run: pd.DataFrame) -> pd.DataFrame:
        run = run.sort_values("batch_id")
        x, batch = np.log(run["rate"].to_numpy()), run["batch_id"].to_numpy()
        begins = steady_stretches(x)
        ends = [*begins[1:], len(x)]
        return pd.DataFrame({
            "query_id": run["query_id"].iloc[0], "run_id": run["run_id"].iloc[0], "stretch": range(len(begins)),
            "first_batch": [batch[b] for b in begins], "last_batch": [batch[e - 1] for e in ends],
            "batches": [e - b for b, e in zip(begins, ends, strict=True)], "typical_rate": [float(np.exp(x[b:e].mean())) for b, e in zip(begins, ends, strict=True)],
        })

    return rated.groupBy("query_id", "run_id").applyInPandas(split, _STRETCH)
