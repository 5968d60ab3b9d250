"""Approximate answers with stated error bounds, built on Spark's mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entityflow.functions import utc_date
from entityflow.operators.mentions import chosen_mentions
from entityflow.operators.responses import decode_outputs
from entityflow.operators.traffic import text_lengths

# HyperLogLog++ relative standard deviation: 1% keeps a 5% error beyond five sigma.
DISTINCT_RSD = 0.01
# Rank-error denominator of the quantile sketch: error at most n / 10,000.
QUANTILE_ACCURACY = 10_000


def approx_distinct_entities(outputs: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-null entity texts per non-null category of chosen responses."""
    mentions = chosen_mentions(outputs).where(
        F.col("category").isNotNull() & F.col("entity").isNotNull()
    )
    return mentions.groupBy("category").agg(
        F.approx_count_distinct("entity", rsd).alias("distinct_entities")
    )


def approx_distinct_keys_per_day(messages: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct producer keys per UTC day."""
    keyed = messages.where(F.col("key").isNotNull()).select(
        utc_date(F.col("timestamp")).alias("day"), "key"
    )
    return keyed.groupBy("day").agg(F.approx_count_distinct("key", rsd).alias("distinct_keys"))


def approx_process_time_quantiles(outputs: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """p50, p90 and p99 of model call time per worker; each an actual input value."""
    # The sketch skips null times; workers with none are dropped after the
    # aggregation, as a filter before it would re-parse every body.
    q = F.percentile_approx("process_time", [0.5, 0.9, 0.99], accuracy)
    grouped = decode_outputs(outputs, "worker").groupBy("worker").agg(
        q.alias("q"), F.count("process_time").alias("n")
    )
    return grouped.where(F.col("n") > 0).select(
        "worker", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def approx_text_length_quantiles(messages: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """p50, p99 and p99.9 of text length in code points per raw language tag."""
    q = F.percentile_approx("chars", [0.5, 0.99, 0.999], accuracy)
    grouped = text_lengths(messages).groupBy("lang").agg(q.alias("q"), F.count("chars").alias("n"))
    return grouped.where(F.col("n") > 0).select(
        "lang", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p99"), F.col("q")[2].alias("p999")
    )


def approx_top_entities(outputs: DataFrame, support: float = 0.01) -> DataFrame:
    """Entity texts above ``support`` of all mentions in every decodable response, replays included.

    Counts come from a hash aggregation that combines map-side, so each task
    ships at most one partial count per distinct text it saw, and the
    returned counts carry no error at all. Texts are returned when their
    count exceeds ``support`` of all mentions.
    """
    # Unusable bodies have a null list, which yields only a null text.
    texts = decode_outputs(outputs).select(F.explode_outer("ner.entity").alias("entity")).where(
        F.col("entity").isNotNull()
    )
    total = texts.select(F.count(F.lit(1))).scalar()
    counts = texts.groupBy("entity").agg(F.count(F.lit(1)).alias("est_mentions"))
    return counts.where(F.col("est_mentions") > total * F.lit(support))
