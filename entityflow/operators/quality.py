"""Extraction quality against gold annotations: Jaccard scores, gates and per-label metrics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entityflow.functions import count_only_in, dedup_entities, entity_texts, jaccard, rule_mentions, xxhash_fraction
from entityflow.operators.extraction import rule_mention_lists
from entityflow.operators.responses import chosen_responses, decode_outputs
from entityflow.schemas import MESSAGE_ID

PASS_THRESHOLD = 0.5


def distinct_annotations(gold: DataFrame) -> DataFrame:
    """One row per annotation_id; exported repeats are whole copies, so whole rows are deduplicated."""
    return gold.distinct()


def current_annotations(gold: DataFrame) -> DataFrame:
    """The latest non-pending annotation per message, ties to the larger annotation_id."""
    rows = distinct_annotations(gold).where(F.col("entities").isNotNull())
    record = F.struct("annotation_id", "annotator", "annotated_at", "entities", "text")
    return (
        rows.groupBy(*MESSAGE_ID)
        .agg(F.max_by(record, F.struct("annotated_at", "annotation_id")).alias("_g"))
        .select(*MESSAGE_ID, "_g.*")
    )


def annotator_agreement(gold: DataFrame) -> DataFrame:
    """Jaccard of the entity texts of every two annotations of the same message.

    Messages carry a handful of annotations, so pairing them per message is bounded.
    """
    rows = distinct_annotations(gold).select(
        *MESSAGE_ID, "annotation_id", entity_texts(F.col("entities")).alias("texts")
    )
    a = rows.select(*MESSAGE_ID, F.col("annotation_id").alias("annotation_id_a"), F.col("texts").alias("ta"))
    b = rows.select(*MESSAGE_ID, F.col("annotation_id").alias("annotation_id_b"), F.col("texts").alias("tb"))
    pairs = a.join(b, MESSAGE_ID).where(F.col("annotation_id_a") < F.col("annotation_id_b"))
    return pairs.select("annotation_id_a", "annotation_id_b", jaccard(F.col("ta"), F.col("tb")).alias("score"))


def model_quality_scores(gold: DataFrame, outputs: DataFrame) -> DataFrame:
    """Jaccard of gold and predicted entity texts for every annotation and output of one message."""
    annotations = distinct_annotations(gold).select(
        *MESSAGE_ID, "annotation_id", entity_texts(F.col("entities")).alias("gold")
    )
    wanted = outputs.join(gold.select(*MESSAGE_ID).distinct(), MESSAGE_ID, "left_semi")  # few messages are annotated
    predicted = decode_outputs(wanted, *MESSAGE_ID).select(
        *MESSAGE_ID, "output_id", entity_texts(F.col("ner")).alias("predicted")
    )
    joined = annotations.join(predicted, MESSAGE_ID)
    return joined.select(
        "annotation_id", "output_id", jaccard(F.col("gold"), F.col("predicted")).alias("score")
    )


def failing(scores: DataFrame, threshold: float = PASS_THRESHOLD) -> DataFrame:
    """Rows whose score is at or below ``threshold`` or missing."""
    return scores.where(F.col("score").isNull() | (F.col("score") <= threshold))


def extraction_quality_gate(gold: DataFrame, threshold: float = PASS_THRESHOLD) -> DataFrame:
    """Per annotation: Jaccard of gold texts and rule-extracted texts, and whether it passes."""
    rows = distinct_annotations(gold).select(
        "annotation_id",
        entity_texts(F.col("entities")).alias("gold"),
        entity_texts(rule_mentions(F.col("text"))).alias("predicted"),
    )
    score = jaccard(F.col("gold"), F.col("predicted"))
    return rows.select(
        "annotation_id",
        score.alias("score"),
        F.coalesce(score > threshold, F.lit(False)).alias("passed"),
    )


def gate_verdict(gated: DataFrame) -> DataFrame:
    """One row: how many rows fail, how many there are, and whether the gate passes."""
    return gated.agg(
        F.count_if(~F.col("passed")).alias("failing"),
        F.count(F.lit(1)).alias("rows"),
    ).withColumn("passed", F.col("failing") == 0)


def sampled_quality_estimate(
    gold: DataFrame, outputs: DataFrame, fraction: float = 0.1, seed: int = 17
) -> DataFrame:
    """Mean score and failing share over a ``fraction`` sample of annotation ids.

    Each id is kept by a hash of the id and ``seed``, an independent draw per
    id that a retried task repeats exactly.
    """
    ids = distinct_annotations(gold).select("annotation_id").where(
        xxhash_fraction(F.col("annotation_id"), seed) < fraction
    )
    scores = model_quality_scores(gold.join(ids, "annotation_id", "left_semi"), outputs).where(
        F.col("score").isNotNull()
    )
    return scores.agg(
        F.count(F.lit(1)).alias("sampled"),
        F.avg("score").alias("mean_score"),
        F.try_divide(F.count_if(F.col("score") <= PASS_THRESHOLD), F.count(F.lit(1))).alias("fail_share"),
    )


def pair_scores_by_category(gold_pairs: DataFrame, predicted_pairs: DataFrame) -> DataFrame:
    """tp, fp, fn, precision, recall and F1 per category from two sets of ``identity, entity, category`` rows.

    Both sides are tagged, unioned and grouped by message and pair, which
    needs no join of the two; a pair repeated within a message counts once.
    """
    cols = [*MESSAGE_ID, "entity", "category"]
    g = gold_pairs.select(*cols, F.lit(1).alias("in_gold"), F.lit(0).alias("in_pred"))
    p = predicted_pairs.select(*cols, F.lit(0).alias("in_gold"), F.lit(1).alias("in_pred"))
    per_pair = g.unionByName(p).groupBy(*cols).agg(F.max("in_gold").alias("g"), F.max("in_pred").alias("pr"))
    counts = per_pair.groupBy("category").agg(
        F.count_if((F.col("g") == 1) & (F.col("pr") == 1)).alias("tp"),
        F.count_if((F.col("g") == 0) & (F.col("pr") == 1)).alias("fp"),
        F.count_if((F.col("g") == 1) & (F.col("pr") == 0)).alias("fn"),
    )
    precision = F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp")))
    recall = F.when(F.col("tp") + F.col("fn") > 0, F.col("tp") / (F.col("tp") + F.col("fn")))
    with_pr = counts.withColumn("precision", precision).withColumn("recall", recall)
    f1 = F.when(
        (F.col("precision") + F.col("recall")) > 0,
        2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")),
    )
    return with_pr.withColumn("f1", f1)


def _pairs(lists: DataFrame, column: str) -> DataFrame:
    return lists.select(*MESSAGE_ID, F.explode(column).alias("p")).select(
        *MESSAGE_ID, F.col("p.entity").alias("entity"), F.col("p.category").alias("category")
    )


def per_category_precision_recall(gold: DataFrame, outputs: DataFrame) -> DataFrame:
    """tp, fp, fn, precision, recall and F1 of (entity, category) pairs per category.

    Only messages both annotated and answered are scored.
    """
    current = current_annotations(gold).select(*MESSAGE_ID, "entities")
    chosen = chosen_responses(outputs).where(F.col("ner").isNotNull()).select(*MESSAGE_ID, "ner")
    scored = current.join(chosen.select(*MESSAGE_ID), MESSAGE_ID, "left_semi")
    answered = chosen.join(current.select(*MESSAGE_ID), MESSAGE_ID, "left_semi")
    return pair_scores_by_category(_pairs(scored, "entities"), _pairs(answered, "ner"))


def tagger_quality_by_category(held_out: DataFrame, tagged: DataFrame) -> DataFrame:
    """Per-label pair scores of a tagger on held-out annotations.

    ``held_out`` holds the current annotation (``identity, entities``) of each
    held-out message; ``tagged`` holds the tagger's ``identity, entity,
    category`` rows for any messages. Every held-out message counts, so one
    the tagger found nothing in contributes only misses.
    """
    predicted = tagged.join(held_out.select(*MESSAGE_ID), MESSAGE_ID, "left_semi")
    return pair_scores_by_category(_pairs(held_out, "entities"), predicted)


def tagger_quality_gate(held_out: DataFrame, tagged: DataFrame, threshold: float = PASS_THRESHOLD) -> DataFrame:
    """Per held-out message: its annotated and its tagged texts, their Jaccard, and whether it passes.

    Takes the inputs of :func:`tagger_quality_by_category`. A message without
    any tagged text is scored against an empty set.
    """
    found = tagged.where(F.col("entity").isNotNull()).groupBy(*MESSAGE_ID).agg(
        F.array_sort(F.collect_set("entity")).alias("predicted")
    )
    sets = held_out.join(found, MESSAGE_ID, "left").select(
        *MESSAGE_ID, entity_texts(F.col("entities")).alias("gold"),
        F.coalesce(F.col("predicted"), F.array().cast("array<string>")).alias("predicted"),
    )
    return sets.withColumn("score", jaccard(F.col("gold"), F.col("predicted"))).withColumn(
        "passed", F.coalesce(F.col("score") > threshold, F.lit(False))
    )


def tagger_duel(held_out: DataFrame, tagged: DataFrame) -> DataFrame:
    """Per held-out message: its gold entities, what two taggers find, and how well each meets gold.

    ``held_out`` has ``entities`` and the list ``challenger``; ``tagged`` has the present tagger's
    ``identity, position, entity, category`` rows. Scores are the Jaccard similarity of distinct
    (entity, category) pairs, so a wrong label counts as a miss.
    """
    mention = F.struct("position", F.struct("entity", "category").alias("m"))
    lists = tagged.groupBy(*MESSAGE_ID).agg(F.array_sort(F.collect_list(mention))["m"].alias("found"))
    none = F.array().cast("array<struct<entity:string,category:string>>")
    both = held_out.join(lists, MESSAGE_ID, "left").select(*MESSAGE_ID, "entities", F.coalesce("found", none).alias("found"), "challenger")
    duel = both.select(*MESSAGE_ID, dedup_entities(F.col("entities")).alias("gold"), dedup_entities(F.col("found")).alias("present"), "challenger")
    return duel.select("*", *[jaccard(F.col("gold"), F.col(x)).alias(f"{x}_score") for x in ("present", "challenger")])


def extractor_scores(gold: DataFrame, outputs: DataFrame) -> DataFrame:
    """``topic, partition, offset, model, rules``: how well both extractors meet each message's current annotation.

    Scores are the Jaccard similarity of distinct entity texts. A message without a usable response has
    an empty set of model texts.
    """
    current = current_annotations(gold).select(*MESSAGE_ID, entity_texts(F.col("entities")).alias("gold"), entity_texts(rule_mentions(F.col("text"))).alias("rules"))
    wanted = outputs.join(gold.select(*MESSAGE_ID).distinct(), MESSAGE_ID, "left_semi")  # few messages are annotated
    found = chosen_responses(wanted).select(*MESSAGE_ID, entity_texts(F.col("ner")).alias("model"))
    none = F.array().cast("array<string>")
    both = current.join(found, MESSAGE_ID, "left")
    return both.select(*MESSAGE_ID, *[jaccard(F.col("gold"), F.coalesce(x, none)).alias(x) for x in ("model", "rules")])


def resampled_sums(scores: DataFrame, columns: list[str], resamples: int, seed: int) -> DataFrame:
    """``resample, n, <columns>``: size and sums of random resamples of the rows, all drawn in one pass.

    Drawing as many rows as there are, with replacement, takes each row a number of times that is close
    to a Poisson number of mean 1. Each row draws its own numbers, seeded by its identity, so the result
    does not depend on how rows are spread over tasks or on repeated tasks.
    """

    def run(batches):
        total = np.zeros((resamples, len(columns) + 1))
        for batch in batches:
            seeds, *values = (c.to_numpy() for c in batch.columns)
            for own, row in zip(seeds, np.column_stack(values), strict=True):
                times = np.random.default_rng([seed, int(own) & 0xFFFFFFFFFFFFFFFF]).poisson(1.0, resamples)
                total += times[:, None] * np.concatenate([[1.0], row])
        yield pa.RecordBatch.from_arrays([pa.array(range(resamples), pa.int32()), *[pa.array(c) for c in total.T]], names=["resample", "n", *columns])

    schema = ", ".join(["resample int", "n double", *[f"{c} double" for c in columns]])
    partial = scores.select(F.xxhash64(*MESSAGE_ID).alias("seed"), *columns).mapInArrow(run, schema)
    return partial.groupBy("resample").agg(*[F.sum(c).alias(c) for c in ("n", *columns)])


def extractor_comparison(scores: DataFrame, resamples: int = 4000, seed: int = 11) -> DataFrame:
    """``extractor, messages, mean, low, high``: mean score of the model, the rules and their difference, with 95% intervals.

    Takes the scores of :func:`extractor_scores`, which are read twice. ``low`` and ``high`` are the
    2.5th and 97.5th percentile of the mean over random resamples of the messages.
    """
    compared = scores.select(*MESSAGE_ID, "model", "rules", (F.col("model") - F.col("rules")).alias("difference"))
    names = ["model", "rules", "difference"]

    def long(rows: DataFrame, *carry: str) -> DataFrame:
        return rows.select(*carry, F.inline(F.array(*[F.struct(F.lit(x).alias("extractor"), F.col(x).alias("value")) for x in names])))

    exact = compared.agg(F.count(F.lit(1)).alias("messages"), *[F.avg(x).alias(x) for x in names])
    means = long(resampled_sums(compared, names, resamples, seed).where("n > 0"), "n").withColumn("mean", F.col("value") / F.col("n"))
    spread_of = means.groupBy("extractor").agg(F.percentile("mean", F.lit(0.025)).alias("low"), F.percentile("mean", F.lit(0.975)).alias("high"))
    return long(exact, "messages").withColumnRenamed("value", "mean").join(spread_of, "extractor", "left").select("extractor", "messages", "mean", "low", "high")


def model_rule_agreement(outputs: DataFrame, messages: DataFrame) -> DataFrame:
    """Per answered message: Jaccard of the model's and the rules' entity texts, and one-sided counts."""
    chosen = chosen_responses(outputs).where(F.col("ner").isNotNull()).select(
        *MESSAGE_ID, entity_texts(F.col("ner")).alias("model")
    )
    rules = rule_mention_lists(messages).select(*MESSAGE_ID, entity_texts(F.col("ner")).alias("rules"))
    joined = chosen.join(rules, MESSAGE_ID, "left").withColumn(
        "rules", F.coalesce(F.col("rules"), F.array().cast("array<string>"))
    )
    return joined.select(
        *MESSAGE_ID,
        jaccard(F.col("model"), F.col("rules")).alias("score"),
        count_only_in(F.col("model"), F.col("rules")).alias("model_only"),
        count_only_in(F.col("rules"), F.col("model")).alias("rule_only"),
    )
