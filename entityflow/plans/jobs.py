"""Named batch jobs over a folder of stored tables.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame. Jobs that
publish a table write it under the session's shared work folder and return
what they wrote.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entityflow.context import new_work_dir, ship_package, spread, work_root
from entityflow.operators import (
    aliases,
    learning,
    extraction,
    gazetteer as gz,
    mentions,
    merges,
    messages as msg,
    model,
    names,
    phrases,
    progress,
    quality,
    responses,
    sequences,
    service,
    shifts,
    sketches,
    spans,
    traffic,
)
from entityflow.schemas import MESSAGE_ID
from entityflow.sources import request_files, tables

log = logging.getLogger(__name__)


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.request_messages(spark, tables_dir)


def _outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.model_outputs(spark, tables_dir)


def _gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.gold_annotations(spark, tables_dir)


def _written(df: DataFrame, purpose: str, **partition_by: str) -> DataFrame:
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by.values())
    writer.parquet(path)
    return spark.read.parquet(path)


# Messages and requests


def envelope_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return msg.envelope_cast(_messages(spark, tables_dir))


def request_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return msg.decode_requests(_messages(spark, tables_dir))


def request_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status per distinct message; bad ones go to a quarantine table, good ones through extraction.

    The classified messages are stored once, so both ways read them without classifying again.
    """
    validated = _written(traffic.request_validation(_messages(spark, tables_dir)).drop("timestamp"), "validated")
    good, bad = msg.split_valid(validated)
    quarantine, extracted = new_work_dir(spark, "quarantine"), new_work_dir(spark, "entities")
    bad.drop("key").write.mode("errorifexists").parquet(quarantine)
    extraction.batch_entity_extraction(good).write.mode("errorifexists").parquet(extracted)
    log.info("quarantined requests written to %s, entities of the others to %s", quarantine, extracted)
    return validated.drop("key")


def request_validation_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.request_validation_daily(traffic.request_validation(_messages(spark, tables_dir)))


def error_capture(spark: SparkSession, tables_dir: str) -> DataFrame:
    return msg.error_capture(_messages(spark, tables_dir))


def redelivered_row_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _written(traffic.redelivered_row_dedup(_messages(spark, tables_dir)), "messages")


def duplicate_uuid_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.duplicate_uuid_report(_messages(spark, tables_dir))


def producer_retry_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.producer_retry_duplicates(_messages(spark, tables_dir))


def late_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.late_message_report(_messages(spark, tables_dir))


def partition_skew_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.partition_skew_report(_messages(spark, tables_dir))


def top_message_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.top_message_keys(_messages(spark, tables_dir))


def hourly_request_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.hourly_request_volume(_messages(spark, tables_dir))


def text_length_by_lang(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.text_length_by_lang(_messages(spark, tables_dir))


def model_output_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.model_output_coverage(_messages(spark, tables_dir), _outputs(spark, tables_dir))


def account_usage_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return service.account_usage_daily(_messages(spark, tables_dir), _outputs(spark, tables_dir))


def response_latency_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Waiting times per hour; the counts of equal delays behind them are stored once."""
    delays = service.response_delays(_messages(spark, tables_dir), _outputs(spark, tables_dir))
    return service.response_latency_profile(_written(delays, "delays"))


def worker_concurrency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return service.worker_concurrency(_outputs(spark, tables_dir))


def replayed_batch_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.replayed_batch_outputs(_outputs(spark, tables_dir))


# Extraction


def rule_entity_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extraction.rule_entity_extract(_messages(spark, tables_dir))


def batch_entity_extraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _written(extraction.batch_entity_extraction(_messages(spark, tables_dir)), "entities")


def size_repartition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and partition count of the whole message table spread one partition per 1,024 rows."""
    with extraction.sized_batch(_messages(spark, tables_dir)) as batch:
        rows = batch.count()
        parts = batch.rdd.getNumPartitions()
    return spark.createDataFrame([(rows, parts)], "row_count bigint, partition_count int")


def conversation_entity_extraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extraction.conversation_entity_extraction(tables.conversations(spark, tables_dir))


# Model responses


def inference_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return responses.inference_decode(_outputs(spark, tables_dir))


def entity_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return responses.entity_dedup(_outputs(spark, tables_dir))


def entity_text_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    return responses.entity_text_set(_outputs(spark, tables_dir))


def model_output_assembly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed result messages, written to a result sink folder."""
    assembled = responses.model_output_assembly(_outputs(spark, tables_dir), _messages(spark, tables_dir))
    return _written(assembled, "results")


def result_gap_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One keyed result per stored message, written to a result sink folder."""
    return _written(responses.complete_results(_outputs(spark, tables_dir), _messages(spark, tables_dir)), "results")


def request_redaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored request text without people's names, written as a table."""
    return _written(responses.redact_people(_outputs(spark, tables_dir), _messages(spark, tables_dir)), "redacted")


def result_assemble(spark: SparkSession, tables_dir: str) -> DataFrame:
    return responses.result_assemble(_outputs(spark, tables_dir), _messages(spark, tables_dir))


def result_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return responses.result_encode(result_assemble(spark, tables_dir))


def model_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mentions.model_error_summary(_outputs(spark, tables_dir))


def error_rate_by_lang(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mentions.error_rate_by_lang(_outputs(spark, tables_dir), _messages(spark, tables_dir))


def inference_timing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return responses.inference_timing_profile(_outputs(spark, tables_dir))


# Entity analytics


def entity_mention_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mentions.entity_mention_counts(_outputs(spark, tables_dir))


def top_entities_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mentions.top_entities_per_category(mentions.entity_mention_counts(_outputs(spark, tables_dir)))


def entity_category_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mentions.entity_category_conflicts(_outputs(spark, tables_dir))


def entity_cooccurrence_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mentions.entity_cooccurrence_pairs(_outputs(spark, tables_dir))


def entity_mentions_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mention index, written partitioned by category and read back."""
    index = mentions.entity_mentions_index(_outputs(spark, tables_dir), _messages(spark, tables_dir))
    path = new_work_dir(spark, "mentions-index")
    mentions.write_mentions_index(index, path)
    return spark.read.parquet(path).select(
        "topic", "partition", "offset", "uuid", "position", "entity", "category"
    )


def entity_span_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The places of all mentions in their texts, written as a table."""
    return _written(spans.entity_span_index(_outputs(spark, tables_dir), _messages(spark, tables_dir)), "spans")


def entity_trends_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The entities that rose most each day; the daily counts behind them are stored once."""
    daily = mentions.daily_entity_messages(_outputs(spark, tables_dir), _messages(spark, tables_dir))
    return mentions.entity_trends_daily(_written(daily, "daily-entities"))


def account_entity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each producer key writes about; the counts per key and entity are stored once."""
    counts = mentions.keyed_entity_messages(_outputs(spark, tables_dir), _messages(spark, tables_dir))
    return mentions.account_entity_profile(_written(counts, "keyed-entities"))


def entity_spelling_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names that are probably misspelt; the counts per name are stored once."""
    return names.spelling_suggestions(_written(names.name_counts(_outputs(spark, tables_dir)), "names"))


def frequent_entity_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of entities that many messages mention together; the messages' entity texts are stored once."""
    return names.frequent_sets(_written(names.message_texts(_outputs(spark, tables_dir)), "entity-texts"))


def entity_alias_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    work_root(spark)
    return aliases.entity_alias_groups(_outputs(spark, tables_dir))


# Approximate answers


def approx_distinct_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_entities(_outputs(spark, tables_dir))


def approx_top_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_top_entities(_outputs(spark, tables_dir))


def approx_process_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_process_time_quantiles(_outputs(spark, tables_dir))


def approx_text_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_text_length_quantiles(_messages(spark, tables_dir))


def approx_distinct_keys_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_keys_per_day(_messages(spark, tables_dir))


def sampled_quality_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.sampled_quality_estimate(_gold(spark, tables_dir), _outputs(spark, tables_dir))


# Quality


def set_jaccard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.annotator_agreement(_gold(spark, tables_dir))


def model_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.model_quality_scores(_gold(spark, tables_dir), _outputs(spark, tables_dir))


def low_score_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.failing(model_quality_scores(spark, tables_dir))


def extraction_quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-annotation scores; the failing count and overall verdict are logged."""
    return _gated(quality.extraction_quality_gate(_gold(spark, tables_dir)), "extraction")


def _gated(scores: DataFrame, what: str) -> DataFrame:
    """``scores``, stored, after logging how many of them fail their gate."""
    scores = _written(scores, f"{what}-gate")
    verdict = quality.gate_verdict(scores).first()
    level = logging.INFO if verdict["passed"] else logging.WARNING
    log.log(level, "%s gate %s: %d of %d fail", what, "passed" if verdict["passed"] else "failed", verdict["failing"], verdict["rows"])
    return scores


def per_category_precision_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.per_category_precision_recall(_gold(spark, tables_dir), _outputs(spark, tables_dir))


def extractor_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Do the model or the rules meet the annotations better? The scores per message are stored once."""
    return quality.extractor_comparison(_written(quality.extractor_scores(_gold(spark, tables_dir), _outputs(spark, tables_dir)), "extractor-scores"))


def model_rule_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.model_rule_agreement(_outputs(spark, tables_dir), _messages(spark, tables_dir))


# Gazetteer


def gazetteer_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _written(gz.gazetteer_normalize(tables.gazetteer(spark, tables_dir)), "gazetteer")


def gazetteer_relabel(spark: SparkSession, tables_dir: str) -> DataFrame:
    normalized = gz.gazetteer_normalize(tables.gazetteer(spark, tables_dir))
    return gz.gazetteer_relabel(rule_entity_extract(spark, tables_dir), normalized)


def gazetteer_batch_extraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch extraction whose NAME mentions take their category from the cleaned gazetteer.

    Same rows and columns as ``batch_entity_extraction``; the relabelling is
    one left join on the mention text, broadcast only when the phrase list
    passes its size check. The result is written once and read back.
    """
    normalized = gz.gazetteer_normalize(tables.gazetteer(spark, tables_dir))
    flat = extraction.batch_entity_extraction(_messages(spark, tables_dir))
    return _written(gz.gazetteer_relabel(flat, normalized), "gazetteer_entities")


def gazetteer_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    normalized = gz.gazetteer_normalize(tables.gazetteer(spark, tables_dir))
    names = rule_entity_extract(spark, tables_dir).where(F.col("category") == gz.NAME)
    return gz.gazetteer_coverage(gz.gazetteer_relabel(names, normalized))


def gazetteer_phrase_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every gazetteer phrase in the request texts and its place, written as a table."""
    curated = gz.gazetteer_normalize(tables.gazetteer(spark, tables_dir))
    texts = msg.decode_requests(spread(_messages(spark, tables_dir).select(*MESSAGE_ID, "key", "value")))
    return _written(phrases.find_phrases(texts, MESSAGE_ID, curated), "phrases")


# Progress


def progress_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return progress.progress_report(tables.progress_log(spark, tables_dir))


def offset_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return progress.offset_report(tables.progress_log(spark, tables_dir))


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return progress.consumer_lag(tables.progress_log(spark, tables_dir), _messages(spark, tables_dir))


def consumer_lag_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return progress.consumer_lag_seconds(tables.progress_log(spark, tables_dir), _messages(spark, tables_dir))


def processing_rate_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shifts.processing_rate_shifts(progress_report(spark, tables_dir))


def uncovered_offset_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which stored messages has no reported batch read? The stretches are stored once."""
    ranges = progress.run_ranges(tables.progress_log(spark, tables_dir))
    gaps = _written(progress.uncovered_ranges(ranges, _messages(spark, tables_dir)), "uncovered")
    return progress.uncovered_offset_ranges(gaps, _messages(spark, tables_dir), _outputs(spark, tables_dir))


def throughput_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return progress.throughput_per_run(progress_report(spark, tables_dir))


def batch_offset_continuity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return progress.batch_offset_continuity(tables.progress_log(spark, tables_dir))


def batch_delivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Did each reported batch answer its messages? The batches' offset ranges are stored once."""
    ranges = _written(progress.batch_ranges(tables.progress_log(spark, tables_dir)), "batch-ranges")
    return progress.batch_delivery_audit(ranges, _messages(spark, tables_dir), _outputs(spark, tables_dir))


# Upserts


def gold_annotation_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all annotations into an empty gold table keyed by message."""
    table = merges.VersionedTable(spark, new_work_dir(spark, "gold"))
    gold = quality.distinct_annotations(_gold(spark, tables_dir)).where(F.col("entities").isNotNull())
    rows = gold.select(
        "topic", "partition", "offset", "annotation_id", "annotator", "annotated_at", "entities"
    )
    return table.merge(rows, ["topic", "partition", "offset"], merges.gold_order())


def result_latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact the assembled results into a table keyed by message key."""
    assembled = responses.model_output_assembly(_outputs(spark, tables_dir), _messages(spark, tables_dir))
    table = merges.VersionedTable(spark, new_work_dir(spark, "latest-per-key"))
    keyed = assembled.where(F.col("key").isNotNull()).select("key", "topic", "partition", "offset", "value")
    return table.merge(keyed, ["key"], F.struct("partition", "offset"))


def results_merge_by_uuid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge assembled results into a uuid-keyed table one received day at a time.

    The assembled rows are written once, partitioned by UTC day of receipt,
    so each merge reads only its own day; each merge writes a complete new
    version of the table.
    """
    outputs = _outputs(spark, tables_dir)
    messages = _messages(spark, tables_dir)
    rows = merges.uuid_result_rows(outputs, messages).withColumn(
        "received_day", F.floor(F.unix_micros("received_at") / 86_400_000_000)
    )
    # Rows without a uuid go after storing: a filter here would parse every request twice.
    staged = _written(rows, "results-by-day", day="received_day").where(F.col("uuid").isNotNull())
    days = sorted(r["received_day"] for r in staged.select("received_day").distinct().collect())
    table = merges.VersionedTable(spark, new_work_dir(spark, "results-by-uuid"))
    result = None
    for day in days:
        batch = staged.where(F.col("received_day") == day).drop("received_day", "received_at")
        result = table.merge(batch, ["uuid"], merges.uuid_order())
    return result


# Request files


def jsonl_request_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode uploaded request lines and append them as keyless messages to a topic folder."""
    ingested = request_files.ingest_request_lines(tables.request_lines(spark, tables_dir))
    topic = new_work_dir(spark, "ingested-topic")
    request_files.append_requests_to_topic(ingested, topic)
    return ingested


# Learned models


def _training_split(gold: DataFrame, held_out: bool = False) -> DataFrame:
    """Current annotations of messages with even offsets (training) or odd offsets (held out)."""
    current = quality.current_annotations(gold)
    return current.where((F.col("offset") % 2 == 1) if held_out else (F.col("offset") % 2 == 0))


def train_and_save_tagger(spark: SparkSession, tables_dir: str) -> str:
    """Train the tagger on the training split of the gold annotations and save it; returns its path."""
    model = learning.train_tagger(_training_split(_gold(spark, tables_dir)), ["topic", "partition", "offset"])
    path = new_work_dir(spark, "tagger")
    model.save(spark, path)
    return path


def learned_entity_tagger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the tagger on the training split, save it, and tag every distinct message text."""
    messages = spread(_messages(spark, tables_dir).select(*MESSAGE_ID, "key", "value"))
    saved = learning.NaiveBayes.load(spark, train_and_save_tagger(spark, tables_dir))
    # Null texts yield no candidates; no filter, which would re-parse every value.
    return learning.tag_texts(saved, msg.decode_requests(messages).select(*MESSAGE_ID, "text"), MESSAGE_ID)


def _tagged_held_out(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The held-out annotations, and what a tagger trained on the others finds in their texts."""
    held_out = _training_split(_gold(spark, tables_dir), held_out=True).select(*MESSAGE_ID, "text", "entities")
    saved = learning.NaiveBayes.load(spark, train_and_save_tagger(spark, tables_dir))
    return held_out, learning.tag_texts(saved, held_out.select(*MESSAGE_ID, "text"), MESSAGE_ID)


def tagger_quality_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-label precision, recall and F1 of the learned tagger on the held-out annotations.

    The tagger is trained on the training split only, so these figures track
    how well it generalises between retrainings.
    """
    return quality.tagger_quality_by_category(*_tagged_held_out(spark, tables_dir))


def tagger_quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Does the learned tagger find the annotated texts of each held-out message?

    The failing count and overall verdict are logged, to decide whether a
    retrained tagger goes into service.
    """
    return _gated(quality.tagger_quality_gate(*_tagged_held_out(spark, tables_dir)), "tagger")


def sequence_tagger_promotion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Does a sequence tagger label the held-out messages better than the present tagger, both trained on the others?

    Both taggers are saved. The log has their mean scores and the path of the better one, for the
    extraction stream to load.
    """
    held_out, tagged = _tagged_held_out(spark, tables_dir)
    path = new_work_dir(spark, "sequence-tagger")
    sequences.save(sequences.train(_training_split(_gold(spark, tables_dir)), MESSAGE_ID), spark, path)
    challenged = sequences.tag(held_out, sequences.SequenceLoader(spark, path), "challenger")
    duel = _written(quality.tagger_duel(challenged, tagged), "tagger-duel")
    present, challenger = duel.agg(F.avg("present_score"), F.avg("challenger_score")).first()
    promoted = present is not None and challenger > present
    log.info("mean scores: present tagger %s, sequence tagger %s; %s", present, challenger, f"promoted: {path}" if promoted else "the present tagger stays")
    return duel


def entity_category_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn entity labels from the training split and label every text the model found."""
    pairs = _training_split(_gold(spark, tables_dir)).select(F.inline("entities"))
    model = learning.train_surface_classifier(pairs)
    return learning.classify_surfaces(model, mentions.chosen_mentions(_outputs(spark, tables_dir)))


def model_entity_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the saved tagger as a per-text model on every distinct request, with errors and timing."""
    path = train_and_save_tagger(spark, tables_dir)
    ship_package(spark)
    messages = _messages(spark, tables_dir)
    tasks = max(spark.sparkContext.defaultParallelism, messages.rdd.getNumPartitions())
    return model.model_entity_extract(msg.distinct_messages(msg.decode_requests(messages), tasks), model.TaggerLoader(path))
