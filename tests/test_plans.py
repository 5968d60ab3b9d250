"""Physical-plan properties that matter at scale."""

from __future__ import annotations

from stored_tables import data_dir
from pyspark.sql import functions as F

from entityflow.operators import mentions, traffic
from entityflow.plans import jobs
from entityflow.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark):
    plan = _plan(jobs.hourly_request_volume(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint,timestamp:timestamp,key:binary,value:binary>" in plan
    plan = _plan(jobs.replayed_batch_outputs(spark, data_dir("sf0.001")))
    assert "body" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_filters_reach_the_scan(spark):
    outputs = tables.model_outputs(spark, data_dir("sf0.001")).where(F.col("worker") == "exec-01")
    plan = _plan(traffic.replayed_batch_outputs(outputs))
    assert "PushedFilters: [IsNotNull(worker), EqualTo(worker,exec-01)]" in plan


def test_top_k_is_cut_before_the_shuffle(spark):
    counts = mentions.entity_mention_counts(tables.model_outputs(spark, data_dir("sf0.001")))
    df = mentions.top_entities_per_category(counts)
    logical = df._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in logical


def test_chosen_response_is_an_aggregate_not_a_window(spark):
    plan = _plan(jobs.entity_mention_counts(spark, data_dir("sf0.001")))
    assert "max_by" in plan and "Window" not in plan


def test_request_and_response_bodies_are_parsed_once(spark):
    folder = data_dir("sf0.001")
    for job in (
        jobs.entity_mention_counts,
        jobs.approx_top_entities,
        jobs.approx_process_time_quantiles,
        jobs.text_length_by_lang,
        jobs.duplicate_uuid_report,
        jobs.error_rate_by_lang,
    ):
        plan = _plan(job(spark, folder))
        parsing_filters = [line for line in plan.split("\n") if "Filter" in line and "from_json" in line]
        assert not parsing_filters, (job.__name__, parsing_filters[0][:200])


def test_mention_counts_carry_only_the_mention_lists(spark):
    counts = mentions.entity_mention_counts(tables.model_outputs(spark, data_dir("sf0.001")))
    logical = counts._jdf.queryExecution().optimizedPlan().toString()
    assert "max_by" in logical and "process_time" not in logical.split("from_json")[0]
