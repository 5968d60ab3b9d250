"""Source and sink options, request-file cleaning and result decoding."""

from __future__ import annotations

import os
from pyspark.sql import functions as F

from entityflow.sources.kafka import request_source_options, result_sink_options
from entityflow.sources.request_files import ingest_request_files, ingest_request_lines
from entityflow.sources.sinks import decode_results


def test_request_source_caps_each_trigger_per_worker():
    options = request_source_options("broker:9092", "ner-requests", workers=4)
    assert options == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "ner-requests",
        "startingOffsets": "latest",
        "kafkaConsumer.pollTimeoutMs": "1000",
        "maxOffsetsPerTrigger": "4096",
    }
    assert request_source_options("b", "t")["maxOffsetsPerTrigger"] == "1024"
    assert result_sink_options("b", "results") == {"kafka.bootstrap.servers": "b", "topic": "results"}


LINES = [
    ("up/a.jsonl", 1, '﻿{"uuid":"a","text":"Ana","lang":"en"}'),
    ("up/a.jsonl", 2, '{"uuid":"b","text":null}\r'),
    ("up/a.jsonl", 3, "   \t"),
    ("up/a.jsonl", 4, '{"uuid":"c","text":'),
    ("up/b.jsonl", 1, '{"uuid":"a","text":"Ana","lang":"en"}'),
    ("up/b.jsonl", 2, ""),
]


def test_ingest_request_lines_cleans_and_decodes(spark):
    lines = spark.createDataFrame(LINES, "file_name string, line_no bigint, line string")
    rows = {(r["file_name"], r["line_no"]): r for r in ingest_request_lines(lines).collect()}
    assert sorted(rows) == [("up/a.jsonl", 1), ("up/a.jsonl", 2), ("up/a.jsonl", 4), ("up/b.jsonl", 1)]
    assert rows[("up/a.jsonl", 1)]["value"].startswith("{") and rows[("up/a.jsonl", 1)]["uuid"] == "a"
    assert rows[("up/a.jsonl", 2)]["value"].endswith("}") and rows[("up/a.jsonl", 2)]["text"] is None
    assert rows[("up/a.jsonl", 4)]["malformed"] is True
    assert all(r["key"] is None for r in rows.values())


def test_request_files_stream_one_file_per_batch(spark, scratch_dir):
    root = os.path.join(scratch_dir, "inbox")
    for name in ("up/a.jsonl", "up/b.jsonl"):
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(line + "\n" for f, _, line in LINES if f == name))
    out = os.path.join(scratch_dir, "out")
    sizes = []

    def append(batch, batch_id):
        sizes.append(batch.count())
        batch.write.mode("append").parquet(out)

    stream = ingest_request_files(spark, root)
    q = stream.writeStream.option("checkpointLocation", os.path.join(scratch_dir, "ck")).foreachBatch(append).trigger(availableNow=True).start()
    q.awaitTermination()
    got = sorted(((r["file_name"], r["uuid"] or "") for r in spark.read.parquet(out).collect()))
    assert got == [("up/a.jsonl", ""), ("up/a.jsonl", "a"), ("up/a.jsonl", "b"), ("up/b.jsonl", "a")]
    assert sorted(sizes) == [1, 3]


def test_decode_results_counts_entities(spark):
    df = spark.createDataFrame(
        [("k", '{"ner":[{"entity":"A","category":"X"}],"uuid":"u","lang":"en"}'), (None, '{"error_message":"E: x"}')],
        "key string, value string",
    )
    rows = decode_results(df).orderBy(F.col("key").asc_nulls_last()).collect()
    assert rows[0]["entity_count"] == 1 and rows[0]["uuid"] == "u" and rows[0]["ts_start"] is None
    assert rows[1]["entity_count"] is None and rows[1]["error_message"] == "E: x"


def test_only_one_carriage_return_goes(spark):
    from entityflow.sources.request_files import clean_line

    lines = spark.createDataFrame([("a\r",), ("a\r\r",), ("a",)], "line string")
    assert [r[0] for r in lines.select(clean_line(lines.line)).collect()] == ["a", "a\r", "a"]
