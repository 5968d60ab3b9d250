"""The extraction stream and the stateful monitors on small, hand-built message logs."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

import pytest

from entityflow.operators.extraction import keyed_results
from entityflow.schemas import MESSAGE_SCHEMA
from entityflow.streaming import monitors

T0 = dt.datetime(2026, 3, 2, 10, 0, tzinfo=dt.timezone.utc)


def _message(offset, key, value, minutes=0, partition=0):
    return (
        "requests", partition, offset, T0 + dt.timedelta(minutes=minutes), 0,
        None if key is None else key.encode(),
        None if value is None else value.encode(),
    )


def _log(spark):
    rows = []
    for i in range(22):
        uuid = f"u{i % 9}"
        text = f"Ana Lima met {i} people in Lisbon on 3 June 2019." if i % 5 else "Ana Lima and Ana Lima"
        rows.append(_message(i, f"k{i % 3}" if i % 4 else None, json.dumps({"uuid": uuid, "text": text, "lang": "en"}), minutes=i * 7))
    rows += [
        _message(22, None, None, 3),
        _message(23, "k1", "nope", 500),
        _message(24, "k2", '{"uuid":"x","text":null,"lang":"EN"}', 2),
        _message(25, "k2", '{"uuid":"y","text":"  \\t ","lang":"pt"}', 61),
        _message(26, "k0", '{"uuid":"u1","text":"Évora Büro","lang":"de"}', -30),
    ]
    rows.append(rows[3])  # a row read twice keeps its place in the stream
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def _expected(spark, log):
    return Counter(tuple(r) for r in keyed_results(log).collect())


def test_extraction_columns_are_built_once_for_all_batches(spark, monkeypatch):
    from entityflow.operators import extraction

    log = _log(spark)
    first = _expected(spark, log)

    def rebuilt(*_):
        raise AssertionError("a further batch builds its columns again")

    for name in ("parse_request", "rule_mentions", "dedup_entities", "encode_result"):
        monkeypatch.setattr(extraction, name, rebuilt)
    assert _expected(spark, log) == first
