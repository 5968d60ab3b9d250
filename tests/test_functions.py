"""Exact unit cases for the column functions."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from entityflow.functions import (
    dedup_entities,
    encode_result,
    entity_texts,
    jaccard,
    parse_inference,
    parse_request,
    result_struct,
    rule_mentions,
)
from entityflow.functions.rules import RULES, STARTS
from entityflow.schemas import ENTITY_LIST, MALFORMED_REQUEST, NULL_TEXT


def _one(spark, values, schema, expr):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


@pytest.mark.parametrize(
    "value, expected",
    [
        ('{"uuid":"a","text":"x","lang":"en","z":1}', ("a", "x", "en", False)),
        ('{"uuid":"b"}', ("b", None, None, False)),
        ('{"uuid":7,"text":{"a":1},"lang":true}', ("7", '{"a":1}', "true", False)),
        ('{"UUID":"c","Text":"x"}', (None, None, None, False)),
        ("{}", (None, None, None, False)),
        ('{"uuid":"d","text":', (None, None, None, True)),
        ("nope", (None, None, None, True)),
        ("null", (None, None, None, True)),
        ('[{"uuid":"e"}]', (None, None, None, True)),
        ("", (None, None, None, True)),
        (None, (None, None, None, True)),
        ('{"uuid":"a"}]', (None, None, None, True)),
        ('{"uuid":"a"},0]', (None, None, None, True)),
        ('{"uuid":"a"}]{"uuid":"b"}', (None, None, None, True)),
        ('{"uuid":"a"},{"uuid":"b"}', (None, None, None, True)),
        ('{"uuid":1.10,"text":1e5,"lang":-0.50}', ("1.10", "1e5", "-0.50", False)),
        ('{"text":"say \\"uuid\\": 3.30, no","x":[2.20,{"uuid":4.40}],"uuid" : 12345678901234567890.0}', ("12345678901234567890.0", 'say "uuid": 3.30, no', None, False)),
        ('{"uuid":"1.1","text":"007","lang":{"v":[1]}}', ("1.1", "007", '{"v":[1]}', False)),
        ('{"uuid":"f","text":"  Z\\u00fcrich \\t","lang":" en"}', ("f", "  Zürich \t", " en", False)),
    ],
)
def test_parse_request(spark, value, expected):
    (row,) = _one(spark, [value], "v string", parse_request(F.col("v")))
    assert (row["uuid"], row["text"], row["lang"], row["malformed"]) == expected


def test_numbers_are_kept_beside_very_long_texts(spark):
    value = '{"text":"' + 'a \\u00e9 3.10 \\" ' * 60_000 + '","uuid":2.50}'
    (row,) = _one(spark, [value], "v string", parse_request(F.col("v")))
    assert row["uuid"] == "2.50" and row["text"] == 'a é 3.10 " ' * 60_000


@pytest.mark.parametrize("end", ["]", ",0]", "]{}", ",{}", " x"])
def test_responses_with_more_behind_the_object_are_malformed(spark, end):
    body = '{"ner":[{"entity":"A","category":"B"}],"ts_start":1,"ts_end":1,"process_time":3}'
    good, bad = _one(spark, [body, body + end], "b string", parse_inference(F.col("b")))
    assert (good["malformed"], bad["malformed"], bad["ner"]) == (False, True, None)


def test_parse_inference_keeps_fields_and_flags_non_objects(spark):
    bodies = [
        '{"ner":[{"entity":"A"}],"error_message":null,"ts_start":1,"ts_end":2,"process_time":12}',
        '{"error_message":"TypeError: boom","ts_start":1,"ts_end":1,"process_time":3}',
        '{"process_time":"slow","ner":[]}',
        '{"ner":[{"entity":"A","category":"B"}',
        None,
        "[1,2]",
    ]
    rows = _one(spark, bodies, "b string", parse_inference(F.col("b")))
    assert rows[0]["ner"][0]["entity"] == "A" and rows[0]["ner"][0]["category"] is None
    assert rows[0]["process_time"] == 12.0 and not rows[0]["malformed"]
    assert rows[1]["ner"] is None and rows[1]["error_message"] == "TypeError: boom"
    # A mistyped field is null, but the body is still a JSON object.
    assert rows[2]["malformed"] is False and rows[2]["process_time"] is None and rows[2]["ner"] == []
    for r in rows[3:]:
        assert r["malformed"] is True and r["ner"] is None and r["ts_start"] is None


@pytest.mark.parametrize(
    "text, expected",
    [
        (
            "Mira Okafor joined Harbor Labs on 3 June 2019 and led two Portuguese teams.",
            [("Mira Okafor", "NAME"), ("Harbor Labs", "NAME"), ("3 June 2019", "DATE"),
             ("two", "CARDINAL"), ("Portuguese", "NAME")],
        ),
        (
            "Sales in Lisbon rose about 12.5% in the third quarter, and Lisbon hired 40 people.",
            [("Sales", "NAME"), ("Lisbon", "NAME"), ("about 12.5%", "PERCENT"), ("third", "ORDINAL"),
             ("Lisbon", "NAME"), ("40", "CARDINAL")],
        ),
        ("Zoë Müller visited Évora.", [("Zoë Müller", "NAME"), ("Évora", "NAME")]),
        ("someone in the 1990s said oneself 5th", [("5th", "ORDINAL")]),
        ("It took 14 weeks, then About 3 years.", [("It", "NAME"), ("14 weeks", "DATE"), ("About 3 years", "DATE")]),
        ("nothing to see here", []),
        ("", []),
        (None, None),
    ],
)
def test_rule_mentions(spark, text, expected):
    (row,) = _one(spark, [text], "t string", rule_mentions(F.col("t")))
    got = None if row is None else [(m["entity"], m["category"]) for m in row]
    assert got == expected


def test_scan_looks_only_where_a_rule_can_start():
    import regex

    characters = [chr(c) for c in range(0x600)]
    can_start = {c for c in characters for _, rule in RULES if regex.fullmatch(rule, c, partial=True)}
    assert can_start == {c for c in characters if regex.fullmatch(STARTS, c)}


@pytest.mark.parametrize(
    "mentions, expected",
    [
        (
            [("B", "1"), ("A", "2"), ("B", "3"), ("b", "4"), (None, "5"), (None, "6")],
            [("B", "1"), ("A", "2"), ("b", "4"), (None, "5")],
        ),
        ([("Ana Lima", "PERSON"), ("Lima", "GPE"), ("Ana Lima", "ORG")], [("Ana Lima", "PERSON"), ("Lima", "GPE")]),
        ([], []),
        (None, None),
    ],
)
def test_dedup_entities(spark, mentions, expected):
    value = None if mentions is None else [{"entity": e, "category": c} for e, c in mentions]
    df = spark.createDataFrame([(value,)], StructType([StructField("ner", ENTITY_LIST)]))
    (row,) = [r[0] for r in df.select(dedup_entities(F.col("ner"))).collect()]
    got = None if row is None else [(m["entity"], m["category"]) for m in row]
    assert got == expected


@pytest.mark.parametrize(
    "gold, predicted, score",
    [
        (["a", "b", "b"], ["b", "c"], 1 / 3),
        (["a"], ["a", "b"], 0.5),
        ([], [], 0.0),
        (None, ["a"], None),
        (["a", None], ["a"], 1.0),
    ],
)
def test_jaccard_of_text_sets(spark, gold, predicted, score):
    def lst(xs):
        return None if xs is None else [{"entity": x, "category": "X"} for x in xs]

    df = spark.createDataFrame([(lst(gold), lst(predicted))], "g array<struct<entity:string,category:string>>, p array<struct<entity:string,category:string>>")
    (got,) = [r[0] for r in df.select(jaccard(entity_texts(F.col("g")), entity_texts(F.col("p")))).collect()]
    assert got == pytest.approx(score) if score is not None else got is None


def test_result_messages(spark):
    df = spark.createDataFrame(
        [
            ([{"entity": "Lisbon", "category": "LOC"}], 1700000000, 1700000000, 12.0, "a", "en", None),
            ([], None, None, None, "b", "en", None),
            (None, None, None, None, "c", "en", NULL_TEXT),
            (None, None, None, None, None, None, MALFORMED_REQUEST),
        ],
        "ner array<struct<entity:string,category:string>>, s bigint, e bigint, p double, u string, l string, err string",
    )
    values = [
        r[0]
        for r in df.select(
            encode_result(result_struct(F.col("ner"), F.col("s"), F.col("e"), F.col("p"), F.col("u"), F.col("l"), F.col("err")))
        ).collect()
    ]
    assert values == [
        '{"ner":[{"entity":"Lisbon","category":"LOC"}],"ts_start":1700000000,"ts_end":1700000000,"process_time":12.0,"uuid":"a","lang":"en"}',
        '{"ner":[],"uuid":"b","lang":"en"}',
        '{"uuid":"c","lang":"en","error_message":"TypeError: text is null"}',
        '{"error_message":"ValueError: malformed request"}',
    ]


def test_result_encoding_escapes_and_keeps_unicode(spark):
    df = spark.createDataFrame([('Zoë "q" \\ \n',)], "u string")
    (value,) = [r[0] for r in df.select(encode_result(F.struct(F.col("u").alias("uuid")))).collect()]
    assert value == '{"uuid":"Zoë \\"q\\" \\\\ \\n"}'
    assert json.loads(value)["uuid"] == 'Zoë "q" \\ \n'


def test_only_a_single_json_object_is_a_request_or_response(spark):
    from pyspark.sql import functions as F

    from entityflow.functions import parse_inference, parse_request

    # Made-up values: one good object, then text after it, two objects, and single quotes.
    values = ['{"uuid":"a"}', '{"uuid":"a"} more', '{"uuid":"a"}{"uuid":"b"}', "{'uuid':'a'}"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    for parse in (parse_request, parse_inference):
        assert [r[0] for r in df.select(parse(F.col("v"))["malformed"]).collect()] == [False, True, True, True]


def test_versioned_table_continues_from_what_another_writer_left(spark, scratch_dir):
    from pyspark.sql import functions as F

    from entityflow.operators.merges import VersionedTable

    rows = lambda *r: spark.createDataFrame(r, "k int, at int, v string")
    VersionedTable(spark, scratch_dir).merge(rows((1, 1, "a"), (2, 1, "b")), ["k"], F.col("at"))
    merged = VersionedTable(spark, scratch_dir).merge(rows((2, 2, "c"), (3, 1, "d")), ["k"], F.col("at"))
    assert sorted((r.k, r.v) for r in merged.collect()) == [(1, "a"), (2, "c"), (3, "d")]


def test_long_call_times_are_written_without_an_exponent(spark):
    from pyspark.sql import functions as F

    times = [12345678.0, 10000000.25, 12.0, -20000000.0, None]
    df = spark.createDataFrame([(t,) for t in times], "process_time double")
    # Made-up text that looks like the member: it must stay as it is.
    text = '"process_time":1.0E7'
    values = [r[0] for r in df.select(encode_result(F.struct("process_time", F.lit(text).alias("uuid")))).collect()]
    numbers = ["12345678.0", "10000000.25", "12.0", "-20000000.0"]
    assert [v.split(",")[0] for v in values[:4]] == [f'{{"process_time":{n}' for n in numbers]
    assert [json.loads(v)["uuid"] for v in values] == [text] * 5


def test_mention_index_keeps_empty_and_numeric_categories(spark, scratch_dir):
    from entityflow.operators.mentions import write_mentions_index

    rows = [("a", ""), ("b", None), ("c", "07")]
    path = f"{scratch_dir}/index"
    write_mentions_index(spark.createDataFrame(rows, "entity string, category string"), path)
    assert sorted(tuple(r) for r in spark.read.parquet(path).select("entity", "category").collect()) == rows


def test_dedup_writes_a_missing_mention_the_same_with_and_without_repeats(spark):
    lists = spark.createDataFrame([([("B", "1"), None],), ([("B", "1"), None, ("B", "2")],)], "ner array<struct<entity:string,category:string>>")
    found = lists.select(dedup_entities(F.col("ner")).alias("ner")).collect()
    assert [[tuple(m) for m in r.ner] for r in found] == [[("B", "1"), (None, None)]] * 2


def test_dedup_sorts_a_list_once(spark):
    lists = spark.createDataFrame([([("b", "X"), (None, "Y"), ("a", "X"), ("b", "Z"), (None, "X")],), (None,), ([],)], "ner array<struct<entity:string,category:string>>")
    found = lists.select(dedup_entities(F.col("ner")).alias("ner"))
    assert [r.ner and [tuple(m) for m in r.ner] for r in found.collect()] == [[("b", "X"), (None, "Y"), ("a", "X")], None, []]
    # One sort by text, one back into list order.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("sort_array(") == 2
