"""Places of entities in their texts, on texts made up for the test."""

from __future__ import annotations

from stored_tables import data_dir

from entityflow.operators.spans import entity_starts
from entityflow.plans import jobs


def test_each_entity_is_sought_after_the_one_before():
    text = "Ana met Anabel; Ana\tLima left. Ana"
    assert entity_starts(text, ["Ana", "Ana", "Ana", "Ana"]) == [0, 16, 31, None]
    assert entity_starts(text, ["Ana Lima", "Ana"]) == [16, 31]
    assert entity_starts(text, ["missing", "Ana", None, "", "left"]) == [None, 0, None, None, 25]


def test_only_a_space_stands_for_other_white_space():
    assert entity_starts("A B", ["A\tB"]) == [None]
    assert entity_starts("A B A\tB", ["A\tB"]) == [4]
    assert entity_starts("A\nB", ["A B"]) == [0]
    assert entity_starts("A  B", ["A B"]) == [None]


def test_words_end_at_letters_and_digits_of_any_script():
    assert entity_starts("éAna Ana漢 Ana2 \U0001f642Ana", ["Ana"]) == [16]
    assert entity_starts(None, ["Ana", None]) == [None, None]
    assert entity_starts("", ["Ana"]) == [None]
    assert entity_starts("Ana", []) == []


def test_spans_cover_their_entities_and_never_overlap(spark):
    for scale in ("odd", "sf0.001"):
        folder = data_dir(scale)
        rows = jobs.entity_span_index(spark, folder).orderBy("topic", "partition", "offset", "position").collect()
        texts = {tuple(r[:3]): r.text for r in jobs.request_decode(spark, folder).select("topic", "partition", "offset", "text").collect()}
        assert rows and sum(r.start_char is not None for r in rows) > len(rows) / 2
        ends = {}
        for r in rows:
            if r.start_char is not None:
                place = tuple(r[:3])
                covered = texts[place][r.start_char : r.end_char]
                assert len(covered) == len(r.entity) and all(a == b or a == " " for a, b in zip(r.entity, covered))
                assert r.start_char >= ends.get(place, 0)
                ends[place] = r.end_char
