"""Misspellings and frequent groups against all pairs and all groups, on names made up for the test."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from entityflow.operators import names


def one_edit_apart(a, b):
    short, long = sorted((a, b), key=len)
    if len(long) - len(short) > 1 or a == b:
        return False
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def test_no_pair_within_one_edit_is_lost(spark):
    rng = random.Random(6)
    found = {"", "a", "b", "🙂", "aa", "aaa", "aaaa", "ab", "ba", "Éva", "Eva", "eva", "Eva ", "x" * 300, "x" * 299, "x" * 150 + "y" + "x" * 149}
    found |= {"".join(rng.choices("abé🙂 ", k=rng.randrange(1, 7))) for _ in range(250)}
    counts = {n: rng.randrange(1, 5) for n in found}
    got = names.spelling_suggestions(spark.createDataFrame(list(counts.items()), "entity string, messages long")).collect()
    expected = set()
    for a, b in combinations(sorted(found), 2):
        if one_edit_apart(a, b):
            rare, common = (a, b) if counts[a] < counts[b] else (b, a)
            expected.add((rare, common, counts[rare], counts[common]))
    assert len(got) == len(expected) and set(map(tuple, got)) == expected


def test_groups_of_every_size_are_counted_exactly(spark):
    rng = random.Random(2)
    lists = [sorted(rng.sample("ABCDEFGH", rng.randrange(1, 6))) for _ in range(120)] + [["boiler", "plate", "text", "Éva", "Z"]] * 9 + [[]]
    rows = [("t", k % 2, k, x) for k, x in enumerate(lists)]
    table = spark.createDataFrame(rows, "topic string, partition int, offset long, texts array<string>")
    counts = Counter(c for x in lists for size in range(2, 6) for c in combinations(sorted(x), size))
    for share, least in ((0.06, 3), (0.001, 9), (0.9, 2)):
        expected = {(c, len(c), n, n / len(lists)) for c, n in counts.items() if n >= least and n / len(lists) >= share}
        got = names.frequent_sets(table, share, least).collect()
        assert {(tuple(r.entities), *r[1:]) for r in got} == expected and len(got) == len(expected)
    assert names.frequent_sets(table.limit(0)).count() == 0
