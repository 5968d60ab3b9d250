"""Corpus operators against brute force, exact round trips and held-out accuracy, on small rows made here."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from entityflow.llm import bpe, chat, jaccard, language, leaks, licences, neighbours, perplexity, quality, queries, wordpieces
from entityflow.llm.textarrays import shingle_hashes, text_bytes, word_hashes, word_spans

WORDS = re.compile("[^\x20\x09-\x0d]+")
#: Texts at the edges: missing, empty, blank, one word, letters beyond ASCII, signs only, very long.
ODD = [None, "", " \n\t ", "word", "Éé ñandú 漢字 🙂", "!!! ??? $$$", "lorem ipsum dolor " * 20_000]
DOCS = "doc_id long, text string, score double, ids string, lang string"


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def prose(rng, n, syllables="ba do ke li mu ra so ti ve zu"):
    parts = syllables.split()
    return " ".join("".join(rng.choice(parts) for _ in range(rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Rows with clashing column names, repeated rows, a repeated id and a missing one."""
    rng = random.Random(3)
    texts = [prose(rng, rng.randint(3, 90)) for _ in range(60)]
    for k in range(12):  # near copies, some of them chained
        words = texts[k if k % 3 else max(k - 1, 0)].split()
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += [texts[5], texts[5].upper(), *ODD, *ODD]
    rows = [(k, t, 1.0, "kept", "xx") for k, t in enumerate(texts)]
    rows += [rows[7], (3, "another text under a used id", 1.0, "kept", None), (None, texts[8], None, None, None), (None, None, None, None, None)]
    table = spark.createDataFrame(rows, DOCS).repartition(3).cache()
    yield table
    table.unpersist(blocking=True)


def test_words_and_shingles_match_plain_python():
    texts = ["One two  three\tFOUR five", "", None, "a b", "x y z w x y z w", " lead", "ends\n"]
    column = pa.array(texts)
    data, offsets = text_bytes(column)
    begin, end, owner = word_spans(data, offsets)
    found = [(int(o), bytes(data[b:e]).decode()) for b, e, o in zip(begin, end, owner, strict=True)]
    assert found == [(k, w) for k, t in enumerate(texts) for w in WORDS.findall(t or "")]
    hashes, owner = word_hashes(column)
    assert len(set(hashes.tolist())) == len({w for t in texts for w in WORDS.findall(lowered(t))})
    _, owner = shingle_hashes(hashes, owner, len(texts), 4)
    assert np.bincount(owner, minlength=len(texts)).tolist() == [2, 0, 0, 1, 4, 1, 1]


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80)])
def test_near_duplicates_match_brute_force(docs, size, percent):
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    sets = []
    for _, text in rows:
        words = WORDS.findall(lowered(text))
        sets.append({tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set())
    root = list(range(len(rows)))
    for _ in rows:
        for a, one in enumerate(sets):
            for b, other in enumerate(sets):
                if one and 100 * len(one & other) >= percent * len(one | other):
                    root[a] = root[b] = min(root[a], root[b])
    ids = {}
    for k, (i, _) in enumerate(rows):
        if i is not None:
            ids[root[k]] = min(i, ids.get(root[k], i))
    expected = Counter((i, len(s), ids.get(root[k]) if s else i) for k, ((i, _), s) in enumerate(zip(rows, sets, strict=True)))
    assert Counter(map(tuple, jaccard.link_near_duplicates(docs, size, percent).collect())) == expected


def test_near_copies_of_a_text_with_many_copies_in_any_order(spark):
    rng = random.Random(8)
    text = prose(rng, 80)
    near = [" ".join([*text.split()[:-1], f"end{k}"]) for k in range(3)]
    rows = [*enumerate([text] * 25 + near), *((100 + k, prose(rng, 80)) for k in range(5))]
    rng.shuffle(rows)
    rows.sort(key=lambda r: r[0] == 0)  # the smallest id comes last
    found = jaccard.link_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), 5, 80).collect()
    assert {r.doc_id: r.component_id for r in found} == {k: 0 if k < 100 else k for k, _ in rows}


def test_one_document_of_each_group_stays(docs):
    kept = jaccard.drop_near_duplicates(docs, 4, 85)
    assert kept.columns == docs.columns
    found = Counter(r.doc_id for r in kept.collect())
    groups = {(r.component_id if r.n_shingles else (r.doc_id, "empty")) for r in jaccard.link_near_duplicates(docs, 4, 85).collect()}
    assert sum(found.values()) == len(groups) + 1  # two unlinked texts have the id 3
    assert found[3] == 2 and found[5] == 1 and found[72] == found[73] == 0


def test_ngrams_of_several_sets_are_found_in_little_memory():
    rng = np.random.default_rng(2)
    sets = np.zeros(2_000, jaccard._SET)
    sets["key"] = np.arange(len(sets)) // 2  # each set is sent twice
    owner = np.repeat(np.arange(len(sets), dtype=np.int32), 200)
    grams = rng.integers(0, 1 << 20, len(owner)).astype(np.uint64)
    none = np.empty(0, np.uint64)
    tracemalloc.start()
    found, values = jaccard._held_by_several(sets, owner, grams, none, none)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40 * len(grams)  # bytes; sorting all at once takes 65 each
    pairs = set(zip(sets["key"][owner].tolist(), grams.tolist(), strict=True))
    holders = Counter(gram for _, gram in pairs)
    expected = sorted(pair for pair in pairs if holders[pair[1]] > 1)
    assert sorted(zip(found["key"].tolist(), (values & jaccard._TOKEN_MASK).tolist(), strict=True)) == expected


def test_tree_join_connects_what_all_pairs_connect():
    rng = np.random.default_rng(1)
    sets = [np.sort(rng.choice(60, rng.integers(5, 40), replace=False)) for _ in range(50)]
    sets += [s[:-1] for s in sets[:20]]
    sizes = np.array([len(s) for s in sets])

    def groups(links):
        root = list(range(len(sets)))
        for _ in sets:
            for a, b in links:
                root[a] = root[b] = min(root[a], root[b])
        return root

    every = [(a, b) for a in range(len(sets)) for b in range(len(sets)) if 100 * len(np.intersect1d(sets[a], sets[b])) >= 80 * len(np.union1d(sets[a], sets[b]))]
    assert groups(jaccard.tree_join(sets, sizes, sets, sizes, 80, step=4)) == groups(every)


def test_bpe_is_that_of_the_tokenizer(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, vocabulary = Tokenizer.from_file(path), bpe.read_vocabulary(path)
    extra = ["it's  we'll\n\n\n x<|endoftext|> y <|endoftext|>", "tab\t\ttab \x1c\x85　 end  ", "１２³ ½ a1b2", " ".join(f"w{k}" for k in range(70_000))]
    more = docs.union(docs.sparkSession.createDataFrame([(900 + k, t, None, None, None) for k, t in enumerate(extra)], DOCS))
    encoded = bpe.encode(more, vocabulary)
    assert dict(encoded.dtypes)["ids"] == "array<int>" and len(encoded.columns) == len(docs.columns)
    for row in bpe.decode(encoded.withColumn("again", F.col("ids")), vocabulary).collect():
        assert row.again == tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == (row.text or "")
    row = bpe.token_digests(more.filter("doc_id = 900"), vocabulary).first()
    ids = tokenizer.encode(extra[0], add_special_tokens=False).ids
    assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())


def test_token_digests_hand_texts_over_in_small_batches(spark, docs, scratch_dir):
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    batch_bytes = "spark.sql.execution.arrow.maxBytesPerBatch"
    for chosen, used in ((None, "2m"), ("1m", "1m")):
        session = spark.newSession()
        if chosen:
            session.conf.set(batch_bytes, chosen)
        assert queries.token_digests(session, scratch_dir).count() == docs.count()
        assert session.conf.get(batch_bytes) == used


def test_word_piece_counts_are_those_of_greedy_splitting(docs):
    vocabulary = bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    known = set(wordpieces.read_pieces(vocabulary))
    longest = max(map(len, known))

    def greedy(word):
        symbols, count = (*word.encode(), 256), 0
        while symbols and symbols != (256,):
            length = next(n for n in range(min(longest, len(symbols)), 0, -1) if symbols[:n] in known)
            symbols, count = symbols[length:], count + 1
        return count

    for row in wordpieces.count_pieces(docs.filter("text is null or length(text) < 10000"), vocabulary).collect():
        words = re.findall(r"[a-z\x80-\U0010ffff]+|[0-9]|[^\sa-z0-9\x80-\U0010ffff]+", (row.text or "").lower())
        assert (row.n_words, row.n_pieces) == (len(words), sum(map(greedy, words)))


def test_pieces_that_fail_late_and_unknown_words():
    spell = lambda *words: [tuple(w.encode()) for w in words]
    counter = wordpieces.PieceCounter(spell("a", "b", "ab", "abcd", "bc", "d"))
    data = np.frombuffer(b"abcabcdabbcdabx", np.uint8)
    # "abc" can't go on after "ab"; "abcd" is one piece; then "ab", "bc", "d"; "abx" is unknown.
    assert counter.count(data, np.array([0, 3, 7, 12]), np.array([3, 7, 12, 15])).tolist() == [1, 1, 3, 1]


def test_leaks_are_found_with_their_edits(spark):
    rng = random.Random(9)
    items = [prose(rng, 30, "ga he jo ny pi qua rex shu wol") for _ in range(5)]
    clean = [prose(rng, 200) for _ in range(20)]
    edited = items[1][:40] + "x" + items[1][42:100] + items[1][103:]
    texts = [*clean, f"{clean[0]} {items[0].upper()} {clean[1]}", f"é {clean[2]}\n{edited}", items[2], items[3][:60], None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    # The item list repeats one row and holds a null, an empty and a too short text.
    benchmark = spark.createDataFrame([*enumerate(items), (0, items[0]), (8, None), (9, ""), (10, "short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in leaks.leaked_documents(docs, benchmark).collect()}
    assert set(found) == {(20, 0), (21, 1), (22, 2)}
    first, second = found[20, 0], found[21, 1]
    assert texts[20][first.start : first.start + first.length] == items[0].upper() and first.distance == 0
    assert texts[21][second.start : second.start + second.length] == edited and 0 < second.distance <= 5
    assert leaks.leaked_documents(docs, benchmark.limit(0)).count() == leaks.leaked_documents(docs.limit(0), benchmark).count() == 0


@pytest.mark.parametrize("length", [60, 100, 200, 340, 600, 1500])
def test_edited_items_of_any_length_are_found(length):
    rng = random.Random(length)
    items = [prose(rng, length, "ga he jo ny pi qua rex shu wol")[:length].strip() for _ in range(50)]
    texts = []
    for item in items:
        edited = list(item)
        for _ in range(leaks.allowed_edits(len(item))):
            at = rng.randrange(len(edited))
            edited[at : at + rng.randint(0, 1)] = rng.choice(["", "x", " "])
        texts.append(f"{prose(rng, 20)} {''.join(edited)} {prose(rng, 20)}")
    found = leaks.LeakIndex(list(range(50)), [i.encode() for i in items]).find(pa.array(texts))
    assert sum([r["item_id"] for r in own] == [k] for k, own in enumerate(found)) >= 49


def test_items_that_begin_with_signs_are_found():
    items = ['"(quoted words) here', "!!! ??? $$$", "-" * 30 + "=+" * 20, "... [1] see below"]
    texts = [f"so{gap}{item} it is" for item in items for gap in (" ", " (")]
    found = leaks.LeakIndex([0, 1, 2, 3], [i.encode() for i in items]).find(pa.array(texts))
    assert [[(r["item_id"], r["start"], r["length"], r["distance"]) for r in own] for own in found] == [
        [(k, 2 + gap, len(item), 0)] for k, item in enumerate(items) for gap in (1, 2)
    ]


def test_edit_distance_of_the_best_part():
    def plain(pattern, text):
        row = [0] * (len(text) + 1)
        for a in pattern:
            last, row = row, [row[0] + 1]
            for k, b in enumerate(text):
                row.append(min(last[k] + (a != b), last[k + 1] + 1, row[k] + 1))
        return min(row)

    rng = random.Random(4)
    for _ in range(200):
        pattern, text = (bytes(rng.choices(b"abc", k=rng.randint(1, n))) for n in (12, 30))
        assert leaks.infix_distance(pattern, text, 99)[0] == plain(pattern, text)


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(300, 16)).round(3)
    vectors[100:130] = vectors[100]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(400, None), (401, []), (402, [0.0] * 16), (403, [float("nan")] * 16), (404, [None] * 16), (405, [float("inf")] * 16), (None, [1.0] * 16), rows[0]]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>")
    found = neighbours.nearest_vectors(table, table.filter("vec_id % 50 = 0"), n_pivots=64, length=32, block_rows=150).orderBy("query_id", "rank").collect()
    unit = np.array([np.float32(v) for v in vectors], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    for query in range(0, 300, 50):
        score = np.round(unit @ unit[query], 9)
        score[query] = -2
        expected = np.lexsort((np.arange(300), -score))[:5].tolist()
        assert [r.vec_id for r in found if r.query_id == query] == expected
    assert {r.query_id for r in found} == set(range(0, 300, 50))
    assert neighbours.nearest_vectors(table.limit(0), table).count() == 0


def test_likelihoods_match_exact_counts(docs):
    held_out = F.coalesce(F.col("doc_id") % 7 == 2, F.lit(False))
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    words = [[*WORDS.findall(lowered(t)), None] for _, t in rows]
    counts = Counter(w for (i, _), own in zip(rows, words, strict=True) if i is None or i % 7 != 2 for w in own)
    total = sum(counts.values())
    base = lambda own: sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
    expected = sorted((-1 if i is None else i, len(own), sum(w in counts for w in own), total, round(base(own), 6)) for (i, _), own in zip(rows, words, strict=True))
    found = perplexity.score_documents(docs, held_out).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found) == expected
    assert all(r.score < 0 and math.isfinite(r.score) for r in found)
    assert perplexity.score_documents(docs.limit(0), held_out).count() == 0


def test_languages_are_told_apart(spark):
    rng = random.Random(5)
    syllables = {"aa": "ba do ke li mu", "bb": "tsch ung er ein ß", "cc": "é eau oi que ment"}
    rows = [(k, prose(rng, 12, syllables[lang]), lang) for k, lang in enumerate(list(syllables) * 40)]
    rows += [(500 + k, t, "aa" if k % 2 else None) for k, t in enumerate(ODD)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs.filter("doc_id % 4 > 0"))
    found = {r.doc_id: r for r in language.predict_language(docs, model).collect()}
    assert all(found[k].lang_pred == found[k].lang for k in range(0, 120, 4))
    assert [found[500 + k].lang_pred for k in (0, 1, 2, 5)] == ["und"] * 4
    assert all(0 <= r.score <= 1 for r in found.values())
    empty = language.train(docs.limit(0))
    assert {r.lang_pred for r in language.predict_language(docs, empty).collect()} == {"und"}


def test_a_rare_language_keeps_its_statistics(spark):
    rng = random.Random(7)
    rare = [prose(rng, 20, "tsch ung er ein ß") for _ in range(4)]
    docs = spark.createDataFrame([(prose(rng, 2000), "aa") for _ in range(20)] + [(t, "bb") for t in rare[1:]], "text string, lang string")
    model = language.train(docs, max_codes=1000)
    assert model.languages == ["aa", "bb"] and np.argmin(model.code_lengths(pa.array([rare[0]]))) == 1
    codes = np.array([int.from_bytes(b"abcd", "big"), int.from_bytes(b"wxyz", "big")])
    model = language.build_model(np.array(["aa", "bb"], object), codes, np.array([1000.0, 2.0]), max_contexts=1)
    assert (model.node >= len(np.unique(model.symbol)) + 2).sum() == 2  # one context for each language


def test_quality_holds_on_documents_not_learned_from(spark):
    rng = random.Random(6)
    texts = [prose(rng, 40).capitalize() + "." if k % 3 else " | ".join(prose(rng, 20).upper().split()) + " !!" for k in range(240)]
    docs = spark.createDataFrame([*enumerate(texts), *((900 + k, t) for k, t in enumerate(ODD))], "doc_id long, text string")
    labels = [(k, int(k % 3 > 0)) for k in range(240)]
    table = spark.createDataFrame([*labels, labels[0], (None, 1), (5, None), (7777, 0)], "doc_id long, quality int")
    model = quality.train(docs.filter("doc_id % 4 > 0"), table, n_waves=64)
    found = {r.doc_id: r.score for r in quality.score_quality(docs, model).collect()}
    assert all((found[k] >= 0.5) == (k % 3 > 0) for k in range(0, 240, 4))
    assert len(found) == docs.count() and all(0 <= s <= 1 for s in found.values())
    assert quality.train(docs, table.limit(0)) is None
    assert {r.score for r in quality.score_quality(docs, None).collect()} == {0.5}


def test_calibration_never_falls():
    levels, shares = quality.isotonic(np.array([1.0, 2.0, 3.0, 4.0]), np.array([0.0, 1.0, 0.0, 1.0]))
    assert levels.tolist() == [1.0, 2.5, 4.0] and shares.tolist() == [0.0, 0.5, 1.0]


def test_licences_by_sentences_in_order(spark):
    texts = [
        "Some text\nReleased under the MIT License.\nmore", "Licensed under the Apache\nLicense, Version 2.0.", "the mit licence is fine", None, "",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by"
        " the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "You can redistribute it. This program is free software.",
    ]
    docs = spark.createDataFrame([*enumerate(texts), (0, texts[0])], "doc_id long, text string")
    assert sorted(map(tuple, licences.find_licences(docs).collect())) == [(0, "MIT"), (1, "Apache-2.0"), (5, "GPL-3.0-or-later")]


def test_usual_statements_and_notices_of_common_licences(spark):
    free = "Foo is free software; you can redistribute it and/or\n * modify it under the terms of the GNU {} Public License as published by the Free Software Foundation; either\n * version {} of the License, or (at your option) any later version."
    expected = [
        ("This project is licensed under the MIT License.", "MIT"),
        ("This project is licensed under the MIT License - see the LICENSE file for details.", "MIT"),
        ("# Foo\nReleased under MIT", "MIT"),
        ("The code is distributed under the terms of the Apache License 2.0.", "Apache-2.0"),
        ("Licensed under the Apache License, Version 2.0 (the \"License\");\nyou may not use this file", "Apache-2.0"),
        ("Foo is available under the 3-clause BSD licence.", "BSD-3-Clause"),
        ("Licensed under GPLv2+.", "GPL-2.0-or-later"),
        ("This work is licensed under the GNU General Public License, version 3.", "GPL-3.0"),
        ("It is released under the GNU Lesser General Public License v2.1 or later.", "LGPL-2.1-or-later"),
        ("Licensed under the AGPL-3.0 license.", "AGPL-3.0"),
        (free.format("Lesser General", "2.1"), "LGPL-2.1-or-later"),
        (free.format("Affero General", "3"), "AGPL-3.0-or-later"),
        ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy", "MPL-2.0"),
        ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that"
         " the above copyright notice and this permission notice appear in all copies.", "ISC"),
        ("This is free and unencumbered software released into the public domain.", "Unlicense"),
        ("This dataset is published under CC0 1.0 Universal.", "CC0-1.0"),
        ("Licensed under CC BY-NC 4.0", "CC-BY-NC-4.0"),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "CC-BY-SA-4.0"),
        ("This project is not licensed under the MIT License.", None),
        ("If your code is licensed under the MIT License, tell us.", None),
    ]
    docs = spark.createDataFrame([(k, text) for k, (text, _) in enumerate(expected)], "doc_id long, text string")
    assert sorted(map(tuple, licences.find_licences(docs).collect())) == [(k, name) for k, (_, name) in enumerate(expected) if name]


BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
{}
THIS SOFTWARE IS PROVIDED BY {} "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."""
ENDORSE = "may be used to endorse or promote products derived from\n this software without specific prior written permission.\n"


def test_licences_with_any_owner_choices_fields_and_titles(spark):
    """The owners are made up for the test."""
    holders = "THE COPYRIGHT HOLDERS AND CONTRIBUTORS"
    expected = [
        (BSD.format("", holders), {"BSD-2-Clause"}),
        (BSD.format("", "ACME INC."), {"BSD-2-Clause"}),
        (BSD.format("3. Neither the name of Acme Inc. nor the names of its contributors " + ENDORSE, holders), {"BSD-3-Clause"}),
        (BSD.format("3. Neither the name of the University nor the names of its\n contributors " + ENDORSE, "THE REGENTS"), {"BSD-3-Clause"}),
        (BSD.format("3. The name of the author may not be used to endorse or promote products derived from this software without specific prior written permission.", holders), {"BSD-3-Clause"}),
        (BSD.format("3. You must send us a postcard.", holders), set()),
        ("# SPDX-License-Identifier: MIT\nimport os", {"MIT"}), ("SPDX-License-Identifier: (MIT OR Apache-2.0)", {"MIT", "Apache-2.0"}),
        ("// SPDX-License-Identifier: GPL-2.0-or-later", {"GPL-2.0-or-later"}), ("Name: foo\nLicense: MIT\nVersion: 2", {"MIT"}),
        ("The MIT License (MIT)\n\nCopyright (c) 2020 Acme", {"MIT"}), ("Dual licensed under MIT or Apache-2.0.", {"MIT", "Apache-2.0"}),
        ("It is licensed under the GPL v2 or later and the MIT license.", {"GPL-2.0-or-later", "MIT"}),
        ("                                 Apache License\n                           Version 2.0, January 2004\n                        http://www.apache.org/licenses/", {"Apache-2.0"}),
        ("                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n", {"GPL-3.0"}),
        ("Please choose a license: a good one. The license of this or that.", set()),
    ]
    docs = spark.createDataFrame([(k, t) for k, (t, _) in enumerate(expected)], "doc_id long, text string")
    found = {(r.doc_id, r.licence) for r in licences.find_licences(docs).collect()}
    assert found == {(k, name) for k, (_, names) in enumerate(expected) for name in names}


def test_snapshots_give_way_to_the_longest_log(spark):
    # Made-up chat turns.
    turns = [("user", "hi"), ("assistant", "hello"), ("user", "bye <|im_end|>"), ("assistant", None)]
    logs = {1: turns[:2], 2: turns, 3: turns, 4: turns[:3], 5: [turns[0], ("assistant", "else")], 6: turns[1:]}
    rows = [(i, k, role, text, "x") for i, own in logs.items() for k, (role, text) in enumerate(own)]
    rows += [rows[0], rows[3], (None, 0, "user", "lost", "x"), (7, None, None, "no number", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, n_turns string")
    found = {r.conv_id: r for r in chat.render_chats(table).collect()}
    assert {i: (r.n_turns, r.n_copies) for i, r in found.items()} == {2: (4, 2), 5: (2, 1), 6: (3, 1), 7: (1, 1)}
    assert found[5].text == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nelse<|im_end|>\n"
    assert found[2].text.count("<|im_end|>") == 4 and "bye < |im_end|>" in found[2].text
    assert found[7].text == "<|im_start|>unknown\nno number<|im_end|>\n"
    assert chat.render_chats(table.limit(0)).count() == 0


def test_pipeline_keeps_columns_and_clean_documents(spark):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("_score", F.lit("kept")).withColumn("_lang", F.lit(1))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
    assert corpus_pipeline.run(spark, folder).columns == ["doc_id", "n_tokens", "ids"]


def test_each_stage_drops_what_it_is_for(spark):
    """Texts made up for the test, none of which names its language."""
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    item = spark.read.parquet(f"{folder}/benchmark.parquet").first()["text"]
    rng = random.Random(4)
    clean = [prose(rng, 60) for _ in range(4)]
    texts = [*clean, clean[1], f"{clean[2]} end", f"{prose(rng, 20)} {item} {prose(rng, 20)}", "12 345 !!", "", None]
    docs = spark.createDataFrame([(k, t, None) for k, t in enumerate(texts)], "doc_id long, text string, lang string")
    stages = dict(corpus_pipeline.STAGES)
    left = lambda name: {r.doc_id for r in stages[name](spark, docs, folder).collect()}
    assert left("language") == set(range(7))
    assert left("near duplicates") == set(range(10)) - {4, 5}
    assert left("benchmark leaks") == set(range(10)) - {6}
