"""Which licences a text carries, told from the sentences of licence notices and their order.

Each known sentence has a number. A text becomes the sequence of its sentences' numbers, and a licence
is present where its sentences follow one another in that sequence, with no unknown sentence between.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What follows "licensed under" in short statements, without the words in ``_FILLERS`` and a last zero.
NAMES: dict[str, list[str]] = {
    "MIT": ["mit", "expat", "mit x11", "x11 mit"],
    "Apache-2.0": ["apache 2", "asl 2"],
    "BSD-2-Clause": ["bsd 2 clause", "2 clause bsd", "simplified bsd", "freebsd"],
    "BSD-3-Clause": ["bsd 3 clause", "3 clause bsd", "new bsd", "modified bsd", "revised bsd"],
    "ISC": ["isc"],
    "MPL-2.0": ["mozilla 2", "mpl 2"],
    "EPL-2.0": ["eclipse 2", "epl 2"],
    "BSL-1.0": ["boost 1", "bsl 1"],
    "Zlib": ["zlib"],
    "Unlicense": ["unlicense"],
    "CC0-1.0": ["cc0", "cc0 1", "creative commons zero", "creative commons zero 1", "creative commons cc0", "creative commons cc0 1"],
}
_GNU = [
    ("GPL", "2.0", "general"), ("GPL", "3.0", "general"), ("AGPL", "3.0", "affero general"),
    ("LGPL", "2.0", "library general"), ("LGPL", "2.1", "lesser general"), ("LGPL", "3.0", "lesser general"),
]
for _family, _version, _long in _GNU:
    _number = _version.removesuffix(".0").replace(".", " ")
    _own = [f"{name} {_number}" for name in (_family.lower(), _long)]
    NAMES[f"{_family}-{_version}"] = [f"{name}{only}" for name in _own for only in ("", " only")]
    NAMES[f"{_family}-{_version}-or-later"] = [f"{name} {later}" for name in _own for later in ("or later", "or any later", "or at your option any later")]
for _terms, _long in {
    "BY": "attribution", "BY-SA": "attribution sharealike", "BY-NC": "attribution noncommercial", "BY-ND": "attribution noderivatives",
    "BY-NC-SA": "attribution noncommercial sharealike", "BY-NC-ND": "attribution noncommercial noderivatives",
}.items():
    for _number in ("3", "4"):
        _plain = _terms.lower().replace("-", " ")
        NAMES[f"CC-{_terms}-{_number}.0"] = [f"{name} {_number}" for name in (f"cc {_plain}", f"creative commons {_plain}", f"creative commons {_long}")]

#: Version and date below the title of a full GNU licence text.
_DATES = {
    "GPL-2.0": "version 2 june 1991", "GPL-3.0": "version 3 29 june 2007", "AGPL-3.0": "version 3 19 november 2007",
    "LGPL-2.0": "version 2 june 1991", "LGPL-2.1": "version 2 1 february 1999", "LGPL-3.0": "version 3 29 june 2007",
}

#: Notices as sentences in lower case, with single spaces between words and no signs. Each list is
#: one rule: its sentences in order. A licence can have several rules.
RULES: list[tuple[str, list[str]]] = [
    *[(licence, [f"under {names[0]}"]) for licence, names in NAMES.items()],
    ("MIT", [
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"
        " the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish"
        " distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject"
        " to the following conditions",
        "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    ]),
    *[
        (f"{short}-{version}-or-later", rule)
        for short, version, name in _GNU
        for number in dict.fromkeys((version.replace(".", " "), version.removesuffix(".0").replace(".", " ")))
        for terms in [f"you can redistribute it and or modify it under the terms of the gnu {name} public license as published by the free software foundation"]
        for later in [f"either version {number} of the license or at your option any later version"]
        for rule in ([f"{terms} {later}"], [terms, later])
    ],
    *[
        (f"{short}-{version}", [
            f"you can redistribute it and or modify it under the terms of the gnu {name} public license version {version.removesuffix('.0').replace('.', ' ')}"
            " as published by the free software foundation"
        ])
        for short, version, name in _GNU
    ],
    *[(f"{short}-{version}", [f"gnu {name} public license", _DATES[f"{short}-{version}"]]) for short, version, name in _GNU],
    ("Apache-2.0", ["apache license", "version 2 0 january 2004"]),
    ("MIT", ["the mit license mit"]),
    ("MPL-2.0", ["this source code form is subject to the terms of the mozilla public license v", "2 0"]),
    ("ISC", [
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the"
        " above copyright notice and this permission notice appear in all copies"
    ]),
    ("ISC", [
        "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the"
        " above copyright notice and this permission notice appear in all copies"
    ]),
    ("Unlicense", ["this is free and unencumbered software released into the public domain"]),
    ("CC0-1.0", [
        "to the extent possible under law the author s have dedicated all copyright and related and neighboring rights to this software to the"
        " public domain worldwide"
    ]),
    ("BSD-2-Clause", [
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
        "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
        "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the"
        " documentation and or other materials provided with the distribution",
        "this software is provided by the copyright holders and contributors as is and any express or implied warranties including but not"
        " limited to the implied warranties of merchantability and fitness for a particular purpose are disclaimed",
    ]),
    ("BSD-3-Clause", [
        "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the"
        " documentation and or other materials provided with the distribution",
        "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from"
        " this software without specific prior written permission",
    ]),
    ("BSD-3-Clause", [
        "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the"
        " documentation and or other materials provided with the distribution",
        "the name of the author may not be used to endorse or promote products derived from this software without specific prior written permission",
    ]),
]
_NUMBERS = {s: str(k) for k, s in enumerate(dict.fromkeys(chain.from_iterable(r for _, r in RULES)))}
#: All names of a licence share the number of its short statement.
_KNOWN = _NUMBERS | {f"under {name}": _NUMBERS[f"under {names[0]}"] for names in NAMES.values() for name in names}

#: "This project is licensed under the terms of the ... license, see LICENSE for details"
_STATEMENT = (
    r"^(?!(?:if|when|unless|whether|where) )(?:(?:[^ ]+ ){1,8}?(?:is|are) )?(?:(?:free software|open source|also|now|made|dual|freely) )*"
    r"(?:licensed|released|distributed|redistributable|available|published|provided|covered) under (?:the )?(?:terms (?:and conditions )?of )?"
    r"(.{1,120}?)(?: (?:the license|(?:see|as found|found|which|a copy) .*))?$"
)
_FILLERS = r" (?:the|an?|gnu|public|software|license|version|v|international|unported|universal)(?= |$)"
#: A field that names the licence at the start of a line.
_FIELD = r"(?im)^(\W*)(?:SPDX-License-Identifier|Licen[sc]e)\s*:\s*\(?"
#: The dot of an owner's name inside a sentence.
_DOT = r"(?i)\b(inc|ltd|corp|co|l\.l\.c)\.(?=,?\s+(?:nor|and|or|[^\w\s]*as\s+is)\b)"
#: Names of owners that a notice has room for, and what stands for them in the rules.
_OWNERS = [
    (r"^neither the names? of .{1,200}? nor the names? of (?:its |their |any |other |the )*contributors ", "neither the name of the copyright holder nor the names of its contributors "),
    (r"^the names? of (?!the author ).{1,200}? may not be used to endorse ", "the name of the author may not be used to endorse "),
    (r"^this software is provided by .{1,200}? as is and any express ", "this software is provided by the copyright holders and contributors as is and any express "),
]
#: Between two licences to choose from, but not before "or later".
_CHOICE = r" (?:or|and)(?! (?:later|any later|at your option|or)(?: |$)) "
#: Every known sentence holds one of these words; texts without them need no further look.
_SIGNS = r"(?i)licen[sc]e|permission|redistribut|copyright|public\s+domain|(?:released|distributed|available|published|provided|covered)\s+under"
#: Sentences end at a sign before white space; list marks such as "2." or "*" before them do not count.
_ENDS = r"[.!?:;]+(?=\s|$)"


def _short(statement: Column) -> Column:
    """``under`` and the bare name of the licence in a short statement."""
    name = F.regexp_replace(F.regexp_replace(statement, _STATEMENT, "under $1"), r"(?<=gpl| )v(?=\d)", " ")
    return F.regexp_replace(F.regexp_replace(F.regexp_replace(name, " +", " "), _FILLERS, ""), r" 0(?= or | and | only|$)", "")


def _known_sentences(text: Column) -> Column:
    """The numbers of the sentences in ``text``, in order, each between commas; unknown ones are ``?``."""
    known = F.create_map(*[F.lit(x) for pair in _KNOWN.items() for x in pair])

    def plain_words(sentence: Column) -> Column:
        later = F.regexp_replace(F.lower(sentence), r"(?<=\d)\+", " or later ")
        plain = F.regexp_replace(F.trim(F.regexp_replace(later, r"[^\p{L}\p{N}]+", " ")), "licence", "license")
        for pattern, owner in _OWNERS:
            plain = F.regexp_replace(plain, pattern, owner)
        return plain

    def number(plain: Column) -> Column:
        short = _short(plain)
        choices = F.transform(F.split(F.substr(short, F.lit(7)), _CHOICE), lambda name: F.try_element_at(known, F.concat(F.lit("under "), name)))
        named = F.coalesce(F.try_element_at(known, short), F.nullif(F.array_join(choices, ","), F.lit("")))
        return F.coalesce(F.try_element_at(known, plain), F.when(plain.rlike(_STATEMENT), named), F.lit("?"))

    # List marks such as "2." or "(b)" are no sentences.
    sentences = F.filter(F.transform(F.split(text, _ENDS), plain_words), lambda plain: F.length(plain) > 2)
    return F.concat(F.lit(","), F.array_join(F.transform(sentences, number), ","), F.lit(","))


def find_licences(docs: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id, licence``: one row for each licence whose notice a document carries.

    Line ends are tried both as ends of sentences and as spaces, since notices stand on lines of
    their own or run over several. Null and empty texts carry none; rows that repeat give one row.
    """
    likely = docs.filter(F.col(text).rlike(_SIGNS)).select("doc_id", F.regexp_replace(F.regexp_replace(text, _FIELD, "$1licensed under "), _DOT, "$1").alias("text"))
    sequences = likely.select(
        "doc_id",
        F.explode(F.array(_known_sentences(F.regexp_replace("text", r"\R+", ". ")), _known_sentences(F.regexp_replace("text", r"\R+", " ")))).alias("sequence"),
    ).filter(F.col("sequence").rlike("[0-9]"))
    matches = [F.when(F.contains("sequence", F.lit(f",{','.join(_NUMBERS[s] for s in rule)},")), F.lit(name)) for name, rule in RULES]
    return sequences.select("doc_id", F.explode(F.array_compact(F.array(*matches))).alias("licence")).distinct()
