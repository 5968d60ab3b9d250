"""Where in its request text each entity of a model response stands.

Responses list entities in text order but without positions. Each one is
looked up after the end of the one before, which no column function can do,
so a small function per text runs in a pandas UDF.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entityflow.context import ship_package
from entityflow.operators.messages import decode_requests, distinct_messages
from entityflow.operators.responses import chosen_responses
from entityflow.schemas import MESSAGE_ID

# White space that a model may return as a plain space.
_AS_SPACE = str.maketrans("\t\n\r", "   ")


def _in_word(text: str, place: int) -> bool:
    """Whether a letter or digit stands at ``place``; nothing stands outside the text."""
    return 0 <= place < len(text) and unicodedata.category(text[place])[0] in "LN"


def entity_starts(text: str | None, entities: list[str | None]) -> list[int | None]:
    """Where each entity starts in ``text``: its first whole-word place after the previous one found."""
    if text is None:
        return [None] * len(entities)
    plain, end = text.translate(_AS_SPACE), 0
    starts: list[int | None] = []
    for entity in entities:
        start = -1
        if entity:
            wanted = entity.translate(_AS_SPACE)
            start = plain.find(wanted, end)
            # A space stands for other white space, but not the other way round.
            while start >= 0 and (
                _in_word(text, start - 1)
                or _in_word(text, start + len(entity))
                or (wanted != entity and any(a not in (b, " ") for a, b in zip(entity, text[start:])))
            ):
                start = plain.find(wanted, start + 1)
        starts.append(start if start >= 0 else None)
        end = start + len(entity) if start >= 0 else end
    return starts


def _located(text: Column, entities: Column) -> Column:
    def locate(texts: pd.Series, lists: pd.Series) -> pd.Series:
        return pd.Series([None if x is None else entity_starts(t, list(x)) for t, x in zip(texts, lists)], dtype=object)

    return F.pandas_udf(locate, "array<int>")(text, entities)


def entity_span_index(outputs: DataFrame, messages: DataFrame) -> DataFrame:
    """One row per mention of each message's chosen response, with the characters it covers in the text.

    ``start_char`` and ``end_char`` (exclusive) count code points from 0. Both
    are null for a mention that is not in the text, or when there is no text.
    Spans of a message never overlap.
    """
    ship_package(outputs.sparkSession)
    texts = distinct_messages(decode_requests(messages).select(*MESSAGE_ID, "text"))
    chosen = chosen_responses(outputs).select(*MESSAGE_ID, "ner").join(texts, MESSAGE_ID, "left")
    located = chosen.select(*MESSAGE_ID, "ner", _located(F.col("text"), F.col("ner.entity")).alias("starts"))
    mentions = located.select(*MESSAGE_ID, F.posexplode_outer(F.arrays_zip("ner", "starts")).alias("position", "m"))
    return mentions.where(F.col("position").isNotNull()).select(
        *MESSAGE_ID, F.col("position").cast("int").alias("position"), "m.ner.entity", "m.ner.category",
        F.col("m.starts").alias("start_char"), (F.col("m.starts") + F.length("m.ner.entity")).alias("end_char"),
    )
