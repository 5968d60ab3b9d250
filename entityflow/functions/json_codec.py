"""JSON decoding and encoding of requests, model responses and results.

All of these are plain ``Column -> Column`` expressions, so they run inside
whole-stage code generation on tables and streams alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from entityflow.schemas import INFERENCE_SCHEMA, REQUEST_SCHEMA, RESULT_FIELDS

_CORRUPT = "_corrupt_record"

_REQUEST_PARSE_SCHEMA = StructType(REQUEST_SCHEMA.fields + [StructField(_CORRUPT, StringType(), True)])
_INFERENCE_PARSE_SCHEMA = StructType(INFERENCE_SCHEMA.fields + [StructField(_CORRUPT, StringType(), True)])
_PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


# A bare number, and all before it back to the previous one; strings are skipped whole.
_NEXT_NUMBER = r'(?s)\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-])*+)(-?[0-9][0-9.eE+-]*+)'
_NUMBER_TEXT = r"\A-?[0-9]+(?:\.[0-9]+)?(?:E-?[0-9]+)?\z"


def _is_one_value(text: Column) -> Column:
    """Whether the text is one JSON value and nothing else; the parser itself stops reading after the first.

    As a list of its own it must have one element, and two with another behind it. A text that ends
    the list early gives the same number both times.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    followed = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    return F.coalesce(alone & followed, F.lit(False))


def as_text(col: Column) -> Column:
    """Bytes as UTF-8 text; null stays null."""
    return col.cast("string")


def parse_request(value: Column) -> Column:
    """Parse a request JSON text into ``struct<uuid, text, lang, malformed>``.

    A value is malformed when it is null, empty or anything but one JSON
    object. Field names are case-sensitive, unknown fields are ignored and a
    non-string value keeps its JSON text, numbers as they were written.
    Malformed values give null fields.
    """
    parsed = F.from_json(value, _REQUEST_PARSE_SCHEMA, _PARSE_OPTIONS)
    malformed = parsed.isNull() | parsed[_CORRUPT].isNotNull() | ~_is_one_value(value)
    # The parser writes 1.10 as 1.1. Values that look like numbers are read again, with all numbers put in quotes.
    quoted = F.from_json(F.regexp_replace(value, _NEXT_NUMBER, '$1"$2"'), _REQUEST_PARSE_SCHEMA, _PARSE_OPTIONS)

    def field(name: str) -> Column:
        as_written = F.when(parsed[name].rlike(_NUMBER_TEXT), quoted[name]).otherwise(parsed[name])
        return F.when(~malformed, as_written).alias(name)

    return F.struct(field("uuid"), field("text"), field("lang"), malformed.alias("malformed"))


def parse_inference(body: Column) -> Column:
    """Parse a model-service response into the inference record plus ``malformed``.

    ``malformed`` is true when the body is null or not one JSON object; then
    every other field is null. A field of the wrong type becomes null without
    discarding the rest of the record. Integer milliseconds widen to double.
    """
    parsed = F.from_json(body, _INFERENCE_PARSE_SCHEMA, _PARSE_OPTIONS)
    # A corrupt marker alone can mean a single mistyped field; only then is
    # the (rare) second look at the outer object needed.
    malformed = F.when(parsed.isNull() | ~_is_one_value(body), F.lit(True)).when(
        parsed[_CORRUPT].isNull(), F.lit(False)
    ).otherwise(F.json_object_keys(body).isNull() | ~F.rlike(body, F.lit(r'^\s*\{\s*["}]')))
    keep = ~malformed
    return F.struct(
        *[F.when(keep, parsed[f.name]).alias(f.name) for f in INFERENCE_SCHEMA.fields],
        malformed.alias("malformed"),
    )


def result_struct(
    ner: Column,
    ts_start: Column,
    ts_end: Column,
    process_time: Column,
    uuid: Column,
    lang: Column,
    error_message: Column,
) -> Column:
    """The result record, with fields in wire order."""
    cols = [ner, ts_start, ts_end, process_time, uuid, lang, error_message]
    return F.struct(*[c.alias(n) for c, n in zip(cols, RESULT_FIELDS)])


def encode_result(result: Column) -> Column:
    """Compact JSON of a result record: nulls left out, ``[]`` kept, 12 ms as ``12.0``.

    Spark writes long call times with an exponent; they are written out. Quotes
    inside strings are escaped, so the pattern meets the member itself only.
    """
    exponent = F.lit(r'(?<="process_time":)-?[0-9.]+E-?[0-9]+')

    def written_out(text: Column) -> Column:
        plain = F.regexp_substr(text, exponent).try_cast("decimal(38,20)").cast("string")
        rewritten = F.regexp_replace(text, exponent, F.regexp_replace(plain, r"(\.[0-9]+?)0+$", "$1"))
        # Finding the name is quicker than the search for an exponent, and records without a time have none.
        return F.coalesce(F.when(text.contains('"process_time":'), rewritten), text)

    # A one-element list binds the text, so the record is encoded once.
    return F.transform(F.array(F.to_json(result)), written_out)[0]


def error_class(message: Column) -> Column:
    """Text before the first ``": "`` of an error message, or the whole message."""
    return F.substring_index(message, ": ", 1)
