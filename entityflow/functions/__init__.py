"""Column-level building blocks: JSON codecs, entity-list operations, rules, time parts."""

from entityflow.functions.entities import (
    count_only_in,
    dedup_entities,
    entity_texts,
    jaccard,
    xxhash_fraction,
)
from entityflow.functions.json_codec import (
    as_text,
    encode_result,
    error_class,
    parse_inference,
    parse_request,
    result_struct,
)
from entityflow.functions.rules import rule_mentions
from entityflow.functions.timeparts import seconds_between, utc_date, utc_hour

__all__ = [
    "as_text",
    "count_only_in",
    "dedup_entities",
    "encode_result",
    "entity_texts",
    "error_class",
    "jaccard",
    "parse_inference",
    "parse_request",
    "result_struct",
    "rule_mentions",
    "seconds_between",
    "utc_date",
    "utc_hour",
    "xxhash_fraction",
]
