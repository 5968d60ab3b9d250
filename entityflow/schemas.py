"""Record shapes shared by every job.

Field order is part of the wire format: results are serialised in the order of
``RESULT_SCHEMA``, where ``error_message`` comes last, while the inference
record keeps it second.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

REQUEST_SCHEMA = StructType(
    [
        StructField("uuid", StringType(), True),
        StructField("text", StringType(), True),
        StructField("lang", StringType(), True),
    ]
)

ENTITY_SCHEMA = StructType(
    [
        StructField("entity", StringType(), True),
        StructField("category", StringType(), True),
    ]
)

ENTITY_LIST = ArrayType(ENTITY_SCHEMA, True)

INFERENCE_SCHEMA = StructType(
    [
        StructField("ner", ENTITY_LIST, True),
        StructField("error_message", StringType(), True),
        StructField("ts_start", LongType(), True),
        StructField("ts_end", LongType(), True),
        StructField("process_time", DoubleType(), True),
    ]
)

RESULT_SCHEMA = StructType(
    [
        StructField("ner", ENTITY_LIST, True),
        StructField("ts_start", LongType(), True),
        StructField("ts_end", LongType(), True),
        StructField("process_time", DoubleType(), True),
        StructField("uuid", StringType(), True),
        StructField("lang", StringType(), True),
        StructField("error_message", StringType(), True),
    ]
)

RESULT_FIELDS = [f.name for f in RESULT_SCHEMA.fields]

# The stored message log: one row per record read from the request topic.
MESSAGE_SCHEMA = StructType(
    [
        StructField("topic", StringType(), True),
        StructField("partition", IntegerType(), True),
        StructField("offset", LongType(), True),
        StructField("timestamp", TimestampType(), True),
        StructField("timestampType", IntegerType(), True),
        StructField("key", BinaryType(), True),
        StructField("value", BinaryType(), True),
    ]
)

MODEL_OUTPUT_SCHEMA = StructType(
    [
        StructField("output_id", LongType(), True),
        StructField("topic", StringType(), True),
        StructField("partition", IntegerType(), True),
        StructField("offset", LongType(), True),
        StructField("batch_id", LongType(), True),
        StructField("worker", StringType(), True),
        StructField("received_at", TimestampType(), True),
        StructField("body", StringType(), True),
    ]
)

# Identity of one message in the log.
MESSAGE_ID = ["topic", "partition", "offset"]

# Error texts written for requests that cannot be processed.
MALFORMED_REQUEST = "ValueError: malformed request"
NULL_TEXT = "TypeError: text is null"
