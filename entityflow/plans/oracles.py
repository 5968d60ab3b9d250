"""Reference SQL for DuckDB, stating what each batch job returns.

Each constant is one self-contained query over views named after the stored
tables. They serve as independent checks of the Spark jobs: the tests run
both and compare. The SQL states results only; it says nothing about how
Spark computes them.

DuckDB has no lookbehind, so its rule scan adds a last branch that consumes
ordinary words, which keeps candidates from starting inside a word.
"""

from __future__ import annotations

from entityflow.functions.rules import RULES

_W = r"[\p{L}\p{N}]"
_ALT = "|".join(f"(?:{p})" for _, p in RULES)
_SCAN = f"(?:{_ALT}){_W}*|{_W}+"
_LABEL = "CASE " + " ".join(
    f"WHEN regexp_full_match(c, '{p}') THEN '{label}'" for label, p in RULES
) + " END"


def rule_list(text: str) -> str:
    """Rule mentions of ``text`` as a list of {entity, category} structs."""
    return (
        f"list_filter(list_transform(regexp_extract_all({text}, '{_SCAN}'), "
        f"lambda c: {{'entity': c, 'category': {_LABEL}}}), lambda m: m.category IS NOT NULL)"
    )


def dedup(lst: str) -> str:
    """First mention of each entity text; ``lst`` must be a column name."""
    return (
        f"list_filter({lst}, lambda x, i: len(list_filter({lst}[1:i-1], "
        f"lambda y: y.entity IS NOT DISTINCT FROM x.entity)) = 0)"
    )


def texts(lst: str) -> str:
    return f"list_sort(list_distinct(list_filter(list_transform({lst}, lambda m: m.entity), lambda t: t IS NOT NULL)))"


def jaccard(a: str, b: str) -> str:
    union = f"len(list_distinct(list_concat({a}, {b})))"
    return (
        f"CASE WHEN {a} IS NULL OR {b} IS NULL THEN NULL WHEN {union} = 0 THEN 0.0 "
        f"ELSE len(list_intersect({a}, {b})) / {union} END"
    )


def _member(name: str, expr: str, as_json: bool = True) -> str:
    value = f"to_json({expr})" if as_json else f"CAST({expr} AS VARCHAR)"
    return f"CASE WHEN {expr} IS NOT NULL THEN '\"{name}\":' || {value} END"


def result_json(ner: str, ts_start: str, ts_end: str, process_time: str, uuid: str, lang: str, error: str) -> str:
    """Compact result JSON in wire order with null members left out."""
    entity = (
        "lambda m: '{' || concat_ws(',', "
        + _member("entity", "m.entity") + ", " + _member("category", "m.category") + ") || '}'"
    )
    ner_member = f"CASE WHEN {ner} IS NOT NULL THEN '\"ner\":[' || array_to_string(list_transform({ner}, {entity}), ',') || ']' END"
    members = [
        ner_member,
        _member("ts_start", ts_start, False),
        _member("ts_end", ts_end, False),
        _member("process_time", process_time, False),
        _member("uuid", uuid),
        _member("lang", lang),
        _member("error_message", error),
    ]
    return "'{' || concat_ws(',', " + ", ".join(members) + ") || '}'"


_ID = 'topic, "partition", "offset"'

# Every message row decoded as a request; ``dreq`` keeps one row per message.
MESSAGES = f"""
msg_raw AS (
    SELECT topic, "partition", "offset", "timestamp", key, value,
           decode(key) AS key_text, decode(value) AS v
    FROM request_messages
),
msg_ok AS (
    SELECT *, coalesce(json_valid(v), false)
              AND (CASE WHEN json_valid(v) THEN json_type(v) END) = 'OBJECT' AS ok
    FROM msg_raw
),
req AS (
    SELECT *, NOT ok AS malformed,
           json_extract_string(CASE WHEN ok THEN v END, '$.uuid') AS uuid,
           json_extract_string(CASE WHEN ok THEN v END, '$.text') AS text,
           json_extract_string(CASE WHEN ok THEN v END, '$.lang') AS lang
    FROM msg_ok
),
dreq AS (
    SELECT * FROM req QUALIFY row_number() OVER (PARTITION BY {_ID} ORDER BY "timestamp") = 1
)"""

# Every model output decoded; ``chosen`` keeps each message's latest parsable response.
OUTPUTS = f"""
mo_ok AS (
    SELECT *, coalesce(json_valid(body), false)
              AND (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT' AS ok
    FROM model_outputs
),
inf AS (
    SELECT output_id, topic, "partition", "offset", batch_id, worker, received_at, NOT ok AS malformed,
           from_json(json_extract(CASE WHEN ok THEN body END, '$.ner'),
                     '[{{"entity":"VARCHAR","category":"VARCHAR"}}]') AS ner,
           json_extract_string(CASE WHEN ok THEN body END, '$.error_message') AS error_message,
           TRY_CAST(json_extract_string(CASE WHEN ok THEN body END, '$.ts_start') AS BIGINT) AS ts_start,
           TRY_CAST(json_extract_string(CASE WHEN ok THEN body END, '$.ts_end') AS BIGINT) AS ts_end,
           TRY_CAST(json_extract_string(CASE WHEN ok THEN body END, '$.process_time') AS DOUBLE) AS process_time
    FROM mo_ok
),
chosen AS (
    SELECT * FROM inf WHERE NOT malformed
    QUALIFY row_number() OVER (PARTITION BY {_ID} ORDER BY received_at DESC, output_id DESC) = 1
),
chosen_mentions AS (
    SELECT {_ID}, m.entity AS entity, m.category AS category
    FROM (SELECT {_ID}, unnest(ner) AS m FROM chosen)
)"""

GOLD = f"""
gold AS (
    SELECT * FROM gold_annotations QUALIFY row_number() OVER (PARTITION BY annotation_id ORDER BY annotated_at) = 1
),
current_gold AS (
    SELECT * FROM gold WHERE entities IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {_ID} ORDER BY annotated_at DESC, annotation_id DESC) = 1
)"""

REQUEST_STATUS = (
    "CASE WHEN malformed THEN 'malformed' WHEN text IS NULL THEN 'null_text' "
    "WHEN regexp_full_match(text, '[\\s\\x{000B}\\x{0085}\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]*') THEN 'empty_text' ELSE 'ok' END"
)
REQUEST_ERROR = "CASE WHEN malformed THEN 'ValueError: malformed request' WHEN text IS NULL THEN 'TypeError: text is null' END"


def with_ctes(*parts: str) -> str:
    return "WITH " + ",".join(parts)


ENVELOPE_CAST = f"SELECT {_ID}, decode(key) AS key, decode(value) AS value FROM request_messages"

REQUEST_DECODE = with_ctes(MESSAGES) + f"\nSELECT {_ID}, key_text AS key, uuid, text, lang, malformed FROM req"

REQUEST_VALIDATION = with_ctes(MESSAGES) + f"\nSELECT {_ID}, {REQUEST_STATUS} AS status, v AS value FROM dreq"

REQUEST_VALIDATION_DAILY = with_ctes(MESSAGES) + f"""
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, {REQUEST_STATUS} AS status, count(*) AS messages
FROM dreq GROUP BY ALL"""

ERROR_CAPTURE = with_ctes(MESSAGES) + f"\nSELECT {_ID}, key_text AS key, {REQUEST_ERROR} AS error_message FROM dreq"

REDELIVERED_ROW_DEDUP = (
    f'SELECT {_ID}, "timestamp", "timestampType", key, value FROM request_messages '
    f"QUALIFY row_number() OVER (PARTITION BY {_ID} ORDER BY \"timestamp\") = 1"
)

DUPLICATE_UUID_REPORT = with_ctes(MESSAGES) + """
SELECT uuid, count(*) AS messages, count(DISTINCT text) AS distinct_texts, min("timestamp") AS first_timestamp
FROM dreq WHERE uuid IS NOT NULL GROUP BY uuid HAVING count(*) >= 2"""

PRODUCER_RETRY_DUPLICATES = f"""
WITH d AS (SELECT * FROM request_messages QUALIFY row_number() OVER (PARTITION BY {_ID} ORDER BY "timestamp") = 1)
SELECT topic, "partition", decode(key) AS key, min("offset") AS first_offset, count(*) AS copies
FROM d WHERE value IS NOT NULL
GROUP BY topic, "partition", key, value HAVING count(*) >= 2"""

LATE_MESSAGE_REPORT = f"""
WITH d AS (SELECT * FROM request_messages QUALIFY row_number() OVER (PARTITION BY {_ID} ORDER BY "timestamp") = 1),
p AS (
    SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
    FROM d
)
SELECT {_ID}, "timestamp",
       (epoch_us(prior_max) - epoch_us("timestamp")) / 1e6 AS lateness_seconds
FROM p WHERE (epoch_us(prior_max) - epoch_us("timestamp")) / 1e6 > 60"""

PARTITION_SKEW_REPORT = f"""
WITH d AS (SELECT * FROM request_messages QUALIFY row_number() OVER (PARTITION BY {_ID} ORDER BY "timestamp") = 1),
k AS (
    SELECT topic, "partition", key, count(*) AS n FROM d WHERE key IS NOT NULL GROUP BY ALL
),
top AS (
    SELECT topic, "partition", key, n FROM k
    QUALIFY row_number() OVER (PARTITION BY topic, "partition" ORDER BY n DESC, key ASC) = 1
),
agg AS (
    SELECT topic, "partition", count(*) AS messages, coalesce(sum(octet_length(value)), 0) AS value_bytes,
           count(*) FILTER (WHERE key IS NULL) AS keyless, count(DISTINCT key) AS distinct_keys
    FROM d GROUP BY ALL
)
SELECT a.topic, a."partition", messages, CAST(value_bytes AS BIGINT) AS value_bytes, keyless, distinct_keys,
       decode(t.key) AS top_key, t.n / messages AS top_key_share
FROM agg a LEFT JOIN top t ON a.topic = t.topic AND a."partition" = t."partition\""""

TOP_MESSAGE_KEYS = f"""
WITH d AS (SELECT * FROM request_messages QUALIFY row_number() OVER (PARTITION BY {_ID} ORDER BY "timestamp") = 1),
k AS (SELECT key, count(*) AS messages FROM d WHERE key IS NOT NULL GROUP BY key),
r AS (SELECT *, row_number() OVER (ORDER BY messages DESC, key ASC) AS rank FROM k)
SELECT CAST(rank AS INTEGER) AS rank, decode(key) AS key, messages, messages / (SELECT count(*) FROM d) AS share
FROM r WHERE rank <= 20"""

HOURLY_REQUEST_VOLUME = f"""
WITH d AS (SELECT * FROM request_messages QUALIFY row_number() OVER (PARTITION BY {_ID} ORDER BY "timestamp") = 1)
SELECT make_timestamp((epoch_us("timestamp") // 3600000000) * 3600000000) AS hour, count(*) AS messages,
       CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS value_bytes,
       count(*) FILTER (WHERE key IS NULL) AS keyless
FROM d GROUP BY 1"""

TEXT_LENGTH_BY_LANG = with_ctes(MESSAGES) + """
SELECT lang, count(*) AS messages, min(length(text)) AS min_chars, max(length(text)) AS max_chars,
       avg(length(text)) AS mean_chars
FROM dreq WHERE text IS NOT NULL GROUP BY lang"""

MODEL_OUTPUT_COVERAGE = f"""
WITH d AS (SELECT DISTINCT {_ID} FROM request_messages),
n AS (SELECT {_ID}, count(*) AS n FROM model_outputs GROUP BY ALL)
SELECT d.topic, d."partition", count(*) AS messages,
       count(*) FILTER (WHERE n.n IS NULL) AS unanswered,
       count(*) FILTER (WHERE n.n = 1) AS once,
       count(*) FILTER (WHERE n.n >= 2) AS several
FROM d LEFT JOIN n USING (topic, "partition", "offset") GROUP BY ALL"""

REPLAYED_BATCH_OUTPUTS = f"""
SELECT {_ID}, count(*) AS outputs, count(DISTINCT batch_id) AS batches,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM model_outputs GROUP BY ALL HAVING count(*) >= 2"""

RULE_ENTITY_EXTRACT = with_ctes(MESSAGES) + f""",
l AS (SELECT {_ID}, {rule_list('text')} AS ner FROM dreq)
SELECT {_ID}, CAST(p AS INTEGER) AS position, m.entity AS entity, m.category AS category
FROM (SELECT {_ID}, unnest(ner) AS m, generate_subscripts(ner, 1) - 1 AS p FROM l)"""

_BATCH_ROWS = f"""
r AS (
    SELECT {_ID}, key_text AS key, uuid, lang, {REQUEST_ERROR} AS error_message,
           CASE WHEN {REQUEST_ERROR} IS NULL THEN {rule_list('text')} END AS raw
    FROM dreq
),
d AS (SELECT *, {dedup('raw')} AS ner FROM r),
e AS (
    SELECT {_ID}, key, uuid, lang, error_message, unnest(ner) AS m, generate_subscripts(ner, 1) - 1 AS p
    FROM d WHERE len(ner) > 0
),
batch_rows AS (
    SELECT {_ID}, key, uuid, lang, CAST(p AS INTEGER) AS position, m.entity AS entity, m.category AS category,
           error_message
    FROM e
    UNION ALL
    SELECT {_ID}, key, uuid, lang, NULL, NULL, NULL, error_message FROM d WHERE ner IS NULL OR len(ner) = 0
)"""

BATCH_ENTITY_EXTRACTION = with_ctes(MESSAGES, _BATCH_ROWS) + "\nSELECT * FROM batch_rows"

INFERENCE_DECODE = with_ctes(OUTPUTS) + "\nSELECT output_id, ner, error_message, ts_start, ts_end, process_time, malformed FROM inf"

ENTITY_DEDUP = with_ctes(OUTPUTS) + f"\nSELECT output_id, {dedup('ner')} AS ner FROM inf"

ENTITY_TEXT_SET = with_ctes(OUTPUTS) + f"\nSELECT output_id, {texts('ner')} AS texts FROM inf"

_ASSEMBLED = f"""
assembled AS (
    SELECT i.*, {dedup('i.ner')} AS dner, r.uuid, r.lang, r.key_text
    FROM inf i LEFT JOIN dreq r USING (topic, "partition", "offset")
)"""

RESULT_ASSEMBLE = with_ctes(MESSAGES, OUTPUTS, _ASSEMBLED) + """
SELECT output_id, dner AS ner, ts_start, ts_end, process_time, uuid, lang, error_message FROM assembled"""

RESULT_ENCODE = with_ctes(MESSAGES, OUTPUTS, _ASSEMBLED) + "\nSELECT output_id, " + result_json(
    "dner", "ts_start", "ts_end", "process_time", "uuid", "lang", "error_message"
) + " AS value FROM assembled"

_CHOSEN_ASSEMBLED = f"""
ca AS (
    SELECT c.*, {dedup('c.ner')} AS dner, r.uuid, r.lang, r.key_text, r."timestamp" AS message_timestamp
    FROM chosen c LEFT JOIN dreq r USING (topic, "partition", "offset")
)"""

MODEL_OUTPUT_ASSEMBLY = with_ctes(MESSAGES, OUTPUTS, _CHOSEN_ASSEMBLED) + f"\nSELECT {_ID}, key_text AS key, " + result_json(
    "dner", "ts_start", "ts_end", "process_time", "uuid", "lang", "error_message"
) + " AS value FROM ca"

RESULT_LATEST_PER_KEY = with_ctes(MESSAGES, OUTPUTS, _CHOSEN_ASSEMBLED) + f""",
v AS (SELECT key_text AS key, {_ID}, {result_json("dner", "ts_start", "ts_end", "process_time", "uuid", "lang", "error_message")} AS value FROM ca)
SELECT key, {_ID}, value FROM v WHERE key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY key ORDER BY "partition" DESC, "offset" DESC) = 1"""

RESULTS_MERGE_BY_UUID = with_ctes(MESSAGES, OUTPUTS, _ASSEMBLED) + """
SELECT a.uuid, a.output_id, r."timestamp" AS message_timestamp, a.dner AS ner, a.error_message,
       a.ts_start, a.ts_end, a.process_time
FROM assembled a JOIN dreq r USING (topic, "partition", "offset")
WHERE a.uuid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY a.uuid ORDER BY r."timestamp" DESC, a.output_id DESC) = 1"""

MODEL_ERROR_SUMMARY = with_ctes(OUTPUTS) + f"""
SELECT CASE WHEN strpos(error_message, ': ') > 0 THEN substr(error_message, 1, strpos(error_message, ': ') - 1)
            ELSE error_message END AS error_class,
       CAST(timezone('UTC', received_at) AS DATE) AS day,
       count(*) AS responses, count(DISTINCT ({_ID})) AS messages
FROM inf WHERE error_message IS NOT NULL GROUP BY 1, 2"""

ERROR_RATE_BY_LANG = with_ctes(MESSAGES, OUTPUTS) + """
SELECT r.lang, count(*) AS messages, count(c.error_message) AS errors, count(c.error_message) / count(*) AS error_rate
FROM chosen c LEFT JOIN dreq r USING (topic, "partition", "offset") GROUP BY r.lang"""

INFERENCE_TIMING_PROFILE = with_ctes(OUTPUTS) + """
SELECT worker, count(*) FILTER (WHERE NOT malformed) AS calls,
       count(*) FILTER (WHERE NOT malformed AND error_message IS NOT NULL) AS errors,
       avg(process_time) FILTER (WHERE NOT malformed) AS mean_ms,
       max(process_time) FILTER (WHERE NOT malformed) AS max_ms,
       count(*) FILTER (WHERE NOT malformed AND (ts_end < ts_start OR process_time < 0)) AS bad_clock
FROM inf GROUP BY worker"""

ENTITY_MENTION_COUNTS = with_ctes(OUTPUTS) + f"""
SELECT entity, category, count(*) AS mentions, count(DISTINCT ({_ID})) AS messages
FROM chosen_mentions GROUP BY entity, category"""

TOP_ENTITIES_PER_CATEGORY = with_ctes(OUTPUTS) + f""",
c AS (
    SELECT entity, category, count(DISTINCT ({_ID})) AS messages FROM chosen_mentions
    WHERE entity IS NOT NULL AND category IS NOT NULL GROUP BY ALL
)
SELECT category, CAST(rank AS INTEGER) AS rank, entity, messages FROM (
    SELECT *, row_number() OVER (PARTITION BY category ORDER BY messages DESC, entity ASC) AS rank FROM c
) WHERE rank <= 10"""

ENTITY_CATEGORY_CONFLICTS = with_ctes(OUTPUTS) + """
SELECT entity, list_sort(list(DISTINCT category)) AS categories, count(*) AS mentions
FROM chosen_mentions WHERE entity IS NOT NULL AND category IS NOT NULL
GROUP BY entity HAVING count(DISTINCT category) >= 2"""

ENTITY_COOCCURRENCE_PAIRS = with_ctes(OUTPUTS) + f""",
s AS (SELECT DISTINCT {_ID}, entity FROM chosen_mentions WHERE entity IS NOT NULL)
SELECT a.entity AS entity_a, b.entity AS entity_b, count(*) AS messages
FROM s a JOIN s b ON a.topic = b.topic AND a."partition" = b."partition" AND a."offset" = b."offset"
                 AND a.entity < b.entity
GROUP BY 1, 2 HAVING count(*) >= 2"""

ENTITY_MENTIONS_INDEX = with_ctes(MESSAGES, OUTPUTS, _CHOSEN_ASSEMBLED) + f"""
SELECT {_ID}, uuid, CAST(p AS INTEGER) AS position, m.entity AS entity, m.category AS category
FROM (SELECT {_ID}, uuid, unnest(dner) AS m, generate_subscripts(dner, 1) - 1 AS p FROM ca)"""

GAZETTEER_NORMALIZE = """
WITH g AS (
    SELECT regexp_replace(regexp_replace(phrase, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g') AS phrase,
           category, updated_at
    FROM gazetteer
),
k AS (SELECT * FROM g WHERE category IS NOT NULL AND phrase <> '')
SELECT phrase, arg_min(category, (-epoch_us(updated_at), category)) AS category,
       list_sort(list(DISTINCT category)) AS categories, count(DISTINCT category) >= 2 AS conflict
FROM k GROUP BY phrase"""

_GAZ = """
gz AS (""" + GAZETTEER_NORMALIZE.replace("WITH g AS", "SELECT * FROM (WITH g AS") + """)
)"""

_RULE_ROWS = f"""
rl AS (SELECT {_ID}, {rule_list('text')} AS ner FROM dreq),
rule_rows AS (
    SELECT {_ID}, CAST(p AS INTEGER) AS position, m.entity AS entity, m.category AS category
    FROM (SELECT {_ID}, unnest(ner) AS m, generate_subscripts(ner, 1) - 1 AS p FROM rl)
)"""

GAZETTEER_RELABEL = with_ctes(MESSAGES, _RULE_ROWS, _GAZ) + f"""
SELECT r.topic, r."partition", r."offset", r.position, r.entity,
       CASE WHEN r.category = 'NAME' AND g.category IS NOT NULL THEN g.category ELSE r.category END AS category
FROM rule_rows r LEFT JOIN gz g ON r.category = 'NAME' AND r.entity = g.phrase"""

GAZETTEER_BATCH_EXTRACTION = with_ctes(MESSAGES, _BATCH_ROWS, _GAZ) + """
SELECT b.topic, b."partition", b."offset", b.key, b.uuid, b.lang, b.position, b.entity,
       CASE WHEN b.category = 'NAME' AND g.category IS NOT NULL THEN g.category ELSE b.category END AS category,
       b.error_message
FROM batch_rows b LEFT JOIN gz g ON b.category = 'NAME' AND b.entity = g.phrase"""

GAZETTEER_COVERAGE = with_ctes(MESSAGES, _RULE_ROWS, _GAZ) + """,
n AS (
    SELECT coalesce(g.category, 'NAME') AS category FROM rule_rows r
    LEFT JOIN gz g ON r.entity = g.phrase WHERE r.category = 'NAME'
)
SELECT category, count(*) AS mentions, count(*) / (SELECT count(*) FROM n) AS share FROM n GROUP BY category"""

SET_JACCARD = with_ctes(GOLD) + f""",
t AS (SELECT {_ID}, annotation_id, CASE WHEN entities IS NOT NULL THEN {texts('entities')} END AS tx FROM gold)
SELECT a.annotation_id AS annotation_id_a, b.annotation_id AS annotation_id_b, {jaccard('a.tx', 'b.tx')} AS score
FROM t a JOIN t b ON a.topic = b.topic AND a."partition" = b."partition" AND a."offset" = b."offset"
                 AND a.annotation_id < b.annotation_id"""

_SCORES = f"""
gt AS (SELECT {_ID}, annotation_id, CASE WHEN entities IS NOT NULL THEN {texts('entities')} END AS tx FROM gold),
pt AS (SELECT {_ID}, output_id, CASE WHEN ner IS NOT NULL THEN {texts('ner')} END AS tx FROM inf),
scores AS (
    SELECT g.annotation_id, p.output_id, {jaccard('g.tx', 'p.tx')} AS score
    FROM gt g JOIN pt p USING (topic, "partition", "offset")
)"""

MODEL_QUALITY_SCORES = with_ctes(OUTPUTS, GOLD, _SCORES) + "\nSELECT * FROM scores"

LOW_SCORE_FILTER = with_ctes(OUTPUTS, GOLD, _SCORES) + "\nSELECT * FROM scores WHERE score IS NULL OR score <= 0.5"

EXTRACTION_QUALITY_GATE = with_ctes(GOLD) + f""",
t AS (
    SELECT annotation_id,
           CASE WHEN entities IS NOT NULL THEN {texts('entities')} END AS gtx,
           {rule_list('text')} AS pl
    FROM gold
),
s AS (SELECT annotation_id, {jaccard('gtx', texts('pl'))} AS score FROM t)
SELECT annotation_id, score, coalesce(score > 0.5, false) AS passed FROM s"""

PER_CATEGORY_PRECISION_RECALL = with_ctes(OUTPUTS, GOLD) + f""",
both_sides AS (
    SELECT g.topic, g."partition", g."offset", g.entities, c.ner
    FROM current_gold g JOIN chosen c USING (topic, "partition", "offset") WHERE c.ner IS NOT NULL
),
gp AS (SELECT DISTINCT {_ID}, u.entity, u.category FROM (SELECT {_ID}, unnest(entities) AS u FROM both_sides)),
pp AS (SELECT DISTINCT {_ID}, u.entity, u.category FROM (SELECT {_ID}, unnest(ner) AS u FROM both_sides)),
j AS (
    SELECT coalesce(g.category, p.category) AS category, g.topic IS NOT NULL AS in_g, p.topic IS NOT NULL AS in_p
    FROM gp g FULL OUTER JOIN pp p
      ON g.topic = p.topic AND g."partition" = p."partition" AND g."offset" = p."offset"
     AND g.entity IS NOT DISTINCT FROM p.entity AND g.category IS NOT DISTINCT FROM p.category
),
c AS (
    SELECT category, count(*) FILTER (WHERE in_g AND in_p) AS tp, count(*) FILTER (WHERE in_p AND NOT in_g) AS fp,
           count(*) FILTER (WHERE in_g AND NOT in_p) AS fn
    FROM j GROUP BY category
),
pr AS (
    SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
              CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall FROM c
)
SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1 FROM pr"""

MODEL_RULE_AGREEMENT = with_ctes(MESSAGES, OUTPUTS) + f""",
rt AS (SELECT {_ID}, {rule_list('text')} AS rl FROM dreq),
j AS (
    SELECT c.topic, c."partition", c."offset", {texts('c.ner')} AS m,
           coalesce({texts('rt.rl')}, []) AS r
    FROM chosen c LEFT JOIN rt USING (topic, "partition", "offset") WHERE c.ner IS NOT NULL
)
SELECT {_ID}, {jaccard('m', 'r')} AS score,
       CAST(len(list_filter(m, lambda x: NOT list_contains(r, x))) AS INTEGER) AS model_only,
       CAST(len(list_filter(r, lambda x: NOT list_contains(m, x))) AS INTEGER) AS rule_only
FROM j"""

GOLD_ANNOTATION_UPSERT = with_ctes(GOLD) + f"""
SELECT {_ID}, annotation_id, annotator, annotated_at, entities FROM current_gold"""

_PROGRESS = """
pl AS (
    SELECT logged_at, progress FROM progress_log
    WHERE coalesce(json_valid(progress), false)
      AND (CASE WHEN json_valid(progress) THEN json_type(progress) END) = 'OBJECT'
),
pr AS (
    SELECT logged_at, progress,
           json_extract_string(progress, '$.id') AS query_id,
           json_extract_string(progress, '$.runId') AS run_id,
           json_extract_string(progress, '$.name') AS name,
           TRY_CAST(json_extract_string(progress, '$.batchId') AS BIGINT) AS batch_id,
           TRY_CAST(json_extract_string(progress, '$.numInputRows') AS BIGINT) AS num_input_rows,
           TRY_CAST(json_extract_string(progress, '$.inputRowsPerSecond') AS DOUBLE) AS input_rows_per_second,
           TRY_CAST(json_extract_string(progress, '$.processedRowsPerSecond') AS DOUBLE) AS processed_rows_per_second,
           json_extract_string(progress, '$.timestamp') AS ts
    FROM pl
),
dp AS (
    SELECT * FROM pr WHERE query_id IS NOT NULL AND batch_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY query_id, run_id, batch_id ORDER BY logged_at DESC) = 1
),
src AS (
    SELECT dp.*, unnest(from_json(json_extract(progress, '$.sources'), '["JSON"]')) AS s FROM dp
),
maps AS (
    SELECT *, TRY_CAST(json_extract(s, '$.endOffset') AS MAP(VARCHAR, MAP(VARCHAR, BIGINT))) AS m
    FROM src
),
topics AS (SELECT query_id, run_id, batch_id, ts, logged_at, unnest(map_entries(m)) AS t FROM maps WHERE m IS NOT NULL),
ends AS (
    SELECT query_id, run_id, batch_id, ts, logged_at, t.key AS topic, CAST(p.key AS INTEGER) AS "partition",
           p.value AS end_offset
    FROM (SELECT *, unnest(map_entries(t.value)) AS p FROM topics)
    WHERE p.value IS NOT NULL
)"""

PROGRESS_REPORT = with_ctes(_PROGRESS) + """
SELECT query_id, run_id, name, batch_id, num_input_rows, input_rows_per_second, processed_rows_per_second FROM dp"""

THROUGHPUT_PER_RUN = with_ctes(_PROGRESS) + """
SELECT query_id, run_id, any_value(name) AS name, count(*) AS batches, sum(num_input_rows) AS rows,
       min(batch_id) AS first_batch, max(batch_id) AS last_batch, avg(processed_rows_per_second) AS mean_processed_rate
FROM dp GROUP BY query_id, run_id"""

OFFSET_REPORT = with_ctes(_PROGRESS) + """
SELECT query_id, run_id, batch_id, topic, "partition", end_offset FROM ends"""

CONSUMER_LAG = with_ctes(_PROGRESS) + f""",
le AS (SELECT topic, "partition", max("offset") + 1 AS log_end_offset FROM request_messages GROUP BY ALL),
c AS (
    SELECT topic, "partition", query_id, end_offset FROM ends
    QUALIFY row_number() OVER (PARTITION BY topic, "partition" ORDER BY batch_id DESC, CAST(ts AS TIMESTAMPTZ) DESC) = 1
)
SELECT le.topic, le."partition", c.query_id, c.end_offset AS committed_offset, le.log_end_offset,
       le.log_end_offset - c.end_offset AS lag
FROM le LEFT JOIN c USING (topic, "partition")"""

KEYED_RESULTS = f"""
kr AS (
    SELECT key_text AS key, uuid, lang, {REQUEST_ERROR} AS err,
           CASE WHEN {REQUEST_ERROR} IS NULL THEN {rule_list('text')} END AS raw
    FROM req
),
kd AS (SELECT *, {dedup('raw')} AS ner FROM kr)"""

STREAM_WINDOW_THROUGHPUT = """
SELECT make_timestamp((epoch_us("timestamp") // 60000000) * 60000000) AS window_start,
       make_timestamp((epoch_us("timestamp") // 60000000) * 60000000 + 60000000) AS window_end,
       count(*) AS messages, count(*) FILTER (WHERE key IS NULL) AS keyless
FROM request_messages GROUP BY 1, 2"""

STREAM_ENTITY_WINDOW_COUNTS = with_ctes(OUTPUTS) + f""",
d AS (SELECT received_at, {dedup('ner')} AS dner FROM inf),
m AS (SELECT received_at, unnest(dner) AS x FROM d)
SELECT make_timestamp((epoch_us(received_at) // 3600000000) * 3600000000) AS window_start,
       x.category AS category, count(*) AS mentions
FROM m GROUP BY 1, 2"""

STREAM_ERROR_RATE_ALERTS = with_ctes(OUTPUTS) + """,
w AS (
    SELECT make_timestamp((epoch_us(received_at) // 300000000) * 300000000) AS window_start,
           count(*) FILTER (WHERE NOT malformed) AS responses,
           count(*) FILTER (WHERE error_message IS NOT NULL) AS errors
    FROM inf GROUP BY 1
)
SELECT window_start, responses, errors, errors / responses AS error_rate
FROM w WHERE responses > 0 AND errors / responses > 0.2"""

STREAM_UUID_DEDUP = with_ctes(MESSAGES) + f"""
SELECT uuid, {_ID}, key_text AS key, text, lang FROM req WHERE uuid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY "timestamp", "partition", "offset") = 1"""

STREAM_VALIDATION_QUARANTINE = with_ctes(MESSAGES) + f"""
SELECT {_ID}, {REQUEST_STATUS} AS status, v AS value FROM req WHERE {REQUEST_STATUS} <> 'ok'"""

CONVERSATION_ENTITY_EXTRACTION = f"""
WITH l AS (SELECT conv_id, turn, role, {rule_list('text')} AS raw FROM conversations),
d AS (SELECT conv_id, turn, role, {dedup('raw')} AS ner FROM l)
SELECT conv_id, turn, role, CAST(p AS INTEGER) AS position, m.entity AS entity, m.category AS category
FROM (SELECT conv_id, turn, role, unnest(ner) AS m, generate_subscripts(ner, 1) - 1 AS p FROM d)"""


def ingested_lines(carry: str) -> str:
    """Request lines cleaned of one trailing CR and a leading BOM, blank ones dropped, decoded."""
    return f"""
WITH c AS (
    SELECT {carry}, regexp_replace(regexp_replace(line, '\\r$', ''), '^\\x{{FEFF}}', '') AS value FROM request_lines
),
k AS (
    SELECT *, coalesce(json_valid(value), false)
              AND (CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT' AS ok
    FROM c WHERE NOT regexp_full_match(value, '[\\s\\x{{000B}}\\x{{0085}}\\x{{00A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}]*')
)
SELECT {carry}, {{key}}value,
       json_extract_string(CASE WHEN ok THEN value END, '$.uuid') AS uuid,
       json_extract_string(CASE WHEN ok THEN value END, '$.text') AS text,
       json_extract_string(CASE WHEN ok THEN value END, '$.lang') AS lang,
       NOT ok AS malformed
FROM k"""


JSONL_REQUEST_INGEST = ingested_lines("file_name, line_no").replace("{key}", "CAST(NULL AS BLOB) AS key, ")


_DAY = """CAST(timezone('UTC', r."timestamp") AS DATE)"""

ACCOUNT_USAGE_DAILY = with_ctes(MESSAGES, OUTPUTS) + f"""
SELECT {_DAY} AS day, r.key_text AS key, count(*) AS messages, CAST(coalesce(sum(length(r.text)), 0) AS BIGINT) AS text_chars,
       count(c.output_id) AS answered, coalesce(sum(c.process_time), 0.0) AS model_ms
FROM dreq r LEFT JOIN chosen c USING (topic, "partition", "offset") GROUP BY 1, 2"""

RESPONSE_LATENCY_PROFILE = f"""
WITH d AS (SELECT DISTINCT {_ID}, "timestamp" FROM request_messages),
f AS (SELECT {_ID}, min(received_at) AS first FROM model_outputs GROUP BY ALL),
w AS (
    SELECT make_timestamp((epoch_us("timestamp") // 3600000000) * 3600000000) AS hour,
           (epoch_us(first) - epoch_us("timestamp")) / 1e6 AS delay
    FROM d LEFT JOIN f USING (topic, "partition", "offset")
),
k AS (
    SELECT *, row_number() OVER (PARTITION BY hour ORDER BY delay NULLS LAST) AS place, count(delay) OVER (PARTITION BY hour) AS n FROM w
)
SELECT hour, count(*) AS messages, count(delay) AS answered,
       min(delay) FILTER (WHERE place * 100 >= n * 50) AS p50, min(delay) FILTER (WHERE place * 100 >= n * 95) AS p95,
       min(delay) FILTER (WHERE place * 100 >= n * 99) AS p99, max(delay) AS max_delay
FROM k GROUP BY hour"""

BATCH_DELIVERY_AUDIT = with_ctes(_PROGRESS) + f""",
kept AS (SELECT * FROM dp QUALIFY row_number() OVER (PARTITION BY query_id, batch_id ORDER BY logged_at DESC, run_id DESC) = 1),
kept_ends AS (SELECT query_id, batch_id, topic, "partition", end_offset FROM ends SEMI JOIN kept USING (query_id, run_id, batch_id)),
start_topics AS (
    SELECT query_id, batch_id, unnest(map_entries(TRY_CAST(json_extract(s, '$.startOffset') AS MAP(VARCHAR, MAP(VARCHAR, BIGINT))))) AS t
    FROM src SEMI JOIN kept USING (query_id, run_id, batch_id)
),
starts AS (
    SELECT query_id, batch_id, t.key AS topic, CAST(p.key AS INTEGER) AS "partition", p.value AS start_offset
    FROM (SELECT *, unnest(map_entries(t.value)) AS p FROM start_topics)
),
ranges AS (
    SELECT e.query_id, e.batch_id, e.topic, e."partition", coalesce(s.start_offset, b.end_offset) AS start_offset, e.end_offset
    FROM kept_ends e
    LEFT JOIN starts s USING (query_id, batch_id, topic, "partition")
    LEFT JOIN kept_ends b ON b.query_id = e.query_id AND b.batch_id = e.batch_id - 1 AND b.topic = e.topic AND b."partition" = e."partition"
),
d AS (SELECT DISTINCT {_ID} FROM request_messages),
calls AS (SELECT DISTINCT {_ID}, batch_id AS answered_in FROM model_outputs),
hits AS (
    SELECT r.query_id, r.batch_id, r.topic, r."partition", count(*) AS stored, count(c.answered_in) AS answered
    FROM ranges r JOIN d ON d.topic = r.topic AND d."partition" = r."partition" AND d."offset" < r.end_offset
                        AND (r.start_offset IS NULL OR d."offset" >= r.start_offset)
    LEFT JOIN calls c ON c.topic = d.topic AND c."partition" = d."partition" AND c."offset" = d."offset" AND c.answered_in = r.batch_id
    GROUP BY ALL
)
SELECT query_id, batch_id, topic, "partition", start_offset, end_offset, coalesce(stored, 0) AS stored, coalesce(answered, 0) AS answered
FROM ranges LEFT JOIN hits USING (query_id, batch_id, topic, "partition")"""

ENTITY_TRENDS_DAILY = with_ctes(MESSAGES, OUTPUTS) + f""",
n AS (
    SELECT {_DAY} AS day, m.category, m.entity, count(DISTINCT ({_ID})) AS messages
    FROM chosen_mentions m JOIN dreq r USING (topic, "partition", "offset")
    WHERE m.category IS NOT NULL AND m.entity IS NOT NULL GROUP BY ALL
),
known AS (SELECT DISTINCT {_DAY} + 1 AS day FROM chosen JOIN dreq r USING (topic, "partition", "offset")),
c AS (
    SELECT a.*, coalesce(b.messages, 0) AS previous, a.messages - coalesce(b.messages, 0) AS rise
    FROM n a LEFT JOIN n b ON b.day = a.day - 1 AND b.category = a.category AND b.entity = a.entity
)
SELECT day, category, CAST(row_number() OVER (PARTITION BY day, category ORDER BY rise DESC, entity) AS INTEGER) AS rank,
       entity, messages, previous, rise
FROM c SEMI JOIN known USING (day) WHERE rise > 0 QUALIFY rank <= 10"""

RESULT_GAP_BACKFILL = with_ctes(MESSAGES, OUTPUTS) + f""",
best AS (
    SELECT * FROM inf WHERE ner IS NOT NULL AND error_message IS NULL
    QUALIFY row_number() OVER (PARTITION BY {_ID} ORDER BY received_at DESC, output_id DESC) = 1
),
open AS (
    SELECT r.*, b.output_id, b.ts_start, b.ts_end, b.process_time,
           CASE WHEN b.output_id IS NULL THEN {REQUEST_ERROR.replace("malformed T", "r.malformed T")} END AS err,
           CASE WHEN b.output_id IS NOT NULL THEN b.ner WHEN NOT r.malformed AND text IS NOT NULL THEN {rule_list('text')} END AS raw
    FROM dreq r LEFT JOIN best b USING (topic, "partition", "offset")
),
filled AS (SELECT *, {dedup('raw')} AS dner FROM open)
SELECT {_ID}, key_text AS key, CASE WHEN output_id IS NULL THEN 'rules' ELSE 'model' END AS source,
       {result_json("dner", "ts_start", "ts_end", "process_time", "uuid", "lang", "err")} AS value
FROM filled"""

STREAM_RESPONSE_JOIN = with_ctes(MESSAGES, OUTPUTS) + f"""
SELECT i.output_id, {_ID}, r.key_text AS key, r.uuid, r.text, r.lang, {dedup('ner')} AS ner, i.error_message
FROM inf i JOIN dreq r USING (topic, "partition", "offset")"""

STREAM_UNANSWERED_REQUESTS = with_ctes(MESSAGES) + f"""
SELECT {_ID}, key_text AS key, uuid, "timestamp" + INTERVAL 10 MINUTE AS due_at FROM dreq r
WHERE NOT EXISTS (
    SELECT 1 FROM model_outputs o
    WHERE o.topic = r.topic AND o."partition" = r."partition" AND o."offset" = r."offset" AND o.received_at <= r."timestamp" + INTERVAL 10 MINUTE
)"""

WORKER_CONCURRENCY = with_ctes(OUTPUTS) + """,
calls AS (SELECT worker, ts_start, ts_end FROM inf WHERE ts_end >= ts_start),
seconds AS (SELECT worker, unnest(generate_series(ts_start, ts_end)) AS second FROM calls),
running AS (SELECT worker, second, count(*) AS n FROM seconds GROUP BY ALL),
busy AS (SELECT worker, max(n) AS peak_calls, arg_min(second, (-n, second)) AS peak_ts, count(*) AS busy_seconds, avg(n) AS mean_calls FROM running GROUP BY 1)
SELECT worker, coalesce(peak_calls, 0) AS peak_calls, peak_ts, coalesce(busy_seconds, 0) AS busy_seconds, mean_calls
FROM (SELECT DISTINCT worker FROM model_outputs) LEFT JOIN busy USING (worker)"""

CONSUMER_LAG_SECONDS = with_ctes(_PROGRESS) + f""",
newest AS (
    SELECT e.topic, e."partition", e.end_offset, max(m."timestamp") AS newest_read
    FROM (SELECT DISTINCT topic, "partition", end_offset FROM ends) e
    LEFT JOIN request_messages m ON m.topic = e.topic AND m."partition" = e."partition" AND m."offset" < e.end_offset GROUP BY ALL
)
SELECT query_id, run_id, batch_id, topic, "partition", end_offset, CAST(ts AS TIMESTAMPTZ) AS reported_at, newest_read,
       (epoch_us(CAST(ts AS TIMESTAMPTZ)) - epoch_us(newest_read)) / 1000000 AS lag_seconds
FROM ends JOIN newest USING (topic, "partition", end_offset)"""

UNCOVERED_OFFSET_RANGES = with_ctes(_PROGRESS) + f""",
start_topics AS (
    SELECT query_id, run_id, batch_id, unnest(map_entries(TRY_CAST(json_extract(s, '$.startOffset') AS MAP(VARCHAR, MAP(VARCHAR, BIGINT))))) AS t FROM src
),
starts AS (
    SELECT query_id, run_id, batch_id, t.key AS topic, CAST(p.key AS INTEGER) AS "partition", p.value AS own_start
    FROM (SELECT *, unnest(map_entries(t.value)) AS p FROM start_topics)
),
ranges AS (
    SELECT e.topic, e."partition", coalesce(own_start, (SELECT max(b.end_offset) FROM ends b WHERE b.query_id = e.query_id AND b.batch_id = e.batch_id - 1 AND b.topic = e.topic AND b."partition" = e."partition")) AS low, e.end_offset AS high
    FROM ends e LEFT JOIN starts USING (query_id, run_id, batch_id, topic, "partition")
),
slots AS (
    SELECT topic, "partition", unnest(generate_series(min("offset"), max("offset"))) AS slot FROM request_messages GROUP BY topic, "partition"
),
open AS (
    SELECT *, slot - row_number() OVER (PARTITION BY topic, "partition" ORDER BY slot) AS run
    FROM slots s WHERE NOT EXISTS (SELECT 1 FROM ranges r WHERE r.topic = s.topic AND r."partition" = s."partition" AND s.slot >= r.low AND s.slot < r.high)
),
d AS (SELECT DISTINCT {_ID} FROM request_messages),
a AS (SELECT DISTINCT {_ID}, true AS answered FROM model_outputs)
SELECT o.topic, o."partition", min(slot) AS from_offset, max(slot) + 1 AS to_offset, count(d."offset") AS stored, count(d."offset") - count(a.answered) AS unanswered
FROM open o LEFT JOIN d ON d.topic = o.topic AND d."partition" = o."partition" AND d."offset" = slot
LEFT JOIN a ON a.topic = d.topic AND a."partition" = d."partition" AND a."offset" = d."offset"
GROUP BY o.topic, o."partition", run"""

ACCOUNT_ENTITY_PROFILE = with_ctes(MESSAGES, OUTPUTS) + f""",
sets AS (SELECT DISTINCT {_ID}, entity FROM chosen_mentions WHERE entity IS NOT NULL),
overall AS (SELECT entity, count(*) AS all_messages FROM sets GROUP BY 1),
own AS (SELECT r.key_text AS key, s.entity, count(*) AS messages FROM sets s JOIN dreq r USING (topic, "partition", "offset") WHERE r.key_text IS NOT NULL GROUP BY ALL),
scored AS (SELECT *, messages * ln((SELECT count(DISTINCT ({_ID})) FROM chosen_mentions) / all_messages) AS score FROM own JOIN overall USING (entity))
SELECT key, CAST(row_number() OVER (PARTITION BY key ORDER BY score DESC, messages DESC, entity) AS INTEGER) AS rank, entity, messages, all_messages, score
FROM scored QUALIFY rank <= 10"""


# Exact answers keyed by job name.
ORACLES = {
    "worker_concurrency": WORKER_CONCURRENCY,
    "consumer_lag_seconds": CONSUMER_LAG_SECONDS,
    "uncovered_offset_ranges": UNCOVERED_OFFSET_RANGES,
    "account_entity_profile": ACCOUNT_ENTITY_PROFILE,
    "stream_unanswered_requests": STREAM_UNANSWERED_REQUESTS,
    "account_usage_daily": ACCOUNT_USAGE_DAILY,
    "response_latency_profile": RESPONSE_LATENCY_PROFILE,
    "batch_delivery_audit": BATCH_DELIVERY_AUDIT,
    "entity_trends_daily": ENTITY_TRENDS_DAILY,
    "result_gap_backfill": RESULT_GAP_BACKFILL,
    "stream_response_join": STREAM_RESPONSE_JOIN,
    "envelope_cast": ENVELOPE_CAST,
    "request_decode": REQUEST_DECODE,
    "request_validation": REQUEST_VALIDATION,
    "request_validation_daily": REQUEST_VALIDATION_DAILY,
    "error_capture": ERROR_CAPTURE,
    "redelivered_row_dedup": REDELIVERED_ROW_DEDUP,
    "duplicate_uuid_report": DUPLICATE_UUID_REPORT,
    "producer_retry_duplicates": PRODUCER_RETRY_DUPLICATES,
    "late_message_report": LATE_MESSAGE_REPORT,
    "partition_skew_report": PARTITION_SKEW_REPORT,
    "top_message_keys": TOP_MESSAGE_KEYS,
    "hourly_request_volume": HOURLY_REQUEST_VOLUME,
    "text_length_by_lang": TEXT_LENGTH_BY_LANG,
    "model_output_coverage": MODEL_OUTPUT_COVERAGE,
    "replayed_batch_outputs": REPLAYED_BATCH_OUTPUTS,
    "rule_entity_extract": RULE_ENTITY_EXTRACT,
    "batch_entity_extraction": BATCH_ENTITY_EXTRACTION,
    "inference_decode": INFERENCE_DECODE,
    "entity_dedup": ENTITY_DEDUP,
    "entity_text_set": ENTITY_TEXT_SET,
    "result_assemble": RESULT_ASSEMBLE,
    "result_encode": RESULT_ENCODE,
    "model_output_assembly": MODEL_OUTPUT_ASSEMBLY,
    "result_latest_per_key": RESULT_LATEST_PER_KEY,
    "results_merge_by_uuid": RESULTS_MERGE_BY_UUID,
    "model_error_summary": MODEL_ERROR_SUMMARY,
    "error_rate_by_lang": ERROR_RATE_BY_LANG,
    "inference_timing_profile": INFERENCE_TIMING_PROFILE,
    "entity_mention_counts": ENTITY_MENTION_COUNTS,
    "top_entities_per_category": TOP_ENTITIES_PER_CATEGORY,
    "entity_category_conflicts": ENTITY_CATEGORY_CONFLICTS,
    "entity_cooccurrence_pairs": ENTITY_COOCCURRENCE_PAIRS,
    "entity_mentions_index": ENTITY_MENTIONS_INDEX,
    "gazetteer_normalize": GAZETTEER_NORMALIZE,
    "gazetteer_relabel": GAZETTEER_RELABEL,
    "gazetteer_batch_extraction": GAZETTEER_BATCH_EXTRACTION,
    "gazetteer_coverage": GAZETTEER_COVERAGE,
    "set_jaccard": SET_JACCARD,
    "model_quality_scores": MODEL_QUALITY_SCORES,
    "low_score_filter": LOW_SCORE_FILTER,
    "extraction_quality_gate": EXTRACTION_QUALITY_GATE,
    "per_category_precision_recall": PER_CATEGORY_PRECISION_RECALL,
    "model_rule_agreement": MODEL_RULE_AGREEMENT,
    "gold_annotation_upsert": GOLD_ANNOTATION_UPSERT,
    "progress_report": PROGRESS_REPORT,
    "throughput_per_run": THROUGHPUT_PER_RUN,
    "offset_report": OFFSET_REPORT,
    "consumer_lag": CONSUMER_LAG,
    "stream_window_throughput": STREAM_WINDOW_THROUGHPUT,
    "stream_entity_window_counts": STREAM_ENTITY_WINDOW_COUNTS,
    "stream_error_rate_alerts": STREAM_ERROR_RATE_ALERTS,
    "stream_uuid_dedup": STREAM_UUID_DEDUP,
    "stream_validation_quarantine": STREAM_VALIDATION_QUARANTINE,
    "conversation_entity_extraction": CONVERSATION_ENTITY_EXTRACTION,
    "jsonl_request_ingest": JSONL_REQUEST_INGEST,
}


def oracle_sql() -> dict[str, str]:
    return dict(ORACLES)
