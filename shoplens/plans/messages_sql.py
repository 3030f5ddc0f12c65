"""Reference SQL (DuckDB dialect) for the topic-record jobs in ``messages``.

Views ``event_messages`` and ``result_messages`` hold the raw topic records.
"""

_DECODED = """
rec AS (
  SELECT topic, msg_partition, msg_offset, any_value(msg_ts) AS msg_ts,
         any_value(value) AS value
  FROM event_messages GROUP BY topic, msg_partition, msg_offset
),
valid AS (
  SELECT *, CASE WHEN json_valid(value) THEN value END AS j FROM rec
),
obj AS (
  SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS is_object FROM valid
),
f AS (
  SELECT topic, msg_partition, msg_offset, msg_ts, value, is_object,
    CASE WHEN is_object AND json_type(j, '$.event') = 'VARCHAR'
         THEN json_extract_string(j, '$.event') END AS event,
    CASE WHEN is_object THEN json_extract_string(j, '$.product') END AS product,
    CASE WHEN is_object THEN json_extract_string(j, '$.category') END AS category,
    CASE WHEN is_object THEN json_extract_string(j, '$.city') END AS city,
    CASE WHEN NOT is_object THEN NULL
         WHEN json_type(j, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
           THEN CAST(json_extract(j, '$.price') AS DOUBLE)
         WHEN json_type(j, '$.price') = 'VARCHAR'
           THEN TRY_CAST(json_extract_string(j, '$.price') AS DOUBLE) END AS price,
    CASE WHEN is_object AND json_type(j, '$.timestamp') = 'VARCHAR'
         THEN json_extract_string(j, '$.timestamp') END AS event_time,
    CASE WHEN is_object AND json_type(j, '$.user_id') = 'VARCHAR'
         THEN json_extract_string(j, '$.user_id') END AS user_id,
    CASE WHEN is_object THEN json_extract_string(j, '$.company') END AS company,
    CASE WHEN is_object THEN json_extract_string(j, '$.agent_id') END AS agent_id,
    CASE WHEN is_object THEN json_extract_string(j, '$.agent_type') END AS agent_type
  FROM obj
),
d AS (
  SELECT *,
    CASE WHEN regexp_full_match(event_time, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}')
         THEN CAST(try_strptime(event_time, '%Y-%m-%dT%H:%M:%S') AS TIMESTAMP) AT TIME ZONE 'UTC'
    END AS ts
  FROM f
),
r AS (
  SELECT *,
    CASE WHEN NOT is_object THEN 'malformed'
         WHEN event IS NULL THEN 'null_event'
         WHEN user_id IS NULL THEN 'null_user_id'
         WHEN ts IS NULL THEN 'bad_timestamp' END AS reason
  FROM d
)"""

DECODE_EVENTS_SQL = "WITH " + _DECODED + """
SELECT topic, msg_partition, msg_offset, event, product, category, city, price, event_time,
       ts, user_id, company, agent_id, agent_type, reason IS NULL AS valid
FROM r"""

QUARANTINE_BAD_MESSAGES_SQL = "WITH " + _DECODED + """
SELECT topic, msg_partition, msg_offset, reason, value FROM r WHERE reason IS NOT NULL"""

EVENT_LANDING_JOB_SQL = "WITH " + _DECODED + """
SELECT topic, msg_partition, msg_offset, msg_ts AS arrival_ts, event, product, category, city,
       price, event_time, ts, user_id, company, agent_id, agent_type
FROM r WHERE reason IS NULL"""

_AUDIENCE_RECORDS = """
rec AS (
  SELECT topic, msg_partition, msg_offset, any_value(msg_ts) AS msg_ts,
         any_value(value) AS value
  FROM result_messages WHERE topic = 'shop.audience-out'
  GROUP BY topic, msg_partition, msg_offset
),
a AS (
  SELECT msg_partition, msg_offset, msg_ts,
    json_extract_string(value, '$.user_id') AS user_id,
    json_extract_string(value, '$.agent_type') AS agent_type,
    json_extract_string(value, '$.audiencias') AS audiencias,
    json_extract_string(value, '$.timestamp') AS ts_text
  FROM (SELECT *, CASE WHEN json_valid(value) THEN value END AS j FROM rec)
  WHERE json_type(j) = 'OBJECT'
)"""

PARSE_AUDIENCE_RECORDS_SQL = "WITH " + _AUDIENCE_RECORDS + """
SELECT msg_partition, msg_offset, user_id, agent_type, audiencias,
       string_split(audiencias, ' | ') AS labels,
       CAST(try_strptime(ts_text, ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S'])
            AS TIMESTAMP) AT TIME ZONE 'UTC' AS logout_time
FROM a"""

RECENT_AUDIENCES_SQL = "WITH " + _AUDIENCE_RECORDS + """,
r AS (
  SELECT CAST(row_number() OVER (ORDER BY msg_ts DESC, msg_partition DESC, msg_offset DESC)
              AS INTEGER) AS rank, *
  FROM a
)
SELECT rank, msg_partition, msg_offset, user_id, agent_type, audiencias FROM r WHERE rank <= 30"""

RESULTS_RELAY_JOB_SQL = """
WITH rec AS (
  SELECT topic, msg_partition, msg_offset, any_value(value) AS value
  FROM result_messages GROUP BY topic, msg_partition, msg_offset
)
SELECT topic, msg_partition, msg_offset,
       CASE topic WHEN 'shop.metrics-out' THEN 'metrica'
                  WHEN 'shop.audience-out' THEN 'audiencia' END AS tipo,
       value AS data
FROM rec
WHERE json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT'"""
