-- Messages with their event's fields; a field that is missing or wrongly typed is null.
WITH
    documents AS (SELECT *, if(json_valid(msg_value), msg_value, NULL)::JSON AS doc FROM fila_mensagens),
    timed AS (SELECT *, doc ->> 'event_ts' AS time_text FROM documents)
SELECT
    topic, partition_id, msg_offset, msg_key, msg_ts,
    coalesce(json_type(doc) = 'OBJECT', false) AS is_object,
    if(json_type(doc, 'event_id') = 'VARCHAR', doc ->> 'event_id', NULL) AS event_id,
    if(json_type(doc, 'event_type') = 'VARCHAR', doc ->> 'event_type', NULL) AS event_type,
    if(json_type(doc, 'source') = 'VARCHAR', doc ->> 'source', NULL) AS source,
    if(json_type(doc, 'correlation_id') = 'VARCHAR', doc ->> 'correlation_id', NULL) AS correlation_id,
    if(json_type(doc, 'payload') = 'OBJECT', json_extract(doc, 'payload'), NULL) AS payload,
    CASE
        WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?')
            THEN try_cast(time_text || 'Z' AS TIMESTAMPTZ)
        WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-][\d:]+)')
            THEN try_cast(time_text AS TIMESTAMPTZ)
    END AS event_ts
FROM timed
