-- The fields of payloads with the JSON type of their values.
WITH fields AS (SELECT *, unnest(json_keys(payload)) AS field FROM $parsed_messages)
SELECT
    topic, coalesce(event_type, 'UNKNOWN') AS event_type, field,
    CASE json_type(payload, field)
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'BIGINT' THEN 'number'
        WHEN 'UBIGINT' THEN 'number'
        WHEN 'DOUBLE' THEN 'number'
        ELSE lower(json_type(payload, field))
    END AS json_type,
    count(*) AS messages, min(msg_ts) AS first_seen, max(msg_ts) AS last_seen
FROM fields
GROUP BY ALL
