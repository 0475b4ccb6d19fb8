-- The messages of the three topics that have a readable event time.
SELECT
    topic, partition_id AS _partition, msg_offset AS _offset,
    coalesce(nullif(msg_key, ''), 'msg_' || msg_offset) AS _event_id,
    event_id,
    coalesce(event_type, 'UNKNOWN') AS _event_type,
    coalesce(source, 'unknown') AS _source,
    correlation_id, event_ts,
    timezone('UTC', event_ts)::DATE AS event_date,
    hour(timezone('UTC', event_ts))::INT AS event_hour
FROM $parsed_messages
WHERE topic IN ('pedidos', 'clientes', 'produtos') AND event_ts IS NOT NULL
