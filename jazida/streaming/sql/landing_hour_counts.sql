-- Messages, events and late arrivals per event hour, topic and type.
WITH landed AS (
    SELECT *, date_trunc('hour', timezone('UTC', event_ts)) AS hour_start
    FROM $parsed_messages
    WHERE event_ts IS NOT NULL
)
SELECT
    hour_start::DATE AS event_date, hour(hour_start)::INT AS event_hour, topic,
    coalesce(event_type, 'UNKNOWN') AS event_type,
    count(*) AS messages,
    count(DISTINCT event_id) AS events,
    count(*) FILTER (timezone('UTC', msg_ts) >= hour_start + INTERVAL 1 HOUR) AS late_messages
FROM landed
GROUP BY ALL
