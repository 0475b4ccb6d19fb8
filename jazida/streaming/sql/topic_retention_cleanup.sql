-- What a day's retention removes from each partition.
WITH
    ingestion AS (SELECT * FROM $consumer_lag WHERE group_id = 'bronze-ingestion'),
    aged AS (SELECT *, msg_ts < TIMESTAMPTZ '2026-09-05 00:00:00+00' AS expired FROM fila_mensagens)
SELECT
    topic, partition_id,
    count(*) FILTER (expired) AS removed,
    count(*) FILTER (NOT expired) AS kept,
    min(msg_offset) FILTER (NOT expired) AS first_kept_offset,
    max(msg_offset) + 1 AS next_offset,
    count(*) FILTER (expired AND msg_offset >= coalesce(committed_offset, 0)) AS removed_unread
FROM aged LEFT JOIN ingestion USING (topic, partition_id)
GROUP BY ALL
