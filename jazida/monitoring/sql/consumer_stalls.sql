-- The followed partitions in which a group has stalled or has rewound.
WITH
    steps AS (
        SELECT *, committed_offset - lag(committed_offset, 1, 0) OVER (
            PARTITION BY group_id, topic, partition_id ORDER BY committed_at
        ) AS step
        FROM (SELECT DISTINCT * FROM commits_consumidor)
    ),
    partitions AS (
        SELECT topic, partition_id FROM fila_mensagens UNION SELECT topic, partition_id FROM steps
    ),
    readers AS (
        SELECT
            group_id, topic, partition_id,
            coalesce(arg_max(committed_offset, committed_at), 0) AS committed_offset,
            max(committed_at) AS last_commit_at,
            max(committed_at) FILTER (step > 0) AS last_advance_at,
            count(*) FILTER (step < 0) AS rewinds,
            max(committed_at) FILTER (step < 0) AS last_rewind_at
        FROM (SELECT DISTINCT group_id, topic FROM steps)
        JOIN partitions USING (topic)
        LEFT JOIN steps USING (group_id, topic, partition_id)
        GROUP BY ALL
    )
SELECT
    group_id, topic, partition_id, committed_offset, last_commit_at, unread,
    unread > 0 AND coalesce(last_commit_at < TIMESTAMPTZ '2026-09-05 23:00:00Z', true) AS stalled,
    rewinds, last_rewind_at,
    if(
        unread > 0,
        epoch_us(TIMESTAMPTZ '2026-09-06 00:00:00Z') - epoch_us(greatest(oldest, last_advance_at)),
        NULL
    ) / 3.6e9 AS growing_hours
FROM readers, LATERAL (
    SELECT count(*) AS unread, min(msg_ts) AS oldest FROM fila_mensagens AS m
    WHERE m.topic = readers.topic AND m.partition_id = readers.partition_id
        AND msg_offset >= committed_offset
)
WHERE stalled OR rewinds > 0
