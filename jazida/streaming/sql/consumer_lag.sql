-- Each group's distance from the end of every partition of its topics.
WITH
    ends AS (
        SELECT topic, partition_id, coalesce(max(msg_offset) + 1, 0) AS end_offset
        FROM (SELECT * FROM fila_mensagens UNION ALL BY NAME SELECT * FROM commits_consumidor)
        GROUP BY ALL
    ),
    latest AS (
        SELECT group_id, topic, partition_id, arg_max(committed_offset, committed_at) AS committed
        FROM commits_consumidor
        GROUP BY ALL
    )
SELECT
    group_id, topic, partition_id, end_offset,
    coalesce(committed, 0) AS committed_offset,
    greatest(end_offset - coalesce(committed, 0), 0) AS lag
FROM (SELECT DISTINCT group_id, topic FROM commits_consumidor)
JOIN ends USING (topic)
LEFT JOIN latest USING (group_id, topic, partition_id)
