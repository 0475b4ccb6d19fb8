-- The offsets missing between neighbouring messages.
SELECT
    topic, partition_id,
    lag(msg_offset) OVER in_order + 1 AS gap_start,
    msg_offset - 1 AS gap_end,
    msg_offset - lag(msg_offset) OVER in_order - 1 AS missing,
    lag(msg_ts) OVER in_order AS before_ts,
    msg_ts AS after_ts
FROM fila_mensagens
WINDOW in_order AS (PARTITION BY topic, partition_id ORDER BY msg_offset)
QUALIFY missing > 0
