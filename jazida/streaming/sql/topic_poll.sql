-- The next thousand messages per group and partition.
SELECT
    group_id, topic, partition_id, msg_offset,
    (row_number() OVER (PARTITION BY group_id, topic, partition_id ORDER BY msg_offset))::INT
        AS batch_position,
    msg_key, msg_value
FROM $consumer_lag JOIN fila_mensagens USING (topic, partition_id)
WHERE msg_offset >= committed_offset
QUALIFY batch_position <= 1000
