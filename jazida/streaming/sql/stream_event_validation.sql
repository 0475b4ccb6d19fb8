-- Each message with the first fault that it has.
WITH judged AS (
    SELECT *, CASE
        WHEN NOT is_object THEN 'not_json_object'
        WHEN event_id IS NULL THEN 'bad_event_id'
        WHEN CASE topic
            WHEN 'pedidos' THEN event_type IN (
                'PEDIDO_CRIADO', 'PEDIDO_ATUALIZADO', 'PEDIDO_CANCELADO',
                'PAGAMENTO_RECEBIDO', 'PAGAMENTO_FALHOU'
            )
            WHEN 'clientes' THEN event_type IN (
                'CLIENTE_CRIADO', 'CLIENTE_ATUALIZADO', 'CLIENTE_DESATIVADO'
            )
            WHEN 'produtos' THEN event_type IN (
                'PRODUTO_CRIADO', 'PRODUTO_ATUALIZADO', 'PRODUTO_DESATIVADO', 'ESTOQUE_ATUALIZADO'
            )
        END IS NOT TRUE THEN 'bad_event_type'
        WHEN event_ts IS NULL THEN 'bad_event_ts'
        WHEN payload IS NULL THEN 'bad_payload'
        ELSE 'valid'
    END AS verdict
    FROM $parsed_messages
)
SELECT
    topic, partition_id, msg_offset, verdict,
    if(verdict = 'valid', event_id, NULL) AS event_id,
    if(verdict = 'valid', coalesce(source, 'streaming-api'), NULL) AS source
FROM judged
