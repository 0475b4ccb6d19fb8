-- The stages that each day's orders reached.
WITH orders AS (
    SELECT
        min(event_ts) FILTER (event_type = 'PEDIDO_CRIADO') AS created_at,
        bool_or(event_type = 'PAGAMENTO_RECEBIDO' AND status = 'APROVADO') AS is_paid,
        bool_or(event_type = 'PEDIDO_ATUALIZADO' AND status_novo = 'ENVIADO') AS is_shipped,
        bool_or(event_type = 'PEDIDO_ATUALIZADO' AND status_novo = 'ENTREGUE') AS is_delivered,
        bool_or(event_type = 'PEDIDO_CANCELADO') AS is_cancelled,
        bool_or(event_type = 'PAGAMENTO_FALHOU') AS has_failed
    FROM $order_event_fields
    WHERE pedido_id IS NOT NULL
    GROUP BY pedido_id
)
SELECT
    timezone('UTC', created_at)::DATE AS created_date,
    count(*) AS created,
    count(*) FILTER (is_paid) AS paid,
    count(*) FILTER (is_paid AND is_shipped) AS shipped,
    count(*) FILTER (is_paid AND is_shipped AND is_delivered) AS delivered,
    count(*) FILTER (is_cancelled) AS cancelled,
    count(*) FILTER (has_failed) AS payment_failed
FROM orders
WHERE created_at IS NOT NULL
GROUP BY ALL
