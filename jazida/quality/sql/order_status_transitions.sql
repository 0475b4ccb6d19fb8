-- The steps between successive statuses of an order that are not among the allowed ones.
WITH
    events AS (
        SELECT *, upper(trim(if(event_type = 'PEDIDO_CRIADO', status, status_novo), ' ')) AS reported
        FROM $order_event_fields
        WHERE event_type LIKE 'PEDIDO%' AND pedido_id IS NOT NULL AND reported IS NOT NULL
    ),
    changes AS (
        SELECT DISTINCT lsn, pedido_id, committed_at, upper(trim(depois.status, ' ')) AS reported
        FROM pedidos_cdc WHERE op <> 'd' AND reported IS NOT NULL
    ),
    steps(feed, change_id, pedido_id, status_from, status_to, changed_at) AS (
        SELECT 'stream', event_id, pedido_id::VARCHAR, lag(reported) OVER (
            PARTITION BY pedido_id
            ORDER BY event_ts,
                list_position(['PENDENTE', 'PAGO', 'ENVIADO', 'ENTREGUE'], reported) NULLS LAST,
                event_id
        ), reported, event_ts
        FROM events
        UNION ALL
        SELECT 'cdc', lsn::VARCHAR, pedido_id,
            lag(reported) OVER (PARTITION BY pedido_id ORDER BY lsn), reported, committed_at
        FROM changes
    )
FROM steps
WHERE status_from <> status_to AND (feed, status_from, status_to) NOT IN (
    ('stream', 'PENDENTE', 'PAGO'), ('stream', 'PENDENTE', 'CANCELADO'),
    ('stream', 'PAGO', 'CANCELADO'), ('stream', 'PAGO', 'ENVIADO'), ('stream', 'ENVIADO', 'ENTREGUE'),
    ('cdc', 'ABERTO', 'PAGO'), ('cdc', 'ABERTO', 'FATURADO'), ('cdc', 'ABERTO', 'CANCELADO'),
    ('cdc', 'PAGO', 'FATURADO'), ('cdc', 'PAGO', 'CANCELADO'), ('cdc', 'FATURADO', 'DEVOLVIDO')
)
