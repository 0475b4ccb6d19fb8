-- Streamed orders as silver rows.
WITH
    events AS (SELECT * FROM $order_event_fields WHERE pedido_id IS NOT NULL),
    created AS (
        SELECT * FROM events WHERE event_type = 'PEDIDO_CRIADO'
        QUALIFY row_number() OVER (PARTITION BY pedido_id ORDER BY event_ts, event_id) = 1
    ),
    changed AS (
        SELECT pedido_id, last(status_novo ORDER BY event_ts, event_id) AS last_status
        FROM events
        WHERE event_type IN ('PEDIDO_ATUALIZADO', 'PEDIDO_CANCELADO') AND status_novo IS NOT NULL
        GROUP BY ALL
    ),
    orders AS (
        SELECT *, coalesce(last_status, status) AS reported
        FROM created LEFT JOIN changed USING (pedido_id)
    )
SELECT
    md5(pedido_id::VARCHAR) AS pedido_sk, pedido_id::VARCHAR AS pedido_id,
    md5(cliente_id::VARCHAR) AS cliente_sk,
    timezone('UTC', event_ts)::DATE AS data_pedido, valor_total,
    CASE
        WHEN reported = 'PENDENTE' THEN 'ABERTO'
        WHEN reported IN ('ENVIADO', 'ENTREGUE') THEN 'FATURADO'
        ELSE reported
    END AS status,
    'UNASSIGNED' AS vendedor_id, 'DESCONHECIDO' AS canal_venda
FROM orders
WHERE reported IN ('PENDENTE', 'PAGO', 'ENVIADO', 'ENTREGUE', 'CANCELADO')
