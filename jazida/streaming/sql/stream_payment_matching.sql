-- Each new order with the payments approved within a day of it.
WITH events AS (SELECT * FROM $order_event_fields WHERE pedido_id IS NOT NULL)
SELECT
    o.event_id, o.pedido_id, o.event_ts AS created_at, o.valor_total,
    count(p.event_id) AS payments,
    coalesce(sum(p.valor), 0)::DECIMAL(18, 2) AS valor_pago,
    min(p.event_ts) AS first_paid_at,
    CASE WHEN payments = 0 THEN 'unpaid' WHEN valor_pago >= o.valor_total THEN 'paid' ELSE 'partial' END
        AS outcome
FROM events AS o
LEFT JOIN (SELECT * FROM events WHERE event_type = 'PAGAMENTO_RECEBIDO' AND status = 'APROVADO') AS p
    ON p.pedido_id = o.pedido_id AND p.event_ts BETWEEN o.event_ts AND o.event_ts + INTERVAL 24 HOUR
WHERE o.event_type = 'PEDIDO_CRIADO'
GROUP BY o.event_id, o.pedido_id, o.event_ts, o.valor_total
