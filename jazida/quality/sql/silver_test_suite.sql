-- The failures of each test of silver orders.
WITH
    silver AS (FROM $silver_orders_full_refresh),
    results(rule, column_name, failures) AS (
        SELECT 'not_null', 'pedido_sk', count(*) - count(pedido_sk) FROM silver
        UNION ALL SELECT 'not_null', 'pedido_id', count(*) - count(pedido_id) FROM silver
        UNION ALL SELECT 'not_null', 'cliente_sk', count(*) - count(cliente_sk) FROM silver
        UNION ALL SELECT 'not_null', 'data_pedido', count(*) - count(data_pedido) FROM silver
        UNION ALL SELECT 'not_null', 'valor_total', count(*) - count(valor_total) FROM silver
        UNION ALL SELECT 'not_null', 'status', count(*) - count(status) FROM silver
        UNION ALL SELECT 'unique', 'pedido_sk', count(*)
            FROM (SELECT 1 FROM silver GROUP BY pedido_sk HAVING count(pedido_sk) > 1)
        UNION ALL SELECT 'accepted_values', 'status', count(DISTINCT status)
            FROM silver WHERE status NOT IN ('ABERTO', 'PAGO', 'FATURADO', 'CANCELADO', 'DEVOLVIDO')
        UNION ALL SELECT 'not_future', 'data_pedido', count(*)
            FROM silver WHERE data_pedido > DATE '2026-09-05'
    )
SELECT *, if(failures = 0, 'PASS', 'ERROR') AS status FROM results
