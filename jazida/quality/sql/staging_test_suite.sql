-- The failures of each test of staged orders and customers.
WITH
    orders AS (FROM $typed_orders),
    customers AS (FROM $customer_register),
    results(model, rule, column_name, failures) AS (
        SELECT 'orders', 'not_null', 'pedido_id', count(*) - count(pedido_id) FROM orders
        UNION ALL SELECT 'orders', 'not_null', 'cliente_id', count(*) - count(cliente_id) FROM orders
        UNION ALL SELECT 'orders', 'not_null', 'data_pedido', count(*) - count(data_pedido) FROM orders
        UNION ALL SELECT 'orders', 'not_null', 'valor_total', count(*) - count(valor_total) FROM orders
        UNION ALL SELECT 'orders', 'not_null', 'status', count(*) - count(status) FROM orders
        UNION ALL SELECT 'orders', 'unique', 'pedido_id', count(*)
            FROM (SELECT 1 FROM orders GROUP BY pedido_id HAVING count(pedido_id) > 1)
        UNION ALL SELECT 'orders', 'unique', 'pedido_id,data_pedido', count(*)
            FROM (SELECT 1 FROM orders GROUP BY pedido_id, data_pedido HAVING count(*) > 1)
        UNION ALL SELECT 'orders', 'relationships', 'cliente_id', count(cliente_id)
            FROM orders ANTI JOIN customers USING (cliente_id)
        UNION ALL SELECT 'orders', 'between', 'valor_total', count(*)
            FROM orders WHERE valor_total NOT BETWEEN 0 AND 10000000
        UNION ALL SELECT 'orders', 'accepted_values', 'status', count(DISTINCT status)
            FROM orders WHERE status NOT IN ('ABERTO', 'PAGO', 'FATURADO', 'CANCELADO', 'DEVOLVIDO')
        UNION ALL SELECT 'customers', 'not_null', 'cliente_id', count(*) - count(cliente_id)
            FROM customers
        UNION ALL SELECT 'customers', 'not_null', 'cpf', count(*) - count(cpf) FROM customers
        UNION ALL SELECT 'customers', 'not_null', 'data_cadastro', count(*) - count(data_cadastro)
            FROM customers
        UNION ALL SELECT 'customers', 'unique', 'cliente_id', count(*)
            FROM (SELECT 1 FROM customers GROUP BY cliente_id HAVING count(cliente_id) > 1)
    )
SELECT *, if(failures = 0, 'PASS', 'ERROR') AS status FROM results
