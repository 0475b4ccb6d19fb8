-- The customer ids on orders that the register lacks.
SELECT
    cliente_id, count(*) AS row_count, count(DISTINCT pedido_id) AS order_count,
    (SELECT max(data_extracao) FROM clientes_cadastro AS c WHERE c.cliente_id = o.cliente_id)
        AS last_extract
FROM pedidos_vendas AS o
WHERE cliente_id IS NOT NULL AND cliente_id NOT IN (SELECT cliente_id FROM $customer_register)
GROUP BY cliente_id
