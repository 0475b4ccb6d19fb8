-- Every raw order row, typed.
SELECT pedido_id, cliente_id, data_pedido, valor_total, status, vendedor_id, canal_venda
FROM $typed_orders
