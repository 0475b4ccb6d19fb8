-- Each order with the closest customer record at or before its date, or else the closest after.
SELECT
    pedido_id, strftime(data_pedido, '%Y%m%d')::INT AS date_key, o.cliente_id, status, valor_total,
    data_extracao, nome, email
FROM $current_orders AS o
LEFT JOIN clientes_cadastro AS c ON c.cliente_id = if(data_pedido IS NULL, NULL, o.cliente_id)
QUALIFY row_number() OVER (
    PARTITION BY pedido_id ORDER BY data_extracao > data_pedido, abs(data_extracao - data_pedido)
) = 1
