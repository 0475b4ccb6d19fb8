-- Current orders under surrogate keys.
SELECT
    md5(pedido_id) AS pedido_sk, pedido_id, md5(cliente_id) AS cliente_sk,
    data_pedido, valor_total, status, vendedor_id, canal_venda
FROM $current_orders
