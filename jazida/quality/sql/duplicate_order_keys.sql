-- The order ids with more than one row.
SELECT
    pedido_id,
    count(*) AS row_count,
    count(DISTINCT extraido_em) AS version_count,
    count(DISTINCT coalesce(data_pedido::VARCHAR, 'none')) AS date_count,
    row_count > date_count AS repeats_date
FROM pedidos_vendas
GROUP BY pedido_id
HAVING row_count > 1
