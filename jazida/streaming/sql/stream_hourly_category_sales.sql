-- New orders per hour and product category.
SELECT
    timezone('UTC', date_trunc('hour', timezone('UTC', event_ts))) AS hour_start,
    coalesce(nullif(upper(trim(categoria, ' ')), ''), 'DESCONHECIDO') AS categoria,
    count(*) AS order_count,
    coalesce(sum(quantidade), 0)::BIGINT AS units,
    coalesce(sum(valor_total), 0)::DECIMAL(18, 2) AS valor_total
FROM $order_event_fields LEFT JOIN stg_dim_produto USING (sku_produto)
WHERE event_type = 'PEDIDO_CRIADO'
GROUP BY ALL
