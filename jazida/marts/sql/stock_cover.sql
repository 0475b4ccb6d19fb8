-- Each SKU's latest stock against its last week of sales.
WITH
    stock AS (
        SELECT sku_produto, last(quantidade_nova ORDER BY event_ts, event_id) AS estoque
        FROM $stock_updates
        WHERE sku_produto IS NOT NULL
        GROUP BY ALL
    ),
    sales AS (
        SELECT sku_produto, sum(quantidade)::BIGINT AS units
        FROM $order_event_fields
        WHERE event_type = 'PEDIDO_CRIADO'
            AND timezone('UTC', event_ts)::DATE BETWEEN DATE '2026-08-30' AND DATE '2026-09-05'
        GROUP BY ALL
    )
SELECT
    sku_produto, estoque, coalesce(units, 0) AS units_sold,
    if(units > 0, estoque / (units / 7), NULL) AS cover_days
FROM stock LEFT JOIN sales USING (sku_produto)
