-- Each SKU's sales in the week against its stock, with every reading moved into the week.
WITH
    readings AS MATERIALIZED (
        SELECT *, (epoch_us(event_ts) - epoch_us(TIMESTAMP '2026-08-30')) / 3.6e9 AS hour
        FROM $stock_updates WHERE sku_produto IS NOT NULL
    ),
    levels AS (
        SELECT sku_produto, hour, event_id, quantidade_nova AS quantity FROM readings
        UNION ALL
        SELECT sku_produto, '-infinity'::DOUBLE, '',
            first(coalesce(quantidade_anterior, quantidade_nova) ORDER BY event_ts, event_id)
        FROM readings GROUP BY sku_produto
    ),
    spans AS (
        SELECT *, greatest(quantity, 0) AS stock, greatest(
            least(lead(hour) OVER (PARTITION BY sku_produto ORDER BY hour, event_id), 168)
                - greatest(hour, 0),
            0
        ) AS hours
        FROM levels
    ),
    held AS (
        SELECT
            sku_produto, sum(stock * hours) / 168 AS mean_stock,
            last(stock ORDER BY hour, event_id) FILTER (hour < 168) AS closing,
            sum(if(stock = 0, hours, 0)) AS stockout_hours
        FROM spans GROUP BY ALL
    )
SELECT
    sku_produto, units_sold, mean_stock, units_sold / nullif(mean_stock, 0) AS turnover,
    if(units_sold > 0, closing * 7 / units_sold, NULL) AS cover_days, stockout_hours
FROM held JOIN $stock_cover USING (sku_produto)
