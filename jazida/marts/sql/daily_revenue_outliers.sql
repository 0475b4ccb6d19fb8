-- Each channel's daily revenue against its previous 28 days.
WITH daily AS (
    SELECT canal_venda, data_pedido, sum(sold)::DECIMAL(18, 2) AS revenue
    FROM $revenue_orders
    WHERE status IN ('PAGO', 'FATURADO') AND data_pedido IS NOT NULL
    GROUP BY ALL
)
SELECT
    d.canal_venda, d.data_pedido, d.revenue AS receita_bruta,
    count(past.revenue) AS baseline_days,
    CASE WHEN baseline_days >= 7 AND count(DISTINCT past.revenue) > 1
        THEN (d.revenue - avg(past.revenue)) / stddev_samp(past.revenue)
    END AS z_score,
    coalesce(abs(z_score) > 3, false) AS is_outlier
FROM daily AS d
LEFT JOIN daily AS past
    ON past.canal_venda = d.canal_venda AND d.data_pedido - past.data_pedido BETWEEN 1 AND 28
GROUP BY d.canal_venda, d.data_pedido, d.revenue
