-- Each customer's buying habits as they were known on the first of September.
WITH
    early AS (SELECT * FROM pedidos_vendas WHERE extraido_em < TIMESTAMPTZ '2026-09-01 00:00:00+00'),
    known AS (WITH pedidos_vendas AS (FROM early) SELECT * FROM $purchases),
    aged AS (
        SELECT
            *,
            (DATE '2026-09-01' - data_pedido)::INT AS age,
            data_pedido - lag(data_pedido) OVER (PARTITION BY cliente_id ORDER BY data_pedido) AS gap
        FROM known
        WHERE data_pedido < DATE '2026-09-01'
    )
SELECT
    cliente_id, min(age) AS recency_days, max(age) AS tenure_days,
    count(*) AS purchases, sum(valor_total)::DECIMAL(18, 2) AS spend,
    count(*) FILTER (age <= 90) AS purchases_90d,
    sum(if(age <= 90, valor_total, 0))::DECIMAL(18, 2) AS spend_90d,
    count(DISTINCT canal_venda) AS channels,
    nullif(max(gap), 0)::INT AS max_gap_days
FROM aged
GROUP BY cliente_id
