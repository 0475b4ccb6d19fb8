-- Revenue and customers at each level of month and channel.
SELECT
    ['month_channel', 'month', 'channel', 'total'][grouping(ano_mes, canal_venda) + 1] AS level,
    ano_mes, canal_venda,
    sum(sold)::DECIMAL(18, 2) AS receita_bruta,
    (sum(sold) - sum(cancelled) - sum(returned))::DECIMAL(18, 2) AS receita_liquida,
    count(*) AS qtd_pedidos,
    count(DISTINCT cliente_id) AS customers
FROM $revenue_orders
GROUP BY CUBE (ano_mes, canal_venda)
HAVING count(*) > 0
