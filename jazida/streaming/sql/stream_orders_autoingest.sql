-- Revenue per month and channel.
SELECT
    ano_mes, canal_venda,
    sum(receita_bruta)::DECIMAL(18, 2) AS receita_bruta,
    sum(receita_liquida)::DECIMAL(18, 2) AS receita_liquida,
    sum(cancelamentos)::DECIMAL(18, 2) AS cancelamentos,
    sum(devolucoes)::DECIMAL(18, 2) AS devolucoes,
    sum(qtd_pedidos)::BIGINT AS qtd_pedidos
FROM $gold_monthly_revenue
GROUP BY ALL
