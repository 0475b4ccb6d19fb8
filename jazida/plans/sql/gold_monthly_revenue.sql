-- Revenue per month, channel and customer.
SELECT
    ano_mes, canal_venda, md5(cliente_id) AS cliente_sk,
    sum(sold)::DECIMAL(18, 2) AS receita_bruta,
    (sum(sold) - sum(cancelled) - sum(returned))::DECIMAL(18, 2) AS receita_liquida,
    sum(cancelled)::DECIMAL(18, 2) AS cancelamentos,
    sum(returned)::DECIMAL(18, 2) AS devolucoes,
    count(*) AS qtd_pedidos
FROM $revenue_orders
GROUP BY ALL
