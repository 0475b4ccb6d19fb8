-- Gold rows with negative net revenue.
SELECT ano_mes, canal_venda, cliente_sk, receita_liquida
FROM $gold_monthly_revenue
WHERE receita_liquida < 0
