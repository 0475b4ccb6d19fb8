-- The ten best gold rows, newest month first.
SELECT
    (row_number() OVER (
        ORDER BY ano_mes DESC NULLS LAST, receita_liquida DESC, canal_venda, cliente_sk NULLS LAST
    ))::INT AS "position",
    ano_mes, canal_venda, cliente_sk, receita_liquida, qtd_pedidos
FROM $gold_monthly_revenue
QUALIFY "position" <= 10
