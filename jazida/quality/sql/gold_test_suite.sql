-- The failures of each test of gold revenue.
WITH
    gold AS (FROM $gold_monthly_revenue),
    results(rule, column_name, failures) AS (
        SELECT 'not_null', 'ano_mes', count(*) - count(ano_mes) FROM gold
        UNION ALL SELECT 'not_null', 'canal_venda', count(*) - count(canal_venda) FROM gold
        UNION ALL SELECT 'not_null', 'cliente_sk', count(*) - count(cliente_sk) FROM gold
        UNION ALL SELECT 'not_null', 'receita_bruta', count(*) - count(receita_bruta) FROM gold
        UNION ALL SELECT 'not_null', 'receita_liquida', count(*) - count(receita_liquida) FROM gold
        UNION ALL SELECT 'not_null', 'qtd_pedidos', count(*) - count(qtd_pedidos) FROM gold
        UNION ALL SELECT 'matches', 'ano_mes', count(*)
            FROM gold WHERE NOT regexp_full_match(ano_mes, '\d{4}-\d{2}')
        UNION ALL SELECT 'minimum', 'receita_bruta', count(*) FROM gold WHERE receita_bruta < 0
        UNION ALL SELECT 'minimum', 'receita_liquida', count(*) FROM gold WHERE receita_liquida < 0
        UNION ALL SELECT 'minimum', 'qtd_pedidos', count(*) FROM gold WHERE qtd_pedidos < 1
        UNION ALL SELECT 'unique', 'ano_mes,canal_venda,cliente_sk', count(*)
            FROM (SELECT 1 FROM gold GROUP BY ano_mes, canal_venda, cliente_sk HAVING count(*) > 1)
    )
SELECT *, CASE
    WHEN failures = 0 THEN 'PASS'
    WHEN rule = 'minimum' AND column_name = 'receita_liquida' THEN 'WARN'
    ELSE 'ERROR'
END AS status
FROM results
