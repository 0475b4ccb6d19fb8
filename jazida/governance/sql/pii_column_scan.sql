-- The share of each text column's values that fit each pattern.
WITH
    cells AS (
        SELECT
            'clientes_cadastro' AS table_name,
            unnest(['cliente_id', 'nome', 'cpf', 'email']) AS column_name,
            unnest([cliente_id, nome, cpf, email]) AS cell
        FROM (SELECT 1) LEFT JOIN clientes_cadastro ON true
        UNION ALL
        SELECT
            'pedidos_vendas',
            unnest(['pedido_id', 'cliente_id', 'status', 'vendedor_id', 'canal_venda']),
            unnest([pedido_id, cliente_id, status, vendedor_id, canal_venda])
        FROM (SELECT 1) LEFT JOIN pedidos_vendas ON true
        UNION ALL
        SELECT
            'stg_dim_produto',
            unnest(['sku_produto', 'nome_produto', 'categoria', 'fabricante']),
            unnest([sku_produto, nome_produto, categoria, fabricante])
        FROM (SELECT 1) LEFT JOIN stg_dim_produto ON true
    ),
    tried AS (
        SELECT table_name, column_name, unnest(['cpf', 'cnpj', 'email', 'card']) AS kind, unnest([
            regexp_full_match(cell, '\d{3}\.?\d{3}\.?\d{3}-?\d{2}'),
            regexp_full_match(cell, '\d{2}\.?\d{3}\.?\d{3}/?\d{4}-?\d{2}'),
            regexp_full_match(cell, '[^@ ]+@[^@ ]+\.[^@ ]+'),
            regexp_full_match(cell, '\d{4}( ?\d{4}){3}')
        ]) AS fits
        FROM (SELECT * REPLACE (nullif(trim(cell, ' '), '') AS cell) FROM cells)
    )
SELECT
    table_name, column_name, kind,
    count(fits) AS checked,
    count(*) FILTER (fits) AS "matched",
    "matched" / greatest(checked, 1) AS confidence,
    CASE WHEN confidence >= 0.85 THEN 'tag' WHEN confidence > 0 THEN 'review' ELSE 'none' END AS action
FROM tried
GROUP BY table_name, column_name, kind
