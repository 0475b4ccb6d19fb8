-- The rows on each side of the ninety-day cutoff.
WITH loads AS (
    SELECT 'pedidos_vendas' AS table_name, timezone('UTC', extraido_em)::DATE AS loaded_on
    FROM pedidos_vendas
    UNION ALL
    SELECT 'clientes_cadastro', data_extracao FROM clientes_cadastro
)
SELECT
    table_name, strftime(loaded_on, '%Y-%m') AS load_month,
    count(*) FILTER (loaded_on >= DATE '2026-06-08') AS kept_rows,
    count(*) FILTER (loaded_on < DATE '2026-06-08') AS archived_rows
FROM loads
GROUP BY ALL
