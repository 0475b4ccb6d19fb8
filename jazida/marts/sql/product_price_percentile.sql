-- The percent rank of each price, overall and within its category.
SELECT
    sku_produto,
    percent_rank() OVER (ORDER BY preco_unitario) AS price_percentile,
    percent_rank() OVER (PARTITION BY categoria ORDER BY preco_unitario) AS category_percentile
FROM stg_dim_produto
WHERE preco_unitario IS NOT NULL
UNION ALL
SELECT sku_produto, NULL, NULL FROM stg_dim_produto WHERE preco_unitario IS NULL
