-- The features of each product.
SELECT
    sku_produto, nome_produto, categoria, fabricante, preco_unitario,
    CASE
        WHEN preco_unitario < 50 THEN 'LOW'
        WHEN preco_unitario < 200 THEN 'MEDIUM'
        WHEN preco_unitario < 500 THEN 'HIGH'
        ELSE 'PREMIUM'
    END AS price_bucket,
    round(
        (preco_unitario - min(preco_unitario) OVER ())
        / nullif(max(preco_unitario) OVER () - min(preco_unitario) OVER (), 0),
        4
    ) AS price_normalized,
    if(preco_unitario > favg(preco_unitario) OVER (), 1, 0) AS above_avg_price,
    if(replace(fabricante, ' ', '') <> '', 1, 0) AS has_fabricante,
    length(nome_produto)::INT AS nome_length,
    try_cast(regexp_extract(sku_produto, '\d+\z') AS BIGINT) AS sku_numeric_suffix,
    'is_' || regexp_replace(lower(nullif(categoria, '')), '[ -]', '_', 'g') AS category_flag
FROM stg_dim_produto
