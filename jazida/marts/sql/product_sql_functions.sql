-- What the five feature functions give for each product.
WITH stripped AS (
    SELECT
        sku_produto, preco_unitario,
        regexp_replace(COLUMNS(['nome_produto', 'categoria']), '\A[\s\v\x85\pZ]+|[\s\v\x85\pZ]+\z', '', 'g')
    FROM stg_dim_produto
)
SELECT
    sku_produto,
    CASE
        WHEN preco_unitario IS NULL THEN 'UNKNOWN'
        WHEN preco_unitario < 50 THEN 'LOW'
        WHEN preco_unitario < 200 THEN 'MEDIUM'
        WHEN preco_unitario < 500 THEN 'HIGH'
        ELSE 'PREMIUM'
    END AS price_bucket,
    round((preco_unitario - 10) / 990, 4) AS price_norm,
    if(lower(categoria) = 'eletronicos', 1, 0) AS is_electronics,
    try_cast(regexp_extract(sku_produto, '\d+\z') AS BIGINT) AS sku_suffix,
    coalesce(length(nome_produto), 0)::INT AS name_len
FROM stripped
