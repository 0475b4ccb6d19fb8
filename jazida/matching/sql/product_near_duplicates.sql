-- Every pair of products that share most of their words, found by comparing them all.
WITH
    words AS (
        SELECT DISTINCT sku_produto, unnest(regexp_extract_all(lower(nome_produto), '[^\s\v]+')) AS word
        FROM stg_dim_produto
    ),
    sized AS (SELECT *, count(*) OVER (PARTITION BY sku_produto) AS size FROM words)
SELECT
    a.sku_produto AS sku_a, b.sku_produto AS sku_b,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized AS a JOIN sized AS b ON a.word = b.word AND a.sku_produto < b.sku_produto
GROUP BY a.sku_produto, b.sku_produto, a.size, b.size
HAVING similarity >= 0.8
