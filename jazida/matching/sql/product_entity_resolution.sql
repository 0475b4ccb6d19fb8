-- Every product that each product reaches over similar names.
WITH RECURSIVE
    links AS (
        SELECT unnest([sku_a, sku_b]) AS one, unnest([sku_b, sku_a]) AS two FROM $product_near_duplicates
    ),
    reached(sku_produto, other) AS (
        SELECT sku_produto, sku_produto FROM stg_dim_produto
        UNION
        SELECT sku_produto, two FROM reached JOIN links ON one = other
    )
SELECT sku_produto, min(other) AS entity_id, count(*) AS entity_size FROM reached GROUP BY ALL
