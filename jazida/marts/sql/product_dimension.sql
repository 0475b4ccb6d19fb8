-- Each SKU's attributes from the first source that has them.
WITH
    claims(source, place, sku_produto, nome, categoria, fabricante, preco) AS (
        SELECT 'events', -row_number() OVER (ORDER BY event_ts, event_id),
            sku_produto, nome_produto, categoria, fabricante, preco_unitario
        FROM $typed_events
        WHERE topic = 'produtos' AND event_type IN (
            'PRODUTO_CRIADO', 'PRODUTO_ATUALIZADO', 'PRODUTO_DESATIVADO', 'ESTOQUE_ATUALIZADO'
        )
        UNION ALL
        SELECT 'catalogue', 0, sku_produto, nome_produto, categoria, fabricante,
            preco_unitario::VARCHAR::DECIMAL(18, 2)
        FROM stg_dim_produto
        UNION ALL
        SELECT 'price_list', 1, produto_id, descricao, categoria, NULL, preco_atual
        FROM dim_produto
    ),
    cleaned AS (
        SELECT * REPLACE (
            nullif(trim(nome, ' '), '') AS nome,
            nullif(upper(trim(categoria, ' ')), '') AS categoria,
            nullif(trim(fabricante, ' '), '') AS fabricante
        )
        FROM claims WHERE sku_produto IS NOT NULL
    )
SELECT
    md5(sku_produto) AS produto_sk, sku_produto,
    any_value(nome ORDER BY place, nome DESC) AS nome_produto,
    any_value(categoria ORDER BY place, categoria DESC) AS categoria,
    any_value(fabricante ORDER BY place) AS fabricante,
    any_value(preco ORDER BY place, preco DESC) AS preco_unitario,
    list_sort(list(DISTINCT source)) AS sources
FROM cleaned
GROUP BY sku_produto
