-- The last word on each attribute of each product.
SELECT
    produto_id,
    last(sku_produto ORDER BY event_ts, event_id) FILTER (sku_produto IS NOT NULL) AS sku_produto,
    last(preco_unitario ORDER BY event_ts, event_id) FILTER (preco_unitario IS NOT NULL)
        AS preco_unitario,
    last(quantidade_nova ORDER BY event_ts, event_id)
        FILTER (event_type = 'ESTOQUE_ATUALIZADO' AND quantidade_nova IS NOT NULL) AS estoque,
    last(event_type ORDER BY event_ts, event_id)
        FILTER (event_type IN ('PRODUTO_CRIADO', 'PRODUTO_DESATIVADO'))
        IS DISTINCT FROM 'PRODUTO_DESATIVADO' AS ativo,
    max(event_ts) AS updated_at
FROM $typed_events
WHERE topic = 'produtos' AND produto_id IS NOT NULL AND event_type IN (
    'PRODUTO_CRIADO', 'PRODUTO_ATUALIZADO', 'PRODUTO_DESATIVADO', 'ESTOQUE_ATUALIZADO'
)
GROUP BY produto_id
