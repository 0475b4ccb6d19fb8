-- The orders on which bronze and the source database disagree.
WITH
    source AS (SELECT * REPLACE (upper(trim(status, ' ')) AS status) FROM $stream_cdc_apply),
    latest AS (
        SELECT * FROM $typed_orders
        QUALIFY row_number() OVER (PARTITION BY pedido_id ORDER BY extraido_em DESC) = 1
    ),
    bronze AS (
        SELECT * FROM latest
        WHERE data_pedido >= DATE '2026-07-01' OR pedido_id IN (SELECT pedido_id FROM pedidos_cdc)
    )
SELECT
    coalesce(s.pedido_id, b.pedido_id) AS pedido_id,
    CASE
        WHEN b.pedido_id IS NULL THEN 'missing_in_bronze'
        WHEN s.pedido_id IS NULL THEN 'missing_in_source'
        ELSE 'different'
    END AS kind,
    if(kind <> 'different', [], list_sort(list_distinct([
        if(s.canal_venda IS DISTINCT FROM b.canal_venda, 'canal_venda', NULL),
        if(s.cliente_id IS DISTINCT FROM b.cliente_id, 'cliente_id', NULL),
        if(s.data_pedido IS DISTINCT FROM b.data_pedido, 'data_pedido', NULL),
        if(s.status IS DISTINCT FROM b.status, 'status', NULL),
        if(s.valor_total IS DISTINCT FROM b.valor_total, 'valor_total', NULL),
        if(s.vendedor_id IS DISTINCT FROM b.vendedor_id, 'vendedor_id', NULL)
    ]))) AS differing_columns,
    s.valor_total AS source_valor,
    b.valor_total AS bronze_valor
FROM source AS s FULL JOIN bronze AS b ON s.pedido_id = b.pedido_id
WHERE kind <> 'different' OR len(differing_columns) > 0
