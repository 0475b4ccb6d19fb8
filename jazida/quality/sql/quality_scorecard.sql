-- The share of bronze and silver rows that pass each dimension.
WITH
    layers AS (
        SELECT 'bronze' AS layer, * FROM pedidos_vendas
        UNION ALL
        SELECT DISTINCT 'silver', *
        FROM pedidos_vendas SEMI JOIN $current_orders USING (pedido_id, extraido_em)
    ),
    shares AS (
        SELECT
            layer,
            count(*) FILTER (
                cliente_id IS NOT NULL AND data_pedido IS NOT NULL
                AND valor_total IS NOT NULL AND status IS NOT NULL
            ) / count(*) AS completeness,
            count(*) FILTER (
                upper(trim(status, ' ')) IN ('ABERTO', 'PAGO', 'FATURADO', 'CANCELADO', 'DEVOLVIDO')
                AND valor_total BETWEEN 0 AND 10000000
            ) / count(*) AS validity,
            count(DISTINCT pedido_id) / count(*) AS uniqueness,
            count(*) FILTER (cliente_id IN (SELECT cliente_id FROM $customer_register)) / count(*)
                AS consistency,
            count(*) FILTER (valor_total::VARCHAR::DECIMAL(18, 2) = depois.valor_total)
                / nullif(count(lsn), 0) AS accuracy,
            count(*) FILTER (timezone('UTC', extraido_em)::DATE <= data_pedido + 1) / count(*)
                AS timeliness
        FROM layers LEFT JOIN $last_changes USING (pedido_id)
        GROUP BY layer
    ),
    scores AS (UNPIVOT shares ON COLUMNS(* EXCLUDE (layer)) INTO NAME dimension VALUE score),
    thresholds(layer, dimension, threshold) AS (VALUES
        ('bronze', 'completeness', 0.99), ('silver', 'completeness', 0.95),
        ('bronze', 'validity', 0.99), ('silver', 'validity', 0.99),
        ('bronze', 'uniqueness', 0.95), ('silver', 'uniqueness', 0.99),
        ('bronze', 'consistency', 0.85), ('silver', 'consistency', 0.95),
        ('bronze', 'accuracy', 0.90), ('silver', 'accuracy', 0.95),
        ('bronze', 'timeliness', NULL), ('silver', 'timeliness', NULL)
    )
SELECT layer, dimension, score, threshold::DOUBLE AS threshold, score >= threshold AS met
FROM thresholds LEFT JOIN scores USING (layer, dimension)
