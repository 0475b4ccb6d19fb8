-- Raw orders with normalized statuses and amounts rounded half up to cents.
SELECT * REPLACE (
    valor_total::VARCHAR::DECIMAL(18, 2) AS valor_total,
    upper(trim(status, ' ')) AS status
)
FROM pedidos_vendas
