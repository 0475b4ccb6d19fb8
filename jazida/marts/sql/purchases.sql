-- Paid or invoiced current orders with a customer and a date.
SELECT * REPLACE (coalesce(valor_total, 0) AS valor_total)
FROM $current_orders
WHERE status IN ('PAGO', 'FATURADO') AND cliente_id IS NOT NULL AND data_pedido IS NOT NULL
