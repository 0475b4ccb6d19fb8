-- The current orders that count towards revenue, with their amount under the measure it feeds.
SELECT
    *,
    if(status IN ('PAGO', 'FATURADO'), coalesce(valor_total, 0), 0) AS sold,
    if(status = 'CANCELADO', coalesce(valor_total, 0), 0) AS cancelled,
    if(status = 'DEVOLVIDO', coalesce(valor_total, 0), 0) AS returned
FROM $current_orders
WHERE status IN ('PAGO', 'FATURADO', 'CANCELADO', 'DEVOLVIDO')
