-- Current orders dated after the run date.
SELECT pedido_id, data_pedido, DATE '2026-09-05' AS today, (data_pedido - today)::INT AS days_ahead
FROM $current_orders
WHERE data_pedido > today
