-- The distinct order rows that break a critical rule.
SELECT DISTINCT pedido_id, extraido_em, list_sort(list_distinct([
    if(cliente_id IS NULL, 'null_cliente_id', NULL),
    if(data_pedido IS NULL, 'null_data_pedido', NULL),
    if(status IS NULL, 'null_status', NULL),
    if(valor_total IS NULL, 'null_valor_total', NULL),
    if(valor_total NOT BETWEEN 0 AND 10000000, 'amount_out_of_range', NULL),
    if(data_pedido > DATE '2026-09-05', 'future_date', NULL),
    if(cliente_id IS NOT NULL AND data_extracao IS NULL, 'unknown_customer', NULL),
    if(status NOT IN ('ABERTO', 'PAGO', 'FATURADO', 'CANCELADO', 'DEVOLVIDO'), 'unknown_status', NULL)
])) AS reasons
FROM $typed_orders LEFT JOIN $customer_register USING (cliente_id)
WHERE len(reasons) > 0
