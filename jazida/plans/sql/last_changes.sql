-- Each order's change with the greatest log position.
SELECT * FROM pedidos_cdc QUALIFY row_number() OVER (PARTITION BY pedido_id ORDER BY lsn DESC) = 1
