-- Each order's version with the latest date, then the latest extract.
SELECT
    * REPLACE (
        coalesce(vendedor_id, 'UNASSIGNED') AS vendedor_id,
        coalesce(canal_venda, 'DESCONHECIDO') AS canal_venda
    ),
    strftime(data_pedido, '%Y-%m') AS ano_mes
FROM $typed_orders
QUALIFY row_number() OVER (
    PARTITION BY pedido_id ORDER BY data_pedido DESC NULLS LAST, extraido_em DESC
) = 1
