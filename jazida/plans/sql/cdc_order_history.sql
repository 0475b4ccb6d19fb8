-- One version per insert or update in the change log.
SELECT
    pedido_id, lsn, depois.status AS status, depois.valor_total AS valor_total,
    committed_at AS valid_from,
    lead(committed_at) OVER in_order AS valid_to,
    coalesce(lead(op) OVER in_order = 'd', false) AS ended_by_delete,
    if(row_number() OVER in_order = 1, op = 'c', antes IS NOT DISTINCT FROM lag(depois) OVER in_order)
        AS follows_previous
FROM (SELECT DISTINCT * FROM pedidos_cdc)
WINDOW in_order AS (PARTITION BY pedido_id ORDER BY lsn)
QUALIFY op <> 'd'
