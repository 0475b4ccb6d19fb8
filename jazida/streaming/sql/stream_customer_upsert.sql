-- Each customer as their latest event describes them.
WITH events AS (
    SELECT * FROM $typed_events
    WHERE topic = 'clientes' AND cliente_id IS NOT NULL
        AND event_type IN ('CLIENTE_CRIADO', 'CLIENTE_ATUALIZADO', 'CLIENTE_DESATIVADO')
)
SELECT
    cliente_id, nome, email, '***.***.***-' || right(cpf, 2) AS cpf, ativo, event_ts AS updated_at,
    list_sort(list_distinct(flatten(list(campos_alterados) OVER (PARTITION BY cliente_id))))
        AS changed_fields
FROM events
QUALIFY row_number() OVER (PARTITION BY cliente_id ORDER BY event_ts DESC, event_id DESC) = 1
