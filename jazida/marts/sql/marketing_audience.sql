-- The registered customers with an address whom no chain of shared values ties to an objection.
WITH RECURSIVE
    customers AS (
        SELECT DISTINCT
            cliente_id, regexp_replace(cpf, '\D', '', 'g') AS cpf, lower(trim(email, ' ')) AS email
        FROM clientes_cadastro
        QUALIFY data_extracao = max(data_extracao) OVER (PARTITION BY cliente_id)
    ),
    identifiers AS MATERIALIZED (
        SELECT cliente_id, cpf AS identifier
        FROM customers
        WHERE length(cpf) = 11 AND cpf <> repeat(cpf[1], 11)
        UNION ALL
        SELECT cliente_id, email FROM customers WHERE contains(email, '@')
    ),
    suppressed(cliente_id) AS (
        SELECT cliente_id FROM solicitacoes_titular
        WHERE tipo IN ('REVOGACAO', 'ELIMINACAO', 'ANONIMIZACAO')
        UNION
        SELECT b.cliente_id
        FROM suppressed
        JOIN identifiers AS a ON a.cliente_id = suppressed.cliente_id
        JOIN identifiers AS b ON b.identifier = a.identifier
    ),
    bought AS (FROM $purchases WHERE data_pedido <= DATE '2026-09-05')
SELECT
    cliente_id, email, count(pedido_id) AS purchases,
    coalesce(sum(valor_total), 0)::DECIMAL(18, 2) AS spend, max(data_pedido) AS last_purchase
FROM customers
SEMI JOIN $customer_register USING (cliente_id)
ANTI JOIN suppressed USING (cliente_id)
LEFT JOIN bought USING (cliente_id)
WHERE contains(email, '@')
GROUP BY ALL
