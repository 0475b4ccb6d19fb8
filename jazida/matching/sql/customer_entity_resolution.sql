-- Everyone whom each customer reaches over shared CPFs and email addresses.
WITH RECURSIVE
    customers AS (
        SELECT DISTINCT
            cliente_id, regexp_replace(cpf, '\D', '', 'g') AS cpf, lower(trim(email, ' ')) AS email
        FROM $customer_register
    ),
    identifiers AS (
        SELECT cliente_id, cpf AS identifier
        FROM customers
        WHERE length(cpf) = 11 AND cpf <> repeat(cpf[1], 11)
        UNION ALL
        SELECT cliente_id, email FROM customers WHERE contains(email, '@')
    ),
    reached(cliente_id, other) AS (
        SELECT cliente_id, cliente_id FROM customers
        UNION
        SELECT reached.cliente_id, b.cliente_id
        FROM reached
        JOIN identifiers AS a ON a.cliente_id = reached.other
        JOIN identifiers AS b ON b.identifier = a.identifier
    )
SELECT cliente_id, min(other) AS entity_id, count(*) AS entity_size FROM reached GROUP BY ALL
