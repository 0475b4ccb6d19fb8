-- Each entity's usable attributes from its latest sign-up.
WITH members AS (
    SELECT *, regexp_replace(cpf, '\D', '', 'g') AS digits
    FROM $customer_register JOIN $customer_entity_resolution USING (cliente_id)
)
SELECT
    entity_id AS cliente_id, entity_size,
    last(trim(nome, ' ') ORDER BY data_cadastro NULLS FIRST, members.cliente_id)
        FILTER (trim(nome, ' ') <> '') AS nome,
    last('***.***.***-' || right(digits, 2) ORDER BY data_cadastro NULLS FIRST, members.cliente_id)
        FILTER (length(digits) = 11 AND digits <> repeat(digits[1], 11)) AS cpf,
    last(lower(trim(email, ' ')) ORDER BY data_cadastro NULLS FIRST, members.cliente_id)
        FILTER (contains(email, '@')) AS email,
    min(data_cadastro) AS data_cadastro
FROM members
GROUP BY entity_id, entity_size
