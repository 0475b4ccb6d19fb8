-- Every customer's state in every extract; a version runs from one change of state to the next.
WITH
    listed AS (
        SELECT DISTINCT
            cliente_id, data_extracao,
            struct_pack(nome, cpf := '***.***.***-' || right(cpf, 2), email) AS state
        FROM clientes_cadastro
    ),
    occasions AS (
        SELECT cliente_id, unnest((SELECT list(DISTINCT data_extracao) FROM listed)) AS data_extracao
        FROM (SELECT DISTINCT cliente_id FROM listed)
    ),
    changes AS (
        SELECT *
        FROM occasions LEFT JOIN listed USING (cliente_id, data_extracao)
        QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY cliente_id ORDER BY data_extracao)
    )
SELECT
    cliente_id, state.nome AS nome, state.cpf AS cpf, state.email AS email,
    data_extracao AS valid_from,
    lead(data_extracao) OVER (PARTITION BY cliente_id ORDER BY data_extracao) AS valid_to
FROM changes
QUALIFY state IS NOT NULL
