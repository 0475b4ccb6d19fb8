-- What each role is served of the personal columns of the three customer tables.
WITH
    stored(table_name, cpf, email, nome) AS (
        SELECT 'clientes_cadastro' || if(data_extracao < DATE '2026-06-08', '_arquivo', ''),
            cpf, email, nome
        FROM clientes_cadastro
        UNION ALL
        SELECT 'slv_clientes_snapshot', cpf, email, nome FROM (SELECT DISTINCT * FROM $stage_customers)
    ),
    readers AS (
        SELECT table_name, unnest(['AUDITOR', 'ADMIN', 'TRANSFORM'] || others) AS role
        FROM (VALUES
            ('clientes_cadastro', ['INGEST']),
            ('clientes_cadastro_arquivo', ['INGEST']),
            ('slv_clientes_snapshot', ['ML', 'DOMAIN_CLIENTE_READER'])
        ) AS t(table_name, others)
    ),
    served AS (
        SELECT table_name, role, unnest(['cpf', 'email', 'nome']) AS column_name,
            unnest([if(role = 'AUDITOR', cpf, regexp_replace(cpf, '[0-9]', '*', 'g')), email, nome])
                AS value
        FROM readers LEFT JOIN stored USING (table_name)
    )
SELECT
    table_name, role, column_name, column_name AS pii_tag, count(value) AS filled,
    count(DISTINCT value) AS distinct_values,
    count(*) FILTER (regexp_matches(value, '[0-9]')) AS with_digits
FROM served
GROUP BY ALL
