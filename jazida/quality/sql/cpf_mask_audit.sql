-- Readable CPFs per extract, with masking on and off.
WITH staged AS (
    SELECT data_extracao, 'masked' AS variant, '***.***.***-' || right(cpf, 2) AS cpf
    FROM clientes_cadastro
    UNION ALL
    SELECT data_extracao, 'unmasked', cpf FROM clientes_cadastro
)
SELECT
    data_extracao, variant,
    count(cpf) AS checked,
    count(*) FILTER (cpf NOT LIKE '***.***.***-%') AS failures,
    count(*) FILTER (regexp_full_match(cpf, '\d{3}\.\d{3}\.\d{3}-\d{2}')) AS raw_formatted,
    if(failures = 0, 'PASS', 'ERROR') AS status
FROM staged
GROUP BY data_extracao, variant
