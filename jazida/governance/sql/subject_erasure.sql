-- The customer extracts after erasure and anonymization.
WITH
    erased AS (SELECT cliente_id FROM solicitacoes_titular WHERE tipo = 'ELIMINACAO'),
    anonymized AS (SELECT cliente_id FROM solicitacoes_titular WHERE tipo = 'ANONIMIZACAO'),
    remaining AS (SELECT * FROM clientes_cadastro ANTI JOIN erased USING (cliente_id))
SELECT cliente_id, nome, cpf, email, data_cadastro, data_extracao
FROM remaining ANTI JOIN anonymized USING (cliente_id)
UNION ALL
SELECT cliente_id, NULL, NULL, NULL, data_cadastro, data_extracao
FROM remaining SEMI JOIN anonymized USING (cliente_id)
