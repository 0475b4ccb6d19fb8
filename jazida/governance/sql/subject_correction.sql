-- The customer extracts after each field's latest correction.
WITH
    removed AS (FROM solicitacoes_titular WHERE tipo IN ('ELIMINACAO', 'ANONIMIZACAO')),
    winners AS MATERIALIZED (
        SELECT cliente_id, campo, valor_novo
        FROM correcoes_titular
        JOIN solicitacoes_titular USING (solicitacao_id)
        ANTI JOIN removed USING (cliente_id)
        WHERE tipo = 'CORRECAO'
        QUALIFY row_number() OVER (
            PARTITION BY cliente_id, campo ORDER BY recebida_em DESC, correcao_id DESC
        ) = 1
    )
SELECT
    cliente_id,
    if(n.campo IS NULL, nome, n.valor_novo) AS nome,
    if(c.campo IS NULL, cpf, c.valor_novo) AS cpf,
    if(e.campo IS NULL, email, e.valor_novo) AS email,
    data_cadastro, data_extracao
FROM clientes_cadastro
LEFT JOIN (FROM winners WHERE campo = 'nome') AS n USING (cliente_id)
LEFT JOIN (FROM winners WHERE campo = 'cpf') AS c USING (cliente_id)
LEFT JOIN (FROM winners WHERE campo = 'email') AS e USING (cliente_id)
