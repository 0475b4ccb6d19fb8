-- What is held about the customer of each open export request.
WITH
    profiles AS (
        SELECT * FROM clientes_cadastro
        QUALIFY row_number() OVER (PARTITION BY cliente_id ORDER BY data_extracao DESC) = 1
    ),
    orders AS (SELECT cliente_id, list_sort(list(DISTINCT pedido_id)) AS ids FROM pedidos_vendas GROUP BY ALL)
SELECT
    solicitacao_id, cliente_id, nome, cpf, email, data_cadastro,
    coalesce(len(ids), 0) AS order_count, coalesce(ids, []) AS pedido_ids
FROM solicitacoes_titular LEFT JOIN profiles USING (cliente_id) LEFT JOIN orders USING (cliente_id)
WHERE tipo IN ('ACESSO', 'PORTABILIDADE') AND concluida_em IS NULL
