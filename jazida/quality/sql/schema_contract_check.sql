-- The columns of live bronze files that differ from those declared.
WITH
    declared(tabela, nome, tipo) AS (VALUES
        ('pedidos_vendas', 'pedido_id', 'string'), ('pedidos_vendas', 'cliente_id', 'string'),
        ('pedidos_vendas', 'data_pedido', 'date'), ('pedidos_vendas', 'valor_total', 'double'),
        ('pedidos_vendas', 'status', 'string'), ('pedidos_vendas', 'vendedor_id', 'string'),
        ('pedidos_vendas', 'canal_venda', 'string'),
        ('clientes_cadastro', 'cliente_id', 'string'), ('clientes_cadastro', 'nome', 'string'),
        ('clientes_cadastro', 'cpf', 'string'), ('clientes_cadastro', 'email', 'string'),
        ('clientes_cadastro', 'data_cadastro', 'date')
    ),
    files AS (
        SELECT * FROM arquivos_lake
        WHERE camada = 'bronze' AND replaced_at IS NULL AND tabela IN (SELECT tabela FROM declared)
    ),
    wanted AS (
        SELECT caminho, tabela, nome, tipo FROM files JOIN declared USING (tabela)
        WHERE colunas IS NOT NULL
    ),
    actual AS (SELECT caminho, tabela, unnest(colunas, recursive := true) FROM files)
SELECT
    caminho, tabela, nome AS column_name,
    CASE
        WHEN actual.tipo IS NULL THEN 'missing'
        WHEN wanted.tipo IS NULL THEN 'unexpected'
        ELSE 'wrong_type'
    END AS problem,
    wanted.tipo AS declared_type, actual.tipo AS actual_type
FROM wanted FULL JOIN actual USING (caminho, tabela, nome)
WHERE wanted.tipo IS DISTINCT FROM actual.tipo
UNION ALL
SELECT caminho, tabela, NULL, 'unreadable', NULL, NULL FROM files WHERE colunas IS NULL
