-- The first sighting of each key, and each row that differs from the one before it.
WITH
    orders AS MATERIALIZED (
        SELECT DISTINCT pedido_id, cliente_id, extraido_em AS seen,
            struct_pack(data_pedido, valor_total, status, vendedor_id, canal_venda) AS attributes
        FROM $typed_orders
    ),
    customers AS MATERIALIZED (
        SELECT DISTINCT cliente_id, timezone('UTC', data_extracao::TIMESTAMP) AS seen,
            struct_pack(nome, email, data_cadastro, cpf := right(cpf, 2)) AS attributes
        FROM clientes_cadastro
    ),
    entries(vault_table, business_key, loaded_at) AS (
        SELECT 'hub_pedido', pedido_id, min(seen) FROM orders GROUP BY ALL
        UNION ALL
        SELECT 'hub_cliente', cliente_id, min(seen)
        FROM (SELECT cliente_id, seen FROM orders UNION ALL SELECT cliente_id, seen FROM customers)
        GROUP BY ALL
        UNION ALL
        SELECT 'link_pedido_cliente', pedido_id || '|' || cliente_id, min(seen) FROM orders GROUP BY ALL
        UNION ALL
        SELECT 'sat_pedido', pedido_id, seen FROM orders
        QUALIFY attributes IS DISTINCT FROM lag(attributes) OVER (PARTITION BY pedido_id ORDER BY seen)
        UNION ALL
        SELECT 'sat_cliente', cliente_id, seen FROM customers
        QUALIFY attributes IS DISTINCT FROM lag(attributes) OVER (PARTITION BY cliente_id ORDER BY seen)
    )
SELECT vault_table, business_key, md5(business_key) AS hash_key, loaded_at
FROM entries WHERE business_key IS NOT NULL
