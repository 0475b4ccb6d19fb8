-- The size of each table after a first run.
SELECT 'stg_vendas__pedidos' AS table_name, 'bronze' AS layer, count(*) AS row_count
FROM pedidos_vendas
UNION ALL SELECT 'stg_cliente__cadastro', 'bronze', count(*) FROM $customer_register
UNION ALL SELECT 'dim_produto', 'seed', count(*) FROM dim_produto
UNION ALL SELECT 'slv_vendas__pedidos', 'silver', count(*) FROM $current_orders
UNION ALL SELECT 'slv_clientes_snapshot', 'silver', count(DISTINCT cliente_id) FROM $customer_register
UNION ALL SELECT 'gld_vendas__receita_mensal', 'gold', count(*) FROM $gold_monthly_revenue
