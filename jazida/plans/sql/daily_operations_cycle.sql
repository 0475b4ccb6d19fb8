-- What the tables hold after each of three days. A merge keeps what the latest day offered.
WITH
    days AS (SELECT DATE '2026-09-03' + later::INT AS run_date, later FROM range(3) AS t(later)),
    orders AS MATERIALIZED (
        SELECT *, timezone('UTC', extraido_em)::DATE AS loaded
        FROM days, $typed_orders WHERE loaded <= run_date
    ),
    offered AS MATERIALIZED (
        FROM orders WHERE later = 0 OR data_pedido >= run_date - 3
        QUALIFY row_number() OVER (
            PARTITION BY run_date, pedido_id ORDER BY data_pedido DESC NULLS LAST, extraido_em DESC
        ) = 1
    ),
    silver AS MATERIALIZED (
        SELECT days.*, offered.* EXCLUDE (run_date, later)
        FROM days JOIN offered ON offered.later <= days.later
        QUALIFY row_number() OVER (PARTITION BY days.later, pedido_id ORDER BY offered.later DESC) = 1
    ),
    totals AS MATERIALIZED (
        SELECT DISTINCT
            later, year(data_pedido) * 12 + month(data_pedido) AS month,
            coalesce(canal_venda, 'DESCONHECIDO') AS channel, cliente_id
        FROM silver WHERE status IN ('PAGO', 'FATURADO', 'CANCELADO', 'DEVOLVIDO')
    ),
    merged AS (
        FROM totals AS today
        WHERE coalesce(month, -1)
            >= (SELECT coalesce(max(month) - 3, -1) FROM totals WHERE later < today.later)
    ),
    gold AS (
        SELECT DISTINCT run_date, month, channel, cliente_id
        FROM days JOIN merged ON merged.later <= days.later
    ),
    asked AS (FROM days JOIN solicitacoes_titular ON recebida_em <= run_date),
    customers AS (
        SELECT run_date, data_extracao AS loaded, coalesce(nome, cpf, email) IS NOT NULL AND NOT EXISTS (
            FROM asked WHERE tipo = 'ANONIMIZACAO'
                AND asked.run_date = seen.run_date AND asked.cliente_id = seen.cliente_id
        ) AS personal
        FROM (FROM days JOIN clientes_cadastro ON data_extracao <= run_date) AS seen
        ANTI JOIN (FROM asked WHERE tipo = 'ELIMINACAO') USING (run_date, cliente_id)
    ),
    stored(run_date, table_name, personal) AS (
        SELECT run_date, if(run_date - loaded > 90, 'orders_archive', 'orders_bronze'), false
        FROM orders
        UNION ALL
        SELECT run_date, if(run_date - loaded > 90, 'customers_archive', 'customers_bronze'), personal
        FROM customers
        UNION ALL SELECT run_date, 'orders_silver', false FROM silver
        UNION ALL SELECT run_date, 'revenue_gold', false FROM gold
    ),
    reported AS (
        SELECT run_date, unnest([
            'orders_bronze', 'orders_archive', 'customers_bronze', 'customers_archive',
            'orders_silver', 'revenue_gold'
        ]) AS table_name
        FROM days
    )
SELECT run_date, table_name, count(personal) AS row_count, count(*) FILTER (personal) AS personal_rows
FROM reported LEFT JOIN stored USING (run_date, table_name)
GROUP BY ALL
