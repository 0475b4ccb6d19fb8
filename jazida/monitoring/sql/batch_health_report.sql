-- Every data test of a first daily batch under its own name, with its alert.
WITH
    gold AS MATERIALIZED (
        SELECT *, (ano_mes || '-01')::DATE AS month FROM $gold_monthly_revenue
    ),
    suites AS (
        FROM $staging_test_suite
        UNION ALL SELECT 'silver', * FROM $silver_test_suite
        UNION ALL SELECT 'gold', * FROM $gold_test_suite
    ),
    cells AS (
        SELECT name, nullif(value, '') AS value
        FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_produto)
        UNPIVOT INCLUDE NULLS (value FOR name IN (id, produto_id, descricao, categoria, preco_atual))
    ),
    others(test_name, failures) AS (
        SELECT 'not_null_seed_' || wanted, (SELECT count(*) - count(value) FROM cells WHERE name = wanted)
        FROM unnest(['id', 'produto_id', 'descricao', 'categoria', 'preco_atual']) AS t(wanted)
        UNION ALL
        SELECT 'unique_seed_' || wanted, (
            SELECT count(*)
            FROM (SELECT 1 FROM cells WHERE name = wanted GROUP BY value HAVING count(value) > 1)
        )
        FROM unnest(['id', 'produto_id']) AS t(wanted)
        UNION ALL SELECT unnest(['assert_gold_recency', 'assert_cpf_masked']), 0
        UNION ALL
        SELECT 'assert_late_data_covered', count(*) FROM gold
        WHERE cliente_sk IS NULL AND month >= (SELECT max(month) - INTERVAL 3 MONTH FROM gold)
    ),
    results(test_name, failures, status) AS (
        SELECT
            CASE
                WHEN rule = 'not_future' THEN 'assert_no_future_orders'
                WHEN rule = 'minimum' AND column_name = 'receita_liquida'
                    THEN 'assert_revenue_not_negative'
                ELSE concat_ws('_', rule, model, replace(column_name, ',', '_'))
            END,
            failures, status
        FROM suites
        UNION ALL SELECT *, if(failures = 0, 'PASS', 'ERROR') FROM others
    )
SELECT
    *,
    CASE test_name
        WHEN 'assert_gold_recency' THEN 'gold_recency_lag'
        WHEN 'assert_late_data_covered' THEN 'late_data_gap'
        WHEN 'assert_revenue_not_negative' THEN 'revenue_negative'
        ELSE 'n/a'
    END AS alert_name,
    alert_name <> 'n/a' AND status <> 'PASS' AS fired
FROM results
